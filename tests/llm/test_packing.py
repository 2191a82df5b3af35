"""Tests that packed sequences contain every token exactly once and match the tokenizer's IDs."""

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faregauge.llm import queries
from faregauge.llm.packing import assemble_sequences, pack_documents, plan_packs
from faregauge.llm.tokens import CachingEncoder, unpack_ids
from tests.llm.corpus import DOCUMENTS, random_text, sample_dir, table
from tests.support.compare import group_rows, read_input_rows, collect_rows

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return CachingEncoder(reference_tokenizer.to_str()), reference_tokenizer


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"ab  .,'s\n1é×\xa0\u2003語😀", " the", "...", "<|endoftext|>"]
            ),
            max_size=40,
        ).map("".join),
        max_size=6,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, bounds = encoder.encode([text.encode() for text in texts])
    actual = [[*ids[start:end].tolist(), 0] for start, end in zip(bounds, bounds[1:])]
    assert actual == [reference_token_ids(reference_tokenizer, text) for text in texts]


@deterministic_settings
@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 40)),
    st.sampled_from([0, 0.05, 0.9]),
)
def test_plan_places_each_token_once_within_padding_limit(histogram, max_padding):
    placement_counts, pieces = Counter(), []
    for slot in plan_packs(histogram, 32, max_padding):
        for i in range(slot.count):
            piece_key = (slot.piece_length, slot.first_rank + i)
            placement_counts.update(
                (*piece_key, slot.skipped + pos) for pos in range(slot.taken)
            )
            sequence_id = slot.first_sequence + i
            pieces.append(
                {
                    "sequence_id": sequence_id,
                    "offset": slot.offset,
                    "length": slot.taken,
                }
            )

    assert placement_counts == Counter(
        (length, rank, pos)
        for length, count in histogram.items()
        for rank in range(count)
        for pos in range(length)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths, default=0) <= 32
    assert (len(lengths) - 1) * 32 * (1 - max_padding) <= sum(lengths)


def test_plan_prefers_shortest_pack_over_best_fit():
    *_, last_slot = plan_packs({8: 1, 6: 1, 2: 1}, 10, 0.5)
    assert (last_slot.piece_length, last_slot.offset) == (2, 6)


def test_plan_stays_small_for_billions_of_pieces():
    rng = Random(4)
    histogram = {length: rng.randrange(10**7, 10**8) for length in range(1, 1025)}
    assert len(plan_packs(histogram, 1024, 0.01)) < 20_000


def test_sample_is_packed_with_low_padding_and_correct_checksums(spark, tokenizer):
    input_dir = sample_dir("sf0.001")
    pieces = collect_rows(queries.sequence_packing(spark, input_dir))
    pieces_by_doc = group_rows(sorted(pieces, key=lambda row: row["start"]), "doc_id")
    for doc in read_input_rows(input_dir, "documents"):
        ids = np.array(reference_token_ids(tokenizer, doc["text"]), "<u4")
        start = 0
        for piece in pieces_by_doc[doc["doc_id"],]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.98 * 1024


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    hard_to_pack_text = "word " * 39
    rows = [(1, None), (2, ""), (None, "no id"), (4, random_text(Random(5), 20_000))]
    rows += [(3, hard_to_pack_text)] * 60
    packed_df = pack_documents(
        table(spark, DOCUMENTS, rows), tokenizer_file(), 64, max_padding=0
    )
    pieces = collect_rows(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(packed_df, 64))
    }

    token_counts = Counter()
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert piece["offset"] in sequence["offsets"]
        ids = unpack_ids(sequence["ids"], 64)[piece["offset"] :][: piece["length"]]
        token_counts.update(
            (piece["doc_id"], *entry)
            for entry in enumerate(ids.tolist(), piece["start"])
        )
    assert token_counts == Counter(
        (doc_id, *entry)
        for doc_id, text in rows
        for entry in enumerate(reference_token_ids(tokenizer, text))
    )
    assert len(sequence_lengths(pieces)) == -(-token_counts.total() // 64)
