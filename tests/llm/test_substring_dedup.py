"""Tests for passage deduplication against a full n-gram index, and chaining against a naive DP."""

import time
from collections import defaultdict
from difflib import SequenceMatcher
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faregauge.llm import chaining, passage_sources, queries
from faregauge.llm.substring_dedup import (
    PassageSearchConfig,
    deduplicate_texts,
    drop_duplicate_passages,
    find_duplicate_passages,
)
from tests.llm.corpus import DOCUMENTS, documents, sample_dir, table
from tests.support.compare import read_input_rows, collect_rows, collect_sorted_values


def unique_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def reference_duplicate_words(texts, ngram_size):
    """Return each document's word positions covered by n-grams seen in an earlier document."""
    first_seen = {}
    duplicate_positions = defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for pos in range(len(words) - ngram_size + 1):
            if (
                first_seen.setdefault(
                    hash(tuple(words[pos : pos + ngram_size])), doc_id
                )
                != doc_id
            ):
                duplicate_positions[doc_id].update(range(pos, pos + ngram_size))
    return duplicate_positions


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=30).map(sorted)
)
def test_fenwick_tree_scores_match_brute_force_predecessor_search(matches):
    expected = []
    for pos, source_pos in matches:
        predecessor_scores = (
            score - (pos - prev_pos) - (source_pos - prev_source_pos)
            for (prev_pos, prev_source_pos), score in zip(matches, expected)
            if prev_pos < pos and prev_source_pos < source_pos
        )
        expected.append(12 + max([0, *predecessor_scores]))
    assert chaining.best_predecessors(matches, bridge=6)[0] == expected

    chains = list(chaining.build_chains(matches, bridge=6))
    assert sorted(index for chain in chains for index in chain) == list(
        range(len(matches))
    )
    for chain in chains:
        for axis in zip(*(matches[index] for index in chain)):
            assert list(axis) == sorted(set(axis))


def test_removes_exact_and_edited_passages_from_all_but_first_document(spark):
    passage = unique_words("p", 120)
    second_passage = unique_words("s", 60)
    edited = [
        *passage[:30],
        "new",
        *passage[31:55],
        *passage[58:90],
        "two",
        "more",
        *passage[90:],
    ]
    texts = [
        [*unique_words("a", 5000), *passage, *unique_words("aa", 3), *second_passage],
        [
            *unique_words("b", 30),
            *map(str.upper, passage[:50]),
            *unique_words("bb", 30),
        ],
        [*unique_words("c", 30), *passage[:49], *unique_words("cc", 30)],
        [*unique_words("d", 10), *edited],
        [*second_passage, *unique_words("e", 20), *passage],
        unique_words("f", 70) * 3,
        [*unique_words("g", 70_000), *second_passage],
    ]
    rows = collect_rows(
        deduplicate_texts(documents(spark, map(" ".join, texts))).orderBy("doc_id")
    )

    spans = [
        [(span["start"], span["end"]) for span in row["removed_spans"]] for row in rows
    ]
    assert spans == [
        [],
        [(30, 80)],
        [],
        [(10, 129)],
        [(0, 60), (80, 200)],
        [],
        [(70_000, 70_060)],
    ]
    assert [row["removed_words"] for row in rows] == [0, 50, 0, 119, 180, 0, 60]
    assert rows[1]["text"] == " ".join(unique_words("b", 30)) + "\n" + " ".join(
        unique_words("bb", 30)
    )
    assert rows[2]["text"] == " ".join(texts[2])


def test_finds_all_exact_duplicates_among_fragments_repeated_words_and_a_common_passage(
    spark,
):
    rng = Random(15)
    config = PassageSearchConfig(min_words=14, max_gap=0, seed_words=3, window=5)
    base_passages = [unique_words(f"s{i}w", 30) for i in range(3)] + [
        ["la"] * 30,
        ["ti", "ta"] * 15,
    ]

    def sample_fragment(max_words):
        start = rng.randrange(12)
        return rng.choice(base_passages)[start : start + rng.randint(3, max_words)]

    def make_text(doc_id):
        parts = [sample_fragment(13 if doc_id < 60 else 22) for _ in range(4)]
        parts += [
            unique_words(f"own{doc_id}w", 3),
            unique_words("hot", 20) * (doc_id % 3 == 0),
        ]
        return " ".join(word for part in rng.sample(parts, len(parts)) for word in part)

    texts = [make_text(doc_id) for doc_id in range(240)]
    duplicate_positions = defaultdict(set)
    for row in collect_rows(find_duplicate_passages(documents(spark, texts), config)):
        assert row["source_id"] < row["doc_id"]
        duplicate_positions[row["doc_id"]].update(range(row["start"], row["end"]))
    assert duplicate_positions == reference_duplicate_words(dict(enumerate(texts)), 14)


def removed_spans(spark, texts):
    rows = collect_rows(
        deduplicate_texts(documents(spark, map(" ".join, texts))).orderBy("doc_id")
    )
    return [
        [(span["start"], span["end"]) for span in row["removed_spans"]] for row in rows
    ]


@pytest.mark.parametrize("tile_holders", [passage_sources.TILE_HOLDERS, 7])
def test_detects_edited_copies_despite_fragments_in_earlier_documents(
    spark, monkeypatch, tile_holders
):
    monkeypatch.setattr(passage_sources, "TILE_HOLDERS", tile_holders)
    passage = unique_words("p", 80)
    second_passage = unique_words("s", 120)
    halves = [passage[:40], passage[40:]] * 20
    texts = [[*half, *unique_words(f"own{i}w", 30)] for i, half in enumerate(halves)]
    texts += [passage, [*unique_words("a", 2000), *passage[:39], "new", *passage[40:]]]
    # Here the only source is itself removed in full.
    texts += [
        second_passage[:60],
        second_passage[60:],
        second_passage,
        [*second_passage[20:59], "new", *second_passage[60:100]],
    ]
    expected = [[]] * 41 + [[(2000, 2080)], [], [], [(0, 120)], [(0, 80)]]
    assert removed_spans(spark, texts) == expected


def edited_copy(words, num_edits, kind):
    """Return a copy of the words with evenly spaced substitutions, deletions or insertions."""
    edit_positions = {
        len(words) * i // (num_edits + 1) for i in range(1, num_edits + 1)
    }
    parts = (
        (
            {"change": ["new"], "drop": [], "add": [word, "new"]}[kind]
            if pos in edit_positions
            else [word]
        )
        for pos, word in enumerate(words)
    )
    return [word for part in parts for word in part]


def reference_aligned_words(text, source):
    """Return the word positions in passages found by trying every shared trigram as an anchor."""
    trigram_matches = [
        (pos, source_pos)
        for pos in range(len(text) - 2)
        for source_pos in range(len(source) - 2)
        if text[pos] == source[source_pos]
        and text[pos : pos + 3] == source[source_pos : source_pos + 3]
    ]
    anchors = set(chaining.find_exact_blocks(text, source, trigram_matches))
    passages = (
        p
        for anchor in anchors
        for p in chaining.find_passages(text, source, [anchor], 50, 10)
    )
    return {pos for passage in passages for pos in range(passage.start, passage.end)}


def test_removal_of_densely_edited_passages_matches_brute_force(spark):
    edit_configs = [
        (52, 2),
        (52, 3),
        (60, 3),
        (60, 4),
        (60, 5),
        (80, 7),
        (100, 9),
        (100, 12),
    ]
    cases = [
        (*config, kind) for config in edit_configs for kind in ("change", "drop", "add")
    ] * 20
    texts = []
    for i, (size, num_edits, kind) in enumerate(cases):
        passage = unique_words(f"p{i}w", size)
        for prefix, words in (
            ("a", passage),
            ("b", edited_copy(passage, num_edits, kind)),
        ):
            filler = unique_words(f"{prefix}{i}w", 40)
            texts.append([*filler[:20], *words, *filler[20:]])

    spans = removed_spans(spark, texts)
    assert not any(spans[::2])
    missed = []
    for case, source, text, doc_spans in zip(
        cases, texts[::2], texts[1::2], spans[1::2]
    ):
        removed_positions = {pos for span in doc_spans for pos in range(*span)}
        expected = reference_aligned_words(text, source)
        assert removed_positions <= expected
        missed += [case[:2]] * (removed_positions != expected)
    # Only the last config lacks the ten consecutive unedited words that guarantee a shared seed.
    assert len(missed) <= 1
    assert set(missed) <= {edit_configs[-1]}


def test_drops_full_duplicates_and_keeps_null_or_empty_texts(spark):
    text = " ".join(unique_words("w", 80))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, f"{text} tail"),
        (4, None),
        (5, ""),
        (None, text),
    ]
    docs_df = table(spark, DOCUMENTS, rows)
    deduplicated_df = drop_duplicate_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        deduplicated_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_values(deduplicated_df, "doc_id", "text", "spans") == [
        (doc_id, remaining_text, "extra")
        for doc_id, remaining_text in [(1, text), (3, "tail"), (4, None), (5, "")]
    ]


def test_config_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError, match="long enough"):
        PassageSearchConfig(min_words=20)


def test_sample_dedup_removes_all_exact_duplicates_and_only_reported_spans(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir(), "documents")
    }
    duplicates_by_doc = reference_duplicate_words(texts, 50)
    rows = collect_rows(queries.substring_dedup(spark, sample_dir()))

    assert len(rows) == len(texts)
    assert (
        len(duplicates_by_doc)
        <= sum(row["removed_words"] > 0 for row in rows)
        < 1.3 * len(duplicates_by_doc)
    )
    for row in rows:
        removed_positions = {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        }
        words = texts[row["doc_id"]].encode().split()
        assert removed_positions >= duplicates_by_doc[row["doc_id"]]
        assert row["text"].encode().split() == [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 6])
def test_ngram_alignment_matches_word_level_alignment(vocabulary):
    rng = Random(vocabulary)
    for _ in range(300):
        text, source = (
            rng.choices(range(vocabulary), k=rng.randrange(60)) for _ in "ab"
        )
        blocks = SequenceMatcher(
            None, text, source, autojunk=False
        ).get_matching_blocks()
        expected = [block for block in blocks if block.size >= chaining.MIN_BLOCK_WORDS]
        assert chaining.align(text, source, []) == expected


def test_common_word_does_not_make_long_alignment_quadratic():
    source = [word for rare_word in range(1, 10_001) for word in (0, rare_word)]
    text = [*source[:9001], -1, *source[9002:]]

    start_time = time.thread_time()
    blocks = chaining.align(text, source, [])

    assert time.thread_time() - start_time < 3
    assert blocks == [(0, 0, 9001), (9002, 9002, 10_998)]
