"""Executor-side steps of the duplicate passage search, operating on Arrow batches.

A *position* is a word index in a document, and a *place* is a word index in that document's source.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from faregauge.llm import chaining
from faregauge.llm.common.arrays import (
    binary_array,
    sizes_to_offsets,
    list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
    rebatch_by_group,
)
from faregauge.llm.common.words import Words, iter_text_chunks

Batches = Iterable[pa.RecordBatch]

# For alignment, words are encoded as 16-bit hashes and texts are split into fixed-size pages.
WORD_CODE_DTYPE = np.dtype("<u2")
PAGE_WORDS = 2048
_CHAIN_BATCH_SIZE = 512

SEEDS_SCHEMA = "doc_id bigint, seed bigint, position int, reach int, since_first int"
CHAINS_SCHEMA = (
    "doc_id bigint, source_id bigint, chain bigint, start int, end int, source_start int, "
    "source_end int, positions array<int>, places array<int>, last_starts array<int>, "
    "stutters array<boolean>"
)
PAGES_SCHEMA = "text_id bigint, page bigint, codes binary"
FINDINGS_SCHEMA = (
    "doc_id bigint, source_id bigint, starts array<int>, stretches array<bigint>, "
    "passages array<struct<start: int, end: int, source_start: int, matched: int>>, "
    "ends array<struct<position: int, place: int, loose_ends: array<int>>>"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and seed density for the duplicate passage search.

    A passage shares at least ``min_words`` words with its source, in order, with no edit longer
    than ``max_gap`` words. Every ``window`` positions contain a seed of ``seed_words`` words.
    Edits can break all of these seeds, so a second pass uses one per ``edit_window``. This
    guarantees a seed in any passage with ``seed_words + edit_window - 1`` consecutive intact words.
    """

    min_words: int = 50
    max_gap: int = 10
    seed_words: int = 6
    window: int = 16
    edit_window: int = 5

    def __post_init__(self) -> None:
        if min(self.seed_words, self.window) < 1 or self.second_seed() < self.window:
            raise ValueError("A passage must be long enough for two windows of seeds")
        if self.edit_window < 1:
            raise ValueError("A window of seeds must have at least one position")

    def second_seed(self) -> int:
        """Return the offset at or after which a ``min_words`` span is guaranteed to have a seed."""
        return self.min_words - self.seed_words - self.window + 1

    def flank(self) -> int:
        """Return the number of context words to align on either side of a chain."""
        return self.min_words + self.max_gap

    def lone_flank(self) -> int:
        """Return the flank for a single seed, sized for ``min_words`` plus the edit budget."""
        return self.flank() + self.min_words // chaining.EDIT_COST

    def rim(self) -> int:
        """Return the distance from the context edge within which an alignment may be truncated."""
        return self.max_gap + chaining.MIN_BLOCK_WORDS


def pick_seeds(
    batches: Batches, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Select minimizer seeds from ``(doc_id, text)`` rows, yielding :data:`SEEDS_SCHEMA` batches.

    ``since_first`` is the distance back to the seed's first occurrence in the document. Consecutive
    repeats of a seed are collapsed into one row, with ``reach`` as the distance to the last repeat.
    """
    for doc_ids, words in _words(batches):
        word_counts = words.counts()
        window_counts = (word_counts - search.seed_words - search.window + 2) * (
            word_counts >= search.min_words
        )
        if not window_counts.any():
            continue
        kmers = shingle_hashes(words.hashes(), search.seed_words)
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        views = np.array_split(sliding_window_view(kmers, search.window), search.window)
        minimizer_idx = (
            window_starts
            + np.concatenate([view.argmin(axis=1) for view in views])[window_starts]
        )
        runs = run_offsets(kmers[minimizer_idx], segment_ids(window_counts))
        word_idx = minimizer_idx[runs[:-1]]
        last_word_idx = minimizer_idx[runs[1:] - 1]
        seeds = kmers[word_idx]
        doc_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
        _, first_idx, inverse = np.unique(
            seeds + doc_idx, return_index=True, return_inverse=True
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx],
                "seed": seeds,
                "position": (word_idx - words.bounds[doc_idx]).astype(np.int32),
                "reach": (last_word_idx - word_idx).astype(np.int32),
                "since_first": (word_idx - word_idx[first_idx[inverse]]).astype(
                    np.int32
                ),
            }
        )


def chain_matches(
    batches: Batches, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Chain the seed matches of each (document, source) pair.

    A span can be an exact duplicate only if shared seeds are closely spaced throughout it. Each
    match owns the spans that have it as their first seed: those starting from less than a window
    before it up to its ``last_start``. A chain is kept for alignment if it has at least two matches
    in another document, or owns a span.
    """
    for rows, _ in rebatch_by_group(batches, ["doc_id"]):
        doc_id, source_id, position, reach, place = (
            rows[name].to_numpy()
            for name in ("doc_id", "source_id", "position", "reach", "place")
        )
        last_position = position + reach
        runs = run_offsets(
            doc_id, np.cumsum(position - np.roll(last_position, 1) > search.window)
        )
        run_end = np.repeat(last_position[runs[1:] - 1], np.diff(runs))
        last_start = np.minimum(last_position, run_end - search.second_seed())
        # Any copy of a span that begins at a seed's first occurrence is aligned with it anyway,
        # unless the seed repeats consecutively somewhere, which makes the alignment ambiguous.
        has_repeats = rows["stutters"].to_numpy(zero_copy_only=False)
        is_first = (doc_id == source_id) & (position == place) & ~has_repeats
        owns_span = (last_start > position - search.window) & ~is_first

        order = np.lexsort((source_id, doc_id))
        order = order[(owns_span | (doc_id != source_id))[order]]
        selected = []
        for start, end in pairwise(
            run_offsets(doc_id[order], source_id[order]).tolist()
        ):
            group = order[start:end]
            if end - start > 1 or owns_span[group[0]]:
                matches = list(zip(position[group].tolist(), place[group].tolist()))
                chains = chaining.build_chains(matches, search.min_words)
                selected += [
                    group[chain]
                    for chain in chains
                    if chain[1:] or owns_span[group[chain[0]]]
                ]
        if not selected:
            continue
        members = np.concatenate(selected)
        offsets = sizes_to_offsets(list(map(len, selected)))
        head = members[offsets[:-1]]
        tail = members[offsets[1:] - 1]
        flank = search.flank()
        yield pa.record_batch(
            {
                "doc_id": doc_id[head],
                "source_id": source_id[head],
                "chain": position[head].astype(np.int64),
                "start": np.maximum(position[head] - flank, 0),
                "end": last_position[tail] + flank,
                "source_start": np.maximum(place[head] - flank, 0),
                "source_end": place[tail] + reach[tail] + flank,
                "positions": list_array(offsets, position[members]),
                "places": list_array(offsets, place[members]),
                "last_starts": list_array(offsets, last_start[members]),
                "stutters": list_array(offsets, has_repeats[members]),
            }
        )


def cut_into_pages(batches: Batches, margin: int = 0) -> Iterator[pa.RecordBatch]:
    """Split ``(doc_id, text)`` rows into pages of word codes, yielding :data:`PAGES_SCHEMA`.

    Each page includes up to ``margin`` extra words on either side.
    """
    for doc_ids, words in _words(batches):
        page_counts = -(-words.counts() // PAGE_WORDS)
        doc_idx = segment_ids(page_counts)
        page = concat_ranges(0, page_counts)
        starts = np.maximum(page * PAGE_WORDS - margin, 0)
        sizes = (
            np.minimum((page + 1) * PAGE_WORDS + margin, words.counts()[doc_idx])
            - starts
        )
        codes = words.hashes().astype(WORD_CODE_DTYPE)[
            concat_ranges(words.bounds[doc_idx] + starts, sizes)
        ]
        codes = binary_array(sizes_to_offsets(sizes) * WORD_CODE_DTYPE.itemsize, codes)
        yield pa.record_batch(
            [doc_ids[doc_idx], page, codes.cast("binary")], ["text_id", "page", "codes"]
        )


def align_chains(
    batches: Batches, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Align each chain using the ``pages`` of its two texts, yielding :data:`FINDINGS_SCHEMA`."""
    passage_type = pa.struct(dict.fromkeys(chaining.Passage._fields, pa.int32()))
    int_type = pa.int32()
    end_type = pa.struct(
        {"position": int_type, "place": int_type, "loose_ends": pa.list_(int_type)}
    )
    item_types = {
        "starts": int_type,
        "stretches": pa.int64(),
        "passages": passage_type,
        "ends": end_type,
    }
    for batch in batches:
        for offset in range(0, len(batch), _CHAIN_BATCH_SIZE):
            chains = batch[offset : offset + _CHAIN_BATCH_SIZE]
            results = zip(
                *(_align_chain(chain, search) for chain in chains.to_pylist())
            )
            findings = chains.select(["doc_id", "source_id"])
            for (name, item_type), values in zip(item_types.items(), results):
                findings = findings.append_column(
                    name, pa.array(values, pa.list_(item_type))
                )
            yield findings


def _align_chain(
    chain: dict, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray, list[chaining.Passage], list[tuple]]:
    """Return a chain's unmatched span starts and hashes, its passages and its boundary matches."""
    codes = concat_page_codes(chain["pages"], is_source=False)
    text = codes.tolist()
    source = concat_page_codes(chain["pages"], is_source=True).tolist()
    offset = chain["start"]
    source_offset = chain["source_start"]
    matches = [
        (position - offset, place - source_offset)
        for position, place in zip(chain["positions"], chain["places"])
    ]
    blocks = chaining.find_exact_blocks(text, source, matches)

    unmatched = np.zeros(max(len(text) - search.min_words + 1, 0), bool)
    match_details = zip(matches, blocks, chain["last_starts"], chain["stutters"])
    for (position, _), block, last_start, has_repeats in match_details:
        first_start, end = max(position - search.window + 1, 0), max(
            last_start - offset + 1, 0
        )
        unmatched[first_start : end if has_repeats else min(block.start, end)] = True
        unmatched[
            max(first_start, block.start + block.size - search.min_words + 1) : end
        ] = True
    starts = np.flatnonzero(unmatched).astype(np.int32)
    hashes = shingle_hashes(codes, search.min_words)[starts] if len(starts) else []

    anchors = (
        list(dict.fromkeys(blocks)) if chain["doc_id"] != chain["source_id"] else []
    )
    aligned = chaining.align(text, source, anchors) if anchors else []
    local_passages = chaining.find_passages(
        text, source, anchors, search.min_words, search.max_gap, aligned
    )
    passages = [
        chaining.Passage(
            start + offset, end + offset, source_start + source_offset, matched
        )
        for start, end, source_start, matched in local_passages
    ]
    return (
        starts + offset,
        hashes,
        passages,
        _find_boundary_matches(chain, aligned, passages, search.rim()),
    )


def _find_boundary_matches(
    chain: dict,
    aligned: list[chaining.Block],
    passages: list[chaining.Passage],
    margin: int,
) -> list[tuple]:
    """Return the outermost match and adjacent word where passages may extend past the context."""
    if not (aligned and passages):
        return []
    offset = chain["start"]
    source_offset = chain["source_start"]
    ends = []
    block_ends = [
        (offset + position + size, source_offset + place + size)
        for position, place, size in aligned
    ]
    if (offset and aligned[0].start < margin) or (
        source_offset and aligned[0].source_start < margin
    ):
        first_passage = min(passages)
        ends.append(
            (first_passage.start, first_passage.source_start, [first_passage.start - 1])
        )
    if (
        min(chain["end"] - block_ends[-1][0], chain["source_end"] - block_ends[-1][1])
        < margin
    ):
        last_end = max(passage.end for passage in passages)
        ends += [
            (end - 1, source_end - 1, [end])
            for end, source_end in block_ends
            if end == last_end
        ]
    return ends


def concat_page_codes(pages: list[dict], is_source: bool) -> np.ndarray:
    page_codes = (page["codes"] for page in pages if page["is_source"] == is_source)
    return np.frombuffer(b"".join(page_codes), WORD_CODE_DTYPE)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every shingle of ``size`` consecutive words."""
    if len(words) < size:
        return np.empty(0, np.int64)
    factors = splitmix64(np.arange(size)) | np.uint64(1)
    return splitmix64(sliding_window_view(words, size) @ factors).view(np.int64)


def _words(batches: Batches) -> Iterator[tuple[np.ndarray, Words]]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            yield batch["doc_id"][rows].to_numpy(), Words.of(
                [text.lower() for text in texts]
            )
