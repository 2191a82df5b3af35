"""Search all earlier occurrences of a seed for one that shares the surrounding passage.

Occurrences are grouped into tiles, each occurrence with the context words on either side of the
seed. Aligning every pair would be slow for a common phrase. An alignment only matches words in
trigrams present in both texts, so an n-gram index prunes pairs that cannot form a passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from faregauge.llm import chaining
from faregauge.llm.common.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
    rebatch_by_group,
)
from faregauge.llm.passage_steps import (
    WORD_CODE_DTYPE,
    Batches,
    PassageSearchConfig,
    concat_page_codes,
    shingle_hashes,
)

# ``loose_ends`` are the positions adjacent to a passage where it may extend beyond the context.
PASSAGES_SCHEMA = (
    "doc_id bigint, source_id bigint, position int, place int, start int, end int, matched int, "
    "loose_ends array<int>"
)
# Approximate per-tile limit on query rows (``asks``) and, separately, candidate rows (``offers``).
TILE_HOLDERS = 4096

_PASSAGE_ARROW_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "source_id"], pa.int64())
    | dict.fromkeys(["position", "place", "start", "end", "matched"], pa.int32())
    | {"loose_ends": pa.list_(pa.int32())}
)
_BATCH_SIZE = 1024
# The prefilter treats an n-gram found in more earlier rows than this as present in all of them.
_RARE_NGRAM_MAX_ROWS = 16


def align_holders(
    batches: Batches, search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the passages around seed occurrences as :data:`PASSAGES_SCHEMA` batches.

    The input must be sorted by ``seed, tile, doc_id``.
    """
    slices = (
        batch[offset : offset + _BATCH_SIZE]
        for batch in batches
        for offset in range(0, len(batch), _BATCH_SIZE)
    )
    for rows, offsets in rebatch_by_group(slices, ["seed", "tile"]):
        if passages := list(
            _find_tile_passages(rows, segment_ids(np.diff(offsets)), search)
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(passages, _PASSAGE_ARROW_TYPE)
            )


def align_further(
    batches: Batches, search: PassageSearchConfig, flank: int
) -> Iterator[pa.RecordBatch]:
    """Realign matches whose ``pages`` cover a wider ``flank``, yielding :data:`PASSAGES_SCHEMA`."""
    for batch in batches:
        passages = []
        for match in (row.as_py() for row in batch.to_struct_array()):
            text, source = (
                concat_page_codes(match["pages"], is_source).tolist()
                for is_source in (False, True)
            )
            if passage := _extend_match(
                text, source, match["position"], match["place"], flank, search
            ):
                passages.append((match["doc_id"], match["source_id"], *passage))
        yield pa.RecordBatch.from_struct_array(pa.array(passages, _PASSAGE_ARROW_TYPE))


def _find_tile_passages(
    rows: pa.RecordBatch, tile_ids: np.ndarray, search: PassageSearchConfig
) -> Iterator[tuple]:
    doc_ids, positions, is_query, is_candidate = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "position", "asks", "offers")
    )
    positions = positions.tolist()
    flank = search.lone_flank()
    ngram_size = min(chaining.MIN_BLOCK_WORDS, search.seed_words)
    index = _NgramIndex(rows["codes"].to_pylist(), tile_ids, ngram_size)
    for row in index.promising(np.flatnonzero(is_query), search.min_words):
        eligible = is_candidate & (tile_ids == tile_ids[row]) & (doc_ids < doc_ids[row])
        candidates, shared_mask = index.shared_words(row, eligible, search.min_words)
        if not len(candidates):
            continue
        upper_bounds = _matched_words_upper_bound(
            shared_mask, min(positions[row], flank)
        )
        ranking = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds >= search.min_words)
        ]
        for candidate in candidates[ranking].tolist():
            text = index.words(row)
            source = index.words(candidate)
            if passage := _extend_match(
                text, source, positions[row], positions[candidate], flank, search
            ):
                yield doc_ids[row], doc_ids[candidate], *passage
                break


def _extend_match(
    text: list[int],
    source: list[int],
    position: int,
    place: int,
    flank: int,
    search: PassageSearchConfig,
) -> tuple | None:
    """Return the passage containing a match, if any, given up to ``flank`` words on either side."""
    match = min(position, flank), min(place, flank)
    seed_idx, offset = match[0], position - match[0]
    anchors = chaining.find_exact_blocks(text, source, [match])
    blocks = chaining.align(text, source, anchors)
    passages = chaining.find_passages(
        text, source, anchors, search.min_words, search.max_gap, blocks
    )
    passage = next((p for p in passages if p.start <= seed_idx < p.end), None)
    if passage is None:
        return None
    start = passage.start + offset
    end = passage.end + offset
    max_extent = flank - search.rim()
    loose_ends = set()
    for seed_start, first_start, last_start in zip(match, blocks[0], blocks[-1]):
        if seed_start == flank and seed_start - first_start > max_extent:
            loose_ends.add(start - 1)
        if last_start + blocks[-1].size - seed_start > max_extent:
            loose_ends.add(end)
    return position, place, start, end, passage.matched, sorted(loose_ends)


class _NgramIndex:
    """Inverted index from the n-gram at each word to the earlier rows of its tile containing it.

    Hash collisions and n-grams that cross a row boundary can only cause false positives.
    """

    def __init__(
        self, contexts: list[bytes], tile_ids: np.ndarray, ngram_size: int
    ) -> None:
        self.run_words = ngram_size
        self.sizes = np.array(list(map(len, contexts))) // WORD_CODE_DTYPE.itemsize
        self.bounds = sizes_to_offsets(self.sizes)
        self.codes = np.frombuffer(b"".join(contexts), WORD_CODE_DTYPE)

        keys = shingle_hashes(np.pad(self.codes, (0, ngram_size - 1)), ngram_size)
        keys ^= np.repeat(splitmix64(tile_ids).view(np.int64), self.sizes)
        # Pack the word index into the low bits so that a plain sort acts as a stable argsort.
        index_bits = len(keys).bit_length()
        keys = np.sort(keys << index_bits | np.arange(len(keys)))
        # Most n-grams occur only once, so they cannot match an earlier row and are dropped.
        is_repeat = np.pad(keys[1:] >> index_bits == keys[:-1] >> index_bits, 1)
        keys = keys[is_repeat[1:] | is_repeat[:-1]]
        word_idx = keys & (1 << index_bits) - 1
        keys = keys >> index_bits
        row_idx = segment_ids(self.sizes)[word_idx].astype(np.int32)
        posting_offsets = run_offsets(keys, row_idx)
        ngram_offsets = run_offsets(keys)
        posting_idx = segment_ids(np.diff(posting_offsets))
        self.holders = row_idx[posting_offsets[:-1]]
        self.firsts, self.counts = np.zeros((2, len(self.codes)), np.int32)
        self.firsts[word_idx] = first_posting = np.repeat(
            posting_idx[ngram_offsets[:-1]], np.diff(ngram_offsets)
        )
        self.counts[word_idx] = posting_idx - first_posting

    def words(self, row: int) -> list[int]:
        return self.codes[self.bounds[row] : self.bounds[row + 1]].tolist()

    def promising(self, rows: np.ndarray, min_words: int) -> Iterator[int]:
        """Prefilter ``rows`` to those that may share ``min_words`` words with one earlier row."""
        is_common = self.counts > _RARE_NGRAM_MAX_ROWS
        common_coverage, total_coverage = (
            np.add.reduceat(
                self._words_of(ngram_mask), self.bounds[:-1], dtype=np.int32
            )
            for ngram_mask in (is_common, self.counts > 0)
        )
        rows = rows[total_coverage[rows] >= min_words]
        for chunk in np.array_split(rows, len(rows) // _BATCH_SIZE + 1):
            word_idx = concat_ranges(self.bounds[chunk], self.sizes[chunk])
            counts = self.counts[word_idx] * ~is_common[word_idx]
            query_idx = np.repeat(segment_ids(self.sizes[chunk]), counts)
            postings = self.holders[concat_ranges(self.firsts[word_idx], counts)]
            pairs, ngram_counts = np.unique(
                query_idx * len(self.sizes) + postings, return_counts=True
            )
            max_ngrams = np.zeros(len(chunk), np.int64)
            np.maximum.at(max_ngrams, pairs // len(self.sizes), ngram_counts)
            yield from chunk[
                common_coverage[chunk] + max_ngrams * self.run_words >= min_words
            ].tolist()

    def shared_words(
        self, row: int, eligible: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return eligible rows whose n-grams cover ``min_words`` of ``row``, and coverage masks."""
        word_slice = slice(self.bounds[row], self.bounds[row + 1])
        counts = self.counts[word_slice]
        postings = self.holders[concat_ranges(self.firsts[word_slice], counts)]
        ngram_counts = np.bincount(postings, minlength=len(eligible))
        meets_threshold = eligible & (ngram_counts * self.run_words >= min_words)
        candidates = np.flatnonzero(meets_threshold)
        # N-grams of non-candidate rows are written to a dummy first row, which is then discarded.
        row_offsets = np.cumsum(meets_threshold) * meets_threshold * len(counts)
        shared_mask = np.zeros((len(candidates) + 1) * len(counts), bool)
        shared_mask[row_offsets[postings] + segment_ids(counts)] = True
        shared_mask = self._words_of(shared_mask.reshape(-1, len(counts))[1:])
        meets_threshold = shared_mask.sum(axis=1) >= min_words
        return candidates[meets_threshold], shared_mask[meets_threshold]

    def _words_of(self, ngram_mask: np.ndarray) -> np.ndarray:
        word_mask = ngram_mask.copy()
        for shift in range(1, self.run_words):
            word_mask[..., shift:] |= ngram_mask[..., :-shift]
        return word_mask


def _matched_words_upper_bound(shared_mask: np.ndarray, seed_idx: int) -> np.ndarray:
    """Return, per mask row, an upper bound on matched words in a passage containing ``seed_idx``.

    Matches outweigh edits in every prefix and suffix of a passage. A passage therefore cannot
    extend past its peak score, or cross a score deficit larger than the other side's maximum gain.
    """
    gains = np.where(shared_mask, 1, -chaining.EDIT_COST)
    zeros = np.zeros((len(shared_mask), 1), np.int64)
    sides = [
        np.hstack([zeros, side]).cumsum(1)
        for side in (gains[:, :seed_idx][:, ::-1], gains[:, seed_idx:])
    ]
    total = 0
    for side, other_side in (sides, sides[::-1]):
        reachable = np.logical_and.accumulate(
            side >= -other_side.max(axis=1, keepdims=True), axis=1
        )
        scores = side * reachable
        total += scores.max(axis=1) + chaining.EDIT_COST * scores.argmax(axis=1)
    return total // (1 + chaining.EDIT_COST)
