"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Identical fingerprints are deduplicated first. The distinct fingerprints are then bucketed by bit
bands so that any two within the Hamming radius share a bucket. Within a bucket they are stored as
bit planes, so a single bitwise operation updates 64 distances. The search finds every pair within
the radius.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.common.arrays import segment_ids, concat_ranges, run_offsets
from faregauge.llm.common.components import UnionFind, connected_components
from faregauge.llm.common.rows import deduplicate_by_id
from faregauge.llm.common.tiles import Tiles, map_tiles, assign_tiles
from faregauge.llm.common.words import iter_text_chunks
from faregauge.primitives.joins import salted_join
from faregauge.storage.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4
PART_ROWS = 1024

_BITS = 64
_HASH_SEED = 42
_LANES = 64
_LANE_PREFIX_MASKS = np.array(
    [(1 << lanes) - 1 for lanes in range(_LANES + 1)], np.uint64
)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 14


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows by SimHash similarity.

    Returns ``doc_id``, the 64-bit ``fingerprint`` and ``component_id``. Fingerprints within Hamming
    distance ``radius`` are connected, and each connected component is labelled with its minimum id.

    Null texts and texts with no words get fingerprint 0, which is clustered like any other. Rows
    with a null id are dropped, and duplicate ids keep their smallest text. Empty input returns an
    empty result. ``part_rows`` controls task size and does not affect the result.
    """
    return _build_clusters(
        deduplicate_by_id(docs, "doc_id", "text"), shingle_words, radius, part_rows
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the minimum-id row of each :func:`cluster_by_simhash` cluster, with all its columns."""
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = _build_clusters(unique_docs, shingle_words, radius, PART_ROWS).filter(
        "doc_id != component_id"
    )
    return unique_docs.join(duplicates.select("doc_id"), "doc_id", "left_anti").to(
        docs.schema
    )


def simhash_fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    is counted, and a text shorter than ``shingle_words`` is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def fingerprint_udf(text_batch: pa.Array) -> pa.Array:
        texts = (text for _, chunk in iter_text_chunks(text_batch) for text in chunk)
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(text_col)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _build_clusters(
    docs: DataFrame, shingle_words: int, radius: int, part_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < _BITS:
        raise ValueError("Shingles need a word, and the radius must be from 0 to 63")
    fingerprints = docs.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    unique_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("bigint").alias("id")
    )
    unique_fingerprints = materialize(unique_fingerprints, "distinct-fingerprints")

    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in build_bucket_masks(unique_fingerprints.count(), radius, part_rows)
    ]
    bucketed = unique_fingerprints.withColumn(
        "bucket", F.explode(F.array(*bucket_keys))
    )
    edges = map_tiles(
        assign_tiles(bucketed, part_rows),
        partial(_find_spanning_edges, radius=radius),
        "id bigint, other_id bigint",
    )
    components = connected_components(materialize(edges, "links"))
    labels = unique_fingerprints.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    labelled = salted_join(fingerprints, labels, ["fingerprint"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def build_bucket_masks(num_fingerprints: int, radius: int, part_rows: int) -> list[int]:
    """Build signed bit masks such that fingerprints within the radius match under at least one.

    The bits are split into bands, at most ``radius`` of which can differ, so there is one mask per
    combination of all but ``radius`` bands. The number of bands grows with ``num_fingerprints`` so
    that a typical bucket fits within ``part_rows``.
    """
    num_bands = radius + 1
    while num_bands < _BITS and 2 * num_fingerprints > part_rows * 2 ** (
        _BITS * (1 - radius / num_bands)
    ):
        num_bands += 1
    band_offsets = [_BITS * band // num_bands for band in range(num_bands + 1)]
    band_masks = [(1 << high) - (1 << low) for low, high in pairwise(band_offsets)]
    masks = [sum(subset) for subset in combinations(band_masks, num_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(tiles: Tiles, radius: int) -> pa.RecordBatch:
    probe_counts = (
        np.where(tiles.middles > tiles.starts, tiles.middles, tiles.ends - 1)
        - tiles.starts
    )
    probe_rows = concat_ranges(tiles.starts, probe_counts)
    tile_idx = segment_ids(probe_counts)
    starts = np.maximum(tiles.middles[tile_idx], probe_rows + 1)
    ends = tiles.ends[tile_idx]
    fingerprints = tiles.rows["fingerprint"].to_numpy().view(np.uint64)
    union_find = UnionFind(tiles.rows["id"].to_numpy())
    for left_rows, right_rows in find_pairs_within_radius(
        fingerprints, probe_rows, starts, ends, radius
    ):
        union_find.link(left_rows, right_rows)
    return union_find.spanning_links()


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    probe_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe row with the rows in its ``[start, end)`` range within the Hamming radius."""
    planes = _to_bit_planes(fingerprints)
    block_counts = (ends - 1) // _LANES - starts // _LANES + 1
    for low, high in pairwise(
        run_offsets(np.cumsum(block_counts) // _BLOCKS_PER_BATCH)
    ):
        probe_idx = low + segment_ids(block_counts[low:high])
        blocks = concat_ranges(starts[low:high] // _LANES, block_counts[low:high])
        in_range = _LANE_PREFIX_MASKS.take(
            ends[probe_idx] - blocks * _LANES, mode="clip"
        )
        in_range &= ~_LANE_PREFIX_MASKS.take(
            starts[probe_idx] - blocks * _LANES, mode="clip"
        )
        matches, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[probe_rows[probe_idx]], blocks, in_range, radius
        )
        match_idx, lane = np.divmod(np.flatnonzero(_unpack_bits(lane_masks)), _LANES)
        yield probe_rows[probe_idx[matches[match_idx]]], blocks[
            matches[match_idx]
        ] * _LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little")


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane ``i`` of ``planes[bit, block]`` holds that bit of fingerprint ``64 * block + i``.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES))).reshape(
        -1, _BITS
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block and return the matching comparison indices and lane masks.

    Each lane has a bit-sliced distance counter, with one machine word per binary digit. The counter
    is biased to overflow as soon as the distance exceeds the radius, which deactivates the lane.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(probes), _LANE_PREFIX_MASKS[_LANES * (bias >> digit & 1)])
        for digit in range(counter_bits)
    ]
    comparison_idx = np.arange(len(probes))
    for start_bit in range(0, _BITS, _PLANES_BETWEEN_CHECKS):
        for bit in range(start_bit, start_bit + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[i][blocks] ^ -(probes >> i & 1) for i in (bit, bit + 1)
            )
            # A carry-save adder sums two planes at once, so only its carry needs to propagate.
            partial_sum = diff_a ^ diff_b
            counter[0], carry = counter[0] ^ partial_sum, (diff_a & diff_b) | (
                counter[0] & partial_sum
            )
            for digit in range(1, counter_bits):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            active_lanes = active_lanes & ~carry
        active_idx = np.flatnonzero(active_lanes)
        comparison_idx, probes, blocks, active_lanes, *counter = (
            values[active_idx]
            for values in (comparison_idx, probes, blocks, active_lanes, *counter)
        )
    return comparison_idx, active_lanes
