"""Near-duplicate detection for embeddings using spherical-cap filters.

Identical vectors are deduplicated first. Each distinct vector is assigned to a bucket for every
filter it passes, and vectors in the same bucket are compared exactly. Only ids are shuffled to
find the buckets with multiple members, and vectors are sent only to those buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.cap_filters import SEARCH_RADIUS_FACTOR, CapFilters
from faregauge.llm.common.arrays import list_array, segment_ids
from faregauge.llm.common.components import UnionFind, connected_components
from faregauge.llm.common.rows import deduplicate_by_id
from faregauge.llm.common.tiles import Tiles, map_tiles, assign_tiles
from faregauge.llm.common.vectors import is_normalizable, to_unit_vectors
from faregauge.primitives.joins import salted_join
from faregauge.storage.scratch import materialize

MIN_COSINE = 0.98
PART_ROWS = 512

_CONTENT_COLUMNS = ["content", "more_content"]
_DECODE_BATCH_SIZE = 128


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    radius_factor: float = SEARCH_RADIUS_FACTOR,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows into groups of near-duplicates.

    Two rows match if they have the same label and a cosine similarity of at least ``min_cosine``.
    Returns one row per ``vec_id`` with ``n_links`` (its match count), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it is that id). There are no
    false positives. The filters miss fewer than one in ten thousand pairs at exactly the
    threshold, and a larger ``radius_factor`` lowers that rate.

    Rows with a null label, or a null, zero or non-finite vector, never match. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and duplicate ids keep their smallest vector.
    Empty input produces empty output.
    """
    df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    is_valid = F.isnotnull("label") & is_normalizable("embedding")
    digests = {
        name: F.when(is_valid, F.xxhash64(F.lit(name), "label", "embedding"))
        for name in _CONTENT_COLUMNS
    }
    distinct = (
        df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    n_vectors, dimensions = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = max(dimensions or 1, 1)
    filters = CapFilters.sized_for(n_vectors, dimensions, min_cosine, radius_factor)
    distinct = materialize(
        _with_filters(distinct.withColumns(digests), filters), "vectors"
    )

    matches = materialize(
        _verify_candidates(distinct, dimensions, min_cosine, part_rows), "links"
    )
    components = connected_components(matches.filter("id != other_id"))
    match_counts = matches.groupBy("id").agg(F.sum("partners").alias("partners"))
    results = (
        distinct.join(match_counts, "id", "left")
        .join(components, "id", "left")
        .select(
            *_CONTENT_COLUMNS,
            (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    content_hashes = df.withColumns(digests).select("vec_id", *_CONTENT_COLUMNS)
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(content_hashes, results, _CONTENT_COLUMNS).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _with_filters(distinct: DataFrame, filters: CapFilters) -> DataFrame:
    schema = distinct.withColumn("filters", F.lit(None).cast("array<bigint>")).schema
    return distinct.mapInArrow(partial(_decode_filters, filters=filters), schema)


def _decode_filters(
    batches: Iterable[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch[start : start + _DECODE_BATCH_SIZE]
            vectors = to_unit_vectors(chunk["embedding"], filters.codes.shape[-1])
            yield chunk.append_column("filters", list_array(*filters.passed(vectors)))


def _verify_candidates(
    distinct: DataFrame, dimensions: int, min_cosine: float, part_rows: int
) -> DataFrame:
    """Compare the vectors in each bucket by exact cosine similarity.

    Each output row has an ``id``, an ``other_id`` in the same component, and a partial match count
    in ``partners``.
    """
    members = distinct.select(
        "id", "label", F.explode("filters").alias("filter")
    ).select("id", "filter", F.xxhash64("label", "filter").alias("bucket"))
    tiled_vectors = assign_tiles(members, part_rows).join(
        distinct.select("id", "embedding", "copies", "filters"), "id"
    )
    compare = partial(_compare_tiles, dimensions=dimensions, min_cosine=min_cosine)
    return map_tiles(
        tiled_vectors, compare, "id bigint, other_id bigint, partners bigint"
    )


def _compare_tiles(tiles: Tiles, dimensions: int, min_cosine: float) -> pa.RecordBatch:
    """Find the matching pairs in each tile and return each matched id's root and match count.

    A pair usually shares many filters, so it is counted only under the lowest-numbered one.
    """
    batch = tiles.rows
    vectors = to_unit_vectors(batch["embedding"], dimensions)
    copies = batch["copies"].to_numpy()
    filter_lists = _FilterLists(batch["filters"])
    filter_ids = batch["filter"].to_numpy()
    match_counts = np.zeros(len(batch), np.int64)
    spanning_edges = [np.empty((2, 0), np.int64)]
    for start, middle, end in np.column_stack(
        [tiles.starts, tiles.middles, tiles.ends]
    ).tolist():
        left_end = middle if middle > start else end
        is_match = vectors[start:left_end] @ vectors[middle:end].T >= min_cosine
        if middle == start:
            is_match.flat[:: len(is_match) + 1] = False
        if not is_match.any():
            continue
        lower_filters = filter_lists.below(filter_ids[start], start, end)
        is_match &= (
            lower_filters[: left_end - start] @ lower_filters[middle - start :].T == 0
        )
        left, right = np.nonzero(np.triu(is_match) if middle == start else is_match)
        if len(left):
            np.add.at(match_counts, start + left, copies[middle + right])
            np.add.at(match_counts, middle + right, copies[start + left])
            tile_forest = UnionFind(np.arange(start, end))
            tile_forest.link(left, middle - start + right)
            spanning_edges.append(np.array([tile_forest.ids, tile_forest.roots()]))

    forest = UnionFind(batch["id"].to_numpy())
    forest.link(*np.concatenate(spanning_edges, axis=1))
    totals = np.bincount(forest.node_of_row, match_counts).astype(np.int64)
    matches = pa.record_batch(
        {"id": forest.ids, "other_id": forest.roots(), "partners": totals}
    )
    return matches.filter(totals > 0)


class _FilterLists:
    """The filters that each row of a batch passes."""

    def __init__(self, column: pa.ListArray):
        self._bounds = column.offsets.to_numpy()
        self._filters = column.values.to_numpy()
        self._rows = segment_ids(np.diff(self._bounds, prepend=0)) - 1

    def below(self, limit: int, start: int, end: int) -> np.ndarray:
        """Return an indicator matrix of the filters below ``limit`` passed by rows ``start:end``."""
        entries = slice(self._bounds[start], self._bounds[end])
        is_below = self._filters[entries] < limit
        filters, column_idx = np.unique(
            self._filters[entries][is_below], return_inverse=True
        )
        matrix = np.zeros((end - start, len(filters)), np.float32)
        matrix[self._rows[entries][is_below] - start, column_idx] = 1
        return matrix
