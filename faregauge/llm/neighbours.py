"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Entries are sorted by cell and split into equal-sized shards, so a large cell spans several shards.
Each query is routed to the shards containing its nearest cells. Only the entries in those cells
are candidates, and they are reranked by exact cosine similarity.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from faregauge.llm.common.arrays import (
    sizes_to_offsets,
    list_array,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from faregauge.llm.common.rows import sample_by_hash, deduplicate_by_id
from faregauge.llm.common.vectors import is_normalizable, to_unit_vectors
from faregauge.llm.multi_index import Grid
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.ranking import top_n_per_group
from faregauge.primitives.skew import shuffle_partitions
from faregauge.storage.scratch import materialize

SAMPLE_SIZE = 32_768
QUERIES_PER_BLOCK = 4096
TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 256

_ENTRIES_PER_CELL = 8
_MAX_CENTROIDS = 1024
_MIN_SHARD_ENTRIES = 256
_MAX_SHARD_COMPONENTS = 4 << 20
_ROUTING_BATCH_SIZE = 64
_SCAN_BATCH_SIZE = 2048
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``entries`` of ``(vec_id, embedding, cell)`` and the ``grid`` of their cells.

    ``cell_bounds[c]`` is the start offset of cell ``c`` if the entries were sorted by cell.
    """

    entries: DataFrame
    grid: Grid
    cell_bounds: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_vectors: int = SAMPLE_SIZE
    ) -> "VectorIndex":
        """Index ``(vec_id, embedding)`` rows, fitting the grid on up to ``sample_vectors`` of them.

        Rows with a null id, a null or zero vector, or any non-finite component are dropped.
        Duplicate ids keep their smallest vector. Shorter vectors are treated as zero-padded.
        Empty input produces an index that returns no matches.
        """
        valid_df = _clean_embeddings(embeddings)
        row_count, dimensions = valid_df.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = to_unit_vectors(
            _sample_vectors(valid_df, row_count, sample_vectors)["embedding"],
            dimensions or 1,
        )
        grid = Grid.fit(
            sample, min(math.isqrt(row_count // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
        )

        @F.arrow_udf("bigint")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(grid.cells(to_unit_vectors(vectors, grid.dimensions())))

        entries = materialize(
            valid_df.withColumn("cell", assign_cell("embedding")), "index"
        )
        # Safe to collect: there are at most _MAX_CENTROIDS ** 2 cells.
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(grid.size(), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, grid, sizes_to_offsets(sizes))

    def cells_for_recall(
        self,
        queries: DataFrame,
        count: int,
        recall: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` on the ``count`` nearest neighbours.

        Recall is measured on up to ``sample_size`` queries, against a brute-force scan of all
        entries. Clustered vectors need few cells, while uniformly distributed vectors need many.
        """
        valid_df = self._searchable(queries)
        sample = _sample_vectors(valid_df, valid_df.count(), sample_size)
        ids = sample["vec_id"].to_pylist()
        vectors = dict(
            zip(ids, to_unit_vectors(sample["embedding"], self.grid.dimensions()))
        )
        scan = partial(
            _scan, queries=vectors, dimensions=self.grid.dimensions(), count=count
        )
        ground_truth_df = _top_k_matches(
            self.entries.mapInArrow(scan, _MATCHES_SCHEMA), count
        )
        probe_counts = [
            self.grid.visits_to_reach(vectors[query_id], cell)
            for query_id, cell in ground_truth_df.select("query_id", "cell").collect()
        ]
        return int(np.quantile(probe_counts or [1], recall, method="higher"))

    def search(
        self,
        queries: DataFrame,
        count: int,
        cells: int,
        shard_entries: int | None = None,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the top ``count`` matches for each query by probing its nearest ``cells`` cells.

        Queries are ``(vec_id, embedding)`` rows. The result has ``query_id``, a 1-based ``rank``,
        ``vec_id`` and the cosine similarity as ``score``; ties go to the smaller id. The entry with
        the query's own id is excluded. More cells are probed if there are too few candidates, so
        a query gets fewer than ``count`` matches only if the index is exhausted. Queries are
        cleaned like entries, and those with more dimensions than the index are dropped.

        Each task holds about ``shard_entries`` entries and ``queries_per_block`` queries at a time.
        The default is one shard per shuffle partition, or more if needed to limit memory use.
        """
        layout = _ShardLayout(
            self.grid, self.cell_bounds, shard_entries or self._shard_entries()
        )
        valid_df = self._searchable(queries)
        probes_df = valid_df.repartition(
            shuffle_partitions(valid_df), "vec_id"
        ).mapInArrow(
            partial(_route_queries, layout=layout, cells=cells, entries=count + 1),
            valid_df.selectExpr(
                "*", "0L AS shard", "CAST(NULL AS array<int>) AS cells"
            ).schema,
        )
        probes_df = materialize(probes_df, "probes")
        block_counts_df = probes_df.groupBy("shard").agg(
            F.ceil(F.count("*") / queries_per_block).alias("blocks")
        )
        block_counts_df = materialize(block_counts_df, "query-blocks")

        @F.arrow_udf("bigint")
        def assign_shard(ids: pa.Array, cell_ids: pa.Array) -> pa.Array:
            return pa.array(layout.shards(ids.to_numpy(), cell_ids.to_numpy()))

        sharded_df = self.entries.withColumn("shard", assign_shard("vec_id", "cell"))
        grouped_entries = _group_by_shard_and_block(
            sharded_df,
            block_counts_df,
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        )
        grouped_queries = _group_by_shard_and_block(
            probes_df, block_counts_df, F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
        )
        dimensions = self.grid.dimensions()
        matches_df = grouped_queries.cogroup(grouped_entries).applyInArrow(
            lambda block, shard: _rerank(block, shard, dimensions, count),
            _MATCHES_SCHEMA,
        )
        rank = F.col("rank").cast("int")
        return _top_k_matches(matches_df, count).select(
            "query_id", rank, "vec_id", "score"
        )

    def _shard_entries(self) -> int:
        entries_per_partition = math.ceil(
            self.cell_bounds[-1] / shuffle_partitions(self.entries)
        )
        return max(
            min(entries_per_partition, _MAX_SHARD_COMPONENTS // self.grid.dimensions()),
            _MIN_SHARD_ENTRIES,
        )

    def _searchable(self, queries: DataFrame) -> DataFrame:
        return _clean_embeddings(queries).filter(
            F.size("embedding") <= self.grid.dimensions()
        )


@dataclass(frozen=True)
class _ShardLayout:
    """Mapping from cells to shards, where each shard is a range of ``shard_entries`` positions."""

    grid: Grid
    cell_bounds: np.ndarray
    shard_entries: int

    def shards(self, ids: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each entry's shard, hashing its id to a position in its cell to avoid ranking."""
        start = self.cell_bounds[cells]
        end = self.cell_bounds[cells + 1]
        return (
            start + splitmix64(ids).view(np.int64) % (end - start)
        ) // self.shard_entries

    def visits(
        self, query: np.ndarray, cells: int, entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, parallel arrays of the shards and cells to probe for ``query``.

        Starts with the nearest ``cells`` cells and adds more until they cover at least ``entries``
        entries or the whole index. Empty cells are omitted.
        """
        offsets = self.cell_bounds
        nearest_cells = self.grid.traverse(query)
        probed = np.fromiter(islice(nearest_cells, cells), np.int64)
        while np.sum(offsets[probed + 1] - offsets[probed]) < min(entries, offsets[-1]):
            probed = np.append(probed, next(nearest_cells))
        probed = np.sort(probed[offsets[probed + 1] > offsets[probed]])
        first_shards = offsets[probed] // self.shard_entries
        shard_counts = (
            (offsets[probed + 1] - 1) // self.shard_entries - first_shards + 1
        )
        return concat_ranges(first_shards, shard_counts), np.repeat(
            probed, shard_counts
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    return deduplicate_by_id(df, "vec_id", "embedding").filter(
        is_normalizable("embedding")
    )


def _sample_vectors(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    return (
        sample_by_hash(df, row_count, sample_size, ["vec_id"])
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
    )


def _group_by_shard_and_block(
    rows: DataFrame, block_counts_df: DataFrame, block_id: Column
) -> GroupedData:
    assigned_df = lookup_join(rows, block_counts_df, ["shard"], "inner").select(
        *rows.columns, block_id.alias("block")
    )
    # Set the partition count explicitly: a block needs far more compute than Spark infers from its size.
    return assigned_df.repartition(shuffle_partitions(rows), "shard", "block").groupBy(
        "shard", "block"
    )


def _top_k_matches(matches_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        matches_df, ["query_id"], count, [F.desc("score"), F.asc("vec_id")], "rank"
    )


def _route_queries(
    batches: Iterable[pa.RecordBatch], layout: _ShardLayout, cells: int, entries: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
            rows = batch[start : start + _ROUTING_BATCH_SIZE]
            vectors = to_unit_vectors(rows["embedding"], layout.grid.dimensions())
            query_shards, query_cells = zip(
                *(layout.visits(query, cells, entries) for query in vectors)
            )
            row_indices = np.repeat(np.arange(len(rows)), list(map(len, query_shards)))
            shard_ids = np.concatenate(query_shards)
            cell_ids = np.concatenate(query_cells).astype(np.int32)
            offsets = run_offsets(row_indices, shard_ids)
            probes = rows.take(row_indices[offsets[:-1]]).append_column(
                "shard", shard_ids[offsets[:-1]]
            )
            yield probes.append_column("cells", list_array(offsets, cell_ids))


class _IndexEntries:
    """An in-memory subset of the index entries, sorted by cell."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimensions: int):
        rows = rows.sort_by("cell")
        self.ids = rows["vec_id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = to_unit_vectors(rows["embedding"], dimensions)

    def in_cells(self, cells: np.ndarray) -> np.ndarray:
        start, end = (
            np.searchsorted(self.cells, cells, side) for side in ("left", "right")
        )
        return concat_ranges(start, end - start)

    def best(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, count: int
    ) -> pa.Table:
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        if len(scores) > count:
            top_k_mask = scores >= np.partition(scores, -count)[-count]
            candidates = candidates[top_k_mask]
            scores = scores[top_k_mask]
        order = np.lexsort((self.ids[candidates], -scores))[:count]
        return pa.table(
            {
                "query_id": np.full(len(order), query_id),
                "vec_id": self.ids[candidates[order]],
                "score": scores[order],
                "cell": self.cells[candidates[order]],
            }
        )


def _rerank(block: pa.Table, shard: pa.Table, dimensions: int, count: int) -> pa.Table:
    entries = _IndexEntries(shard, dimensions)
    queries = zip(
        block["vec_id"].to_pylist(), to_unit_vectors(block["embedding"], dimensions)
    )
    matches = [
        entries.best(query_id, query, entries.in_cells(cells.values.to_numpy()), count)
        for (query_id, query), cells in zip(queries, block["cells"])
    ]
    return pa.concat_tables(matches).combine_chunks() if matches else pa.table({})


def _scan(
    batches: Iterable[pa.RecordBatch],
    queries: dict[int, np.ndarray],
    dimensions: int,
    count: int,
) -> Iterator[pa.RecordBatch]:
    query_matrix = np.reshape(list(queries.values()), (len(queries), dimensions))
    for batch in batches:
        for start, end in pairwise(
            [*range(0, len(batch), _SCAN_BATCH_SIZE), len(batch)]
        ):
            entries = _IndexEntries(batch[start:end], dimensions)
            num_candidates = min(count + 1, end - start)
            candidates = np.argpartition(
                -(query_matrix @ entries.vectors.T), num_candidates - 1
            )[:, :num_candidates]
            matches = list(
                map(
                    partial(entries.best, count=count),
                    queries,
                    query_matrix,
                    candidates,
                )
            )
            yield from (
                pa.concat_tables(matches).combine_chunks().to_batches()
                if matches
                else ()
            )
