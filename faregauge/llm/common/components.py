"""Connected components of a graph given as edges between integer ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.primitives.joins import salted_join
from faregauge.storage.scratch import materialize

EDGES_PER_TASK = 250_000


class UnionFind:
    """Union-find over the rows of a batch. Rows with the same id map to the same node."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.node_of_row = np.unique(ids, return_inverse=True)
        self._parents = np.arange(len(self.ids))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the nodes of each pair of row indices."""
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while len(left):
            left = self._parents[left]
            right = self._parents[right]
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest id in the component of each of ``ids``."""
        return self.ids[self._parents]

    def spanning_links(self) -> pa.RecordBatch:
        """Return a spanning forest: an ``(id, other_id)`` edge from each non-root to its root."""
        roots = self.roots()
        non_root = roots != self.ids
        return pa.record_batch({"id": self.ids[non_root], "other_id": roots[non_root]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute ``(id, component_id)`` labels from materialized ``(id, other_id)`` edges.

    ``component_id`` is the smallest id in the component; that id has no output row of its own.
    The graph is contracted iteratively, removing a fraction of its nodes each time, until at most
    ``edges_per_task`` edges remain and a single task can finish. The labels are then propagated
    back through the contractions.
    """
    merge_history: list[DataFrame] = []
    while edges.count() > edges_per_task:
        merge_history.append(
            materialize(_find_merges(edges, len(merge_history)), "merges")
        )
        edges = materialize(_contract_edges(edges, merge_history[-1]), "links")
    remaining = edges.select("id", "other_id").repartition(1)
    labels = materialize(
        remaining.mapInArrow(_compute_local_components, "id bigint, other_id bigint"),
        "components",
    )
    for merges in reversed(merge_history):
        labels = materialize(
            labels.unionByName(_relabel_endpoint(merges, "other_id", labels)),
            "components",
        )
    return labels.withColumnRenamed("other_id", "component_id")


def _find_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Group nodes by leader and map them to the smallest id in their group.

    Each node selects a leader from itself and its neighbours. Selecting the smallest id collapses
    the star subgraphs formed by duplicates but barely shortens a long path, so odd iterations
    select by hash instead.
    """
    endpoints = F.array("id", "other_id")
    candidates = edges.select(
        F.explode(endpoints).alias("id"), endpoints.alias("ends")
    ).select("id", F.explode("ends").alias("choice"))
    priority = (
        F.xxhash64("choice", F.lit(iteration)) if iteration % 2 else F.col("choice")
    )
    leaders = candidates.groupBy("id").agg(F.min_by("choice", priority).alias("leader"))
    leaders = materialize(leaders, "leaders")
    min_ids = leaders.groupBy("leader").agg(F.min("id").alias("other_id"))
    return (
        salted_join(leaders, min_ids, ["leader"])
        .filter("id != other_id")
        .select("id", "other_id")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    partially_relabelled = materialize(_relabel_endpoint(edges, "id", merges), "links")
    endpoints = ("id", "other_id")
    return (
        _relabel_endpoint(partially_relabelled, "other_id", merges)
        .filter("id != other_id")
        .select(
            F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("other_id")
        )
        .distinct()
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, names: DataFrame) -> DataFrame:
    id_mapping = names.select(
        F.col("id").alias(endpoint), F.col("other_id").alias("new_name")
    )
    joined = salted_join(edges, id_mapping, [endpoint])
    return joined.withColumn(endpoint, F.coalesce("new_name", endpoint)).select(
        "id", "other_id"
    )


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        forest = UnionFind(
            np.concatenate([edges["id"].to_numpy(), edges["other_id"].to_numpy()])
        )
        forest.link(np.arange(len(edges)), np.arange(len(edges)) + len(edges))
        yield forest.spanning_links()
