"""Host trust and distrust scores, propagated over the link graph.

Trust is personalised PageRank: it propagates from trusted hosts along their outgoing links.
Distrust propagates in reverse, from blocked hosts to the hosts that link to them, since a host has
no control over its incoming links. Only built-in DataFrame functions are used.

Edges are shuffled only to build a bucketed table of short adjacency lists. Each iteration then
shuffles one value per list to that list's bucket, without reshuffling the lists themselves.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.primitives.joins import lookup_join
from faregauge.primitives.skew import shuffle_partitions
from faregauge.storage.scratch import materialize, materialized, create_scratch_folder

DAMPING = 0.85
TOLERANCE = 0.01
MAX_ADJACENCY_LIST_SIZE = 256

_NODE_KEY = ["trusting", "host"]
_ADJACENCY_LIST_KEY = [*_NODE_KEY, "part"]
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class LinkGraph:
    """Adjacency lists for forward edges (``trusting`` is true) and reversed edges (false).

    ``lists`` holds each host's ``targets`` and ``degree``. ``hubs`` holds the hosts with too many
    edges for one list. Their edges are split into ``parts``, which may be in different buckets.
    """

    lists: DataFrame
    hubs: DataFrame

    def passed_on(self, frontier: DataFrame, damping: float) -> DataFrame:
        """Propagate ``(trusting, host, mass)`` one hop with ``damping`` and sum it per target."""
        part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        messages = lookup_join(frontier, self.hubs, _NODE_KEY).select(
            *frontier.columns, part.alias("part")
        )
        contribution = (F.col("mass") * damping / F.col("degree")).alias("mass")
        return (
            self.lists.join(messages.hint("merge"), _ADJACENCY_LIST_KEY)
            .select("trusting", F.explode("targets").alias("host"), contribution)
            .groupBy(*_NODE_KEY)
            .agg(F.sum("mass").alias("mass"))
        )


@contextmanager
def link_graph(
    edges: DataFrame, list_links: int = MAX_ADJACENCY_LIST_SIZE
) -> Iterator[LinkGraph]:
    """Yield a temporary graph of the distinct ``(host, target)`` edges, excluding self-loops."""
    spark = edges.sparkSession
    table_name = f"faregauge_links_{uuid4().hex}"
    num_buckets = min(shuffle_partitions(edges), _MAX_BUCKETS)
    distinct_edges = (
        edges.select("host", "target")
        .filter(F.col("host") != F.col("target"))
        .distinct()
    )
    both_directions = F.array(
        _directed_edge(True, "host", "target"), _directed_edge(False, "target", "host")
    )
    with materialized(distinct_edges, "links") as materialized_edges:
        directed_edges = materialized_edges.select(F.inline(both_directions))
        degrees = directed_edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
        hubs = degrees.withColumn("parts", F.ceil(F.col("degree") / list_links)).filter(
            "parts > 1"
        )
        hubs = materialize(hubs, "hubs")
        adjacency_lists = (
            lookup_join(directed_edges, hubs, _NODE_KEY)
            .withColumn("part", F.zeroifnull(F.pmod(F.xxhash64("target"), "parts")))
            .repartition(num_buckets, *_ADJACENCY_LIST_KEY)
            .groupBy(*_ADJACENCY_LIST_KEY)
            .agg(
                F.coalesce(F.max("degree"), F.count("*")).alias("degree"),
                F.collect_list("target").alias("targets"),
            )
        )
        writer = adjacency_lists.write.bucketBy(
            num_buckets, *_ADJACENCY_LIST_KEY
        ).sortBy(*_ADJACENCY_LIST_KEY)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{create_scratch_folder(spark, 'link-lists')}/lists",
        )
    try:
        yield LinkGraph(spark.table(table_name), hubs)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    list_links: int = MAX_ADJACENCY_LIST_SIZE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reached from the seeds.

    ``edges`` are ``(host, target)`` and ``seeds`` are ``(host, trusted)``. Each seed starts with
    unit mass. A host retains ``1 - damping`` of its incoming mass and splits the rest evenly over
    its edges; dangling nodes discard it. Scores therefore do not shrink as the graph grows.
    Iteration stops once the residual mass in each direction is at most ``tolerance``, regardless
    of the number of seeds, so no score is underestimated by more than that.

    Edges and seeds are deduplicated. Self-loops and rows containing a null are ignored.
    ``list_links`` sets the adjacency list size and does not affect the result.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The walk ends only with a damping below 1 and a tolerance above 0"
        )
    seed_nodes = (
        seeds.select(F.col("trusted").alias("trusting"), "host").dropna().distinct()
    )

    with link_graph(edges, list_links) as graph, ExitStack() as stack:

        def materialize_frontier(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df, "link-walk"))

        frontiers = [materialize_frontier(seed_nodes.withColumn("mass", F.lit(1.0)))]
        while any(
            mass > tolerance
            for mass in _total_mass_by_direction(frontiers[-1]).values()
        ):
            frontiers.append(
                materialize_frontier(graph.passed_on(frontiers[-1], damping))
            )

        retained_mass = F.col("mass") * (1 - damping)
        scores = reduce(DataFrame.unionByName, frontiers).groupBy("host")
        scores = scores.agg(
            F.sum(F.when(F.col("trusting"), retained_mass).otherwise(0.0)).alias(
                "trust"
            ),
            F.sum(F.when(F.col("trusting"), 0.0).otherwise(retained_mass)).alias(
                "distrust"
            ),
        )
        return materialize(scores, "reputation")


def _directed_edge(is_forward: bool, src_col: str, dst_col: str) -> Column:
    endpoints = (F.col(src_col).alias("host"), F.col(dst_col).alias("target"))
    return F.struct(F.lit(is_forward).alias("trusting"), *endpoints)


def _total_mass_by_direction(frontier: DataFrame) -> dict[bool, float]:
    return dict(frontier.groupBy("trusting").agg(F.sum("mass")).collect())
