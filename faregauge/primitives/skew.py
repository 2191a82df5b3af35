"""Skewed key detection and shuffle partition sizing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faregauge.functions.keys import row_hash

# Session config for the row count below which a group is never worth splitting.
TASK_ROWS_SETTING = "spark.faregauge.rowsPerTask"
DEFAULT_TASK_ROWS = 50_000
# Session config for the target number of rows that one task sorts or aggregates.
PARTITION_ROWS_SETTING = "spark.faregauge.rowsPerPartition"
DEFAULT_PARTITION_ROWS = 250_000

_BUCKETS_PER_PARTITION = 16


def get_rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, count: int) -> int | None:
    """Return the number of partitions needed for ``count`` rows, or None if one is enough.

    By default, Spark never exceeds the session's shuffle partition count, and it coalesces
    partitions by compressed size, which is a poor estimate of their memory use.
    """
    target_rows = int(
        df.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    return (
        max(-(-count // target_rows), shuffle_partitions(df))
        if count > target_rows
        else None
    )


def key_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys into a fixed number of buckets, so counting is cheap at any cardinality."""
    return _hash_bucket(keys, shuffle_partitions(df))


def find_skewed_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``_bucket`` with more rows than an average shuffle partition.

    ``_shares`` is the number of average partitions the bucket would fill. There are always fewer
    skewed buckets than shuffle partitions, so the result is safe to broadcast or collect.
    """
    avg_partition_rows = F.col("total") / shuffle_partitions(df)
    return (
        _compute_skew_stats(df, keys, shuffle_partitions(df))
        .select("total", F.inline("buckets"))
        .select("_bucket", F.ceil(F.col("count") / avg_partition_rows).alias("_shares"))
    )


@dataclass(frozen=True)
class Groups:
    """Skew-aware grouping by ``keys``.

    ``crowded`` is a predicate matching the skewed groups, or None if there are none.
    ``partitions`` is the partition count to use, or None for Spark's default.
    """

    keys: Sequence[str]
    crowded: Column | None
    partitions: int | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], bounded: bool = False) -> "Groups":
        """Eagerly count the rows of ``df`` to detect skewed groups and size the partitions.

        A group is skewed if it exceeds an average shuffle partition, a threshold that grows with
        the table. If ``bounded``, the threshold is the average size of the ``partitions``, which
        does not. That needs a second, finer-grained count, unless the first rules out a group of
        that size.
        """

        def collect_stats(num_partitions: int) -> Row:
            return _compute_skew_stats(df, keys, num_partitions).first()

        num_partitions = shuffle_partitions(df)
        stats = collect_stats(num_partitions)
        target_partitions = estimate_partition_count(df, stats.total or 0)
        if (
            bounded
            and (target_partitions or 0) > num_partitions
            and stats.largest > stats.total / target_partitions
        ):
            num_partitions, stats = target_partitions, collect_stats(target_partitions)
        skewed_buckets = [bucket for bucket, _ in stats.buckets]
        return cls(
            keys,
            (
                _hash_bucket(keys, num_partitions).isin(skewed_buckets)
                if skewed_buckets
                else None
            ),
            target_partitions,
        )

    def together(self, df: DataFrame) -> DataFrame:
        """Repartition by key so that each group is in a single partition."""
        if self.partitions is None:
            return df.repartition(*self.keys)
        return df.repartition(self.partitions, *self.keys)

    def aggregate(
        self, df: DataFrame, extra_keys: Sequence[str], *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate within each group, partially aggregating skewed groups before the shuffle."""

        def apply_aggregations(subset: DataFrame) -> DataFrame:
            return subset.groupBy(*self.keys, *extra_keys).agg(*agg_exprs)

        if self.crowded is None:
            return apply_aggregations(self.together(df))
        if self.partitions is None:
            return apply_aggregations(df)
        non_skewed = apply_aggregations(self.together(df.filter(~self.crowded)))
        return non_skewed.union(apply_aggregations(df.filter(self.crowded)))


def _hash_bucket(keys: Sequence[str], num_partitions: int) -> Column:
    return F.pmod(row_hash(*keys), F.lit(_BUCKETS_PER_PARTITION * num_partitions))


def _compute_skew_stats(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return one row with the ``total`` row count and the row count of the ``largest`` bucket.

    ``buckets`` lists the skewed buckets with their counts. A bucket is skewed if it exceeds both
    ``total / num_partitions`` and the rows-per-task setting.
    """
    counts = df.groupBy(_hash_bucket(keys, num_partitions).alias("_bucket")).count()
    skew_threshold = F.greatest(
        F.col("total") / num_partitions, F.lit(get_rows_per_task(df))
    )
    return counts.agg(
        F.sum("count").alias("total"),
        F.max("count").alias("largest"),
        F.collect_list(F.struct("*")).alias("buckets"),
    ).withColumn(
        "buckets", F.filter("buckets", lambda bucket: bucket["count"] > skew_threshold)
    )
