"""Exact running quartiles of a monetary amount, per group and timestamp.

Joining each timestamp to all earlier rows would be quadratic. Two algorithms avoid that: shared
histograms, which are fast for groups with few timestamps, and radix select, whose cost does not
depend on the number of timestamps. The algorithm is chosen per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.utc import floor_div
from faregauge.primitives.joins import lookup_join, null_safe_join
from faregauge.primitives.ordered import OrderedGroups
from faregauge.primitives.quantiles import (
    QUARTILE_LEVELS,
    with_cumulative_weights,
    build_histogram,
    quantile,
)
from faregauge.primitives.ranking import top_n_per_group
from faregauge.storage.scratch import materialize

SHARED_HISTOGRAM_MAX_TIMESTAMPS = 32

_TIMESTAMPS_PER_HISTOGRAM = 8
_DIGIT_BITS = 4
_RADIX = 1 << _DIGIT_BITS


def compute_running_quartiles(
    df: DataFrame, keys: Sequence[str], time_col: str, amount_col: str
) -> DataFrame:
    """Return the running count ``n`` and ``quartiles`` per group and distinct ``time_col``."""
    earliest_timestamps = top_n_per_group(
        df.select(*keys, time_col).distinct(),
        keys,
        SHARED_HISTOGRAM_MAX_TIMESTAMPS + 1,
        [F.asc(time_col)],
        "_moment",
    )
    indexed = earliest_timestamps.withColumn(
        "_moment", F.col("_moment").cast("int") - 1
    ).withColumn("_last", F.max("_moment").over(Window.partitionBy(*keys)))
    timestamps = materialize(indexed, "moments")
    small_groups = timestamps.filter(F.col("_last") < SHARED_HISTOGRAM_MAX_TIMESTAMPS)
    small_quartiles = _quartiles_by_shared_histograms(
        lookup_join(df, small_groups, [*keys, time_col], "inner"), keys, amount_col
    )
    small_quartiles = null_safe_join(
        small_quartiles, small_groups, [*keys, "_moment"]
    ).select(*keys, time_col, "n", "quartiles")

    large_groups = timestamps.filter(
        F.col("_moment") == SHARED_HISTOGRAM_MAX_TIMESTAMPS
    ).select(*keys)
    if large_groups.isEmpty():
        return small_quartiles
    large_group_rows = lookup_join(
        df, materialize(large_groups, "busy-groups"), keys, "left_semi"
    )
    large_quartiles = _quartiles_by_radix_select(
        large_group_rows, keys, time_col, amount_col
    )
    return small_quartiles.unionByName(materialize(large_quartiles, "busy-quartiles"))


def _quartiles_by_shared_histograms(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute quartiles from one histogram per chunk of consecutive timestamps.

    Each histogram has a count column for every timestamp in its chunk.
    """

    def chunk_start(index_col: str) -> Column:
        return F.col(index_col) - F.col(index_col) % _TIMESTAMPS_PER_HISTOGRAM

    chunk_starts = F.explode(
        F.sequence(
            chunk_start("_moment"),
            chunk_start("_last"),
            F.lit(_TIMESTAMPS_PER_HISTOGRAM),
        )
    )
    chunk_keys = [*keys, "_run"]
    time_indexes = {
        f"known{offset}": F.col("_run") + offset
        for offset in range(_TIMESTAMPS_PER_HISTOGRAM)
    }
    count_exprs = [
        F.count_if(F.col("_moment") <= time_index).alias(count_col)
        for count_col, time_index in time_indexes.items()
    ]
    results = [
        F.struct(
            time_index.alias("_moment"),
            F.sum(count_col).alias("n"),
            F.array(
                *[quantile(amount_col, p, count_col) for p in QUARTILE_LEVELS]
            ).alias("quartiles"),
        )
        for count_col, time_index in time_indexes.items()
    ]
    counts = build_histogram(
        df.withColumn("_run", chunk_starts), chunk_keys, amount_col, *count_exprs
    )
    return (
        with_cumulative_weights(counts, chunk_keys, amount_col, list(time_indexes))
        .groupBy(chunk_keys)
        .agg(F.inline(F.array(results)))
    )


def _quartiles_by_radix_select(
    df: DataFrame, keys: Sequence[str], time_col: str, amount_col: str
) -> DataFrame:
    """Compute all quartiles at once by radix select on the dense ranks of each group's amounts.

    Each pass resolves one hexadecimal digit of the dense rank, so large amounts add no passes.
    """
    dense_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(amount_col)) - 1
    ranked_amounts = (
        df.select(*keys, amount_col).distinct().withColumn("_place", dense_rank)
    )
    ranked_amounts = materialize(ranked_amounts, "amount-places")
    counts = build_histogram(
        lookup_join(df, ranked_amounts, [*keys, amount_col]),
        [*keys, time_col],
        "_place",
    )
    counts = materialize(counts, "moment-counts")
    (max_dense_rank,) = ranked_amounts.agg(F.max("_place")).first()

    groups = OrderedGroups.over_time(counts, keys, time_col)
    timestamp_counts = groups.aggregate(counts, [time_col], F.sum("n").alias("n"))
    running_count = F.col("n") + F.zeroifnull("_earlier")
    target_ranks = [
        -floor_div(-running_count * p.numerator, p.denominator) for p in QUARTILE_LEVELS
    ]
    rank_queries = groups.before(
        timestamp_counts, [time_col], _earlier=(F.sum, F.col("n"))
    ).select(
        *keys,
        time_col,
        running_count.alias("_size"),
        F.explode(F.array(*target_ranks)).alias("_rank"),
        F.lit(0).alias("_prefix"),
    )
    for shift in reversed(range(0, max_dense_rank.bit_length(), _DIGIT_BITS)):
        rank_queries = _with_next_digit(rank_queries, counts, groups, time_col, shift)
    return (
        null_safe_join(
            rank_queries.withColumnRenamed("_prefix", "_place"),
            ranked_amounts,
            [*keys, "_place"],
        )
        .groupBy(*keys, time_col, F.col("_size").alias("n"))
        .agg(F.sort_array(F.collect_list(amount_col)).alias("quartiles"))
    )


def _with_next_digit(
    rank_queries: DataFrame,
    counts: DataFrame,
    groups: OrderedGroups,
    time_col: str,
    shift: int,
) -> DataFrame:
    """Run one radix select pass, extending each query's ``_prefix`` by one digit.

    A query targets the ``_rank``-th smallest ``_place`` seen so far that starts with its prefix.
    """
    prefix = F.shiftright("_place", shift + _DIGIT_BITS)
    digit = F.shiftright("_place", shift) % _RADIX
    digit_bounds = {f"_upto{bound}": bound for bound in range(_RADIX - 1)}
    digit_counts = counts.groupBy(*groups.keys, time_col, prefix.alias("_prefix")).agg(
        F.lit(0).alias("_rank"),
        *[
            F.sum(F.when(digit <= bound, F.col("n"))).alias(name)
            for name, bound in digit_bounds.items()
        ],
    )
    combined = rank_queries.unionByName(digit_counts, allowMissingColumns=True)
    by_prefix = OrderedGroups([*groups.keys, "_prefix"], groups.piece, groups.crowded)
    return (
        by_prefix.before(
            combined,
            [time_col, "_rank"],
            **{name: (F.sum, F.col(name)) for name in digit_bounds},
        )
        .filter(F.col("_rank") > 0)
        .withColumn("_counts", F.array(*map(F.zeroifnull, digit_bounds)))
        .withColumn(
            "_too_few", F.filter("_counts", lambda count: count < F.col("_rank"))
        )
        .withColumn("_prefix", F.col("_prefix") * _RADIX + F.size("_too_few"))
        .withColumn("_rank", F.col("_rank") - F.zeroifnull(F.array_max("_too_few")))
        .select(*rank_queries.columns)
    )
