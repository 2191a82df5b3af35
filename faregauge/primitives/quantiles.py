"""Exact quantiles from value histograms.

Uses the nearest-rank method: quantile p is the value at ascending rank ``ceil(p * n)``. The result
is always an observed value, and the median is the lower median.

Rows are counted per value before the shuffle, and only those counts are ranked. For prices, that
leaves one row per distinct amount in cents, so the work for a hot route is bounded by its price
range rather than its row count: at most ten million rows for prices up to $100,000. Ranking uses
a sort that can spill to disk, unlike Spark's exact percentile aggregates, which hold a group's
values in memory and return doubles.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.primitives.joins import null_safe_join

P25 = Fraction(1, 4)
MEDIAN = Fraction(1, 2)
P75 = Fraction(3, 4)
QUARTILE_LEVELS = (P25, MEDIAN, P75)

_BANDS_PER_UNIT = 1 << 14


def build_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Return one row per group and value, with the row count ``n`` and any extra aggregates."""
    return rows.groupBy(*keys, value_col).agg(F.count("*").alias("n"), *measures)


def with_cumulative_weights(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str] = ("n",),
) -> DataFrame:
    """Add each weight's inclusive running sum ``<weight>_upto`` and group sum ``<weight>_total``."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return histogram.withColumns(
        {
            f"{weight_col}_{suffix}": F.sum(weight_col).over(frame)
            for weight_col in weight_cols
            for suffix, frame in frames.items()
        }
    )


def build_cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Build a cumulative histogram to group by ``keys`` and aggregate with :func:`quantile`."""
    return with_cumulative_weights(
        build_histogram(rows, keys, value_col, *measures), keys, value_col
    )


def quantile(value_col: str, level: Fraction, weight_col: str = "n") -> Column:
    """Return an aggregate for the lowest histogram value whose cumulative share reaches ``level``."""
    cumulative = F.col(f"{weight_col}_upto")
    total = F.col(f"{weight_col}_total")
    reaches_level = (cumulative * level.denominator >= total * level.numerator) & (
        total > 0
    )
    return F.min(F.when(reaches_level, F.col(value_col)))


def quartiles(
    value_col: str, names: Sequence[str], weight_col: str = "n"
) -> list[Column]:
    """Return the three quartile aggregates, aliased to ``names``."""
    return [
        quantile(value_col, level, weight_col).alias(name)
        for name, level in zip(names, QUARTILE_LEVELS, strict=True)
    ]


def compute_subgroup_and_pooled_medians(
    rows: DataFrame,
    keys: Sequence[str],
    subgroup_col: str,
    value_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each subgroup's median and its group's pooled median in a single pass.

    Returns one row per group and ``subgroup_col`` with ``n``, ``median``, the group's
    ``pooled_median`` and the totals of ``sum_cols``.
    """
    group_cols = [*keys, subgroup_col, "_pooled"]
    totals = [F.sum(name).alias(name) for name in sum_cols]
    histogram = rows.groupingSets(
        [[*keys, subgroup_col, value_col], [*keys, value_col]],
        *keys,
        subgroup_col,
        value_col,
    ).agg(
        (F.grouping(subgroup_col) == 1).alias("_pooled"),
        F.count("*").alias("n"),
        *totals,
    )
    medians = (
        with_cumulative_weights(histogram, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"), quantile(value_col, MEDIAN).alias("median"), *totals
        )
    )
    pooled_median = F.max(F.when(F.col("_pooled"), F.col("median"))).over(
        Window.partitionBy(*keys)
    )
    return (
        medians.withColumn("pooled_median", pooled_median)
        .filter(~F.col("_pooled"))
        .drop("_pooled")
    )


def compute_ratio_medians(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, the exact ``median`` and ``sum_cols`` totals per group of a histogram.

    Floating-point ratios are nearly all distinct, so a histogram barely shrinks a large group.
    Values are assigned to narrow bins instead. The bin counts locate the bin that contains the
    median, and only the values in that bin are ranked.
    """
    weight_cols = ["n", *sum_cols]
    binned = histogram.withColumn(
        "_band", F.floor(F.asinh(value_col) * _BANDS_PER_UNIT)
    )
    bin_totals = binned.groupBy(*keys, "_band").agg(
        *[F.sum(name).alias(name) for name in weight_cols]
    )
    count_below = F.col("n_upto") - F.col("n")
    median_bins = (
        with_cumulative_weights(bin_totals, keys, "_band", weight_cols)
        .filter(
            (count_below * 2 < F.col("n_total"))
            & (F.col("n_upto") * 2 >= F.col("n_total"))
        )
        .select(
            *keys,
            "_band",
            count_below.alias("_below"),
            *[f"{name}_total" for name in weight_cols],
        )
    )
    candidates = null_safe_join(binned.drop(*sum_cols), median_bins, [*keys, "_band"])
    cumulative = F.col("_below") + F.sum("n").over(
        Window.partitionBy(*keys).orderBy(value_col)
    )
    return (
        candidates.withColumn("n_upto", cumulative)
        .groupBy(*keys)
        .agg(
            quantile(value_col, MEDIAN).alias("median"),
            *[F.max(f"{name}_total").alias(name) for name in weight_cols],
        )
    )


def array_lower_median(values: Column) -> Column:
    """Return the lower median of a small array, or null if it is empty."""
    return F.get(F.array_sort(values), F.shiftright(F.size(values) - 1, 1))
