"""Seasonal fare baselines per route. A market is a route in one quarter of the year."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.keys import surrogate_key
from faregauge.functions.money import iqr_bounds, money_ratio
from faregauge.functions.utc import day_start, utc_day
from faregauge.operators.staging import with_quarter_bucket
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.quantiles import (
    MEDIAN,
    P25,
    P75,
    QUARTILE_LEVELS,
    with_cumulative_weights,
    build_cumulative_histogram,
    build_histogram,
    quantile,
    quartiles,
)
from faregauge.schemas import BASELINES, MARKET, QUARTILES
from faregauge.storage.scratch import materialize

# A group needs more samples than this to be ranked, or to be preferred over a coarser group.
MIN_SAMPLES = 100
# Approximate quartiles have a relative rank error of at most 1 / APPROXIMATION_ACCURACY.
APPROXIMATION_ACCURACY = 1000
TRIM_PASSES = 5


def route_baselines(fares: DataFrame, exact: bool = True) -> DataFrame:
    """Compute unweighted fare quartiles, volume and year coverage per market.

    With ``exact=False``, quartiles are approximated from mergeable sketches in a single shuffle.
    """
    fares = with_quarter_bucket(fares)
    if exact:
        histogram = build_cumulative_histogram(
            fares, MARKET, "fare_usd", *_volume_aggregates()
        )
        summary = histogram.groupBy(*MARKET).agg(*_baseline_aggregates())
    else:
        levels = [float(level) for level in QUARTILE_LEVELS]
        approx_quartiles = F.percentile_approx(
            "fare_usd", levels, APPROXIMATION_ACCURACY
        )
        summary = fares.groupBy(*MARKET).agg(
            *[
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
            F.count("*").alias("sample_size"),
            *_volume_aggregates(),
        )
    return summary.withColumn("baseline_id", surrogate_key(*MARKET)).select(*BASELINES)


def has_min_samples(min_samples: int = MIN_SAMPLES) -> Column:
    """Check whether a baseline has enough samples to be ranked."""
    return F.col("sample_size") > min_samples


def filter_to_matching_markets(fares: DataFrame, condition: Column) -> DataFrame:
    """Return all fares in markets where at least one fare matches ``condition``."""
    markets = materialize(fares.filter(condition).select(*MARKET).distinct(), "markets")
    return lookup_join(fares, markets, MARKET, "left_semi")


def is_loaded_since(fares: DataFrame, start_date: date | None) -> Column:
    """Build a pushdown-friendly predicate for fares loaded on or after ``start_date`` (UTC)."""
    predicate = F.col("loaded_at") >= F.lit(start_date and day_start(start_date))
    return (
        predicate & (F.col("load_date") >= F.lit(start_date))
        if "load_date" in fares.columns
        else predicate
    )


def recompute_affected_baselines(fares: DataFrame, is_new: Column) -> DataFrame:
    """Recompute baselines only for markets with at least one fare matching ``is_new``.

    Adds ``previous_median_usd``, the median excluding the new fares, and ``new_fare_count``.
    """
    affected_fares = filter_to_matching_markets(with_quarter_bucket(fares), is_new)
    existing_count = F.count_if(~is_new).alias("earlier")
    histogram = build_histogram(
        affected_fares, MARKET, "fare_usd", existing_count, *_volume_aggregates()
    )
    updated_baselines = (
        with_cumulative_weights(histogram, MARKET, "fare_usd", ["n", "earlier"])
        .groupBy(*MARKET)
        .agg(
            *_baseline_aggregates(),
            quantile("fare_usd", MEDIAN, "earlier").alias("previous_median_usd"),
            F.sum(F.col("n") - F.col("earlier")).alias("new_fare_count"),
        )
        .select(surrogate_key(*MARKET).alias("baseline_id"), "*")
    )
    return materialize(updated_baselines, "updated-baselines")


def get_latest_load_date(raw_fares: DataFrame) -> date | None:
    """Return the UTC date of the latest load, or ``None`` if the table is empty."""
    (latest_date,) = raw_fares.agg(utc_day(F.max("loaded_at"))).first()
    return latest_date


def compare_baselines_without_loads(fares: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare affected markets' baselines with and without ``loads``, matched on ``loaded_at``."""
    excluded_loads = materialize(
        loads.select("loaded_at", F.lit(True).alias("unwanted")), "loads"
    )
    flagged_fares = lookup_join(
        with_quarter_bucket(fares), excluded_loads, ["loaded_at"]
    )
    histogram = build_histogram(
        flagged_fares,
        MARKET,
        "fare_usd",
        F.count_if(F.isnull("unwanted")).alias("kept"),
    )
    median_shift = (
        money_ratio(F.col("corrected_median_usd"), F.col("median_fare_usd")) - 1
    )
    return (
        with_cumulative_weights(histogram, MARKET, "fare_usd", ["n", "kept"])
        .groupBy(*MARKET)
        .agg(
            F.sum("n").alias("sample_size"),
            quantile("fare_usd", MEDIAN).alias("median_fare_usd"),
            F.sum("kept").alias("corrected_sample_size"),
            quantile("fare_usd", MEDIAN, "kept").alias("corrected_median_usd"),
        )
        .filter(F.col("corrected_sample_size") < F.col("sample_size"))
        .withColumn("median_shift", median_shift)
    )


def compute_weighted_baselines(fares: DataFrame) -> DataFrame:
    """Compute passenger-weighted quartiles and the relative shift from the unweighted median."""
    histogram = build_histogram(
        with_quarter_bucket(fares),
        MARKET,
        "fare_usd",
        F.sum("passengers").alias("seats"),
    )
    quartile_cols = ("weighted_p25_usd", "weighted_median_usd", "weighted_p75_usd")
    median_shift = (
        money_ratio(F.col("weighted_median_usd"), F.col("median_fare_usd")) - 1
    )
    return (
        with_cumulative_weights(histogram, MARKET, "fare_usd", ["n", "seats"])
        .groupBy(*MARKET)
        .agg(
            F.sum("seats").alias("total_passengers"),
            *quartiles("fare_usd", quartile_cols, "seats"),
            quantile("fare_usd", MEDIAN).alias("median_fare_usd"),
        )
        .withColumn("median_shift", median_shift)
    )


def trimmed_baselines(fares: DataFrame, passes: int = TRIM_PASSES) -> DataFrame:
    """Compute each market's fare range after iteratively trimming outliers beyond its IQR bounds.

    All passes reuse the same sorted histogram, so they add no shuffles or jobs. A market has
    converged once a pass removes none of its fares.
    """
    fare = F.col("fare_usd")
    market_window = (
        Window.partitionBy(*MARKET)
        .orderBy(fare)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    market_stats = {
        "p25": quantile("fare_usd", P25).over(market_window),
        "p75": quantile("fare_usd", P75).over(market_window),
        "size_before": F.col("n_total"),
    }
    is_inlier = fare.between(*iqr_bounds(F.col("p25"), F.col("p75")))
    trim_rounds = F.col("cuts") + (F.col("n_total") < F.col("size_before")).cast(
        "bigint"
    )

    histogram = build_cumulative_histogram(
        with_quarter_bucket(fares), MARKET, "fare_usd"
    ).withColumns({"sample_size": F.col("n_total"), "cuts": F.lit(0).cast("bigint")})
    for _ in range(passes):
        inliers = histogram.withColumns(market_stats).filter(is_inlier)
        histogram = with_cumulative_weights(inliers, MARKET, "fare_usd").withColumn(
            "cuts", trim_rounds
        )
    return histogram.groupBy(*MARKET).agg(
        F.max("sample_size").alias("sample_size"),
        F.sum("n").alias("kept_count"),
        F.max("cuts").alias("trim_rounds"),
        F.min(fare).alias("low_fare_usd"),
        quantile("fare_usd", MEDIAN).alias("median_fare_usd"),
        F.max(fare).alias("high_fare_usd"),
        (F.sum(fare.cast("double") * F.col("n")) / F.sum("n")).alias("mean_fare_usd"),
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.sum("passengers").alias("total_passengers"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
    ]


def _baseline_aggregates() -> list[Column]:
    return [
        *quartiles("fare_usd", QUARTILES),
        F.sum("n").alias("sample_size"),
        F.sum("total_passengers").alias("total_passengers"),
        F.min("earliest_year").alias("earliest_year"),
        F.max("latest_year").alias("latest_year"),
    ]
