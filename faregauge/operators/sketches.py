"""Approximate quantiles and distinct counts from mergeable sketches, to avoid rescanning data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.keys import row_hash
from faregauge.functions.money import from_cents, to_cents
from faregauge.functions.utc import utc_day
from faregauge.operators.staging import filter_valid_periods
from faregauge.primitives.quantiles import QUARTILE_LEVELS
from faregauge.schemas import ITINERARY, QUARTILES, ROUTE

# At most about 20 kB per quantile sketch, for a rank error near 0.4%.
KLL_SIZE = 800
# At most 32 kB per distinct-count sketch, for a standard error near 0.4%.
HLL_LOG_SIZE = 16


def build_fare_sketches(fares: DataFrame) -> DataFrame:
    """Build one bounded-size KLL quantile sketch per route, year and quarter."""
    sketch = F.kll_sketch_agg_bigint(to_cents(F.col("fare_usd")), KLL_SIZE)
    return (
        filter_valid_periods(fares)
        .groupBy(*ROUTE, "year", "quarter")
        .agg(F.count("*").alias("fare_count"), sketch.alias("sketch"))
    )


def compute_rolling_baselines(
    fare_sketches: DataFrame, window_quarters: int = 4
) -> DataFrame:
    """Estimate fare quartiles over a trailing window of quarters by merging their sketches."""
    is_last_quarter = F.col("age") == 0
    quantile_levels = F.lit([float(level) for level in QUARTILE_LEVELS])
    return (
        fare_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_quarters - 1)))
        )
        .groupBy(
            *ROUTE,
            (F.col("year") * 4 + F.col("quarter") + F.col("age")).alias("span_end"),
        )
        .agg(
            F.max(F.when(is_last_quarter, F.col("year"))).alias("year"),
            F.max(F.when(is_last_quarter, F.col("quarter"))).alias("quarter"),
            F.sum("fare_count").alias("sample_size"),
            F.count("*").alias("quarter_count"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
        .filter(F.isnotnull("year"))
        .withColumn(
            "cents", F.kll_sketch_get_quantile_bigint("sketch", quantile_levels)
        )
        .withColumns(
            {name: from_cents(F.get("cents", i)) for i, name in enumerate(QUARTILES)}
        )
        .select(*ROUTE, "year", "quarter", "sample_size", "quarter_count", *QUARTILES)
    )


def estimate_coverage_counts(snapshots: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct route and itinerary counts with HyperLogLog."""
    daily_sketches = snapshots.groupBy(utc_day("polled_at").alias("poll_date")).agg(
        F.count("*").alias("snapshot_count"),
        F.hll_sketch_agg(row_hash(*ROUTE), HLL_LOG_SIZE).alias("routes"),
        F.hll_sketch_agg(row_hash(*ITINERARY), HLL_LOG_SIZE).alias("itineraries"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("poll_date")
    return daily_sketches.select(
        "poll_date",
        "snapshot_count",
        F.hll_sketch_estimate("routes").alias("route_count"),
        F.hll_sketch_estimate("itineraries").alias("itinerary_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(c).over(cumulative_window)).alias(
                f"{c}_to_date"
            )
            for c in ("routes", "itineraries")
        ],
    )
