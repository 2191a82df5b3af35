"""Fare calendars and booking window analysis."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.booking import (
    LEAD_TIME_BUCKET_EDGES,
    departs_on_weekend,
    departure_quarter,
    lead_bucket,
    lead_bucket_end,
    late_booking_days,
)
from faregauge.functions.money import deal_score
from faregauge.primitives.quantiles import compute_subgroup_and_pooled_medians
from faregauge.primitives.ranking import asc_nulls_last, first_per_group
from faregauge.schemas import ROUTE

# Default pricing: a premium per day inside the late-booking window, and a weekend multiplier.
DAILY_RUSH_PREMIUM = Decimal("0.02")
WEEKEND_FACTOR = Decimal("1.15")

_FACTOR_TYPE = "decimal(4,2)"
_EXPECTED_FARE_TYPE = "decimal(20,2)"


def fare_calendar(
    baselines: DataFrame, as_of: date, horizon_days: int = 30, step_days: int = 3
) -> DataFrame:
    """Compute each route's expected fare every ``step_days`` days from the day after ``as_of``."""
    if horizon_days < 1 or step_days < 1:
        raise ValueError("The horizon and the step must each be at least one day")
    day_offsets = F.sequence(F.lit(1), F.lit(horizon_days), F.lit(step_days))
    booking_factor = 1 + late_booking_days() * F.lit(DAILY_RUSH_PREMIUM)
    weekend_factor = F.when(departs_on_weekend(), F.lit(WEEKEND_FACTOR)).otherwise(1)
    expected_fare = (
        F.col("median_fare_usd") * F.col("booking_factor") * F.col("weekend_factor")
    )
    return (
        baselines.withColumn("days_to_departure", F.explode(day_offsets))
        .withColumn("departure_date", F.date_add(F.lit(as_of), "days_to_departure"))
        .filter(departure_quarter() == F.col("quarter_bucket"))
        .select(
            *ROUTE,
            "departure_date",
            F.col("days_to_departure").cast("bigint"),
            "median_fare_usd",
            booking_factor.cast(_FACTOR_TYPE).alias("booking_factor"),
            weekend_factor.cast(_FACTOR_TYPE).alias("weekend_factor"),
        )
        .withColumn("expected_fare_usd", expected_fare.cast(_EXPECTED_FARE_TYPE))
    )


def with_fitted_fares(calendar: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``fitted_fare_usd``, computed with each route's fitted factors instead of the defaults.

    Takes the output of :func:`faregauge.models.fare_factors.fit_price_factors`. The factors are
    only valid together, so a route falls back to default pricing unless all three were fitted.
    """
    fitted_fare = (
        F.col("median_fare_usd")
        * F.col("level_factor")
        * F.pow("daily_rush_factor", late_booking_days())
        * F.pow("own_weekend_factor", departs_on_weekend().cast("int"))
    ).try_cast(_EXPECTED_FARE_TYPE)
    route_factors = factors.withColumnRenamed("weekend_factor", "own_weekend_factor")
    return calendar.join(route_factors, list(ROUTE), "left").select(
        *calendar.columns,
        F.coalesce(fitted_fare, "expected_fare_usd").alias("fitted_fare_usd"),
        fitted_fare.isNotNull().alias("is_fitted"),
    )


def find_best_booking_window(
    snapshots: DataFrame, bucket_edges: Sequence[int] = LEAD_TIME_BUCKET_EDGES
) -> DataFrame:
    """Find each route's lead-time bucket with the lowest median price; shorter leads win ties."""
    bucketed = snapshots.filter(
        F.col("days_to_departure") >= min(bucket_edges)
    ).withColumn("lead_from_days", lead_bucket(bucket_edges))
    bucket_medians = compute_subgroup_and_pooled_medians(
        bucketed, ROUTE, "lead_from_days", "price_usd"
    ).withColumn("bucket_count", F.count("*").over(Window.partitionBy(*ROUTE)))
    return first_per_group(
        bucket_medians, ROUTE, asc_nulls_last("median", "lead_from_days")
    ).select(
        *ROUTE,
        "lead_from_days",
        lead_bucket_end(F.col("lead_from_days"), bucket_edges).alias("lead_to_days"),
        F.col("median").alias("median_price_usd"),
        F.col("n").alias("snapshot_count"),
        F.col("pooled_median").alias("route_median_usd"),
        deal_score(F.col("median"), F.col("pooled_median")).alias("saving"),
        "bucket_count",
    )
