"""Data quality checks for price snapshots and the delivery feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.keys import route_columns
from faregauge.functions.utc import (
    POLL_PERIOD,
    to_micros,
    micros_between,
    period_index,
    period_start,
    utc_day,
)
from faregauge.functions.validity import (
    VALID,
    snapshot_rules,
    verdict,
    validation_counts,
)
from faregauge.operators.scoring import with_departure_quarter, with_market_columns
from faregauge.operators.staging import get_max_timestamp
from faregauge.schemas import MARKET, ROUTE, STAGED_SNAPSHOTS

ALLOWED_DELAY = timedelta(hours=6)


def summarise_daily_quality(
    raw_snapshots: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Count rows, rejects by reason, and valid rows with warnings or no score, per poll date."""
    warning_checks = {
        "null_id": F.isnull("snapshot_id"),
        "wrong_lead": F.col("days_to_departure")
        != F.datediff("departure_date", "poll_date"),
        "unscored": F.zeroifnull("median_fare_usd") == 0,
    }
    validated_snapshots = raw_snapshots.withColumns(
        {
            **route_columns(),
            "poll_date": utc_day("polled_at"),
            "verdict": verdict(snapshot_rules()),
        }
    )
    return (
        with_market_columns(
            validated_snapshots, baselines.select(*MARKET, "median_fare_usd")
        )
        .groupBy("poll_date")
        .agg(*validation_counts(F.col("verdict"), snapshot_rules(), warning_checks))
        .withColumn("unscored_share", F.try_divide("unscored_count", "valid_count"))
    )


def find_duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Find duplicate snapshot IDs. Identical rows are harmless replays; differing rows conflict."""
    return (
        snapshots.filter(F.isnotnull("snapshot_id"))
        .groupBy(*STAGED_SNAPSHOTS)
        .count()
        .groupBy("snapshot_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variant_count"),
            (F.count("*") > 1).alias("is_conflict"),
            F.min("price_usd").alias("low_price_usd"),
            F.max("price_usd").alias("high_price_usd"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_baseline_gaps(snapshots: DataFrame, baselines: DataFrame) -> DataFrame:
    """Find the routes and departure quarters whose prices cannot be scored, with the cause."""
    polled_markets = (
        with_departure_quarter(snapshots)
        .groupBy(*MARKET)
        .agg(
            F.count("*").alias("snapshot_count"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    baseline_routes = baselines.groupBy(*ROUTE).agg(F.count("*").alias("quarters"))
    cause = (
        F.when(F.isnull("quarter_bucket"), "no_departure_date")
        .when(F.isnull("quarters"), "no_route_history")
        .when(F.isnull("median_fare_usd"), "no_quarter_history")
        .otherwise("zero_median")
    )
    return (
        polled_markets.join(
            baselines.select(*MARKET, "median_fare_usd"), list(MARKET), "left"
        )
        .filter(F.zeroifnull("median_fare_usd") == 0)
        .join(baseline_routes, list(ROUTE), "left")
        .select(
            *ROUTE,
            F.col("quarter_bucket").alias("departure_quarter"),
            cause.alias("cause"),
            "snapshot_count",
            "first_polled_at",
            "last_polled_at",
        )
    )


def find_poll_gaps(
    snapshots: DataFrame, poll_interval: timedelta = POLL_PERIOD
) -> DataFrame:
    """Find runs of missed polls per route. A gap is open if polling has not resumed."""
    end_period = (
        period_index(get_max_timestamp(snapshots, "polled_at"), poll_interval) + 1
    )
    gap_start_period = F.col("period") + 1
    gap_end_period = F.coalesce("next_period", end_period)
    route_window = Window.partitionBy(*ROUTE).orderBy("period")
    return (
        snapshots.select(
            *ROUTE, period_index("polled_at", poll_interval).alias("period")
        )
        .distinct()
        .withColumn("next_period", F.lead("period").over(route_window))
        .select(
            *ROUTE,
            period_start(gap_start_period, poll_interval).alias("gap_start"),
            period_start(gap_end_period, poll_interval).alias("gap_end"),
            (gap_end_period - gap_start_period).alias("missed_polls"),
            F.isnull("next_period").alias("is_open"),
        )
        .filter(F.col("missed_polls") > 0)
    )


def is_late(allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Check whether poll-to-arrival delay exceeds the limit, regardless of batch boundaries."""
    return micros_between("polled_at", "received_at") > to_micros(allowed_delay)


def compute_feed_health(
    deliveries: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Compute volume, validity and delay metrics per sliding arrival window. Supports streaming."""
    delay_micros = micros_between("polled_at", "received_at")
    # Sum as a decimal so the mean does not depend on how rows are split into batches.
    total_delay_micros = F.sum(delay_micros.cast("decimal(20,0)")).cast("double")
    return (
        deliveries.groupBy(F.window("received_at", window_duration, slide_duration))
        .agg(
            F.col("window.start").alias("span_start"),
            F.col("window.end").alias("span_end"),
            F.count("*").alias("delivery_count"),
            F.count_if(verdict(snapshot_rules()) != VALID).alias("invalid_count"),
            F.count_if(is_late()).alias("late_count"),
            (F.count_if(is_late()) / F.count("*")).alias("late_share"),
            (total_delay_micros / F.count("*") / 1e6).alias("mean_delay_seconds"),
            (F.max(delay_micros) / 1e6).alias("max_delay_seconds"),
        )
        .drop("window")
    )
