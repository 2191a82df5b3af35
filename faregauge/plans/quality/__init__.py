"""Data quality checks and monitoring for raw data, baselines and polling."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from faregauge.jobs import checks
from faregauge.operators import data_tests, fare_quality, snapshot_quality
from faregauge.operators.baselines import (
    compare_baselines_without_loads,
    route_baselines,
)
from faregauge.operators.releases import Releases
from faregauge.operators.sketches import estimate_coverage_counts
from faregauge.plans.inputs import Inputs

# A fixed time keeps the freshness plan deterministic; the CLI defaults to the current time.
FRESHNESS_CHECK_TIME = datetime(2025, 11, 24, 3, tzinfo=UTC)


def fare_quality_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fare load's rejected rows by reason and suspect values that pass validation."""
    return fare_quality.summarise_quality_by_load(Inputs(spark, data_dir).raw.fares())


def repeated_fare_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify loads that duplicate an earlier load, causing its fares to be double-counted."""
    return fare_quality.find_duplicate_loads(Inputs(spark, data_dir).raw.fares())


def repeated_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the medians of affected baselines with and without duplicate loads."""
    duplicate_loads = repeated_fare_loads(spark, data_dir).filter("is_repeat")
    return compare_baselines_without_loads(
        Inputs(spark, data_dir).fares, duplicate_loads
    )


def check_baseline_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets where baselines and fares are inconsistent after a history refresh."""
    inputs = Inputs(spark, data_dir)
    refreshed_fares = Releases(inputs.raw.archives()).applied_to(inputs.raw.fares())
    return checks.check_relationship(
        route_baselines(inputs.fares), refreshed_fares
    ).rows


def check_quartile_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baselines that lack a price spread because their quartiles do not strictly increase."""
    return checks.check_quartiles(route_baselines(Inputs(spark, data_dir).fares)).rows


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Check each raw source's freshness against its expected refresh cadence."""
    raw = Inputs(spark, data_dir).raw
    return data_tests.source_freshness(raw.fares(), raw.snapshots(), as_of)


def snapshot_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, rejections by reason and the share of unscorable rows per poll date."""
    inputs = Inputs(spark, data_dir)
    return snapshot_quality.summarise_daily_quality(
        inputs.raw.snapshots(), inputs.baselines
    )


def repeated_snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate snapshot IDs and classify them as harmless replays or conflicts."""
    return snapshot_quality.find_duplicate_ids(Inputs(spark, data_dir).snapshots)


def baseline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unscored snapshots by route, departure quarter and cause."""
    inputs = Inputs(spark, data_dir)
    return snapshot_quality.find_baseline_gaps(inputs.snapshots, inputs.baselines)


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each route's polling, including routes that have stopped receiving data."""
    return snapshot_quality.find_poll_gaps(Inputs(spark, data_dir).snapshots)


def coverage_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of polled routes and itineraries."""
    return estimate_coverage_counts(Inputs(spark, data_dir).snapshots)
