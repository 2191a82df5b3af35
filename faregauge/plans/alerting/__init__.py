"""Plans for price-drop events, alerts and the watchlist."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from faregauge.functions.money import DEAL_THRESHOLD
from faregauge.jobs.publish import publish_digest, publish_price_drops
from faregauge.operators import alerts, watchlist
from faregauge.operators.baselines import route_baselines
from faregauge.operators.reports import get_top_routes
from faregauge.plans.inputs import Inputs


def price_drop_events(
    spark: SparkSession, data_dir: str, threshold: Decimal = DEAL_THRESHOLD
) -> DataFrame:
    """Publish prices at least ``threshold`` below their baseline and return the event table."""
    inputs = Inputs(spark, data_dir)
    return publish_price_drops(inputs.warehouse, inputs.scores, threshold)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent price-drop alerts."""
    inputs = Inputs(spark, data_dir)
    return alerts.get_recent_alerts(alerts.price_drop_events(inputs.scores), inputs.now)


def watch_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one daily deal digest per watch and return the outbox table."""
    inputs = Inputs(spark, data_dir)
    return publish_digest(inputs.warehouse, inputs.scores, inputs.raw.watchlist())


def watched_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose route had an active watch at poll time."""
    inputs = Inputs(spark, data_dir)
    watches = watchlist.clean_watches(inputs.raw.watchlist())
    return watchlist.filter_watched_snapshots(inputs.snapshots, watches)


def top_route_snapshots(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return snapshots for the busiest routes, whether or not they are watched."""
    inputs = Inputs(spark, data_dir)
    return watchlist.filter_by_routes(
        inputs.snapshots, get_top_routes(route_baselines(inputs.fares), count)
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll freshness and baseline coverage for each watched route."""
    inputs = Inputs(spark, data_dir)
    watches = watchlist.clean_watches(inputs.raw.watchlist())
    return watchlist.compute_watchlist_coverage(
        watches, inputs.snapshots, inputs.fares, inputs.now
    )
