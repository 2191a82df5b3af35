"""Plans that run the streaming jobs against a replay of a stored feed.

The feed arrives in batches. Unless noted otherwise, each streaming query stops after every
batch and resumes from its checkpoint, as a scheduled job would.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from faregauge.jobs import fare_loads
from faregauge.operators.baselines import route_baselines
from faregauge.operators.staging import clean_fares
from faregauge.plans.inputs import Inputs
from faregauge.sources.replay import write_batches_to_inbox
from faregauge.storage import layout
from faregauge.storage.scratch import create_scratch_folder
from faregauge.storage.table import TableSpec
from faregauge.storage.warehouse import Warehouse
from faregauge.streaming import alerts, ingest, prices, scoring
from faregauge.streaming.feeds import (
    read_delivery_stream,
    run_available_now,
    read_message_stream,
)


def stream_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed poll responses, deduplicate offers and return the raw snapshot table."""
    inputs = Inputs(spark, data_dir)
    inbox = create_scratch_folder(spark, "inbox")
    writer = ingest.ingest_polls(inputs.warehouse, read_message_stream(spark, inbox))
    for _ in write_batches_to_inbox(inbox, inputs.raw.poll_messages(), "message_id"):
        run_available_now(writer)
    return inputs.warehouse.table(layout.SNAPSHOTS).read()


def stream_deal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid delivery on arrival."""
    return _replay_scored(
        spark, data_dir, scoring.score_deliveries, layout.DELIVERY_SCORES
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per snapshot, with the alert writer offline for part of the detector's run."""
    inputs = Inputs(spark, data_dir)
    inbox = create_scratch_folder(spark, "inbox")
    warehouse = inputs.warehouse
    detector = alerts.detect_price_drops(
        warehouse, read_delivery_stream(spark, inbox), inputs.baselines
    )
    for batch_index in write_batches_to_inbox(
        inbox, inputs.raw.deliveries(), "delivery_id"
    ):
        run_available_now(detector)
        if batch_index == 0:
            run_available_now(alerts.build_alert_writer(warehouse))
    run_available_now(alerts.build_alert_writer(warehouse))
    return warehouse.table(layout.ALERTS).read()


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each route's prices into six-hour windows, excluding late deliveries."""
    return _replay(
        Inputs(spark, data_dir), prices.track_price_history, layout.PRICE_HISTORY
    )


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each itinerary's latest price and score, handling late and corrected deliveries."""
    return _replay_scored(
        spark, data_dir, prices.track_current_prices, layout.CURRENT_PRICES
    )


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries where an itinerary crossed the deal threshold in either direction."""
    return _replay_scored(
        spark, data_dir, alerts.track_crossings, layout.THRESHOLD_CROSSINGS
    )


def stream_confirmed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals confirmed by a second poll within one day."""
    return _replay_scored(spark, data_dir, alerts.confirm_deals, layout.CONFIRMED_DEALS)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed volume, invalid rows, late rows and latency over a one-day sliding window."""
    return _replay(Inputs(spark, data_dir), ingest.monitor_feed, layout.FEED_METRICS)


def stream_scores_during_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deliveries in a streaming query that picks up refreshed baselines without a restart.

    The fare history is refreshed while the first batch is being scored against version 1. Later
    batches use version 2, and ``baseline_version`` records the version used for each row.
    """
    inputs = Inputs(spark, data_dir)
    inbox = create_scratch_folder(spark, "inbox")
    warehouse = inputs.warehouse
    fare_loads.import_fares(warehouse, inputs.raw.fares())
    scoring.publish_baseline_version(warehouse, route_baselines(inputs.fares))
    query = scoring.score_with_latest_baselines(
        warehouse, read_delivery_stream(spark, inbox)
    ).start()
    try:
        for batch_index in write_batches_to_inbox(
            inbox, inputs.raw.deliveries(), "delivery_id"
        ):
            if batch_index == 0:
                fare_loads.refresh_quarters(warehouse, inputs.raw.archives())
                query.processAllAvailable()
                refreshed_fares = clean_fares(warehouse.table(layout.FARES).read())
                scoring.publish_baseline_version(
                    warehouse, route_baselines(refreshed_fares)
                )
        query.processAllAvailable()
    finally:
        query.stop()
    return warehouse.table(layout.VERSIONED_SCORES).read()


def _replay(
    inputs: Inputs,
    job: Callable[[Warehouse, DataFrame], DataStreamWriter],
    result: TableSpec,
) -> DataFrame:
    inbox = create_scratch_folder(inputs.spark, "inbox")
    writer = job(inputs.warehouse, read_delivery_stream(inputs.spark, inbox))
    for _ in write_batches_to_inbox(inbox, inputs.raw.deliveries(), "delivery_id"):
        run_available_now(writer)
    return inputs.warehouse.table(result).read()


def _replay_scored(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame, DataFrame], DataStreamWriter],
    result: TableSpec,
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return _replay(
        inputs, lambda warehouse, feed: job(warehouse, feed, inputs.baselines), result
    )
