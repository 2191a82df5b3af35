"""Registry of streaming jobs, built from an inbox directory and a warehouse's stored baselines."""

from pyspark.sql.streaming import DataStreamWriter

from faregauge.jobs.lookups import read_baselines
from faregauge.storage.scratch import materialize
from faregauge.storage.warehouse import Warehouse
from faregauge.streaming import alerts, ingest, prices, scoring
from faregauge.streaming.feeds import read_delivery_stream, read_message_stream

_DELIVERY_JOBS = {
    "feed-health": ingest.monitor_feed,
    "price-history": prices.track_price_history,
    "versioned-scores": scoring.score_with_latest_baselines,
}
_DELIVERY_JOBS_WITH_BASELINES = {
    "scores": scoring.score_deliveries,
    "current-prices": prices.track_current_prices,
    "price-drops": alerts.detect_price_drops,
    "crossings": alerts.track_crossings,
    "confirmed-deals": alerts.confirm_deals,
}

STREAM_JOBS = ("polls", *_DELIVERY_JOBS, *_DELIVERY_JOBS_WITH_BASELINES)


def build_stream_job(name: str, warehouse: Warehouse, inbox: str) -> DataStreamWriter:
    """Build the stream writer for the named job, reading its feed from ``inbox``."""
    if name == "polls":
        return ingest.ingest_polls(
            warehouse, read_message_stream(warehouse.spark, inbox)
        )
    deliveries = read_delivery_stream(warehouse.spark, inbox)
    if name in _DELIVERY_JOBS:
        return _DELIVERY_JOBS[name](warehouse, deliveries)
    # Materialize a copy so that a rebuild cannot replace files the stream is reading.
    baselines = materialize(read_baselines(warehouse), "pinned-baselines")
    return _DELIVERY_JOBS_WITH_BASELINES[name](warehouse, deliveries, baselines)
