"""Streaming jobs for feed ingestion and health monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from faregauge.operators.snapshot_quality import compute_feed_health
from faregauge.schemas import RAW_SNAPSHOTS
from faregauge.sources.polls import extract_snapshots, find_unreadable_messages
from faregauge.storage import layout
from faregauge.storage.merge import append_new_keys
from faregauge.storage.warehouse import Warehouse
from faregauge.streaming.feeds import for_each_batch


def ingest_polls(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Deduplicate and store offers, with no limit on how late a duplicate can arrive.

    Duplicates share a poll date, so each batch is only checked against the dates it contains.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse.table(layout.QUARANTINED_MESSAGES).append(
            find_unreadable_messages(batch_df), batch_name
        )
        offers = extract_snapshots(batch_df).distinct()
        append_new_keys(
            warehouse.table(layout.SNAPSHOTS), offers, list(RAW_SNAPSHOTS), batch_name
        )

    return for_each_batch(messages, warehouse, "ingest_polls", process_batch)


def monitor_feed(warehouse: Warehouse, deliveries: DataFrame) -> DataStreamWriter:
    """Keep the feed's health metrics up to date.

    The state is only four small rows per day, so start this job with few shuffle partitions: Spark
    keeps one state store per partition, and the partition count is fixed by the first run.
    """
    table = warehouse.table(layout.FEED_METRICS)
    return for_each_batch(
        compute_feed_health(deliveries),
        warehouse,
        "monitor_feed",
        lambda metrics, _: table.replace(metrics),
    ).outputMode("complete")
