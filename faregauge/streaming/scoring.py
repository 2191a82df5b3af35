"""Streaming jobs that score incoming prices against baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faregauge.operators.scoring import score_deals
from faregauge.operators.staging import stage_snapshots
from faregauge.storage import layout
from faregauge.storage.warehouse import Warehouse
from faregauge.streaming.feeds import for_each_batch


def compute_delivery_scores(deliveries: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score valid deliveries using the same operators as the batch build."""
    return score_deals(
        stage_snapshots(deliveries, ["delivery_id", "received_at"]), baselines
    )


def score_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, baselines: DataFrame
) -> DataStreamWriter:
    """Append a score for every valid delivery. The baselines must not change during the run."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse.table(layout.DELIVERY_SCORES).append(
            compute_delivery_scores(batch_df, baselines), batch_name
        )

    return for_each_batch(deliveries, warehouse, "score_deliveries", process_batch)


def publish_baseline_version(warehouse: Warehouse, baselines: DataFrame) -> int:
    """Store the baselines as the next version and return its number.

    Versions are immutable and only become visible once fully written, so a running stream never
    reads a partial version.
    """
    version = get_latest_baseline_version(warehouse) + 1
    warehouse.table(layout.BASELINE_VERSIONS).append(baselines, str(version))
    return version


def get_latest_baseline_version(warehouse: Warehouse) -> int:
    """Return the latest committed baseline version number, or 0 if there is none."""
    return max(map(int, warehouse.table(layout.BASELINE_VERSIONS).batches()), default=0)


def score_with_latest_baselines(
    warehouse: Warehouse, deliveries: DataFrame
) -> DataStreamWriter:
    """Score each micro-batch against the latest published baselines and record the version used."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        version = get_latest_baseline_version(warehouse)
        if not version:
            raise RuntimeError("No baselines have been published yet")
        baselines = warehouse.table(layout.BASELINE_VERSIONS).read_batch(str(version))
        scores = compute_delivery_scores(batch_df, baselines).withColumn(
            "baseline_version", F.lit(version)
        )
        warehouse.table(layout.VERSIONED_SCORES).append(scores, batch_name)

    return for_each_batch(
        deliveries, warehouse, "score_with_latest_baselines", process_batch
    )
