"""Streaming jobs that maintain the price tables used by route search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faregauge.functions.utc import POLL_PERIOD, period_index
from faregauge.operators.search import aggregate_price_history
from faregauge.operators.snapshot_quality import is_late
from faregauge.operators.staging import stage_snapshots
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.ranking import first_per_group
from faregauge.schemas import ITINERARY, ROUTE
from faregauge.storage import layout
from faregauge.storage.merge import upsert
from faregauge.storage.warehouse import Warehouse
from faregauge.streaming.feeds import for_each_batch
from faregauge.streaming.scoring import compute_delivery_scores


def track_price_history(
    warehouse: Warehouse, deliveries: DataFrame
) -> DataStreamWriter:
    """Keep each route's price history up to date, writing late deliveries to a separate table.

    An exact median cannot be updated incrementally, so the routes and periods affected by a batch
    are recomputed from their stored rows.
    """
    period = period_index("polled_at", POLL_PERIOD).alias("period")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        warehouse.table(layout.LATE_DELIVERIES).append(
            batch_df.filter(is_late()), batch_name
        )
        on_time_table = warehouse.table(layout.ON_TIME_SNAPSHOTS)
        on_time_table.append(stage_snapshots(batch_df.filter(~is_late())), batch_name)
        if partitions := on_time_table.partitions_of_batch(batch_name):
            batch_keys = (
                on_time_table.read_batch(batch_name).select(*ROUTE, period).distinct()
            )
            stored_df = on_time_table.read(
                on_time_table.in_partitions(partitions)
            ).select("*", period)
            affected_df = lookup_join(
                stored_df, batch_keys, batch_keys.columns, "left_semi"
            )
            history = aggregate_price_history(affected_df.distinct())
            upsert(
                warehouse.table(layout.PRICE_HISTORY), history, [*ROUTE, "period_start"]
            )

    return for_each_batch(deliveries, warehouse, "track_price_history", process_batch)


def track_current_prices(
    warehouse: Warehouse, deliveries: DataFrame, baselines: DataFrame
) -> DataStreamWriter:
    """Upsert the latest price per itinerary, applying corrections and ignoring stale polls."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        newest_first = [F.desc("polled_at"), F.desc("delivery_id")]
        latest_prices = first_per_group(
            compute_delivery_scores(batch_df, baselines), ITINERARY, newest_first
        )
        recency = F.struct("polled_at", "delivery_id")
        upsert(
            warehouse.table(layout.CURRENT_PRICES), latest_prices, ITINERARY, recency
        )

    return for_each_batch(deliveries, warehouse, "track_current_prices", process_batch)
