"""Streaming alert jobs for price drops, threshold crossings and confirmed deals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faregauge.functions.utc import DAY, utc_day
from faregauge.operators.alerts import deduplicate_by_snapshot_id, price_drop_events
from faregauge.operators.itineraries import (
    find_confirmed_deals,
    detect_threshold_crossings,
)
from faregauge.operators.scoring import filter_deals, filter_scored
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.ranking import first_per_group
from faregauge.schemas import ITINERARY
from faregauge.storage import layout
from faregauge.storage.merge import append_new_keys, read_matching_rows, upsert
from faregauge.storage.scratch import materialized
from faregauge.storage.warehouse import Warehouse
from faregauge.streaming.feeds import (
    for_each_batch,
    write_stream_to_table,
    read_table_stream,
)
from faregauge.streaming.scoring import compute_delivery_scores


def detect_price_drops(
    warehouse: Warehouse, deliveries: DataFrame, baselines: DataFrame
) -> DataStreamWriter:
    """Append an event for every delivery that is a deal, independently of downstream consumers."""
    scores_df = compute_delivery_scores(deliveries, baselines)
    events_df = price_drop_events(scores_df, keep=["delivery_id", "received_at"])
    return write_stream_to_table(
        events_df, warehouse, "detect_price_drops", layout.DELIVERY_EVENTS
    )


def build_alert_writer(warehouse: Warehouse) -> DataStreamWriter:
    """Build an independent consumer of the event table that writes one alert per snapshot."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        deduplicated_df = deduplicate_by_snapshot_id(batch_df, [F.asc("delivery_id")])
        append_new_keys(
            warehouse.table(layout.ALERTS), deduplicated_df, ["snapshot_id"], batch
        )

    events_df = read_table_stream(warehouse, layout.DELIVERY_EVENTS)
    return for_each_batch(events_df, warehouse, "raise_alerts", process_batch)


def track_crossings(
    warehouse: Warehouse, deliveries: DataFrame, baselines: DataFrame
) -> DataStreamWriter:
    """Append an event whenever an itinerary becomes, or stops being, a deal.

    A batch's events are written before the itinerary state is updated. If the batch is replayed,
    its events are therefore either already committed or recomputed from the same state.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        state_table = warehouse.table(layout.ITINERARY_STATES)
        events_table = warehouse.table(layout.THRESHOLD_CROSSINGS)
        with materialized(
            filter_scored(compute_delivery_scores(batch_df, baselines)), "deliveries"
        ) as scores_df:
            if not events_table.has_batch(batch):
                previous_state_df = read_matching_rows(
                    state_table, scores_df, ITINERARY
                )
                events_table.write_batch(
                    detect_threshold_crossings(scores_df, previous_state_df), batch
                )
            latest_df = first_per_group(
                scores_df, ITINERARY, [F.desc("polled_at"), F.asc("delivery_id")]
            )
            upsert(state_table, latest_df, ITINERARY, F.col("polled_at"))

    return for_each_batch(deliveries, warehouse, "track_crossings", process_batch)


def confirm_deals(
    warehouse: Warehouse, deliveries: DataFrame, baselines: DataFrame
) -> DataStreamWriter:
    """Maintain the table of deals confirmed by a second poll within a day.

    A new observation can confirm one from the same or the previous day. Both days are recomputed
    for its itinerary from the stored observations, so a late delivery can confirm or be confirmed.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        observations_table = warehouse.table(layout.DEAL_SIGHTINGS)
        observations_table.append(
            filter_deals(compute_delivery_scores(batch_df, baselines)), batch
        )
        batch_dates = set(
            map(date.fromisoformat, observations_table.partitions_of_batch(batch))
        )
        if not batch_dates:
            return
        affected_dates = batch_dates | {day - DAY for day in batch_dates}
        observations_df = observations_table.read(
            observations_table.in_partitions(
                affected_dates | {day + DAY for day in batch_dates}
            )
        )
        batch_keys_df = (
            observations_table.read_batch(batch).select(*ITINERARY).distinct()
        )
        affected_df = lookup_join(
            observations_df, batch_keys_df, ITINERARY, "left_semi"
        )
        confirmed_df = find_confirmed_deals(affected_df, DAY).filter(
            utc_day("polled_at").isin(affected_dates)
        )
        upsert(
            warehouse.table(layout.CONFIRMED_DEALS),
            confirmed_df,
            [*ITINERARY, "polled_at"],
        )

    return for_each_batch(deliveries, warehouse, "confirm_deals", process_batch)
