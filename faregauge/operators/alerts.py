"""Price-drop events and the alerts derived from them."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.money import DEAL_THRESHOLD, is_deal
from faregauge.functions.utc import shift_timestamp
from faregauge.operators.scoring import filter_scored
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.ranking import asc_nulls_last, first_per_group, top_n
from faregauge.schemas import ITINERARY, MONEY, OFFER
from faregauge.storage.scratch import materialize


def price_drop_events(
    scores: DataFrame, threshold: Decimal = DEAL_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Emit an event for each price at least ``threshold`` below its baseline. Supports streaming.

    Drops are measured against the baseline, so a price that stays low emits an event on every poll.
    """
    price = F.col("price_usd")
    median = F.col("baseline_median_usd")
    saving = (median - price).cast(MONEY).alias("saving_usd")
    drops = filter_scored(scores).filter(is_deal(price, median, threshold))
    return drops.select(*OFFER, *keep, median, "deal_score", saving)


def deduplicate_by_snapshot_id(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per snapshot ID. Null IDs cannot be deduplicated and are dropped."""
    return first_per_group(
        df.filter(F.isnotnull("snapshot_id")), ["snapshot_id"], order_by
    )


def get_recent_alerts(
    events: DataFrame,
    now: Column,
    count: int = 50,
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the latest alerts, deduplicated so that only a snapshot's first event raises one.

    Older events are ranked only if they share a snapshot ID with a recent event.
    """
    is_recent = F.col("polled_at") >= shift_timestamp(now, -max_age)
    recent_ids = materialize(
        events.filter(is_recent).select("snapshot_id").distinct(), "recent-ids"
    )
    candidates = lookup_join(events, recent_ids, ["snapshot_id"], "left_semi")
    alerts = deduplicate_by_snapshot_id(
        candidates, asc_nulls_last("polled_at", "price_usd", *ITINERARY)
    )
    recent_alerts = alerts.filter(is_recent).drop("saving_usd")
    return top_n(
        recent_alerts, count, [F.desc("polled_at"), F.asc("snapshot_id")], "feed_rank"
    )
