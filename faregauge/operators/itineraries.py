"""Track itinerary price changes across polls.

An itinerary is a route, carrier, cabin and departure date. An observation is its lowest price
at a given poll time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.money import money_ratio
from faregauge.functions.utc import to_micros, micros_between, whole_seconds_between
from faregauge.operators.scoring import score_deals, filter_scored
from faregauge.primitives.ordered import OrderedGroups
from faregauge.schemas import ITINERARY, MONEY, OFFER

# Deliveries for a skewed itinerary are split into buckets of 2**16 consecutive IDs.
_DELIVERY_BUCKET_BITS = 16


def group_by_itinerary(snapshots: DataFrame) -> OrderedGroups:
    """Group snapshots by itinerary for scanning in poll time order."""
    return OrderedGroups.over_time(snapshots, ITINERARY, "polled_at")


def aggregate_observations(
    itineraries: OrderedGroups, df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the lowest price and any extra aggregates per itinerary and poll time."""
    min_price = F.min("price_usd").alias("price_usd")
    return itineraries.aggregate(df, ["polled_at"], min_price, *extra_aggs)


def detect_price_changes(snapshots: DataFrame) -> DataFrame:
    """Return observations whose price differs from the previous one, flagging new lows."""
    return group_by_itinerary(snapshots).apart(snapshots, _detect_price_changes)


def _detect_price_changes(
    itineraries: OrderedGroups, snapshots: DataFrame
) -> DataFrame:
    observations = aggregate_observations(itineraries, snapshots)
    price = F.col("price_usd")
    previous_price = F.col("previous.price_usd")
    return (
        itineraries.before(
            observations,
            ["polled_at"],
            previous=(F.max, F.struct("polled_at", "price_usd")),
            lowest=(F.min, price),
        )
        .filter(price != previous_price)
        .select(
            *observations.columns,
            F.col("previous.polled_at").alias("previous_polled_at"),
            previous_price.alias("previous_price_usd"),
            (price - previous_price).cast(MONEY).alias("change_usd"),
            money_ratio(price - previous_price, previous_price).alias("change_ratio"),
            (price < F.col("lowest")).alias("is_new_low"),
        )
    )


def find_deal_episodes(snapshots: DataFrame, baselines: DataFrame) -> DataFrame:
    """Find runs of consecutive deal observations for each itinerary (gaps and islands).

    Deals belong to the same run if they share the same next non-deal observation.
    """
    itineraries = group_by_itinerary(snapshots)
    deal_aggs = F.max("deal_score").alias("score"), F.bool_or("is_deal").alias(
        "is_deal"
    )
    observations = aggregate_observations(
        itineraries, filter_scored(score_deals(snapshots, baselines)), *deal_aggs
    )
    non_deal_at = F.when(~F.col("is_deal"), F.col("polled_at"))
    return (
        itineraries.after(observations, ["polled_at"], run_end=(F.min, non_deal_at))
        .filter("is_deal")
        .groupBy(*ITINERARY, "run_end")
        .agg(
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("last_seen_at"),
            F.col("run_end").alias("ended_at"),
            F.count("*").alias("observation_count"),
            whole_seconds_between(F.min("polled_at"), "run_end").alias(
                "duration_seconds"
            ),
            F.min("price_usd").alias("low_price_usd"),
            F.max("score").alias("best_deal_score"),
        )
        .drop("run_end")
    )


def find_confirmed_deals(
    deals: DataFrame, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return deals observed again within the given interval, to rule out one-off errors."""
    itineraries = group_by_itinerary(deals)
    median = F.max("baseline_median_usd").alias("baseline_median_usd")
    observations = aggregate_observations(itineraries, deals, median)
    return (
        itineraries.after(
            observations,
            ["polled_at"],
            repeat=(F.min, F.struct("polled_at", "price_usd")),
        )
        .filter(micros_between("polled_at", "repeat.polled_at") <= to_micros(within))
        .select(
            *observations.columns,
            F.col("repeat.polled_at").alias("confirmed_at"),
            F.col("repeat.price_usd").alias("confirmed_price_usd"),
        )
    )


def detect_threshold_crossings(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Return the scored deliveries at which an itinerary starts or stops being a deal.

    Deliveries are processed in ID order and accepted only if polled later than all preceding
    ones. ``states`` holds each itinerary's last accepted delivery from earlier batches.
    """
    combined = deliveries.withColumn("is_new", F.lit(True)).unionByName(
        states, allowMissingColumns=True
    )
    bucket = F.shiftright("delivery_id", _DELIVERY_BUCKET_BITS)
    # The last accepted delivery has the latest poll time, with ties broken by lowest ID.
    recency = F.struct(
        "polled_at", F.bitwise_not("delivery_id"), "price_usd", "is_deal"
    )
    is_accepted = F.isnull("last") | (F.col("polled_at") > F.col("last.polled_at"))
    is_crossing = F.col("is_deal") != F.coalesce("last.is_deal", F.lit(False))
    return (
        OrderedGroups.of(deliveries, ITINERARY, bucket)
        .before(combined, ["delivery_id"], last=(F.max, recency))
        .filter(F.col("is_new") & is_accepted & is_crossing)
        .select(
            "delivery_id",
            *OFFER,
            F.col("last.price_usd").alias("previous_price_usd"),
            "deal_score",
            F.when(F.col("is_deal"), "opened").otherwise("closed").alias("crossing"),
        )
    )
