"""Polled prices against the history of their route in the quarter of departure."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.booking import departure_quarter
from faregauge.functions.money import DEAL_THRESHOLD, deal_score, is_deal
from faregauge.operators.staging import with_quarter_bucket
from faregauge.primitives.as_of import as_of_join
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.quantiles import with_cumulative_weights
from faregauge.schemas import MARKET, OFFER

_BASELINE_COLUMNS = {
    "median_fare_usd": "baseline_median_usd",
    "p25_fare_usd": "baseline_p25_usd",
    "p75_fare_usd": "baseline_p75_usd",
    "sample_size": "baseline_sample_size",
}


def with_departure_quarter(snapshots: DataFrame) -> DataFrame:
    """The snapshots with the ``quarter_bucket`` in which they travel, not that of the poll."""
    return snapshots.withColumn("quarter_bucket", departure_quarter())


def with_market_columns(
    snapshots: DataFrame, markets: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up each snapshot's market in a stored table. Without a departure date it has none."""
    seasons = markets.filter(F.isnotnull("quarter_bucket"))
    return lookup_join(with_departure_quarter(snapshots), seasons, MARKET, how)


def score_columns(
    baseline: str, threshold: Decimal = DEAL_THRESHOLD
) -> dict[str, Column]:
    """``deal_score`` and ``is_deal`` of ``price_usd`` against the named column."""
    price, usual = F.col("price_usd"), F.col(baseline)
    return {
        "deal_score": deal_score(price, usual),
        "is_deal": is_deal(price, usual, threshold),
    }


def score_deals(
    snapshots: DataFrame, baselines: DataFrame, threshold: Decimal = DEAL_THRESHOLD
) -> DataFrame:
    """Add baseline, score and flag to every snapshot; null without a baseline. Works on streams."""
    usual = baselines.select(*MARKET, *_BASELINE_COLUMNS).withColumnsRenamed(
        _BASELINE_COLUMNS
    )
    return (
        with_market_columns(snapshots, usual)
        .withColumnRenamed("quarter_bucket", "departure_quarter")
        .select(*snapshots.columns, "departure_quarter", *_BASELINE_COLUMNS.values())
        .withColumns(score_columns("baseline_median_usd", threshold))
    )


def filter_scored(scores: DataFrame) -> DataFrame:
    """The rows that have a score. Put this way, the filter turns the outer join into an inner."""
    return scores.filter(F.col("baseline_median_usd") != 0)


def filter_deals(scores: DataFrame) -> DataFrame:
    """The rows that are flagged as deals."""
    return filter_scored(scores).filter("is_deal")


def rescore_snapshots(snapshots: DataFrame, updated_baselines: DataFrame) -> DataFrame:
    """Old and new scores of the snapshots whose median was moved by a load.

    Takes the result of :func:`faregauge.operators.baselines.baselines_after_load`.
    """
    price = F.col("price_usd")
    old = F.col("old_median_usd")
    new = F.col("new_median_usd")
    moved = updated_baselines.select(
        *MARKET,
        F.col("previous_median_usd").alias("old_median_usd"),
        F.col("median_fare_usd").alias("new_median_usd"),
    ).filter(~old.eqNullSafe(new))
    was = is_deal(price, old).eqNullSafe(True)
    now = is_deal(price, new).eqNullSafe(True)
    flag_change = (
        F.when(now & ~was, "gained").when(was & ~now, "lost").otherwise("none")
    )
    return with_market_columns(snapshots, moved, "inner").select(
        *OFFER,
        old,
        new,
        deal_score(price, old).alias("old_deal_score"),
        deal_score(price, new).alias("new_deal_score"),
        is_deal(price, old).alias("old_is_deal"),
        is_deal(price, new).alias("new_is_deal"),
        flag_change.alias("flag_change"),
    )


def point_in_time_scores(snapshots: DataFrame, states: DataFrame) -> DataFrame:
    """Score each poll against the baseline of its own moment, using no fare loaded later.

    Takes the stored result of :func:`faregauge.operators.baseline_history.baseline_states`.
    """
    timeline = states.filter(F.isnotnull("quarter_bucket")).select(
        *MARKET,
        F.col("median_fare_usd").alias("baseline_median_usd"),
        F.col("sample_size").alias("baseline_sample_size"),
        F.col("valid_from").alias("baseline_loaded_at"),
    )
    polls = with_departure_quarter(snapshots)
    return (
        as_of_join(polls, timeline, MARKET, "polled_at", "baseline_loaded_at")
        .select(
            *OFFER, "baseline_median_usd", "baseline_sample_size", "baseline_loaded_at"
        )
        .withColumns(score_columns("baseline_median_usd"))
    )


def compute_price_percentiles(snapshots: DataFrame, fares: DataFrame) -> DataFrame:
    """For each polled price, how many of its market's historical fares were dearer or equal.

    The distinct prices are slotted into the fare histogram and read off its running total, so
    no price is ever paired with a fare.
    """
    snapshots = with_departure_quarter(snapshots)
    paid = with_quarter_bucket(fares).select(
        *MARKET, F.col("fare_usd").alias("price_usd")
    )
    asked = snapshots.select(*MARKET, "price_usd", F.lit(True).alias("asked"))
    counts = (
        asked.unionByName(paid, allowMissingColumns=True)
        .groupBy(*MARKET, "price_usd")
        .agg(
            F.count_if(F.isnull("asked")).alias("n"), F.bool_or("asked").alias("asked")
        )
    )
    positions = with_cumulative_weights(counts, MARKET, "price_usd").filter("asked")
    return (
        snapshots.join(positions, [*MARKET, "price_usd"], "left")
        .select(
            *OFFER,
            F.zeroifnull("n_total").alias("history_count"),
            F.zeroifnull(F.col("n_total") - F.col("n_upto")).alias("dearer_count"),
            F.zeroifnull("n").alias("equal_count"),
        )
        .withColumn("dearer_share", F.try_divide("dearer_count", "history_count"))
    )
