"""Deal score validation: backtesting, calibration and price anomaly detection."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.booking import lead_bucket
from faregauge.functions.keys import DEFAULT_CABIN
from faregauge.functions.money import IQR_MULTIPLIER, iqr_bounds, is_deal, money_ratio
from faregauge.functions.utc import utc_day
from faregauge.operators.itineraries import group_by_itinerary
from faregauge.operators.scoring import point_in_time_scores, filter_scored
from faregauge.primitives.quantiles import (
    build_histogram,
    array_lower_median,
    compute_ratio_medians,
)
from faregauge.schemas import OFFER

BACKTEST_THRESHOLDS = tuple(Decimal(percent) / 100 for percent in range(5, 31, 5))


def backtest_thresholds(
    snapshots: DataFrame,
    states: DataFrame,
    thresholds: Sequence[Decimal] = BACKTEST_THRESHOLDS,
) -> DataFrame:
    """Count the prices each threshold flags and how often no later poll was cheaper.

    Prices are scored against point-in-time baseline ``states`` to avoid look-ahead bias.
    """
    price = F.col("price_usd")
    median = F.col("baseline_median_usd")
    n, regret = F.col("n"), F.col("regret")

    def weighted_count(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, n)))

    def compute_metrics(threshold: Decimal) -> Column:
        flagged = is_deal(price, median, threshold)
        evaluated = weighted_count(flagged & regret.isNotNull())
        hits = weighted_count(flagged & (regret == 0))
        return F.struct(
            F.lit(threshold).cast("decimal(4,2)").alias("threshold"),
            weighted_count(median != 0).alias("scored_count"),
            weighted_count(flagged).alias("flagged_count"),
            evaluated.alias("judged_count"),
            hits.alias("hit_count"),
            F.try_divide(hits, evaluated).alias("hit_rate"),
            F.try_divide(F.sum(F.when(flagged, regret * n)), evaluated).alias(
                "mean_regret_usd"
            ),
        )

    metrics = F.array(*map(compute_metrics, thresholds)).alias("outcomes")
    return _compute_regrets(snapshots, states).agg(metrics).select(F.inline("outcomes"))


def compute_score_calibration(scores: DataFrame) -> DataFrame:
    """Compare polled prices with the historical quartiles, by cabin and lead time."""
    keys = ["cabin_class", "lead_from_days"]
    conditions = {
        f"share_below_{name}": F.col("price_usd") < F.col(f"baseline_{name}_usd")
        for name in ("p25", "median", "p75")
    } | {"deal_rate": F.col("is_deal")}
    histogram = build_histogram(
        filter_scored(scores).withColumn("lead_from_days", lead_bucket()),
        keys,
        "deal_score",
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return compute_ratio_medians(
        histogram, keys, "deal_score", list(conditions)
    ).select(
        *keys,
        F.col("n").alias("scored_count"),
        *[F.try_divide(name, "n").alias(name) for name in conditions],
        F.col("median").alias("median_deal_score"),
    )


def detect_price_anomalies(
    scores: DataFrame, multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Find prices more than ``multiplier`` IQRs below the baseline's p25 or above its p75."""
    price = F.col("price_usd")
    p25 = F.col("baseline_p25_usd")
    p75 = F.col("baseline_p75_usd")
    lower_bound, upper_bound = iqr_bounds(p25, p75, multiplier)
    is_low = price < p25
    quartile_distance = F.when(is_low, p25 - price).otherwise(price - p75)
    return scores.filter((price < lower_bound) | (price > upper_bound)).select(
        *OFFER,
        p25,
        p75,
        "baseline_sample_size",
        F.when(is_low, "low").otherwise("high").alias("direction"),
        F.when(is_low, lower_bound)
        .otherwise(upper_bound)
        .cast("decimal(21,3)")
        .alias("fence_usd"),
        money_ratio(quartile_distance, p75 - p25).alias("iqr_distance"),
    )


def flag_price_level_shifts(
    scores: DataFrame, lookback_days: int = 7, tolerance: float = 2.0
) -> DataFrame:
    """Flag level shifts in each carrier's daily median economy price-to-baseline ratio."""
    keys = ["poll_date", "carrier"]
    ratio = money_ratio(F.col("price_usd"), F.col("baseline_median_usd"))
    ratios = (
        filter_scored(scores)
        .filter(F.col("cabin_class") == DEFAULT_CABIN)
        .withColumns({"poll_date": utc_day("polled_at"), "ratio": ratio})
    )
    window = Window.partitionBy("carrier").orderBy(F.unix_date("poll_date"))
    trailing_ratios = F.collect_list("median_ratio").over(
        window.rangeBetween(-lookback_days, -1)
    )
    daily_median = F.col("median_ratio")
    trailing_median = F.col("usual_ratio")
    status = (
        F.when(trailing_median.isNull(), "unknown")
        .when(daily_median > trailing_median * tolerance, "high")
        .when(daily_median < trailing_median / tolerance, "low")
        .otherwise("normal")
    )
    return (
        compute_ratio_medians(build_histogram(ratios, keys, "ratio"), keys, "ratio")
        .select(
            *keys,
            F.col("n").alias("scored_count"),
            F.col("median").alias("median_ratio"),
        )
        .withColumn("usual_ratio", array_lower_median(trailing_ratios))
        .withColumn("status", status)
    )


def _compute_regrets(snapshots: DataFrame, states: DataFrame) -> DataFrame:
    """Return each distinct price per itinerary and poll, with its count ``n`` and ``regret``.

    Regret is the amount that waiting would have saved. It is null for an itinerary's last poll.
    """
    price = F.col("price_usd")
    itineraries = group_by_itinerary(snapshots)
    price_counts = itineraries.aggregate(
        point_in_time_scores(snapshots, states),
        ["polled_at", "price_usd", "baseline_median_usd"],
        F.count("*").alias("n"),
    )
    # Rows within a poll are sorted by price, so later rows from the same poll add no regret.
    lookahead = itineraries.after(
        price_counts,
        ["polled_at", "price_usd"],
        last_poll=(F.max, F.col("polled_at")),
        later_low=(F.min, price),
    )
    saving = F.greatest((price - F.col("later_low")).cast("double"), F.lit(0.0))
    return lookahead.withColumn(
        "regret", F.when(F.col("last_poll") > F.col("polled_at"), saving)
    )
