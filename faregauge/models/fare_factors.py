"""Least-squares models of fare drivers: booking time, weekend, distance and carrier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.booking import departs_on_weekend, late_booking_days
from faregauge.functions.keys import DEFAULT_CABIN
from faregauge.functions.money import money_ratio
from faregauge.operators.baselines import MIN_SAMPLES, has_min_samples
from faregauge.operators.scoring import filter_scored
from faregauge.operators.staging import with_quarter_bucket, filter_valid_quarters
from faregauge.primitives.joins import fits_broadcast, lookup_join
from faregauge.primitives.quantiles import array_lower_median
from faregauge.schemas import MARKET, ROUTE
from faregauge.storage.scratch import materialize


def fit_price_factors(scores: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Fit ``price / median = level * daily_rush^rush * weekend^is_weekend`` for each route.

    With a binary predictor, least squares has a closed form: weekday and weekend departures share
    a pooled late-booking (``rush``) slope and have separate intercepts. A constant predictor gets
    a null factor. If ``rush`` varies only with the weekend flag, no factor is identifiable.
    """
    valid_scores = filter_scored(scores).filter(
        (F.col("cabin_class") == DEFAULT_CABIN)
        & (F.col("price_usd") > 0)
        & (F.col("days_to_departure") >= 0)
    )
    log_ratio = F.log(money_ratio(F.col("price_usd"), F.col("baseline_median_usd")))
    group_stats = (
        valid_scores.withColumns(
            {
                "y": log_ratio,
                "rush": late_booking_days(),
                "weekend": departs_on_weekend(),
            }
        )
        .groupBy(*ROUTE, "weekend")
        .agg(
            F.count("*").alias("n"),
            F.min("rush").alias("low"),
            F.max("rush").alias("high"),
            F.avg("rush").alias("mean_rush"),
            F.avg("y").alias("mean_y"),
            F.regr_sxx("y", "rush").alias("sxx"),
            F.regr_sxy("y", "rush").alias("sxy"),
        )
    )
    route_window = Window.partitionBy(*ROUTE)
    varies_within_group = F.bool_or(F.col("low") < F.col("high")).over(route_window)
    slope = F.when(
        varies_within_group,
        F.try_divide(F.sum("sxy").over(route_window), F.sum("sxx").over(route_window)),
    )
    intercept = F.col("mean_y") - F.zeroifnull("slope") * F.col("mean_rush")
    weekday_intercept = F.max(F.when(~F.col("weekend"), intercept))
    weekend_intercept = F.max(F.when(F.col("weekend"), intercept))
    is_identifiable = F.max("slope").isNotNull() | (F.min("low") == F.max("high"))
    return (
        group_stats.withColumn("slope", slope)
        .groupBy(*ROUTE)
        .agg(
            F.sum("n").alias("row_count"),
            F.when(
                is_identifiable, F.exp(F.coalesce(weekday_intercept, weekend_intercept))
            ).alias("level_factor"),
            F.exp(F.max("slope")).alias("daily_rush_factor"),
            F.when(is_identifiable, F.exp(weekend_intercept - weekday_intercept)).alias(
                "weekend_factor"
            ),
        )
        .filter(F.col("row_count") > min_samples)
    )


def estimate_thin_market_fares(
    fares: DataFrame, max_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Estimate fares from distance for markets with few samples.

    Fits one power-law model of fare against distance per quarter, across all routes.
    """
    valid_fares = with_quarter_bucket(filter_valid_quarters(fares)).filter(
        (F.col("distance_miles") > 0) & (F.col("fare_usd") > 0)
    )
    log_fare = F.log("fare_usd")
    log_distance = F.log("distance_miles")
    distance_varies = F.min("distance_miles") < F.max("distance_miles")
    coefficients = valid_fares.groupBy("quarter_bucket").agg(
        F.when(distance_varies, F.regr_intercept(log_fare, log_distance)).alias(
            "intercept"
        ),
        F.when(distance_varies, F.regr_slope(log_fare, log_distance)).alias("slope"),
    )
    sample_sizes = valid_fares.groupBy(*MARKET).agg(F.count("*").alias("sample_size"))
    thin_markets = materialize(
        sample_sizes.filter(~has_min_samples(max_samples)), "thin-markets"
    )
    predicted_fare = F.exp(
        F.col("intercept") + F.col("slope") * F.log("median_distance_miles")
    )
    # collect_list only runs on thin markets, so each list has at most max_samples elements.
    medians = (
        lookup_join(valid_fares, thin_markets, MARKET, "inner")
        .groupBy(*MARKET, "sample_size")
        .agg(
            array_lower_median(F.collect_list("distance_miles")).alias(
                "median_distance_miles"
            ),
            array_lower_median(F.collect_list("fare_usd")).alias("median_fare_usd"),
        )
    )
    # The broadcast side has one row per quarter.
    return medians.join(F.broadcast(coefficients), "quarter_bucket").select(
        *medians.columns, predicted_fare.alias("model_fare_usd"), "intercept", "slope"
    )


def fit_carrier_effects(fares: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each carrier's price level relative to competitors in the same markets.

    Fits log fare as the sum of market and carrier fixed effects by alternating demeaning.
    Fares are scanned once; the iterations run on sums pre-aggregated by market and carrier.
    """
    valid_fares = with_quarter_bucket(fares).filter(
        F.isnotnull("carrier") & (F.col("fare_usd") > 0)
    )
    sums = valid_fares.groupBy(*MARKET, "carrier").agg(
        F.count("*").alias("n"), F.sum(F.log("fare_usd")).alias("total")
    )
    materialized_sums = materialize(sums, "carrier-cells")
    # Effects have one row per carrier. Broadcasting them, if they fit, avoids reshuffling the sums.
    carriers = materialized_sums.groupBy("carrier").agg(F.sum("total").alias("total"))
    can_broadcast = fits_broadcast(materialized_sums) or fits_broadcast(
        materialize(carriers, "carriers")
    )
    partitioned_sums = materialized_sums.repartition(*MARKET)

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(F.col("total") - F.col("n") * F.col(effect_col))

    market_window = Window.partitionBy(*MARKET)
    market_effect = sum_residuals("effect").over(market_window) / F.sum("n").over(
        market_window
    )
    carrier_aggs = [
        F.sum("n").alias("fare_count"),
        F.count("*").alias("market_count"),
        (sum_residuals("market_effect") / F.sum("n")).alias("effect"),
    ]

    def update_effects(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("market_effect", market_effect)
            .groupBy("carrier")
            .agg(*carrier_aggs)
        )

    effects = update_effects(partitioned_sums.withColumn("effect", F.lit(0.0)))
    for _ in range(num_iterations - 1):
        previous_effects = effects.select("carrier", "effect")
        if can_broadcast:
            effects = update_effects(
                partitioned_sums.join(F.broadcast(previous_effects), "carrier")
            )
        else:
            effects = update_effects(
                lookup_join(
                    materialized_sums,
                    materialize(previous_effects, "carrier-effects"),
                    ["carrier"],
                )
            )
    return effects.withColumn("price_factor", F.exp("effect")).drop("effect")
