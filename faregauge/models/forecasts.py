"""Forecasts of a route's daily median economy price.

Prices are aggregated to one row per route and calendar day, regardless of polling frequency.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.keys import DEFAULT_CABIN
from faregauge.functions.statistics import clip, robust_spread, shrunk
from faregauge.functions.utc import utc_day
from faregauge.primitives.quantiles import MEDIAN, build_cumulative_histogram, quantile
from faregauge.schemas import ROUTE

# Daily log prices are clipped to this many robust standard deviations from the route median.
_OUTLIER_LIMIT = 3.0
# Prior weight of the weekday effects pooled across routes, in weeks of per-route data.
_POOLED_WEEKS = 8
_MAX_PERSISTENCE = 0.95
# Half-life, in days, of the exponentially weighted level that a route's price reverts to.
_LEVEL_HALF_LIFE = 7
# Prior weight of the Gaussian interval width, as a number of backtest forecasts.
_NORMAL_WIDTH_ROWS = 20
# Backtest errors of this many standard deviations indicate mispricing and must not widen intervals.
_MISPRICED_DEVIATIONS = 6


def daily_prices(snapshots: DataFrame) -> DataFrame:
    """Compute the median economy ``price_usd`` per route and poll ``day``."""
    group_cols = [*ROUTE, "day"]
    economy = snapshots.filter(F.col("cabin_class") == DEFAULT_CABIN)
    return (
        build_cumulative_histogram(
            economy.withColumn("day", utc_day("polled_at")), group_cols, "price_usd"
        )
        .groupBy(*group_cols)
        .agg(quantile("price_usd", MEDIAN).alias("price_usd"))
    )


def autoregressive_forecast(
    daily_prices: DataFrame, horizon: int = 7, min_pairs: int = 7
) -> DataFrame:
    """Fit an AR(1) model to each route's daily prices and forecast ``horizon`` days ahead."""
    models = (
        daily_prices.withColumn("price", F.col("price_usd").cast("double"))
        .withColumn("previous", _previous_day_value("price"))
        .groupBy(*ROUTE)
        .agg(
            F.regr_intercept("price", "previous").alias("intercept"),
            F.regr_slope("price", "previous").alias("slope"),
            F.count("previous").alias("pair_count"),
            (F.min("previous") < F.max("previous")).alias("varies"),
            F.max("day").alias("last_day"),
            F.max_by("price", "day").alias("last_price"),
        )
        .filter((F.col("pair_count") >= min_pairs) & F.col("varies"))
    )
    forecast = F.aggregate(
        F.sequence(F.lit(1), "days_ahead"),
        "last_price",
        lambda price, _: F.col("intercept") + F.col("slope") * price,
    )
    return models.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        *ROUTE,
        F.col("days_ahead").cast("bigint").alias("horizon_days"),
        F.date_add("last_day", "days_ahead").alias("forecast_date"),
        forecast.alias("forecast_usd"),
        "intercept",
        "slope",
        "pair_count",
    )


def seasonal_forecast(
    daily_prices: DataFrame,
    first_test_day: Column,
    min_training_days: int = 28,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast prices and intervals from ``first_test_day`` onward, training on earlier days only.

    Log price is modelled as a level, a weekday effect and a residual that decays at a per-route
    rate. Each route has few weeks of data, so weekday effects are shrunk towards the pooled ones.
    """
    train_df = daily_prices.filter(F.col("day") < first_test_day)
    backtest_df = _forecast_log_prices(
        train_df, F.date_sub(first_test_day, 7), min_training_days - 7
    )
    width = _calibrate_interval_width(backtest_df, coverage)

    def to_usd(z_score: float) -> Column:
        return F.greatest(
            F.expm1(F.col("expected") + z_score * F.col("deviation")), F.lit(0.0)
        )

    return _forecast_log_prices(daily_prices, first_test_day, min_training_days).select(
        *ROUTE,
        F.col("day").alias("forecast_date"),
        "training_days",
        F.col("price_usd").alias("actual_usd"),
        "last_value_usd",
        to_usd(0).alias("forecast_usd"),
        to_usd(-width).alias("lower_usd"),
        to_usd(width).alias("upper_usd"),
    )


def evaluate_forecasts(
    forecasts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the MAE of the model and of a naive last-value forecast, plus interval coverage."""
    actual = F.col("actual_usd").cast("double")
    return forecasts.groupBy(*group_cols).agg(
        F.count("*").alias("forecast_count"),
        F.avg(F.abs(F.col("forecast_usd") - actual)).alias("model_error_usd"),
        F.avg(F.abs(F.col("last_value_usd") - actual)).alias("last_value_error_usd"),
        F.avg(actual.between(F.col("lower_usd"), F.col("upper_usd")).cast("int")).alias(
            "coverage"
        ),
    )


def _calibrate_interval_width(backtest_df: DataFrame, coverage: float) -> float:
    """Calibrate the half-width, in standard deviations, on a backtest of the last training week."""
    scaled_error = F.try_divide(
        F.abs(F.log1p("price_usd") - F.col("expected")), F.col("deviation")
    )
    empirical_width = F.zeroifnull(F.percentile_approx(scaled_error, coverage))
    normal_width = NormalDist().inv_cdf((1 + coverage) / 2)
    inliers = backtest_df.filter(scaled_error < _MISPRICED_DEVIATIONS)
    (width,) = inliers.agg(
        shrunk(empirical_width, F.count("*"), normal_width, _NORMAL_WIDTH_ROWS)
    ).first()
    return width


def _forecast_log_prices(
    daily_prices: DataFrame, first_day: Column, min_days: int
) -> DataFrame:
    """Forecast the ``expected`` log price and its standard ``deviation`` from ``first_day`` on."""
    models = _fit_weekly_models(daily_prices.filter(F.col("day") < first_day), min_days)
    decay = F.pow("persistence", F.datediff("day", "last_day"))
    expected = (
        F.col("level")
        + decay * (F.col("last_adjusted") - F.col("level"))
        + F.zeroifnull(F.get("weekday_effects", F.weekday("day")))
    )
    return (
        daily_prices.filter(F.col("day") >= first_day)
        .join(models, list(ROUTE))
        .withColumns(
            {"expected": expected, "deviation": F.col("spread") * F.sqrt(1 - decay**2)}
        )
    )


def _centre_log_prices(train_df: DataFrame, min_days: int) -> DataFrame:
    """Split each log price into the route median (``centre``) and an outlier-clipped ``offset``."""
    route_window = Window.partitionBy(*ROUTE)
    offset = F.log1p("price_usd") - F.col("centre")
    max_offset = _OUTLIER_LIMIT * robust_spread(F.col("quartiles"))
    return (
        train_df.withColumns(
            {
                "training_days": F.count("*").over(route_window),
                "last_day": F.max("day").over(route_window),
                "quartiles": F.percentile(F.log1p("price_usd"), [0.25, 0.5, 0.75]).over(
                    route_window
                ),
            }
        )
        .filter(F.col("training_days") >= min_days)
        .withColumn("centre", F.get("quartiles", 1))
        .withColumn(
            "offset",
            F.when(max_offset > 0, clip(offset, -max_offset, max_offset)).otherwise(
                offset
            ),
        )
    )


def _fit_weekly_models(train_df: DataFrame, min_days: int) -> DataFrame:
    """Fit the level, weekday effects, persistence and spread, returning one row per route."""
    centred_prices = _centre_log_prices(train_df, min_days).withColumn(
        "weekday", F.weekday("day")
    )
    weekday = F.col("weekday")
    route_weekday_window = Window.partitionBy(*ROUTE, weekday)
    pooled_effects = centred_prices.groupBy(weekday).agg(
        F.avg("offset").alias("pooled_effect")
    )
    effect = shrunk(
        F.avg("offset").over(route_weekday_window),
        F.count("*").over(route_weekday_window),
        F.col("pooled_effect"),
        _POOLED_WEEKS,
    )
    recency_weight = F.pow(0.5, F.datediff("last_day", "day") / _LEVEL_HALF_LIFE)
    persistence = F.zeroifnull(F.regr_slope("adjusted", "previous"))
    weekday_effects = [
        F.max(F.when(weekday == day, F.col("effect"))) for day in range(7)
    ]
    return (
        # The broadcast side has one row per weekday.
        centred_prices.join(F.broadcast(pooled_effects), "weekday")
        .withColumn("effect", effect)
        .withColumn("adjusted", F.col("centre") + F.col("offset") - F.col("effect"))
        .withColumn("previous", _previous_day_value("adjusted"))
        .groupBy(*ROUTE, "training_days", "last_day")
        .agg(
            F.max_by("price_usd", "day").alias("last_value_usd"),
            F.max_by("adjusted", "day").alias("last_adjusted"),
            (F.sum(recency_weight * F.col("adjusted")) / F.sum(recency_weight)).alias(
                "level"
            ),
            clip(persistence, 0.0, _MAX_PERSISTENCE).alias("persistence"),
            F.stddev_pop("adjusted").alias("spread"),
            F.array(*weekday_effects).alias("weekday_effects"),
        )
    )


def _previous_day_value(column: str) -> Column:
    """Return the route's value on the previous calendar day, or null if that day is missing."""
    route_window = Window.partitionBy(*ROUTE).orderBy(F.unix_date("day"))
    return F.max(column).over(route_window.rangeBetween(-1, -1))
