"""Modelling plans: forecasts, price factors, price drop predictions and anomalies."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.functions.utc import utc_day
from faregauge.models import drop_prediction, fare_factors, forecasts
from faregauge.operators import booking
from faregauge.plans.history import CALENDAR_AS_OF
from faregauge.plans.inputs import Inputs
from faregauge.storage.scratch import materialize

log = logging.getLogger(__name__)

FORECAST_TEST_DAYS = 7


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's daily median price one week ahead with an AR(1) model."""
    daily_prices = forecasts.daily_prices(Inputs(spark, data_dir).snapshots)
    return forecasts.autoregressive_forecast(daily_prices)


def seasonal_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly seasonal forecasts, prediction intervals and actuals for the last week."""
    inputs = Inputs(spark, data_dir)
    daily_prices = materialize(forecasts.daily_prices(inputs.snapshots), "daily-prices")
    first_test_day = F.date_sub(utc_day(inputs.now), FORECAST_TEST_DAYS - 1)
    backtest = materialize(
        forecasts.seasonal_forecast(daily_prices, first_test_day), "forecasts"
    )
    log.info(
        "Forecast accuracy: %s", forecasts.evaluate_forecasts(backtest).first().asDict()
    )
    return backtest


def seasonal_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seasonal and naive (last value) forecast errors for each day of the test week."""
    return forecasts.evaluate_forecasts(
        seasonal_price_forecast(spark, data_dir), ["forecast_date"]
    )


def price_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit booking-window and weekend premiums for each route."""
    return fare_factors.fit_price_factors(Inputs(spark, data_dir).scores)


def fitted_fare_calendar(
    spark: SparkSession, data_dir: str, as_of: date = CALENDAR_AS_OF
) -> DataFrame:
    """Build the fare calendar, adding a fare based on fitted route premiums where available."""
    inputs = Inputs(spark, data_dir)
    calendar = booking.fare_calendar(inputs.baselines, as_of)
    return booking.with_fitted_fares(
        calendar, fare_factors.fit_price_factors(inputs.scores)
    )


def thin_route_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a typical fare from distance and season for routes with insufficient history."""
    return fare_factors.estimate_thin_market_fares(Inputs(spark, data_dir).fares)


def carrier_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's price effect, controlling for route and season."""
    return fare_factors.fit_carrier_effects(Inputs(spark, data_dir).fares)


def price_drop_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and outcome of a 5% drop within three days for recent observations."""
    inputs = Inputs(spark, data_dir)
    predictions = drop_prediction.predict_drops(inputs.snapshots, inputs.now)
    metrics = drop_prediction.evaluate_predictions(predictions).first()
    log.info("Drop prediction quality: %s", metrics.asDict())
    return predictions


def drop_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the price drop model on the holdout set, by cabin class."""
    inputs = Inputs(spark, data_dir)
    predictions = drop_prediction.predict_drops(inputs.snapshots, inputs.now)
    return drop_prediction.evaluate_predictions(predictions, ["cabin_class"])
