"""Test that the models recover known parameters from synthetic prices and handle degenerate data."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from faregauge.models import drop_prediction, fare_factors, forecasts
from faregauge.operators.baselines import route_baselines
from faregauge.operators.scoring import score_deals
from faregauge.operators.staging import clean_fares, stage_snapshots
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.rows import time_at, fare, make_input_df, snapshot

THURSDAY = date(2025, 5, 1)
FRIDAY = date(2025, 5, 2)


def make_staged_df(spark, snapshots):
    return stage_snapshots(make_input_df(spark, snapshots))


def compute_scores(spark, snapshots):
    baselines = route_baselines(clean_fares(make_input_df(spark, [fare(100.0)])))
    return score_deals(make_staged_df(spark, snapshots), baselines)


@pytest.mark.parametrize(
    ("offers", "factors"),
    [
        ([(THURSDAY, 30, 200), (THURSDAY, 29, 220), (FRIDAY, 28, 363)], (2, 1.1, 1.5)),
        ([(THURSDAY, 40, 200), (FRIDAY, 50, 300)], (2, None, 1.5)),
        ([(FRIDAY, 29, 220), (FRIDAY, 28, 242)], (2, 1.1, None)),
        ([(FRIDAY, 3, 200)], (2, None, None)),
        ([(THURSDAY, 10, 200), (FRIDAY, 11, 300)], (None, None, None)),
    ],
    ids=["both vary", "no rush", "weekends only", "nothing varies", "inseparable"],
)
def test_fits_only_identifiable_price_factors(spark, offers, factors):
    polls = [
        snapshot("s", float(price), departure_date=day, days_to_departure=lead_days)
        for day, lead_days, price in offers
    ]
    fit = fare_factors.fit_price_factors(
        compute_scores(spark, polls * 3), min_samples=2
    )
    (actual,) = collect_sorted_values(
        fit, "level_factor", "daily_rush_factor", "weekend_factor"
    )
    assert actual == pytest.approx(factors)


def test_carrier_effects_control_for_route_price(spark):
    prices = [("BBB", "Q0", 100.0), ("BBB", "R1", 200.0), ("CCC", "Q0", 900.0)]
    fares = clean_fares(
        make_input_df(spark, [fare(p, dest=d, carrier=c) for d, c, p in prices])
    )
    factors = dict(
        collect_sorted_values(
            fare_factors.fit_carrier_effects(fares), "carrier", "price_factor"
        )
    )
    assert factors["R1"] / factors["Q0"] == pytest.approx(2, rel=0.001)


def test_distance_model_requires_multiple_distinct_distances(spark):
    fares = [
        fare(100.0, distance_miles=100),
        fare(200.0, distance_miles=400, dest="CCC"),
        fare(100.0, quarter=3),
        fare(300.0, quarter=3),
    ]
    estimates = fare_factors.estimate_thin_market_fares(
        clean_fares(make_input_df(spark, fares))
    )
    assert collect_sorted_values(estimates, "model_fare_usd") == pytest.approx(
        [None, 100, 200]
    )


def test_forecast_learns_weekly_seasonality_without_test_set_leakage(spark):
    weekly_pattern = [100.0, 100.0, 120.0, 140.0, 140.0, 120.0, 100.0]
    history = [
        snapshot("s", weekly_pattern[day % 7], polled_at=time_at(days=day))
        for day in range(42)
    ]
    test_week = [
        snapshot("s", 999.0, polled_at=time_at(days=day)) for day in range(42, 49)
    ]
    daily_prices = forecasts.daily_prices(make_staged_df(spark, history + test_week))

    predictions = forecasts.seasonal_forecast(
        daily_prices, F.lit(time_at(days=42).date())
    )

    daily_forecasts = collect_sorted_values(
        predictions, "forecast_date", "forecast_usd"
    )
    assert [forecast for _, forecast in daily_forecasts] == pytest.approx(
        weekly_pattern
    )
    (metrics,) = collect_rows(forecasts.evaluate_forecasts(predictions))
    assert metrics["last_value_error_usd"] == 899 and metrics["coverage"] == 0


def test_drop_probability_does_not_depend_on_future_polls(spark):
    rng = Random(1)
    polls = [
        snapshot("s", rng.uniform(90, 110), polled_at=time_at(12 * i))
        for i in range(120)
    ]
    modified_polls = polls[:105] + [row | {"price_usd": 5.0} for row in polls[105:]]

    def collect_early_predictions(rows):
        predictions = drop_prediction.predict_drops(
            make_staged_df(spark, rows), F.lit(time_at(12 * 119))
        )
        early_predictions = predictions.filter(F.col("polled_at") < time_at(12 * 105))
        return collect_rows(early_predictions.select("polled_at", "drop_probability"))

    expected = collect_early_predictions(polls)
    assert len({row["drop_probability"] for row in expected}) > 5
    assert_same_rows(collect_early_predictions(modified_polls), expected)


def test_auc_gives_half_credit_for_ties(spark):
    predictions = spark.sql(
        "VALUES (true, 0.9D), (true, 0.5D), (false, 0.5D), (false, 0.1D)"
    ).toDF("did_drop", "drop_probability")
    assert collect_sorted_values(
        drop_prediction.evaluate_predictions(predictions), "auc"
    ) == [0.875]
