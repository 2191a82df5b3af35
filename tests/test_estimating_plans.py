"""Test sketch error bounds and check iterative plans and models against reference versions."""

import heapq
import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from statistics import fmean

import numpy as np
import pytest

from faregauge.schemas import ITINERARY, MARKET, QUARTILES, ROUTE
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    read_input_rows,
    run_sql_file,
)


@pytest.fixture
def fares(data_dir):
    return run_sql_file(data_dir, "valid_fares")


@pytest.fixture
def snapshots(data_dir):
    return run_sql_file(data_dir, "staged_snapshots")


@pytest.fixture
def newest_poll(data_dir):
    return max(row["polled_at"] for row in read_input_rows(data_dir, "price_snapshots"))


def assert_near_quartiles(estimates, fares, rank_error):
    values = sorted(fare["fare_usd"] for fare in fares)
    assert estimates == sorted(estimates)
    for quartile, estimate in enumerate(estimates, start=1):
        quantile_bounds = (
            Fraction(quartile, 4) - rank_error,
            Fraction(quartile, 4) + rank_error,
        )
        min_rank, max_rank = (
            math.ceil(bound * len(values)) for bound in quantile_bounds
        )
        assert estimate in values[min_rank - 1 : max_rank]


def roc_auc(predictions):
    positives, negatives = (
        [row["drop_probability"] for row in predictions if row["did_drop"] == label]
        for label in (True, False)
    )
    return (
        (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        if positives and negatives
        else None
    )


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def test_route_baselines_approx(found, data_dir, fares):
    exact_rows = run_sql_file(data_dir, "route_baselines")
    assert_same_rows(
        drop_columns(found, *QUARTILES), drop_columns(exact_rows, *QUARTILES)
    )
    fares_by_market = group_rows(fares, *ROUTE, "quarter")
    for market, (row,) in group_rows(found, *MARKET).items():
        assert_near_quartiles(
            [row[name] for name in QUARTILES], fares_by_market[market], Fraction(1, 100)
        )


def test_deal_scores_approx(found, data_dir, fares):
    quartile_cols = ("baseline_p25_usd", "baseline_median_usd", "baseline_p75_usd")
    approx_cols = (*quartile_cols, "deal_score", "is_deal")
    exact_rows = run_sql_file(data_dir, "deal_scores")
    assert_same_rows(
        drop_columns(found, *approx_cols), drop_columns(exact_rows, *approx_cols)
    )
    fares_by_market = group_rows(fares, *ROUTE, "quarter")
    scored_rows = [row for row in found if row["baseline_median_usd"]]
    for market, rows in group_rows(scored_rows, *ROUTE, "departure_quarter").items():
        (estimates,) = group_rows(rows, *quartile_cols)
        assert_near_quartiles(
            list(estimates), fares_by_market[market], Fraction(1, 100)
        )
        assert all(
            r["is_deal"] == (r["price_usd"] <= Decimal("0.85") * estimates[1])
            for r in rows
        )


def test_rolling_baselines_approx(found, fares):
    dated_fares = [
        fare for fare in fares if fare["year"] and fare["quarter"] in (1, 2, 3, 4)
    ]
    fares_by_quarter = group_rows(dated_fares, *ROUTE, "year", "quarter")
    results = group_rows(found, *ROUTE, "year", "quarter")
    assert results.keys() == fares_by_quarter.keys()
    for (*route, year, quarter), (row,) in results.items():
        periods = [divmod(year * 4 + quarter - 1 - lag, 4) for lag in range(4)]
        window = [fares_by_quarter.get((*route, y, q + 1), []) for y, q in periods]
        assert row["quarter_count"] == sum(map(bool, window))
        assert row["sample_size"] == sum(map(len, window))
        assert_near_quartiles(
            [row[name] for name in QUARTILES], sum(window, []), Fraction(2, 100)
        )


def test_coverage_counts_approx(found, snapshots):
    rows_by_day = group_rows(
        (row | {"day": row["polled_at"].date()} for row in snapshots), "day"
    )
    results = group_rows(found, "poll_date")
    assert results.keys() == rows_by_day.keys()
    seen_routes, seen_itineraries = set(), set()
    for day, (row,) in sorted(results.items()):
        seen_routes |= group_rows(rows_by_day[day], *ROUTE).keys()
        seen_itineraries |= group_rows(rows_by_day[day], *ITINERARY).keys()
        expected = {
            "route_count": len(group_rows(rows_by_day[day], *ROUTE)),
            "itinerary_count": len(group_rows(rows_by_day[day], *ITINERARY)),
            "routes_to_date": len(seen_routes),
            "itineraries_to_date": len(seen_itineraries),
        }
        assert row["snapshot_count"] == len(rows_by_day[day])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=0.02, abs=1
        )


def test_cheapest_connections(found, data_dir):
    graph, passengers = defaultdict(dict), Counter()
    for row in run_sql_file(data_dir, "route_baselines"):
        if row["quarter_bucket"] in (1, 2, 3, 4):
            for src_col, dst_col in (ROUTE, reversed(ROUTE)):
                graph[row["quarter_bucket"], row[src_col]][row[dst_col]] = row[
                    "median_fare_usd"
                ]
                passengers[row[src_col]] += row["total_passengers"]

    def dijkstra(quarter, start):
        shortest_paths, queue = {}, [(0, 0, start)]
        while queue:
            cost, leg_count, airport = heapq.heappop(queue)
            if airport not in shortest_paths:
                shortest_paths[airport] = cost, leg_count
                for neighbor, fare in graph[quarter, airport].items():
                    heapq.heappush(queue, (cost + fare, leg_count + 1, neighbor))
        return shortest_paths

    expected = [
        {
            "quarter_bucket": quarter,
            "start_airport": start,
            "end_airport": end,
            "best_cost_usd": cost,
            "leg_count": leg_count,
            "direct_fare_usd": (direct_fare := graph[quarter, start].get(end)),
            "saving_usd": None if direct_fare is None else direct_fare - cost,
        }
        for start in sorted(
            passengers, key=lambda airport: (-passengers[airport], airport)
        )[:10]
        for quarter in (1, 2, 3, 4)
        for end, (cost, leg_count) in dijkstra(quarter, start).items()
        if end != start
    ]
    assert max(row["leg_count"] for row in expected) > 2
    assert_same_rows(found, expected)


def test_carrier_price_effects(found, fares):
    observations = [
        {"carrier": f["carrier"], "market": market, "y": math.log(f["fare_usd"])}
        for market, rows in group_rows(fares, *ROUTE, "quarter").items()
        for f in rows
        if f["carrier"] is not None and f["fare_usd"]
    ]
    markets = group_rows(observations, "market")
    carriers = group_rows(observations, "carrier")
    effects = dict.fromkeys(carriers, 0.0)
    for _ in range(10):
        levels = {
            m: fmean(f["y"] - effects[f["carrier"],] for f in markets[m])
            for m in markets
        }
        effects = {
            c: fmean(f["y"] - levels[f["market"],] for f in carriers[c])
            for c in carriers
        }
    expected = [
        {
            "carrier": carrier[0],
            "fare_count": len(rows),
            "market_count": len(group_rows(rows, "market")),
            "price_factor": math.exp(effects[carrier]),
        }
        for carrier, rows in carriers.items()
    ]
    assert_same_rows(found, expected)


def test_price_factor_fit(found, data_dir):
    training_rows = [
        row
        for row in run_sql_file(data_dir, "deal_scores")
        if row["baseline_median_usd"]
        and row["price_usd"]
        and row["cabin_class"] == "economy"
        if row["days_to_departure"] is not None and row["days_to_departure"] >= 0
    ]
    expected = []
    for route, rows in group_rows(training_rows, *ROUTE).items():
        predictors = {
            "daily_rush_factor": [
                max(30 - row["days_to_departure"], 0) for row in rows
            ],
            "weekend_factor": [
                row["departure_date"].isoweekday() in (5, 6) for row in rows
            ],
        }
        non_constant = {
            name: values for name, values in predictors.items() if len(set(values)) > 1
        }
        design_matrix = np.column_stack([np.ones(len(rows)), *non_constant.values()])
        target = [
            math.log(row["price_usd"] / row["baseline_median_usd"]) for row in rows
        ]
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, target)
        factors = dict.fromkeys(["level_factor", *predictors])
        if rank == design_matrix.shape[1]:
            factors |= zip(["level_factor", *non_constant], map(math.exp, coefficients))
        if len(rows) > 100:
            expected.append(dict(zip(ROUTE, route), row_count=len(rows), **factors))
    assert expected
    assert_same_rows(found, expected)


def test_fitted_fare_calendar(found, results, data, data_dir):
    base_calendar = drop_columns(found, "fitted_fare_usd", "is_fitted")
    assert_same_rows(base_calendar, run_sql_file(data_dir, "fare_calendar"))
    complete_fits = [
        row
        for row in results.rows("price_factor_fit", data)
        if None not in row.values()
    ]
    fits_by_route = group_rows(complete_fits, *ROUTE)
    for row in found:
        (fit,) = fits_by_route.get((row["route_origin"], row["route_dest"]), [None])
        expected = float(row["expected_fare_usd"])
        if fit:
            rush_factor = fit["daily_rush_factor"] ** (30 - row["days_to_departure"])
            weekend_factor = fit["weekend_factor"] if row["weekend_factor"] > 1 else 1
            expected = (
                float(row["median_fare_usd"])
                * fit["level_factor"]
                * rush_factor
                * weekend_factor
            )
        assert row["is_fitted"] == bool(fit)
        assert float(row["fitted_fare_usd"]) == pytest.approx(expected, abs=0.005)


def test_seasonal_price_forecast(found, data, data_dir, newest_poll):
    first_test_day = newest_poll.date() - timedelta(days=6)
    expected = []
    for route, rows in group_rows(
        run_sql_file(data_dir, "daily_prices"), *ROUTE
    ).items():
        training_prices = {
            row["day"]: row["price"] for row in rows if row["day"] < first_test_day
        }
        expected += [
            dict(
                zip(ROUTE, route),
                forecast_date=row["day"],
                training_days=len(training_prices),
                actual_usd=row["price"],
                last_value_usd=training_prices[max(training_prices)],
            )
            for row in rows
            if row["day"] >= first_test_day and len(training_prices) >= 28
        ]
    assert_same_rows(
        drop_columns(found, "forecast_usd", "lower_usd", "upper_usd"), expected
    )
    assert all(
        0 <= r["lower_usd"] <= r["forecast_usd"] <= r["upper_usd"] < math.inf
        for r in found
    )

    if data == "sample":
        model_mae = fmean(
            abs(r["forecast_usd"] - float(r["actual_usd"])) for r in found
        )
        assert model_mae < fmean(
            abs(r["last_value_usd"] - r["actual_usd"]) for r in found
        )
        assert (
            0.6
            < fmean(r["lower_usd"] <= r["actual_usd"] <= r["upper_usd"] for r in found)
            < 0.9
        )


def test_seasonal_forecast_accuracy(found, results, data):
    forecasts_by_day = group_rows(
        results.rows("seasonal_price_forecast", data), "forecast_date"
    )
    expected = [
        {
            "forecast_date": day,
            "forecast_count": len(rows),
            "model_error_usd": fmean(
                abs(r["forecast_usd"] - float(r["actual_usd"])) for r in rows
            ),
            "last_value_error_usd": fmean(
                abs(r["last_value_usd"] - r["actual_usd"]) for r in rows
            ),
            "coverage": fmean(
                r["lower_usd"] <= r["actual_usd"] <= r["upper_usd"] for r in rows
            ),
        }
        for (day,), rows in forecasts_by_day.items()
    ]
    assert_same_rows(found, expected)


def test_price_drop_prediction(found, data, snapshots, newest_poll):
    horizon, expected = timedelta(days=3), []
    for itinerary, rows in group_rows(snapshots, *ITINERARY).items():
        polls = group_rows(rows, "polled_at").items()
        min_prices = {
            ts: min(row["price_usd"] for row in poll_rows) for (ts,), poll_rows in polls
        }
        for polled_at, price in min_prices.items():
            if newest_poll - timedelta(days=14) <= polled_at <= newest_poll - horizon:
                future_prices = [
                    p
                    for ts, p in min_prices.items()
                    if polled_at < ts <= polled_at + horizon
                ]
                row = dict(
                    zip(ITINERARY, itinerary), polled_at=polled_at, price_usd=price
                )
                if future_prices:
                    expected.append(
                        row
                        | {"did_drop": min(future_prices) <= Decimal("0.95") * price}
                    )
    assert_same_rows(drop_columns(found, "drop_probability"), expected)
    assert all(0 <= row["drop_probability"] <= 1 for row in found)

    if data == "sample":
        assert roc_auc(found) > 0.72


def test_drop_prediction_quality(found, results, data):
    predictions_by_cabin = group_rows(
        results.rows("price_drop_prediction", data), "cabin_class"
    )
    assert len(found) == len(predictions_by_cabin)
    for row in found:
        predictions = predictions_by_cabin[row["cabin_class"],]
        assert row["observation_count"] == len(predictions)
        squared_errors = [
            (p["drop_probability"] - p["did_drop"]) ** 2 for p in predictions
        ]
        assert row["drop_rate"] == pytest.approx(
            fmean(p["did_drop"] for p in predictions)
        )
        assert row["brier_score"] == pytest.approx(fmean(squared_errors))
        assert row["auc"] == pytest.approx(roc_auc(predictions), abs=0.001)
