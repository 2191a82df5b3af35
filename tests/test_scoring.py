"""Test staging, baselines, scores and reports against manually calculated results."""

import math
from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from faregauge.operators import reports
from faregauge.operators.baselines import (
    route_baselines,
    trimmed_baselines,
    compute_weighted_baselines,
)
from faregauge.operators.booking import fare_calendar
from faregauge.operators.scoring import score_deals
from faregauge.operators.search import get_current_prices
from faregauge.operators.segments import score_by_segment
from faregauge.operators.staging import clean_fares, stage_fares, stage_snapshots
from faregauge.schemas import MARKET, QUARTILES
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.rows import time_at, fare, make_input_df, snapshot

FARES = [
    fare(100.0, year=2024),
    fare(200.0, origin="BBB", dest="AAA", passengers=2),
    fare(300.0),
    fare(400.0, carrier="R1", passengers=50),
    fare(102.0, quarter=1),
    fare(102.0, quarter=1),
    fare(1000.07, origin="DDD", dest="CCC", carrier=None, passengers=3),
    fare(150.0, dest="AAA"),
    fare(150.0, origin=None),
    fare(150.0, passengers=0),
    *map(fare, [0.0, None, math.nan, math.inf, 1e16]),
]


def compute_baselines(spark, fares):
    return route_baselines(clean_fares(make_input_df(spark, fares)))


def compute_scores(spark, snapshots, fares=FARES, **options):
    staged = stage_snapshots(make_input_df(spark, snapshots))
    return score_deals(staged, compute_baselines(spark, fares), **options)


def test_baselines_pool_years_and_directions_without_weighting(spark):
    columns = (*MARKET, *QUARTILES, "sample_size", "total_passengers", "earliest_year")
    assert collect_sorted_values(compute_baselines(spark, FARES), *columns) == [
        ("AAA", "BBB", 1, 102, 102, 102, 2, 2, 2025),
        ("AAA", "BBB", 2, 100, 200, 300, 4, 54, 2024),
        ("CCC", "DDD", 2, *[Decimal("1000.07")] * 3, 1, 3, 2025),
    ]


def test_duplicate_fares_get_unique_ids(spark):
    staged = stage_fares(make_input_df(spark, [fare(5.0, carrier=None)] * 2))
    keys = [f"2025-2-AAA-BBB-_null_-{number}" for number in (1, 2)]
    assert collect_sorted_values(staged, "fare_id") == sorted(
        md5(key.encode()).hexdigest() for key in keys
    )


def test_staged_fares_are_independent_of_direction_and_row_order(spark):
    reversed_fares = [
        row | {"origin": row["dest"], "dest": row["origin"]} for row in reversed(FARES)
    ]
    assert_same_rows(
        stage_fares(make_input_df(spark, reversed_fares)),
        collect_rows(stage_fares(make_input_df(spark, FARES))),
    )


def test_prices_round_to_cents_from_shortest_decimal_representation(spark):
    staged = stage_snapshots(
        make_input_df(spark, [snapshot("s", p) for p in (0.004, 1.005, 2.675)])
    )
    assert collect_sorted_values(staged, "price_usd") == [
        0,
        Decimal("1.01"),
        Decimal("2.68"),
    ]


def test_deal_threshold_is_inclusive_and_exact(spark):
    scores = compute_scores(
        spark,
        [
            snapshot("exactly", 170.0, origin="BBB", dest="AAA"),
            snapshot("a cent short", 170.01, departure_date=date(2025, 6, 30)),
            snapshot("missed by doubles", 86.70, departure_date=date(2025, 3, 31)),
            snapshot("hit by six decimals", 850.06, origin="CCC", dest="DDD"),
            snapshot("no such quarter", 100.0, departure_date=date(2025, 7, 1)),
            snapshot("no date", 100.0, departure_date=None),
            snapshot("dropped", 0.0),
        ],
    )
    assert dict(collect_sorted_values(scores, "snapshot_id", "is_deal")) == {
        "exactly": True,
        "a cent short": False,
        "missed by doubles": True,
        "hit by six decimals": False,
        "no such quarter": None,
        "no date": None,
    }


def test_deal_threshold_is_configurable(spark):
    scores = compute_scores(
        spark, [snapshot("a", 140.0), snapshot("b", 140.01)], threshold=0.3
    )
    assert collect_sorted_values(scores, "snapshot_id", "is_deal") == [
        ("a", True),
        ("b", False),
    ]


def test_labels_round_half_to_even(spark):
    prices = [100.5, 101.5, 199.9, 199.7, 200.0, 205.0, 200.3, 1310.0]
    top_deals = reports.get_top_deals(
        compute_scores(spark, [snapshot("s", price) for price in prices])
    )
    assert collect_sorted_values(
        top_deals, "deal_rank", "price_label", "score_label", "deal_label"
    ) == [
        (1, "$100", "49.8%", "✓ DEAL"),
        (2, "$102", "49.2%", "✓ DEAL"),
        (3, "$200", "0.2%", ""),
        (4, "$200", "0.0%", ""),
        (5, "$200", "0.0%", ""),
        (6, "$200", "-0.2%", ""),
        (7, "$205", "-2.5%", ""),
        (8, "$1310", "-555.0%", ""),
    ]


def test_ranking_distinguishes_scores_beyond_double_precision(spark):
    fares = [fare(3e9 + 0.01), fare(3e9 + 0.04, dest="CCC")]
    offers = [snapshot("a", 1e9 + 0.01, dest="CCC"), snapshot("b", 1e9)]
    top_deals = reports.get_top_deals(compute_scores(spark, offers, fares))
    assert len(set(collect_sorted_values(top_deals, "deal_score"))) == 1
    assert collect_sorted_values(top_deals, "deal_rank", "snapshot_id") == [
        (1, "b"),
        (2, "a"),
    ]


def test_rankings_require_more_than_100_samples(spark):
    fares = [fare(1310.5, passengers=20)] * 101 + [
        fare(9.0, quarter=3, passengers=900)
    ] * 100
    baselines = compute_baselines(spark, fares)
    assert collect_sorted_values(
        reports.get_top_baselines(baselines), "report_line"
    ) == ["AAA-BBB Q2: $1310 (p25: $1310, p75: $1310) | 101 samples, 2,020 passengers"]
    assert collect_sorted_values(
        reports.get_top_routes(baselines), "total_passengers"
    ) == [2020]


def test_splitting_passengers_across_rows_preserves_weighted_quartiles(spark):
    grouped_fares = [fare(100.0), fare(200.0), fare(300.0, passengers=4)]
    split_fares = [fare(100.0), fare(200.0), *[fare(300.0)] * 4]
    for fares in (grouped_fares, split_fares):
        weighted = compute_weighted_baselines(clean_fares(make_input_df(spark, fares)))
        assert collect_sorted_values(
            weighted, "weighted_p25_usd", "weighted_median_usd"
        ) == [(200, 300)]


@pytest.mark.parametrize(("passes", "expected"), [(1, (1, 5, 150)), (5, (2, 4, 103))])
def test_outlier_trimming_repeats_until_convergence_or_pass_limit(
    spark, passes, expected
):
    fares = clean_fares(
        make_input_df(spark, map(fare, [100.0, 101.0, 102.0, 103.0, 150.0, 900.0]))
    )
    trimmed = trimmed_baselines(fares, passes)
    assert collect_sorted_values(
        trimmed, "trim_rounds", "kept_count", "high_fare_usd"
    ) == [expected]


def test_segment_columns_are_configurable(spark):
    polls = [
        *[snapshot("own", 80.0, days_to_departure=None)] * 3,
        snapshot("s", 9.0, carrier="R1"),
    ]
    staged = stage_snapshots(make_input_df(spark, polls))
    baselines = compute_baselines(spark, FARES)
    scores = score_by_segment(staged, baselines, by=["carrier"], min_samples=2)
    assert set(
        collect_sorted_values(scores, "carrier", "baseline_level", "baseline_usd")
    ) == {
        ("Q0", "segment", 80),
        ("R1", "route", 200),
    }


def test_fare_calendar_accounts_for_quarter_lead_time_and_weekend(spark):
    baselines = compute_baselines(spark, FARES[:6])
    calendar = fare_calendar(
        baselines, date(2025, 3, 27), horizon_days=41, step_days=20
    )
    assert collect_sorted_values(calendar, "departure_date", "expected_fare_usd") == [
        (date(2025, 3, 28), Decimal("185.33")),
        (date(2025, 4, 17), Decimal("236.00")),
        (date(2025, 5, 7), Decimal("200.00")),
    ]


@pytest.mark.parametrize("route", [("AAA", "BBB"), ("BBB", "AAA")])
def test_route_search_matches_either_direction(spark, route):
    polls = [
        snapshot("old", 90.0),
        snapshot("latest", 95.0, polled_at=time_at(6), origin="BBB", dest="AAA"),
        snapshot("invalid", 0.0, polled_at=time_at(12)),
        snapshot("elsewhere", 80.0, dest="CCC"),
    ]
    prices = get_current_prices(
        stage_snapshots(make_input_df(spark, polls)),
        compute_baselines(spark, FARES),
        route,
    )
    assert collect_sorted_values(prices, "snapshot_id") == ["latest"]
