"""Test data quality checks and monitors on edge cases missing from the sample tables."""

import math
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from faregauge.operators import data_tests, fare_quality
from faregauge.operators.staging import stage_fares
from tests.support.compare import collect_sorted_values
from tests.support.rows import time_at, fare, make_input_df, snapshot

LOADS = [
    [1.0, 1.0, math.nan],
    [1.0, math.nan, math.nan],
    [math.nan, 1.0, 1.0],
    [math.nan, 1.0, math.nan],
    [1.0, 1.0, None],
]


def get_original_load_times(spark):
    fares = [
        fare(price, loaded_at=time_at(i))
        for i, prices in enumerate(LOADS)
        for price in prices
    ]
    loads = fare_quality.find_duplicate_loads(make_input_df(spark, fares))
    return [
        original
        for _, original in collect_sorted_values(loads, "loaded_at", "repeat_of")
    ]


def test_duplicate_loads_require_same_rows_and_multiplicities(spark):
    assert get_original_load_times(spark) == [None, None, time_at(0), time_at(1), None]


def test_duplicate_load_detection_handles_hash_collisions(spark):
    with patch.object(fare_quality, "row_hash", lambda *_: F.lit(0)):
        assert get_original_load_times(spark) == [
            None,
            None,
            time_at(0),
            time_at(1),
            None,
        ]


def test_uniqueness_check_detects_fare_id_collision_with_null_placeholder(spark):
    staged = stage_fares(
        make_input_df(spark, [fare(5.0, carrier=None), fare(5.0, carrier="_null_")])
    )
    tests = [data_tests.ColumnTest("fares", "fare_id", data_tests.UNIQUE)]
    failures = data_tests.failing_rows({"fares": staged}, tests)
    assert failures.count() == 2
    assert collect_sorted_values(
        data_tests.summarise_column_tests(failures, tests), "failures"
    ) == [1]


def test_uniqueness_check_handles_hash_collisions(spark):
    polls = make_input_df(
        spark,
        [
            snapshot(snapshot_id, 1.0)
            for snapshot_id in ("a", "b", "b", "c", None, None)
        ],
    )
    tests = [data_tests.ColumnTest("polls", "snapshot_id", data_tests.UNIQUE)]
    with patch.object(data_tests, "_value_hash", lambda: F.length("value")):
        failures = data_tests.failing_rows({"polls": polls}, tests)
    assert collect_sorted_values(failures, "value") == ["b", "b"]


@pytest.mark.parametrize(
    ("seconds", "status"),
    [(-1, "error"), (0, "pass"), (21600.9, "pass"), (21601, "warn"), (43201, "error")],
)
def test_freshness_uses_whole_seconds_and_ignores_future_timestamps(
    spark, seconds, status
):
    polls = make_input_df(spark, [snapshot("s", None)])
    as_of = time_at() + timedelta(seconds=seconds)
    result = data_tests.check_freshness(polls, data_tests.SNAPSHOT_FRESHNESS, as_of)
    assert collect_sorted_values(result, "status") == [status]
