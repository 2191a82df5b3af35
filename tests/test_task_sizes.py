"""Tests that task count, not task size, grows with input, regardless of session partition count."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from faregauge.models import drop_prediction
from faregauge.operators import data_tests, itineraries
from faregauge.operators.staging import stage_fares, stage_snapshots
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.rows import time_at, fare, make_input_df, snapshot
from tests.support.tasks import max_partition_rows, max_stage_tasks


def make_daily_polls(spark, counts):
    """Build synthetic daily snapshots, with ``counts[i]`` polls for itinerary ``i``."""
    rows = [
        snapshot(
            None, 100.0 + day * 7 % 30, carrier=f"Q{i}", polled_at=time_at(days=day)
        )
        for i, count in enumerate(counts)
        for day in range(count)
    ]
    return stage_snapshots(make_input_df(spark, rows))


def test_observation_labelling_bounds_partition_size(spark, small_task_spark):
    expected_df, labelled_df = (
        drop_prediction.build_labelled_observations(
            make_daily_polls(session, [4] * 600), Decimal("0.05"), timedelta(3)
        )
        for session in (spark, small_task_spark)
    )
    assert max_partition_rows(labelled_df) < 150
    assert_same_rows(
        labelled_df.drop("features"), collect_rows(expected_df.drop("features"))
    )


def test_large_itinerary_is_split_despite_small_share_of_table(spark, small_task_spark):
    counts = [4] * 540 + [240]
    unsplit_df, split_df = (
        drop_prediction.build_labelled_observations(
            make_daily_polls(session, counts), Decimal("0.05"), timedelta(3)
        )
        for session in (spark, small_task_spark)
    )
    assert (
        itineraries.group_by_itinerary(make_daily_polls(spark, counts)).crowded is None
    )
    assert max_partition_rows(split_df) < 150
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect())


def test_drop_prediction_task_count_scales_with_input(small_task_spark):
    snapshots_df = make_daily_polls(small_task_spark, [4] * 600)
    predictions = []

    def predict():
        predictions.extend(
            drop_prediction.predict_drops(
                snapshots_df, F.lit(time_at(days=7))
            ).collect()
        )

    assert max_stage_tasks(small_task_spark, predict) >= 24
    assert len(predictions) == 3 * 600


@pytest.mark.parametrize(
    ("copies", "sizes"), [(2, None), (2, {"ids": 2400}), (800, None)]
)
def test_uniqueness_check_task_count_scales_with_input(small_task_spark, copies, sizes):
    ids_df = small_task_spark.range(1, 2401).select(
        F.greatest("id", F.lit(copies)).alias("id")
    )
    tests = [data_tests.ColumnTest("ids", "id", data_tests.UNIQUE)]
    duplicate_ids = []

    def run_tests():
        duplicate_ids.extend(
            collect_sorted_values(
                data_tests.failing_rows({"ids": ids_df}, tests, sizes), "value"
            )
        )

    assert max_stage_tasks(small_task_spark, run_tests) >= 24
    assert duplicate_ids == [str(copies)] * copies


def test_fare_id_assignment_bounds_partition_size(spark, small_task_spark):
    fares = [fare(100.0 + i, carrier=f"Q{i % 600}") for i in range(2400)]
    staged_df = stage_fares(make_input_df(small_task_spark, fares))
    assert max_partition_rows(staged_df.filter(F.col("fare_id") != "")) < 200
    assert_same_rows(staged_df, collect_rows(stage_fares(make_input_df(spark, fares))))


@pytest.mark.parametrize(
    "counts", [[4] * 600, [4] * 400 + [800]], ids=["even", "crowded"]
)
def test_price_change_detection_bounds_partition_size(spark, small_task_spark, counts):
    changes_df = itineraries.detect_price_changes(
        make_daily_polls(small_task_spark, counts)
    )
    assert max_partition_rows(changes_df) < 150
    assert_same_rows(
        changes_df,
        collect_rows(itineraries.detect_price_changes(make_daily_polls(spark, counts))),
    )


@pytest.mark.parametrize("repeats", [0, 600])
def test_skewed_itinerary_aggregation_bounds_partition_size(small_task_spark, repeats):
    rows = [
        snapshot(None, 100.0 + hour, polled_at=time_at(hour)) for hour in range(1200)
    ]
    rows += [snapshot(None, 101.0 + i, polled_at=time_at(0)) for i in range(repeats)]
    snapshots_df = stage_snapshots(make_input_df(small_task_spark, rows))

    observations_df = itineraries.aggregate_observations(
        itineraries.group_by_itinerary(snapshots_df), snapshots_df
    )

    assert max_partition_rows(observations_df) < 150
    assert sorted(collect_sorted_values(observations_df, "price_usd")) == list(
        range(100, 1300)
    )
