"""Tests for the Spark query plan properties that the jobs rely on to scale."""

import re

import pytest

from faregauge.jobs.build import ModelBuild
from faregauge.operators import itineraries, reports, search
from faregauge.operators.baseline_history import build_baseline_states
from faregauge.operators.baselines import (
    is_loaded_since,
    route_baselines,
    trimmed_baselines,
)
from faregauge.operators.staging import clean_fares, stage_fares
from faregauge.operators.watchlist import clean_watches, build_watch_alert_digest
from faregauge.plans.inputs import Inputs
from faregauge.schemas import MARKET
from faregauge.sources.polls import extract_snapshots, find_unreadable_messages
from faregauge.storage import layout
from faregauge.streaming.feeds import read_delivery_stream
from faregauge.streaming.scoring import compute_delivery_scores
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import time_at, fare, make_input_df


@pytest.fixture(scope="module")
def inputs(spark, data_dirs):
    return Inputs(spark, data_dirs["sample"])


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_scan_uses_predicate_pushdown_and_column_pruning(inputs, plan_of):
    plan = plan_of(
        route_baselines(inputs.fares).select(*MARKET, "median_fare_usd"), "formatted"
    )
    assert (
        "GreaterThan(mkt_fare_usd,0.0)" in plan and "GreaterThan(passengers,0)" in plan
    )
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert "carrier" not in columns and "year" not in columns


@pytest.mark.parametrize("operator", [route_baselines, trimmed_baselines])
def test_fares_are_aggregated_by_price_before_market_shuffle(inputs, plan_of, operator):
    market_keys, price_keys = re.findall(
        r"hashpartitioning\((.*)\)", plan_of(operator(inputs.fares))
    )
    assert "fare_usd" in price_keys and "fare_usd" not in market_keys


def test_scoring_broadcasts_small_baselines_without_shuffle(inputs, plan_of):
    plan = plan_of(inputs.scores)
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 0


def test_baselines_over_broadcast_limit_use_salted_join(
    shuffling_spark, inputs, plan_of
):
    scores = Inputs(shuffling_spark, inputs.raw.folder).scores
    assert re.search(r"SortMergeJoin.*_salt", plan_of(scores))
    assert_same_rows(scores, collect_rows(inputs.scores))


def test_top_deals_require_no_shuffle(inputs, plan_of):
    plan = plan_of(reports.get_top_deals(inputs.scores))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_current_prices_apply_window_group_limit_before_shuffle(inputs, plan_of):
    plan = plan_of(search.get_current_prices(inputs.snapshots, inputs.baselines))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_unskewed_itineraries_are_shuffled_once(inputs, plan_of):
    assert (
        count_shuffles(plan_of(itineraries.detect_price_changes(inputs.snapshots))) == 1
    )
    assert (
        count_shuffles(
            plan_of(itineraries.find_deal_episodes(inputs.snapshots, inputs.baselines))
        )
        == 1
    )


def test_each_message_and_offer_is_parsed_once(inputs, plan_of):
    messages = inputs.raw.poll_messages()
    assert plan_of(extract_snapshots(messages)).count("from_json(") == 2
    assert plan_of(find_unreadable_messages(messages)).count("from_json(") == 1


def test_unskewed_fares_are_numbered_in_one_scan_and_one_shuffle(inputs, plan_of):
    plan = plan_of(stage_fares(inputs.raw.fares()))
    assert plan.count("FileScan") == count_shuffles(plan) == 1


def test_skewed_market_with_extreme_fare_adds_no_shuffle(spark, plan_of):
    normal = [fare(100.0, loaded_at=time_at(hour)) for hour in range(3)]
    skewed = [
        fare(9e15 if hour else 1.0, dest="HUB", loaded_at=time_at(hour))
        for hour in range(40)
    ]
    without_skew, with_skew = (
        build_baseline_states(clean_fares(make_input_df(spark, f)))
        for f in (normal, normal + skewed)
    )
    assert count_shuffles(plan_of(with_skew)) == count_shuffles(plan_of(without_skew))


def test_daily_scans_use_partition_pruning(warehouse, plan_of):
    day = time_at().date()
    fares = warehouse.table(layout.FARES).scan()
    polls_plan = plan_of(
        ModelBuild.from_raw_layer(warehouse).polls_of(day), "formatted"
    )
    loads_plan = plan_of(fares.filter(is_loaded_since(fares, day)), "formatted")
    assert re.search(r"PartitionFilters: .*poll_date#\d+ = ", polls_plan)
    assert re.search(r"PartitionFilters: .*load_date#\d+ >= ", loads_plan)
    assert "GreaterThanOrEqual(loaded_at" in loads_plan


def test_stream_uses_salted_join_for_large_baselines(shuffling_spark, inputs, tmp_path):
    baselines = shuffling_spark.read.parquet(*inputs.baselines.inputFiles())
    scores = compute_delivery_scores(
        read_delivery_stream(shuffling_spark, str(tmp_path)), baselines
    )
    assert re.search(
        r"Join .*_salt", scores._jdf.queryExecution().analyzed().toString()
    )


def test_dashboard_metrics_partition_by_price_band(inputs, plan_of):
    plan = plan_of(reports.compute_dashboard_metrics(inputs.scores))
    assert re.search(r"hashpartitioning\(.*_band", plan)
