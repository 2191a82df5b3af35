"""Compare the skew-resistant primitives with reference results, with and without group splitting."""

import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faregauge.primitives.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
    match_keys,
)
from faregauge.primitives.ordered import OrderedGroups, with_row_number
from faregauge.primitives.quantiles import (
    build_cumulative_histogram,
    build_histogram,
    quartiles,
    compute_ratio_medians,
)
from faregauge.storage.scratch import materialize
from tests.support.compare import group_rows, collect_rows, collect_sorted_values
from tests.support.rows import arrow_table, time_at

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


@st.composite
def skewed_rows(draw):
    """Generate one large and two small groups, with a null key, unique times and tied values."""
    rng = draw(st.randoms(use_true_random=True))
    hot_key, *other_keys = draw(st.permutations(["a", "b", None]))
    groups = [hot_key] * draw(st.integers(100, 200)) + rng.choices(other_keys, k=20)
    seconds = rng.sample(range(0, 4000, 10), len(groups))
    max_value = draw(st.sampled_from([1, 5, 1000]))
    return [
        {"g": group, "t": time_at(seconds=second), "v": rng.randint(0, max_value)}
        for group, second in zip(groups, seconds)
    ]


def make_df(spark, rows):
    columns = {"g": "string", "t": "timestamp", "v": "bigint"}
    return spark.createDataFrame(arrow_table(rows, columns))


def reference_quantile(rows, quantile):
    return sorted(row["v"] for row in rows)[math.ceil(quantile * len(rows)) - 1]


@few_examples
@given(rows=skewed_rows())
def test_quartiles_use_nearest_rank_method(spark, rows):
    histogram = build_cumulative_histogram(make_df(spark, rows), ["g"], "v")
    result = histogram.groupBy("g").agg(*quartiles("v", "abc"))
    assert set(collect_sorted_values(result, "g", *"abc")) == {
        (
            *group,
            *[reference_quantile(members, quantile) for quantile in (0.25, 0.5, 0.75)],
        )
        for group, members in group_rows(rows, "g").items()
    }


@few_examples
@given(rows=skewed_rows(), scale=st.sampled_from([-1e-6, 1e-6, 1e9]))
def test_ratio_medians_are_exact_within_and_across_bands(spark, rows, scale):
    ratios = make_df(spark, rows).withColumn("v", F.col("v") * scale)
    result = compute_ratio_medians(build_histogram(ratios, ["g"], "v"), ["g"], "v")
    assert set(collect_sorted_values(result, "g", "n", "median")) == {
        (
            *group,
            len(members),
            reference_quantile([{"v": row["v"] * scale} for row in members], 0.5),
        )
        for group, members in group_rows(rows, "g").items()
    }


@few_examples
@given(rows=skewed_rows())
def test_running_aggregates_are_correct_across_group_splits(spark, rows):
    df = make_df(spark, rows)
    horizon = timedelta(seconds=200)
    groups = OrderedGroups.over_time(df, ["g"], "t")
    assert groups.crowded is not None

    def get_window_values(row, in_window):
        return [
            other["v"]
            for other in rows
            if other["g"] == row["g"] and in_window(other["t"] - row["t"])
        ]

    for row in collect_rows(groups.before(df, ["t"], total=(F.sum, F.col("v")))):
        preceding = get_window_values(row, lambda offset: offset < timedelta(0))
        assert row["total"] == (sum(preceding) if preceding else None)
    for row in collect_rows(groups.after(df, ["t"], high=(F.max, F.col("v")))):
        assert row["high"] == max(
            get_window_values(row, lambda offset: offset > timedelta(0)), default=None
        )
    lookahead_rows = collect_rows(groups.lowest_ahead(df, "t", horizon, "v", "low"))
    assert len(lookahead_rows) == len(rows)
    for row in lookahead_rows:
        assert row["low"] == min(
            get_window_values(row, lambda offset: timedelta(0) < offset <= horizon),
            default=None,
        )


@few_examples
@given(rows=skewed_rows())
def test_row_numbers_are_consecutive_with_many_duplicates(spark, rows):
    numbered = with_row_number(make_df(spark, rows).drop("t"), ["g"], ["v"], "position")
    assert set(collect_sorted_values(numbered, "g", "position", "v")) == {
        (*group, position, value)
        for group, members in group_rows(rows, "g").items()
        for position, value in enumerate(sorted(row["v"] for row in members), start=1)
    }
    assert numbered.count() == len(rows)


@pytest.mark.parametrize(("group_count", "row_count"), [(1, 30), (5000, 50_000)])
def test_small_or_uniform_groups_are_not_split(spark, group_count, row_count):
    df = spark.range(row_count).withColumn("g", F.col("id") % group_count)
    assert OrderedGroups.of(df, ["g"], F.col("id")).crowded is None


def test_shuffled_lookup_join_distributes_hot_key_across_tasks(shuffling_spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    df = shuffling_spark.range(0, 300_000, 1, 12).select(key)
    lookup = shuffling_spark.sql("VALUES (NULL, 'hot'), (1, 'one')").toDF("key", "name")

    joined = lookup_join(df, lookup, ["key"]).withColumn("task", F.spark_partition_id())

    counts = group_rows(collect_rows(joined.groupBy("name", "task").count()), "name")
    totals = {
        name: sum(row["count"] for row in tasks) for (name,), tasks in counts.items()
    }
    assert totals == {"hot": 100_000, "one": 1, None: 199_999}
    assert max(row["count"] for row in counts["hot",]) < 50_000


@pytest.mark.parametrize(("count", "fits"), [(50, True), (500, False)])
def test_broadcast_check_uses_uncompressed_size(spark, count, fits):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "100000")
    df = session.range(0, count, 1, 1).select(F.lit("x" * 1000).alias("text"))
    assert fits_broadcast(materialize(df, "test")) == fits


@pytest.mark.parametrize("sieve_words", [1, 1000])
def test_key_matching_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr("faregauge.primitives.joins._MAX_SIEVE_WORDS", sieve_words)
    left = spark.range(1200).withColumn("key", F.nullif(F.col("id") % 600, F.lit(0)))
    right = left.filter("id % 3 = 0").select(F.col("key").cast("int"))

    matched_ids = collect_sorted_values(match_keys(left, right, ["key"]), "id")
    unmatched_ids = collect_sorted_values(
        match_keys(left, right, ["key"], "left_anti"), "id"
    )

    assert sorted(matched_ids) == list(range(0, 1200, 3))
    assert sorted(matched_ids + unmatched_ids) == list(range(1200))
