"""Tests for watch intervals: inclusive start, exclusive end, and no double counting of overlaps."""

from collections import Counter

import pytest

from faregauge.operators import watchlist
from faregauge.operators.baselines import route_baselines
from faregauge.operators.scoring import score_deals
from faregauge.operators.staging import clean_fares, stage_snapshots
from faregauge.primitives.as_of import SHORT_TIMELINE_LIMIT
from tests.support.compare import collect_sorted_values
from tests.support.rows import time_at, fare, make_input_df, snapshot, watch

WATCHES = [
    watch(1, time_at(1), time_at(3)),
    watch(2, time_at(2), time_at(4)),
    watch(3, time_at(4), time_at(5)),
    watch(4, time_at(7), time_at(6)),
    watch(5, time_at(8), None),
    watch(6, time_at(0), None, dest=None),
]


def make_clean_watches(spark, rows):
    return watchlist.clean_watches(make_input_df(spark, rows))


def test_overlapping_and_adjacent_watches_are_merged(spark):
    timeline_df = watchlist.build_watch_timeline(make_clean_watches(spark, WATCHES))
    transitions = collect_sorted_values(timeline_df, "since", "is_watched")
    assert transitions == [(time_at(1), True), (time_at(5), False), (time_at(8), True)]


@pytest.mark.parametrize(
    "old_watches", [0, SHORT_TIMELINE_LIMIT], ids=["looked up", "swept"]
)
def test_watch_filter_preserves_duplicates_without_fan_out(spark, old_watches):
    polls = [
        snapshot("s", 9.0, polled_at=time_at(hour))
        for hour in (0, 1, 2, 2, 4, 5, 6.5, 8, 900)
    ]
    expired_watches = [
        watch(-day, time_at(-2, days=-day), time_at(-1, days=-day))
        for day in range(old_watches)
    ]
    watches_df = make_clean_watches(spark, WATCHES + expired_watches)
    watched_df = watchlist.filter_watched_snapshots(
        stage_snapshots(make_input_df(spark, polls)), watches_df
    )
    assert collect_sorted_values(watched_df, "polled_at") == [
        time_at(hour) for hour in (1, 2, 2, 4, 8, 900)
    ]


def test_digest_has_microsecond_precision_at_every_bucket_size(spark):
    bucket_sizes_us = [1, 100, 10**4, 10**6, 60 * 10**6, 3600 * 10**6, 86400 * 10**6]
    offsets = {
        offset
        for size in bucket_sizes_us
        for offset in (-size, 1 - size, size, size + 1)
    }
    timestamps = [time_at(microseconds=offset) for offset in sorted(offsets)]
    intervals = [
        (start, end) for start in timestamps for end in timestamps if start < end
    ]
    snapshots_df = stage_snapshots(
        make_input_df(spark, [snapshot("s", 9.0, polled_at=t) for t in timestamps])
    )
    scores_df = score_deals(
        snapshots_df, route_baselines(clean_fares(make_input_df(spark, [fare(200.0)])))
    )
    watches_df = make_clean_watches(
        spark,
        [watch(watch_id, *interval) for watch_id, interval in enumerate(intervals)],
    )

    digest_df = watchlist.build_watch_alert_digest(scores_df, watches_df)

    expected = Counter(
        (watch_id, timestamp.date())
        for watch_id, (start, end) in enumerate(intervals)
        for timestamp in timestamps
        if start <= timestamp < end
    )
    actual = collect_sorted_values(digest_df, "watch_id", "alert_date", "deal_count")
    assert actual == sorted(
        (*digest_key, count) for digest_key, count in expected.items()
    )
