"""Tests that streaming jobs produce correct output when restarted after a micro-batch failure."""

import os

import pyarrow.parquet as pq
import pytest

from faregauge.operators.baselines import route_baselines
from faregauge.operators.staging import clean_fares
from faregauge.storage import layout
from faregauge.storage.table import Table
from faregauge.streaming.alerts import build_alert_writer
from faregauge.streaming.feeds import run_available_now
from faregauge.streaming.jobs import build_stream_job
from faregauge.streaming.scoring import publish_baseline_version
from tests.support.compare import collect_sorted_values
from tests.support.faults import (
    get_file_mtimes,
    reopen_warehouse,
    stopping_before,
    fail_before_marker,
)
from tests.support.rows import (
    time_at,
    delivery,
    fare,
    make_input_df,
    message,
    offer,
    payload,
)


class StreamHarness:
    """Run streaming jobs against an inbox and a warehouse seeded with one baseline (median 200)."""

    def __init__(self, warehouse, inbox):
        self.warehouse, self.inbox = warehouse, str(inbox)
        warehouse.table(layout.BASELINES).replace(self.baselines(200.0))

    def baselines(self, median):
        return route_baselines(
            clean_fares(make_input_df(self.warehouse.spark, [fare(median)]))
        )

    def land(self, *rows):
        make_input_df(self.warehouse.spark, rows).write.mode("append").parquet(
            self.inbox
        )

    def run(self, job_name, *rows):
        """Write rows to the inbox, reopen the warehouse to simulate a restart, and run the job."""
        if rows:
            self.land(*rows)
        self.warehouse = reopen_warehouse(self.warehouse)
        run_available_now(build_stream_job(job_name, self.warehouse, self.inbox))

    def stored(self, spec, *columns):
        return collect_sorted_values(self.warehouse.table(spec).read(), *columns)


@pytest.fixture
def feed(warehouse, tmp_path):
    return StreamHarness(warehouse, tmp_path / "inbox")


def test_redelivered_offers_are_deduplicated(feed):
    original = payload(offer())
    corrected = payload(offer(price_usd=80))
    feed.run("polls", message(1, original))
    with fail_before_marker("price_snapshots/batches"):
        feed.run(
            "polls",
            message(2, original),
            message(3, corrected),
            message(4, original[:20]),
        )
    feed.run("polls", message(5, corrected))

    assert feed.stored(layout.SNAPSHOTS, "price_usd") == [80, 99.5]
    assert feed.stored(layout.QUARANTINED_MESSAGES, "message_id") == [4]


def test_deliveries_are_scored_exactly_once_across_runs(feed):
    feed.run("scores", delivery(1, "a", 100.0, polled_at=time_at(500)))
    feed.run("scores")
    feed.run("scores", delivery(2, "weeks late", 150.0))

    assert feed.stored(layout.DELIVERY_SCORES, "delivery_id", "deal_score") == [
        (1, 0.5),
        (2, 0.25),
    ]


def test_file_with_old_mtime_is_scored_and_sorted_by_route(feed, tmp_path):
    feed.run("scores", delivery(1, "a", 100.0))
    feed.land(delivery(2, "b", 100.0, dest="ZZZ"), delivery(3, "c", 100.0))
    for path in (tmp_path / "inbox").glob("*.parquet"):
        os.utime(path, (86_400, 86_400))
    feed.run("scores")

    files = get_file_mtimes(feed.warehouse.table(layout.DELIVERY_SCORES))
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["delivery_id"].to_pylist() for path in files
    )
    assert ids_per_file == [[1], [3, 2]]


def test_price_drop_detection_continues_while_alert_writer_is_down(feed):
    feed.run("price-drops", delivery(1, "a", 100.0), delivery(2, "b", 199.0))
    with fail_before_marker("alerts/batches"):
        run_available_now(build_alert_writer(feed.warehouse))
    feed.run("price-drops", delivery(3, "a", 90.0), delivery(4, "b", 90.0))
    assert feed.stored(layout.DELIVERY_EVENTS, "delivery_id") == [1, 3, 4]
    assert feed.stored(layout.ALERTS, "delivery_id") == []

    run_available_now(build_alert_writer(feed.warehouse))

    assert feed.stored(layout.ALERTS, "snapshot_id", "delivery_id") == [
        ("a", 1),
        ("b", 4),
    ]


def test_price_history_deduplicates_replays_and_stores_late_rows_separately(feed):
    feed.run("price-history", delivery(1, "a", 100.0))
    on_time = delivery(3, "b", 300.0)
    late = delivery(4, "c", 1.0, received_at=time_at(6, seconds=1))
    with fail_before_marker("/staged"):
        feed.run(
            "price-history",
            delivery(2, "a", 100.0, received_at=time_at(6)),
            on_time,
            late,
        )
    feed.run("price-history")

    assert feed.stored(layout.PRICE_HISTORY, "snapshot_count", "high_price_usd") == [
        (2, 300)
    ]
    assert feed.stored(layout.LATE_DELIVERIES, "delivery_id") == [4]


def test_current_prices_apply_corrections_and_ignore_stale_polls(feed):
    feed.run("current-prices", delivery(1, "a", 100.0, polled_at=time_at(6)))
    with fail_before_marker("/published"):
        feed.run("current-prices", delivery(2, "a", 110.0, polled_at=time_at(6)))
    feed.run("current-prices", delivery(3, "older", 50.0))

    assert feed.stored(layout.CURRENT_PRICES, "delivery_id", "price_usd") == [(2, 110)]


@pytest.mark.parametrize(
    "marker", ["threshold_crossings/batches", "/staged", "/published"]
)
def test_crossings_alternate_across_restarts(feed, marker):
    prices = [100.0, 110.0, 190.0, 195.0, 120.0]
    polls = [
        delivery(i, "s", price, polled_at=time_at(6 * i))
        for i, price in enumerate(prices)
    ]
    feed.run("crossings", polls[0])
    with fail_before_marker(marker):
        feed.run("crossings", *polls[1:3])
    feed.run("crossings", *polls[3:])

    crossings = feed.stored(layout.THRESHOLD_CROSSINGS, "delivery_id", "crossing")
    assert crossings == [(0, "opened"), (2, "closed"), (4, "opened")]


def test_late_observation_confirms_previous_day_and_is_confirmed_by_next_day(feed):
    first_day, third_day, second_day = (
        delivery(i, "s", 90.0, polled_at=time_at(hours))
        for i, hours in enumerate((6, 54, 30))
    )
    feed.run("confirmed-deals", first_day, third_day)
    assert feed.stored(layout.CONFIRMED_DEALS, "polled_at") == []
    with fail_before_marker("/staged"):
        feed.run("confirmed-deals", second_day)
    feed.run("confirmed-deals")

    confirmed = feed.stored(layout.CONFIRMED_DEALS, "polled_at", "confirmed_at")
    assert confirmed == [(time_at(6), time_at(30)), (time_at(30), time_at(54))]


def test_feed_metrics_recover_after_failed_write(feed):
    feed.run("feed-health", delivery(1, "a", 100.0))
    with stopping_before(Table, "replace", lambda *_: True):
        feed.run(
            "feed-health",
            delivery(2, "b", 0.0, polled_at=time_at(-7), received_at=time_at(1)),
        )
    feed.run("feed-health")

    counts = feed.stored(
        layout.FEED_METRICS, "delivery_count", "invalid_count", "late_count"
    )
    assert counts == [(2, 1, 1)] * 4


def test_running_stream_uses_only_committed_baseline_versions(feed):
    publish_baseline_version(feed.warehouse, feed.baselines(200.0))
    feed.land(delivery(1, "a", 100.0))
    query = build_stream_job("versioned-scores", feed.warehouse, feed.inbox).start()
    try:
        with fail_before_marker("baseline_versions/batches"):
            publish_baseline_version(feed.warehouse, feed.baselines(999.0))
        feed.land(delivery(2, "b", 100.0))
        query.processAllAvailable()
        publish_baseline_version(feed.warehouse, feed.baselines(400.0))
        feed.land(delivery(3, "c", 100.0))
        query.processAllAvailable()
    finally:
        query.stop()

    scores = feed.stored(
        layout.VERSIONED_SCORES, "baseline_version", "baseline_median_usd"
    )
    assert scores == [(1, 200), (1, 200), (2, 400)]
