"""Tests for snapshot compaction and expiry, including reruns and recovery from interruption."""

from collections import Counter

import pytest

from faregauge.jobs import maintenance
from faregauge.jobs.snapshot_loads import load_snapshots
from faregauge.schemas import RAW_FARES, RAW_SNAPSHOTS
from faregauge.storage import layout
from faregauge.storage.table import Table
from tests.support.compare import (
    assert_same_rows,
    run_sql_file,
    collect_sorted_values,
)
from tests.support.faults import (
    get_file_mtimes,
    reopen_warehouse,
    stopping_before,
    fail_before_marker,
)
from tests.support.rows import time_at, make_input_df, snapshot


def append(warehouse, price, days, batch=None):
    polls = [snapshot("s", price, polled_at=time_at(days=day)) for day in days]
    return load_snapshots(warehouse, make_input_df(warehouse.spark, polls), batch=batch)


def stored_prices(warehouse):
    return Counter(
        collect_sorted_values(warehouse.table(layout.SNAPSHOTS).read(), "price_usd")
    )


def test_compact_snapshots(found, data_dir):
    stored_rows = [{name: row[name] for name in RAW_SNAPSHOTS} for row in found]
    assert_same_rows(stored_rows, run_sql_file(data_dir, "load_snapshots"))
    latest_poll_date = max(row["poll_date"] for row in found)
    for row in found:
        assert row["is_closed"] == (row["polled_at"].date() < latest_poll_date)
        assert row["files_after"] == (1 if row["is_closed"] else row["files_before"])
    assert any(row["files_after"] < row["files_before"] for row in found)


def test_interrupted_compaction_preserves_existing_and_late_rows(warehouse):
    append(warehouse, 1.0, [0, 0, 1, 2], "first")
    append(warehouse, 2.0, [0, 2])
    table = warehouse.table(layout.SNAPSHOTS)
    untouched_mtimes = get_file_mtimes(table, "03-02") | get_file_mtimes(table, "03-03")
    with stopping_before(Table, "_overwrite", lambda *_: True):
        maintenance.compact_snapshots(warehouse)

    warehouse = reopen_warehouse(warehouse)
    assert stored_prices(warehouse) == {1: 4, 2: 2}
    assert [append(warehouse, 1.0, [0], "first"), append(warehouse, 3.0, [0])] == [0, 1]
    assert maintenance.compact_snapshots(warehouse, file_rows=2) == 0
    assert [maintenance.compact_snapshots(warehouse) for _ in range(2)] == [1, 0]

    assert stored_prices(warehouse) == {1: 4, 2: 2, 3: 1}
    assert (
        len(get_file_mtimes(table, "03-01")) == 1
        and untouched_mtimes.items() <= get_file_mtimes(table).items()
    )


@pytest.mark.parametrize(
    "stop",
    [
        lambda: fail_before_marker("expired_prices/batches"),
        lambda: stopping_before(
            Table, "clear", lambda _, partition: partition["poll_date"] == "2025-03-02"
        ),
    ],
)
def test_interrupted_expiry_counts_existing_and_late_rows_exactly_once(warehouse, stop):
    append(warehouse, 10.0, [0, 1, 1, 2, 3])
    retained_mtimes = get_file_mtimes(warehouse.table(layout.SNAPSHOTS), "03-03")
    with stop():
        maintenance.expire_snapshots(warehouse, keep_days=2)

    warehouse = reopen_warehouse(warehouse)
    assert (
        sum(
            collect_sorted_values(maintenance.daily_prices(warehouse), "snapshot_count")
        )
        == 5
    )
    append(warehouse, 40.0, [1])
    assert maintenance.expire_snapshots(warehouse, keep_days=2) >= 3
    assert maintenance.expire_snapshots(warehouse, keep_days=2) == 0

    prices = maintenance.daily_prices(warehouse)
    daily_rows = collect_sorted_values(
        prices, "poll_date", "stored_as", "mean_price_usd"
    )
    assert [row[1:] for row in daily_rows] == [
        ("summary", 10),
        ("summary", 20),
        ("raw", 10),
        ("raw", 10),
    ]
    assert stored_prices(warehouse) == {10: 2}
    assert (
        get_file_mtimes(warehouse.table(layout.SNAPSHOTS), "03-03") == retained_mtimes
    )
