"""End-to-end CLI tests, from loading an empty warehouse to generating reports."""

import pytest

from faregauge.cli import main
from faregauge.cli.commands import FAILURE, SUCCESS
from faregauge.storage import layout
from tests.support.awkward import write_tables
from tests.support.compare import collect_sorted_values
from tests.support.rows import (
    archive,
    time_at,
    delivery,
    make_fares_zip,
    message,
    offer,
    payload,
    snapshot,
    watch,
)


@pytest.fixture
def landed(tmp_path):
    tables = {
        "fare_archives": [
            archive(1, make_fares_zip(*[200] * 101)),
            archive(2, None, release_quarter=3),
            archive(3, make_fares_zip(50, year=2024), release_year=2024),
        ],
        "price_snapshots": [snapshot("s", 100.0)],
        "poll_messages": [message(1, payload(offer()))],
        "snapshot_deliveries": [delivery(1, "d", 90.0)],
        "route_watchlist": [watch(1, time_at(-1), None)],
    }
    write_tables(tmp_path, tables)
    return {name: str(tmp_path / f"{name}.parquet") for name in tables}


@pytest.fixture
def run(spark, warehouse):
    def run_command(command, *options):
        return main(
            [command, warehouse.root, *options, "--name", warehouse.name], spark
        )

    return run_command


def test_load_fares_completes_then_returns_failure_if_any_archive_fails(
    run, landed, capsys
):
    load_args = ("load-fares", "--archives", landed["fare_archives"], "--year", "2025")
    assert run(*load_args, "--quarters", "1", "2") == SUCCESS
    assert run(*load_args) == FAILURE
    assert capsys.readouterr().out.splitlines() == [
        "101 rows loaded, 0 archives failed",
        "101 rows loaded, 1 archives failed",
    ]
    with pytest.raises(SystemExit):
        run(*load_args, "--quarters", "5")


def test_loading_zip_files_from_directory_is_idempotent(run, tmp_path, capsys):
    (tmp_path / "sample_2025_2.zip").write_bytes(make_fares_zip(5, 6))
    load_args = ("load-new-files", "--zip-files", "--archives", str(tmp_path))
    assert [run(*load_args), run(*load_args)] == [SUCCESS] * 2
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "2",
        "0",
    ]


def test_data_tests_fail_after_duplicate_load_and_pass_after_replace(
    run, landed, capsys
):
    load_args = ("load-snapshots", "--snapshots", landed["price_snapshots"])
    run("load-fares", "--archives", landed["fare_archives"], "--year", "2025")
    assert [run(*load_args), run(*load_args), run("build"), run("test")] == [
        SUCCESS
    ] * 3 + [FAILURE]
    run(*load_args, "--mode", "replace")
    assert [run("build", "--model", "deal_scores"), run("test")] == [SUCCESS] * 2

    capsys.readouterr()
    for report in ("top-deals", "top-baselines", "top-routes"):
        assert run(report, "--count", "1") == SUCCESS
    stdout = capsys.readouterr().out
    assert (
        "50.0%" in stdout
        and "AAA-BBB Q2: $200 (p25: $200, p75: $200) | 101 samples" in stdout
    )


def test_remaining_commands_run_on_refreshed_warehouse(
    run, landed, spark, warehouse, tmp_path
):
    archive_args = ("--archives", landed["fare_archives"])
    messages_path = landed["poll_messages"]
    assert (
        run("refresh", *archive_args, "--messages", messages_path, "--run-id", "1")
        == SUCCESS
    )
    assert run("check-relationship") == SUCCESS
    assert [run("check-quartiles"), run("check-quartiles", "--allow-ties")] == [
        FAILURE,
        SUCCESS,
    ]
    freshness_args = ("check-freshness", "--as-of", time_at(13).isoformat())
    assert [
        run(*freshness_args),
        run(*freshness_args, "--snapshot-limits", "6", "13"),
    ] == [FAILURE, SUCCESS]
    assert run("refresh-quarters", *archive_args) == FAILURE

    run("update-baselines")
    run("stage-deliveries", "--deliveries", landed["snapshot_deliveries"])
    run("merge-deliveries", "--deliveries", landed["snapshot_deliveries"])
    run("publish", "--watchlist", landed["route_watchlist"])
    run("publish-baselines")
    run("alert-worker")
    for spec in (layout.BASELINE_HISTORY, layout.OUTBOX):
        assert not warehouse.table(spec).read().isEmpty()
    assert collect_sorted_values(
        warehouse.table(layout.STAGED_SNAPSHOTS).read(), "delivery_id"
    ) == [None, 1]
    assert [run("compact"), run("expire", "--keep-days", "1"), run("catalog")] == [
        SUCCESS
    ] * 3
    assert run("sql", f"SELECT count(*) FROM {warehouse.name}_staged_fares") == SUCCESS
    run("check-quartiles", "--output", str(tmp_path / "violations"))
    assert spark.read.parquet(str(tmp_path / "violations")).count() == 1

    prices_path = str(tmp_path / "prices")
    calendar_path = str(tmp_path / "calendar")
    run("search", "BBB", "AAA", "--output", prices_path)
    run(
        "calendar",
        "--as-of",
        "2025-04-01",
        "--step-days",
        "10",
        "--output",
        calendar_path,
    )
    assert collect_sorted_values(
        spark.read.parquet(prices_path), "price_usd", "is_deal"
    ) == [(90, True)]
    assert collect_sorted_values(
        spark.read.parquet(calendar_path), "days_to_departure"
    ) == [1, 11, 21]


@pytest.mark.usefixtures("landed")
def test_run_executes_plan_on_input_directory(spark, tmp_path, capsys):
    assert main(["run", "staged_snapshots", str(tmp_path)], spark) == SUCCESS
    assert "100.00" in capsys.readouterr().out
