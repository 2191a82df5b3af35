"""Test batch job idempotency and recovery: reruns and resumed runs must match one clean run."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from faregauge.jobs import fare_loads, incremental, lookups, snapshot_loads
from faregauge.jobs.build import ModelBuild
from faregauge.jobs.documentation import open_all_relations
from faregauge.jobs.publish import publish_price_drops
from faregauge.jobs.refresh import run_refresh
from faregauge.operators.baseline_history import (
    build_baseline_states,
    build_baseline_versions,
)
from faregauge.operators.baselines import route_baselines
from faregauge.operators.sketches import compute_rolling_baselines
from faregauge.operators.staging import clean_fares
from faregauge.storage import layout
from faregauge.storage.table import Table
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.faults import (
    get_file_mtimes,
    reopen_warehouse,
    stopping_before,
    fail_before_marker,
)
from tests.support.rows import (
    archive,
    time_at,
    delivery,
    fare,
    make_fares_zip,
    make_input_df,
    message,
    offer,
    payload,
    snapshot,
)


def run_build(spark, warehouse, snapshots):
    build = ModelBuild(
        warehouse, make_input_df(spark, [fare(200.0)]), make_input_df(spark, snapshots)
    )
    build.run()
    return build


@pytest.mark.parametrize(
    "marker", ["fares_historical/batches", "fare_load_manifest/batches"]
)
def test_interrupted_file_load_resumes_without_data_loss_or_duplicates(
    spark, warehouse, marker
):
    archives = [
        archive(1, None, file_name="a"),
        archive(2, make_fares_zip(20, 20), file_name="b"),
        archive(3, make_fares_zip(30), file_name="a"),
        archive(4, make_fares_zip(40), file_name="b"),
    ]
    with fail_before_marker(marker):
        fare_loads.load_new_files(warehouse, make_input_df(spark, archives[:2]))

    warehouse = reopen_warehouse(warehouse)
    fare_loads.load_new_files(warehouse, make_input_df(spark, archives))
    mtimes_before = get_file_mtimes(warehouse)
    rerun_result = fare_loads.load_new_files(warehouse, make_input_df(spark, archives))

    assert collect_sorted_values(
        warehouse.table(layout.FARES).read(), "mkt_fare_usd"
    ) == [20, 20, 30]
    statuses = collect_sorted_values(
        warehouse.table(layout.FARE_MANIFEST).read(), "archive_id", "status"
    )
    assert statuses == [(1, "failed"), (2, "loaded"), (3, "loaded"), (4, "skipped")]
    assert rerun_result.rows_loaded == 0 and get_file_mtimes(warehouse) == mtimes_before


def test_refresh_quarters_replaces_only_complete_quarters_and_is_idempotent(
    spark, warehouse
):
    fare_loads.import_fares(
        warehouse, make_input_df(spark, [fare(1.0, quarter=1), fare(2.0)])
    )
    table = warehouse.table(layout.FARES)
    q1_mtimes = get_file_mtimes(table, "quarter=1")
    archives = [
        archive(1, make_fares_zip(10, quarter=1), release_quarter=1),
        archive(2, None, release_quarter=1),
        archive(3, make_fares_zip(20, 21)),
    ]
    for _ in range(2):
        summary_df = fare_loads.refresh_quarters(
            warehouse, make_input_df(spark, archives)
        )
        assert collect_sorted_values(summary_df, "quarter", "outcome") == [
            (1, "failed"),
            (2, "replaced"),
        ]
        assert collect_sorted_values(table.read(), "mkt_fare_usd") == [1, 20, 21]
    assert q1_mtimes and get_file_mtimes(table, "quarter=1") == q1_mtimes
    manifest_df = warehouse.table(layout.FARE_MANIFEST).read().distinct()
    assert collect_sorted_values(
        manifest_df, "archive_id", "status", "rows_loaded"
    ) == [
        (1, "skipped", 0),
        (2, "failed", 0),
        (3, "loaded", 2),
    ]


@pytest.mark.parametrize(("step", "seen"), [("rewrite", [2]), ("_overwrite", [20, 21])])
def test_interrupted_refresh_never_exposes_empty_quarter(spark, warehouse, step, seen):
    fare_loads.import_fares(warehouse, make_input_df(spark, [fare(2.0)]))
    archives_df = make_input_df(spark, [archive(1, make_fares_zip(20, 21))])
    with stopping_before(Table, step, lambda *_: True):
        fare_loads.refresh_quarters(warehouse, archives_df)

    warehouse = reopen_warehouse(warehouse)
    assert (
        collect_sorted_values(warehouse.table(layout.FARES).read(), "mkt_fare_usd")
        == seen
    )
    summary_df = fare_loads.refresh_quarters(warehouse, archives_df)
    assert collect_sorted_values(summary_df, "outcome", "row_count") == [
        ("replaced", 2)
    ]


def test_out_of_range_years_share_partition_but_are_replaced_independently(
    spark, warehouse
):
    fare_loads.import_fares(
        warehouse, make_input_df(spark, [fare(1.0, year=year) for year in range(30)])
    )
    assert len(get_file_mtimes(warehouse.table(layout.FARES))) == 1
    release = archive(1, make_fares_zip(20, year=7), release_year=7)
    fare_loads.refresh_quarters(warehouse, make_input_df(spark, [release]))
    stored_fares = collect_sorted_values(
        warehouse.table(layout.FARES).read(), "year", "mkt_fare_usd"
    )
    assert stored_fares == [(year, 20 if year == 7 else 1) for year in range(30)]


def test_select_releases_rejects_out_of_range_quarters(spark):
    with pytest.raises(ValueError, match="1 to 4"):
        fare_loads.select_releases(
            make_input_df(spark, [archive(1, None)]), 2025, [4, 5]
        )


@pytest.mark.parametrize(
    "marker",
    ["fare_load_manifest/batches", "price_snapshots/batches", "/scores", "/events"],
)
def test_interrupted_refresh_resumes_without_duplicate_appends(
    spark, warehouse, marker
):
    archives_df = make_input_df(
        spark, [archive(1, make_fares_zip(200)), archive(2, None)]
    )
    messages_df = make_input_df(spark, [message(1, payload(offer())), message(2, "")])
    with fail_before_marker(marker):
        run_refresh(warehouse, "march", archives_df, messages_df)

    warehouse = reopen_warehouse(warehouse)
    results_df = run_refresh(warehouse, "march", archives_df, messages_df)

    assert collect_sorted_values(results_df, "passed") == [True] * 9
    assert collect_sorted_values(
        lookups.read_scores(warehouse), "baseline_sample_size"
    ) == [1]
    assert collect_sorted_values(
        warehouse.table(layout.FARE_MANIFEST).read(), "status"
    ) == ["failed", "loaded"]
    assert collect_sorted_values(
        warehouse.table(layout.QUARANTINED_MESSAGES).read(), "message_id"
    ) == [2]
    assert warehouse.table(layout.PRICE_DROP_EVENTS).read().count() == 1


def test_refresh_loads_fares_when_message_load_fails(spark, warehouse):
    archives = [archive(1, make_fares_zip(200))]
    messages = [message(1, payload(offer()))]
    with fail_before_marker("quarantined_messages/batches"):
        run_refresh(
            warehouse,
            "march",
            make_input_df(spark, archives),
            make_input_df(spark, messages),
        )
    assert warehouse.table(layout.FARES).read().count() == 1
    assert lookups.read_baselines(warehouse).isEmpty()


def test_new_session_can_query_test_failures_and_up_to_date_views(spark, warehouse):
    snapshots = [
        snapshot("twice", 90.0),
        snapshot("twice", 95.0),
        snapshot("lost", 9.0, dest="CCC"),
    ]
    fare_loads.import_fares(warehouse, make_input_df(spark, [fare(200.0)]))
    snapshot_loads.load_snapshots(warehouse, make_input_df(spark, snapshots))
    build = ModelBuild.from_raw_layer(warehouse)
    build.run()
    assert sum(collect_sorted_values(build.test(), "failures")) == 3
    snapshot_loads.load_snapshots(
        warehouse, make_input_df(spark, [snapshot("new", 5.0)])
    )

    reopened = reopen_warehouse(warehouse)
    open_all_relations(reopened)

    def query_values(relation, column="snapshot_id"):
        return collect_sorted_values(
            spark.sql(f"SELECT {column} AS id FROM {reopened.name}_{relation}"), "id"
        )

    failures_sql = "analytics.test_failures WHERE model_name = 'deal_scores'"
    assert query_values(
        failures_sql, "get_json_object(failing_row, '$.price_usd')"
    ) == ["9.0", "90.0", "95.0"]
    assert query_values("analytics.deal_scores") == ["lost", "twice", "twice"]
    assert query_values("staged_snapshots") == ["lost", "new", "twice", "twice"]
    assert query_values("staged_fares", "fare_usd") == [200]
    assert spark.catalog.getTable(f"{reopened.name}_analytics.deal_scores").description


def test_rebuild_score_day_rewrites_one_partition_sorted_by_route(spark, warehouse):
    snapshots = [
        snapshot("s", 90.0, dest=dest, polled_at=time_at(hours))
        for hours in (23.9, 24)
        for dest in ("ZZZ", "BBB", "MMM")
    ]
    build = run_build(spark, warehouse, snapshots)
    table = warehouse.table(layout.SCORES)
    day1_mtimes = get_file_mtimes(table, "2025-03-01")
    day2_mtimes = get_file_mtimes(table, "2025-03-02")

    assert build.rebuild_score_day(date(2025, 3, 2)) == 3

    assert table.read().count() == 6
    assert (
        get_file_mtimes(table, "2025-03-01") == day1_mtimes
        and get_file_mtimes(table, "03-02") != day2_mtimes
    )
    for path in get_file_mtimes(table):
        assert pq.ParquetFile(path).read()["route_dest"].to_pylist() == [
            "BBB",
            "MMM",
            "ZZZ",
        ]
    route_scores_df = lookups.read_scores(
        warehouse, last_day=date(2025, 3, 1), route=("MMM", "AAA")
    )
    assert collect_sorted_values(route_scores_df, "polled_at") == [time_at(23.9)]


def test_publish_price_drops_publishes_each_deal_once(spark, warehouse):
    snapshots = [snapshot(None, 90.0), snapshot(None, 90.0), snapshot("mild", 175.0)]
    run_build(spark, warehouse, snapshots)
    scores_df = lookups.read_scores(warehouse)
    for _ in range(2):
        assert collect_sorted_values(
            publish_price_drops(warehouse, scores_df), "price_usd"
        ) == [90, 90]
    assert collect_sorted_values(
        publish_price_drops(warehouse, scores_df, 0.1), "price_usd"
    ) == [90, 90, 175]


def test_late_arriving_duplicate_publishes_separate_event(spark, warehouse):
    run_build(spark, warehouse, [snapshot("a", 90.0)])
    scores_df = lookups.read_scores(warehouse)
    publish_price_drops(warehouse, scores_df)
    assert publish_price_drops(warehouse, scores_df.union(scores_df)).count() == 2


def test_corrections_propagate_to_all_reports_after_interruption_and_rebuild(
    spark, warehouse
):
    build = run_build(spark, warehouse, [snapshot("a", 190.0)])
    deliveries_df = make_input_df(
        spark, [delivery(1, "a", 100.0), delivery(2, "a", 80.0, polled_at=time_at(30))]
    )
    with fail_before_marker("price_drop_events/batches"):
        incremental.update_scores(warehouse, deliveries_df, batches=2)

    for rebuild in (lambda: None, lambda: build.rebuild_score_day(time_at().date())):
        rebuild()
        incremental.update_scores(warehouse, deliveries_df)
        events_df = warehouse.table(layout.PRICE_DROP_EVENTS).read()
        for report_df in (
            lookups.top_deals(warehouse),
            lookups.route_prices(warehouse),
            events_df,
        ):
            assert collect_sorted_values(report_df, "price_usd") == [80]


def test_staging_deduplicates_replays_keeps_late_rows_and_is_idempotent(
    spark, warehouse
):
    deliveries = [
        delivery(1, "a", 90.0),
        delivery(2, "b", 0.0),
        delivery(3, "a", 80.0),
        delivery(4, "b", 70.0, polled_at=time_at(days=-40)),
    ]
    incremental.stage_new_deliveries(warehouse, make_input_df(spark, deliveries[:2]))
    with fail_before_marker("stored_snapshots/batches"):
        incremental.stage_new_deliveries(warehouse, make_input_df(spark, deliveries))
    incremental.stage_new_deliveries(warehouse, make_input_df(spark, deliveries))
    mtimes_before = get_file_mtimes(warehouse)
    incremental.stage_new_deliveries(warehouse, make_input_df(spark, deliveries))

    assert collect_sorted_values(
        warehouse.table(layout.STAGED_SNAPSHOTS).read(), "delivery_id"
    ) == [1, 4]
    assert get_file_mtimes(warehouse) == mtimes_before


def test_merge_scores_handles_out_of_order_and_replayed_batches(spark, warehouse):
    baselines_df = route_baselines(clean_fares(make_input_df(spark, [fare(200.0)])))
    older_batch = [delivery(1, "a", 90.0), delivery(2, "b", 91.0)]
    newer_batch = [
        delivery(3, "a", 92.0, polled_at=time_at(48)),
        delivery(4, "b", 0.0),
        delivery(5, None, 9.0),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        incremental.merge_scores(warehouse, make_input_df(spark, batch), baselines_df)
    merged_df = warehouse.table(layout.SCORES).read()
    assert collect_sorted_values(merged_df, "snapshot_id", "delivery_id") == [
        ("a", 3),
        ("b", 2),
    ]


def test_update_baselines_is_idempotent(spark, warehouse):
    old_fares = [fare(100.0), fare(100.0, quarter=1)]
    new_fares = [
        fare(50.0, loaded_at=time_at()),
        fare(70.0, quarter=None, loaded_at=time_at()),
    ]
    table = warehouse.table(layout.BASELINES)
    table.replace(route_baselines(clean_fares(make_input_df(spark, old_fares))))
    q1_mtimes = get_file_mtimes(table, "quarter_bucket=1")
    for _ in range(2):
        incremental.update_baselines(
            warehouse, make_input_df(spark, old_fares + new_fares), time_at().date()
        )
        changes_df = incremental.baselines_with_changes(warehouse, time_at().date())
        assert collect_sorted_values(
            changes_df, "change_kind", "previous_median_usd", "median_fare_usd"
        ) == [
            ("added", None, 70),
            ("untouched", 100, 100),
            ("updated", 100, 50),
        ]
    assert get_file_mtimes(table, "quarter_bucket=1") == q1_mtimes


def test_incremental_baseline_history_matches_full_build(spark, warehouse):
    prices = [[100.0], [100.0], [300.0] * 2, [100.0] * 9]
    loads = [
        [fare(price, loaded_at=time_at(i)) for price in load]
        for i, load in enumerate(prices)
    ]
    table = warehouse.table(layout.BASELINE_HISTORY)
    for load_count in (2, 3, 4):
        fares_df = make_input_df(spark, sum(loads[:load_count], []))
        incremental.update_baseline_history(warehouse, fares_df)
    mtimes_before = get_file_mtimes(table)
    incremental.update_baseline_history(warehouse, fares_df)

    assert get_file_mtimes(table) == mtimes_before
    version_end_times = collect_sorted_values(
        table.read(), "version_number", "valid_to"
    )
    assert version_end_times == [(1, time_at(2)), (2, time_at(3)), (3, None)]
    states_df = build_baseline_states(clean_fares(fares_df))
    assert_same_rows(table.read(), collect_rows(build_baseline_versions(states_df)))


def test_loads_applied_out_of_timestamp_order_match_full_build(spark, warehouse):
    newer_load = [fare(100.0, loaded_at=time_at(days=9))]
    older_loads = [
        [fare(50.0, loaded_at=time_at(days=1))],
        [fare(70.0, quarter=1, loaded_at=time_at(days=2))],
    ]
    for loads in ([newer_load], older_loads):
        for load in loads:
            fare_loads.import_fares(warehouse, make_input_df(spark, load))
        incremental.apply_new_loads(warehouse)

    fares_df = clean_fares(warehouse.table(layout.FARES).read())
    assert_same_rows(
        lookups.read_baselines(warehouse), collect_rows(route_baselines(fares_df))
    )
    history_df = warehouse.table(layout.BASELINE_HISTORY).read()
    assert_same_rows(
        history_df,
        collect_rows(build_baseline_versions(build_baseline_states(fares_df))),
    )


def test_rolling_baseline_update_requires_only_new_year_of_fares(spark, warehouse):
    incremental.update_fare_summaries(
        warehouse, make_input_df(spark, [fare(10.0, year=2024, quarter=4)])
    )
    incremental.update_fare_summaries(
        warehouse, make_input_df(spark, [fare(30.0)]), years=[2025]
    )
    rolling_df = compute_rolling_baselines(
        warehouse.table(layout.FARE_SUMMARIES).read()
    )
    quartiles = collect_sorted_values(
        rolling_df, "year", "p25_fare_usd", "p75_fare_usd"
    )
    assert quartiles == [(2024, 10, 10), (2025, 10, 30)]
