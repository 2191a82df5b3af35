"""CLI command handlers. Each takes the parsed arguments, with the session in ``args.spark``."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faregauge import schemas
from faregauge.jobs import (
    checks,
    fare_loads,
    incremental,
    lookups,
    maintenance,
    snapshot_loads,
)
from faregauge.jobs.build import ModelBuild
from faregauge.jobs.documentation import describe_warehouse, open_all_relations
from faregauge.jobs.publish import (
    publish_dashboard,
    publish_digest,
    publish_price_drops,
)
from faregauge.jobs.refresh import run_refresh
from faregauge.operators import data_tests
from faregauge.operators.booking import fare_calendar
from faregauge.plans.catalog import PLANS
from faregauge.sources.archives import read_archive_files
from faregauge.sources.landing import read_parquet
from faregauge.storage import layout
from faregauge.storage.warehouse import Warehouse
from faregauge.streaming.alerts import build_alert_writer
from faregauge.streaming.feeds import run_available_now
from faregauge.streaming.jobs import build_stream_job
from faregauge.streaming.scoring import publish_baseline_version

SUCCESS, FAILURE = 0, 1

_PREVIEW_ROWS = 50
_CATALOG_ROWS = 1000


def load_fares(args: Namespace) -> int:
    """Append the archives for the selected quarters to the raw fare table."""
    archives = fare_loads.select_releases(
        _read_archives(args), args.year, args.quarters
    )
    return _report_load(fare_loads.load_archives(_get_warehouse(args), archives))


def load_new_files(args: Namespace) -> int:
    """Append each archive file that has not been loaded yet."""
    return _report_load(
        fare_loads.load_new_files(_get_warehouse(args), _read_archives(args))
    )


def refresh_quarters(args: Namespace) -> int:
    """Replace quarters that have a complete new release and rebuild their seasonal baselines."""
    warehouse = _get_warehouse(args)
    quarters = fare_loads.refresh_quarters(warehouse, _read_archives(args))
    incremental.rebuild_seasons(warehouse, quarters)
    _show(quarters.orderBy(F.desc("year"), F.desc("quarter")))
    return _exit_code(quarters.filter(F.col("outcome") == "failed").isEmpty())


def import_fares(args: Namespace) -> None:
    """Append fares that already match the raw schema."""
    fares = read_parquet(args.spark, args.fares, schemas.RAW_FARES)
    print(f"{fare_loads.import_fares(_get_warehouse(args), fares)} rows written")


def load_snapshots(args: Namespace) -> None:
    """Write polled prices to the raw snapshot table."""
    snapshots = read_parquet(args.spark, args.snapshots, schemas.RAW_SNAPSHOTS)
    print(
        f"{snapshot_loads.load_snapshots(_get_warehouse(args), snapshots, args.mode)} rows written"
    )


def load_polls(args: Namespace) -> None:
    """Append the offers in poll responses to the raw snapshot table."""
    print(
        f"{snapshot_loads.load_poll_messages(_get_warehouse(args), _read_messages(args))} rows written"
    )


def compact(args: Namespace) -> None:
    """Compact small files in the raw snapshot table's closed daily partitions."""
    print(
        f"{maintenance.compact_snapshots(_get_warehouse(args), args.file_rows)} days compacted"
    )


def expire(args: Namespace) -> None:
    """Roll up expired raw snapshots into daily price summaries."""
    print(
        f"{maintenance.expire_snapshots(_get_warehouse(args), args.keep_days)} rows removed"
    )


def build(args: Namespace) -> None:
    """Rebuild all models, or only the selected one."""
    ModelBuild.from_raw_layer(_get_warehouse(args), args.exact, args.threshold).run(
        args.model
    )


def test(args: Namespace) -> int:
    """Run the not-null and uniqueness tests on the built models."""
    return _report_tests(ModelBuild.from_raw_layer(_get_warehouse(args)).test())


def refresh(args: Namespace) -> int:
    """Load both sources, rebuild, test and publish. Resumes an interrupted run with the same id."""
    sources = _read_archives(args), _read_messages(args)
    return _report_tests(
        run_refresh(
            _get_warehouse(args), args.run_id, *sources, args.exact, args.threshold
        )
    )


def update_baselines(args: Namespace) -> None:
    """Incrementally update the baselines and their history with loads since the last run."""
    incremental.apply_new_loads(_get_warehouse(args))


def stage_deliveries(args: Namespace) -> None:
    """Append deliveries with new snapshot ids to the staged snapshot table."""
    incremental.stage_new_deliveries(_get_warehouse(args), _read_deliveries(args))


def merge_deliveries(args: Namespace) -> None:
    """Merge deliveries since the last run into the score table and publish new deals."""
    incremental.update_scores(
        _get_warehouse(args), _read_deliveries(args), args.threshold, args.batches
    )


def publish(args: Namespace) -> None:
    """Publish price-drop events, dashboard metrics and, given a watchlist, its notifications."""
    warehouse = _get_warehouse(args)
    scores = lookups.read_scores(warehouse)
    publish_price_drops(warehouse, scores, args.threshold)
    publish_dashboard(warehouse, scores)
    if args.watchlist:
        watchlist = read_parquet(args.spark, args.watchlist, schemas.WATCHLIST)
        publish_digest(warehouse, scores, watchlist)


def publish_baselines(args: Namespace) -> None:
    """Hand the stored baselines to the versioned-scores stream as its next version."""
    warehouse = _get_warehouse(args)
    print(
        f"Published version {publish_baseline_version(warehouse, lookups.read_baselines(warehouse))}"
    )


def check_relationship(args: Namespace) -> int:
    """List the markets with a baseline but no fares, or fares but no baseline."""
    warehouse = _get_warehouse(args)
    fares = warehouse.table(layout.FARES).read()
    result = checks.check_relationship(lookups.read_baselines(warehouse), fares)
    return _report_check(result, args)


def check_quartiles(args: Namespace) -> int:
    """List the baselines whose quartiles are not in increasing order."""
    baselines = lookups.read_baselines(_get_warehouse(args))
    return _report_check(
        checks.check_quartiles(baselines, strict=not args.allow_ties), args
    )


def check_freshness(args: Namespace) -> int:
    """Report raw table freshness and fail if any table exceeds its error threshold."""
    warehouse = _get_warehouse(args)
    freshness = data_tests.source_freshness(
        warehouse.table(layout.FARES).read(),
        warehouse.table(layout.SNAPSHOTS).read(),
        args.as_of or datetime.now(UTC),
        data_tests.FARE_FRESHNESS.with_limits(args.fare_limits),
        data_tests.SNAPSHOT_FRESHNESS.with_limits(args.snapshot_limits),
    )
    _show(freshness)
    return _exit_code(freshness.filter(F.col("status") == "error").isEmpty())


def top_deals(args: Namespace) -> None:
    """Show the stored prices with the highest deal scores."""
    _show(lookups.top_deals(_get_warehouse(args), args.count), args.count)


def top_baselines(args: Namespace) -> None:
    """Show the busiest markets with their fare quartiles."""
    _show(
        lookups.top_baselines(_get_warehouse(args), args.count).select("report_line"),
        args.count,
    )


def top_routes(args: Namespace) -> None:
    """Show the routes with the highest polling priority."""
    _show(lookups.top_routes(_get_warehouse(args), args.count), args.count)


def search(args: Namespace) -> None:
    """Look up the current prices and scores between two airports."""
    prices = lookups.route_prices(_get_warehouse(args), tuple(args.airports))
    _write_or_show(prices.orderBy("price_usd"), args)


def calendar(args: Namespace) -> None:
    """List the expected fares for upcoming departure dates."""
    baselines = lookups.read_baselines(_get_warehouse(args))
    as_of = args.as_of or datetime.now(UTC).date()
    _write_or_show(
        fare_calendar(baselines, as_of, args.horizon_days, args.step_days), args
    )


def catalog(args: Namespace) -> None:
    """Describe the raw tables and models: their columns, lineage, nulls and failing rows."""
    columns = describe_warehouse(_get_warehouse(args)).orderBy(
        "relation_name", "column_position"
    )
    _write_or_show(columns, args, _CATALOG_ROWS)


def sql(args: Namespace) -> None:
    """Run a query over the warehouse's tables and views."""
    open_all_relations(_get_warehouse(args))
    _write_or_show(args.spark.sql(args.query), args)


def stream(args: Namespace) -> None:
    """Run a streaming job once over the available data, or continuously."""
    _run_stream(build_stream_job(args.job, _get_warehouse(args), args.inbox), args)


def alert_worker(args: Namespace) -> None:
    """Generate alerts from the price-drops stream, once or continuously."""
    _run_stream(build_alert_writer(_get_warehouse(args)), args)


def run(args: Namespace) -> None:
    """Run a plan on a folder of input tables, without a warehouse."""
    _write_or_show(PLANS[args.plan](args.spark, args.data_dir), args)


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(args.spark, args.warehouse, args.name)


def _read_archives(args: Namespace) -> DataFrame:
    if args.zip_files:
        return read_archive_files(args.spark, args.archives)
    return read_parquet(args.spark, args.archives, schemas.ARCHIVES)


def _read_messages(args: Namespace) -> DataFrame:
    return read_parquet(args.spark, args.messages, schemas.POLL_MESSAGES)


def _read_deliveries(args: Namespace) -> DataFrame:
    return read_parquet(args.spark, args.deliveries, schemas.DELIVERIES)


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _exit_code(passed: bool) -> int:
    return SUCCESS if passed else FAILURE


def _show(df: DataFrame, count: int = _PREVIEW_ROWS) -> None:
    df.show(count, truncate=False)


def _write_or_show(
    df: DataFrame, args: Namespace, preview_rows: int = _PREVIEW_ROWS
) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, preview_rows)


def _report_load(report: fare_loads.LoadReport) -> int:
    print(f"{report.rows_loaded} rows loaded, {report.archives_failed} archives failed")
    return _exit_code(report.archives_failed == 0)


def _report_tests(results: DataFrame) -> int:
    _show(results.orderBy("model_name", "column_name", "test_name"))
    return _exit_code(results.filter(~F.col("passed")).isEmpty())


def _report_check(result: checks.CheckResult, args: Namespace) -> int:
    print(f"{result.failures} violations")
    _write_or_show(result.rows, args)
    return _exit_code(result.passed)
