"""Plans for the model build, its data tests, its documentation and the three core reports."""

from pyspark.sql import DataFrame, SparkSession

from faregauge.jobs import fare_loads, lookups, snapshot_loads
from faregauge.jobs.build import ModelBuild
from faregauge.jobs.documentation import describe_warehouse
from faregauge.jobs.refresh import run_concurrently
from faregauge.operators import baselines, reports
from faregauge.plans.inputs import Inputs
from faregauge.storage.warehouse import Warehouse


def staged_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of valid fares with undirected routes and surrogate keys."""
    return Inputs(spark, data_dir).build().run("staged_fares")


def staged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of valid snapshots with undirected routes."""
    return Inputs(spark, data_dir).build().run("staged_snapshots")


def route_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline table: exact quartiles, volume and years per route and quarter."""
    return Inputs(spark, data_dir).build().run("route_baselines")


def route_baselines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline table with approximate quartiles."""
    return Inputs(spark, data_dir).build(exact=False).run("route_baselines")


def deal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return each snapshot scored against its seasonal median."""
    return Inputs(spark, data_dir).build().run()


def deal_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build with approximate baselines and return the score table."""
    return Inputs(spark, data_dir).build(exact=False).run()


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the not-null and uniqueness test results."""
    build = Inputs(spark, data_dir).build()
    build.run()
    return build.test()


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test a warehouse, append more snapshots, then describe every column."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse
    run_concurrently(
        spark,
        lambda: fare_loads.import_fares(warehouse, inputs.raw.fares()),
        lambda: snapshot_loads.load_snapshots(warehouse, inputs.raw.snapshots()),
    )
    build = ModelBuild.from_raw_layer(warehouse)
    build.run()
    build.test()
    snapshot_loads.load_snapshots(warehouse, inputs.raw.deliveries())
    # A new warehouse name has no catalog entries, so all metadata must be read from storage.
    return describe_warehouse(
        Warehouse(spark, warehouse.root, f"{warehouse.name}_later")
    )


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-scoring prices in the score table, with display labels."""
    build = Inputs(spark, data_dir).build()
    build.rebuild_baselines()
    build.rebuild_scores()
    return lookups.top_deals(build.warehouse)


def top_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest markets in the baseline table, each with a display summary."""
    build = Inputs(spark, data_dir).build()
    build.rebuild_baselines()
    return lookups.top_baselines(build.warehouse)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by passenger count, each with a typical fare."""
    return reports.get_top_routes(
        baselines.route_baselines(Inputs(spark, data_dir).fares)
    )
