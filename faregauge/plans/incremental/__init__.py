"""Plans that update tables incrementally, without a full rebuild."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.jobs import fare_loads, incremental, lookups
from faregauge.jobs.lookups import read_baselines, read_scores
from faregauge.jobs.publish import publish_price_drops
from faregauge.operators.baselines import (
    recompute_affected_baselines,
    is_loaded_since,
    get_latest_load_date,
    route_baselines,
)
from faregauge.operators.reports import summarise_routes_by_day
from faregauge.operators.scoring import rescore_snapshots
from faregauge.operators.sketches import compute_rolling_baselines
from faregauge.plans.inputs import Inputs
from faregauge.schemas import ROUTE
from faregauge.sources.replay import DEFAULT_NUM_BATCHES, iter_cumulative_batches
from faregauge.storage import layout


def incremental_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage deliveries in batches and return the rows added to the staged snapshots."""
    inputs = Inputs(spark, data_dir)
    table = inputs.warehouse.table(layout.STAGED_SNAPSHOTS)
    table.replace(inputs.snapshots.withColumn("delivery_id", F.lit(None)))
    for deliveries in iter_cumulative_batches(inputs.raw.deliveries(), "delivery_id"):
        incremental.stage_new_deliveries(inputs.warehouse, deliveries)
    return table.read(F.isnotnull("delivery_id"))


def merge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into the score table in batches and return the updated table."""
    inputs = Inputs(spark, data_dir)
    table = inputs.warehouse.table(layout.SCORES)
    table.replace(inputs.scores.withColumn("delivery_id", F.lit(None)))
    for deliveries in iter_cumulative_batches(inputs.raw.deliveries(), "delivery_id"):
        incremental.merge_new_deliveries(inputs.warehouse, deliveries, inputs.baselines)
    return table.read()


def incremental_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build, merge deliveries, and return top deals, current prices and price-drop events."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse
    build = inputs.build()
    build.rebuild_baselines()
    publish_price_drops(warehouse, build.rebuild_scores())
    incremental.update_scores(
        warehouse, inputs.raw.deliveries(), batches=DEFAULT_NUM_BATCHES
    )

    null_rank = {"deal_rank": F.lit(None)}
    reports = {
        "top_deals": lookups.top_deals(warehouse),
        "current_prices": lookups.route_prices(warehouse).withColumns(null_rank),
        "price_drop_events": warehouse.table(layout.PRICE_DROP_EVENTS)
        .read()
        .withColumns(null_rank),
    }
    offer_cols = ("snapshot_id", *ROUTE, "carrier", "departure_date", "price_usd")
    output_cols = ("deal_rank", *offer_cols, "baseline_median_usd", "deal_score")
    labelled_reports = [
        df.select(F.lit(name), *output_cols) for name, df in reports.items()
    ]
    return reduce(DataFrame.union, labelled_reports).toDF("report_name", *output_cols)


def incremental_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest day's loads and return the baselines with their changes."""
    inputs = Inputs(spark, data_dir)
    load_date = get_latest_load_date(inputs.raw.fares())
    earlier_fares = inputs.fares.filter(~is_loaded_since(inputs.fares, load_date))
    inputs.warehouse.table(layout.BASELINES).replace(route_baselines(earlier_fares))
    incremental.update_baselines(inputs.warehouse, inputs.raw.fares(), load_date)
    return incremental.baselines_with_changes(inputs.warehouse, load_date)


def baselines_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fare history and return the baselines, recomputing only re-released quarters."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse
    inputs.build().rebuild_baselines()
    fare_loads.import_fares(warehouse, inputs.raw.fares())
    refreshed_quarters = fare_loads.refresh_quarters(warehouse, inputs.raw.archives())
    incremental.rebuild_seasons(warehouse, refreshed_quarters)
    return read_baselines(warehouse)


def rescore_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose score changed after the latest day's loads, with deal flag changes."""
    inputs = Inputs(spark, data_dir)
    is_new = is_loaded_since(inputs.fares, get_latest_load_date(inputs.raw.fares()))
    updated_baselines = recompute_affected_baselines(inputs.fares, is_new)
    return rescore_snapshots(inputs.snapshots, updated_baselines)


def baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each baseline with its validity interval (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    incremental.update_baseline_history(inputs.warehouse, inputs.raw.fares())
    return inputs.warehouse.table(layout.BASELINE_HISTORY).read()


def partitioned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latest date partition of the scores, then summarise them by day and route."""
    build = Inputs(spark, data_dir).build()
    build.rebuild_baselines()
    build.rebuild_scores()
    (latest_date,) = (
        build.warehouse.table(layout.SCORES).scan().agg(F.max("poll_date")).first()
    )
    if latest_date is not None:
        build.rebuild_score_day(latest_date)
    return summarise_routes_by_day(read_scores(build.warehouse)).drop("best_deal_score")


def rolling_baselines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing-year fare quartiles per route from stored quarterly sketches."""
    inputs = Inputs(spark, data_dir)
    incremental.update_fare_summaries(inputs.warehouse, inputs.raw.fares())
    return compute_rolling_baselines(
        inputs.warehouse.table(layout.FARE_SUMMARIES).read()
    )
