"""Incremental updates whose cost scales with new data rather than total table size."""

from datetime import date
from decimal import Decimal
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.money import DEAL_THRESHOLD
from faregauge.jobs.fare_loads import RELEASE_BATCH
from faregauge.jobs.lookups import read_baselines
from faregauge.jobs.publish import publish_price_drops
from faregauge.operators.alerts import deduplicate_by_snapshot_id
from faregauge.operators.baseline_history import (
    build_baseline_states,
    build_baseline_versions,
)
from faregauge.operators.baselines import (
    recompute_affected_baselines,
    filter_to_matching_markets,
    is_loaded_since,
    get_latest_load_date,
    route_baselines,
)
from faregauge.operators.scoring import score_deals
from faregauge.operators.sketches import build_fare_sketches
from faregauge.operators.staging import (
    with_quarter_bucket,
    clean_fares,
    stage_snapshots,
)
from faregauge.primitives.joins import null_safe_join
from faregauge.schemas import BASELINES, MARKET
from faregauge.sources.replay import iter_cumulative_batches
from faregauge.storage import layout
from faregauge.storage.folders import Folder
from faregauge.storage.merge import append_new_keys, upsert
from faregauge.storage.progress import process_new_rows
from faregauge.storage.scratch import materialize
from faregauge.storage.table import BATCH, BASE_BATCH, null_safe_isin
from faregauge.storage.warehouse import Warehouse


def stage_new_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Stage deliveries since the last run that have a new snapshot ID, including late arrivals.

    The staged table is initialised from the valid rows of the raw snapshot table.
    """
    table = warehouse.table(layout.STAGED_SNAPSHOTS)
    if not table.has_batch(BASE_BATCH):
        initial_snapshots = stage_snapshots(warehouse.table(layout.SNAPSHOTS).read())
        table.replace(initial_snapshots.withColumn("delivery_id", F.lit(None)))

    def stage_batch(batch_df: DataFrame, batch: str) -> None:
        staged = stage_snapshots(batch_df, ["delivery_id"])
        deduplicated = deduplicate_by_snapshot_id(staged, [F.asc("delivery_id")])
        append_new_keys(table, deduplicated, ["snapshot_id"], batch)

    process_new_rows(
        deliveries, "delivery_id", warehouse.state("stage_new_deliveries"), stage_batch
    )


def update_scores(
    warehouse: Warehouse,
    deliveries: DataFrame,
    threshold: Decimal = DEAL_THRESHOLD,
    batches: int = 1,
) -> None:
    """Merge deliveries since the last run into an existing warehouse, then publish the deals.

    A large backlog can be split into several ``batches``, each committed independently. Events
    are published after the final batch, using only the rows merged since the last publication.
    """
    baselines = read_baselines(warehouse)
    for cumulative_batch in iter_cumulative_batches(deliveries, "delivery_id", batches):
        merge_new_deliveries(warehouse, cumulative_batch, baselines, threshold)

    def publish_batch(batch_df: DataFrame, _: str) -> None:
        publish_price_drops(warehouse, batch_df, threshold)

    scores = warehouse.table(layout.SCORES).read(F.isnotnull("delivery_id"))
    process_new_rows(
        scores,
        "delivery_id",
        _get_build_state(warehouse, "publish_merged_deals"),
        publish_batch,
    )


def merge_new_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    baselines: DataFrame,
    threshold: Decimal = DEAL_THRESHOLD,
) -> None:
    """Score the deliveries since the last run and merge them into the score table."""

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        merge_scores(warehouse, batch_df, baselines, threshold)

    process_new_rows(
        deliveries,
        "delivery_id",
        _get_build_state(warehouse, "merge_new_deliveries"),
        merge_batch,
    )


def merge_scores(
    warehouse: Warehouse,
    deliveries: DataFrame,
    baselines: DataFrame,
    threshold: Decimal = DEAL_THRESHOLD,
) -> None:
    """Upsert scores by snapshot ID, keeping the latest valid delivery regardless of batch order."""
    staged = stage_snapshots(deliveries, ["delivery_id"])
    scores = score_deals(
        deduplicate_by_snapshot_id(staged, [F.desc("delivery_id")]),
        baselines,
        threshold,
    )
    upsert(
        warehouse.table(layout.SCORES), scores, ["snapshot_id"], F.col("delivery_id")
    )


def reset_merge_checkpoint(warehouse: Warehouse) -> None:
    """Make the next merge start from the first delivery. Required after rebuilding scores."""
    warehouse.state("score_builds").write(uuid4().hex)


def apply_new_loads(warehouse: Warehouse) -> None:
    """Update the baselines and their history from fare batches that have not been applied yet.

    Batches are tracked by name rather than timestamp, so they may be loaded in any order.
    """
    table = warehouse.table(layout.FARES)
    checkpoint = warehouse.state("apply_new_loads")
    if new_batches := sorted(set(table.batches()) - set(checkpoint.names())):
        is_new = F.col(BATCH).isin(new_batches)
        update_baselines(
            warehouse, table.scan(), get_latest_load_date(table.read(is_new)), is_new
        )
        # A re-release can also delete fares from markets that do not appear in its rows.
        has_release_batch = any(
            batch.startswith(RELEASE_BATCH) for batch in new_batches
        )
        update_baseline_history(
            warehouse, table.scan(), None if has_release_batch else is_new
        )
        for batch in new_batches:
            checkpoint.write(batch)


def update_baselines(
    warehouse: Warehouse,
    raw_fares: DataFrame,
    load_date: date | None,
    is_new: Column | None = None,
) -> None:
    """Recompute the baselines that have new fares and log the changes under ``load_date``.

    ``is_new`` defaults to fares loaded on or after that date. The previous median is also
    computed from the fares, so a rerun logs the same changes.
    """
    fares = _valid_fares_with_partitions(raw_fares)
    is_new = is_loaded_since(fares, load_date) if is_new is None else is_new
    updated = recompute_affected_baselines(fares, is_new)
    changes = updated.withColumn("load_date", F.lit(load_date))
    warehouse.table(layout.BASELINE_CHANGES).replace_partitions(changes, [load_date])
    upsert(warehouse.table(layout.BASELINES), updated, MARKET)


def rebuild_seasons(warehouse: Warehouse, quarter_summary: DataFrame) -> None:
    """Recompute baselines for the seasons changed by a refresh, reading only their fares.

    ``quarter_summary`` is the result of :func:`faregauge.jobs.fare_loads.refresh_quarters`.
    """
    changed = quarter_summary.filter(F.col("outcome").isin("replaced", "added"))
    seasons = [season for (season,) in changed.select("quarter").distinct().collect()]
    fares = clean_fares(warehouse.table(layout.FARES).read(_season_filter(seasons)))
    warehouse.table(layout.BASELINES).replace_partitions(
        route_baselines(fares), seasons
    )


def baselines_with_changes(warehouse: Warehouse, load_date: date | None) -> DataFrame:
    """Return all stored baselines, annotated with the changes logged for ``load_date``."""
    change_log = warehouse.table(layout.BASELINE_CHANGES)
    changes = change_log.read(change_log.in_partitions([load_date]))
    is_unchanged = F.isnull("new_fare_count")
    change_kind = F.when(is_unchanged, "untouched").when(
        F.isnull("previous_median_usd"), "added"
    )
    previous_median = F.when(is_unchanged, F.col("median_fare_usd")).otherwise(
        F.col("previous_median_usd")
    )
    return null_safe_join(
        warehouse.table(layout.BASELINES).read(), changes, MARKET, "left"
    ).select(
        *BASELINES,
        change_kind.otherwise("updated").alias("change_kind"),
        previous_median.alias("previous_median_usd"),
        F.zeroifnull("new_fare_count").alias("new_fare_count"),
    )


def update_baseline_history(
    warehouse: Warehouse, raw_fares: DataFrame, is_new: Column | None = None
) -> None:
    """Update baseline versions for markets with a fare matching ``is_new`` (default: all markets).

    A late load can change every subsequent version, so the full history of those markets is
    recomputed. The write is skipped if no market has changed.
    """
    table = warehouse.table(layout.BASELINE_HISTORY)
    fares = with_quarter_bucket(_valid_fares_with_partitions(raw_fares))
    if table.is_new():
        table.replace(build_baseline_versions(build_baseline_states(fares)))
    elif is_new is not None:
        upsert(
            table,
            build_baseline_versions(
                build_baseline_states(filter_to_matching_markets(fares, is_new))
            ),
            MARKET,
        )
    else:
        versions = materialize(
            build_baseline_versions(build_baseline_states(fares)), "versions"
        )
        differences = versions.exceptAll(table.read()).union(
            table.read().exceptAll(versions)
        )
        if seasons := table.partitions_of(differences):
            table.replace_partitions(
                versions.filter(table.in_partitions(seasons)), seasons
            )


def update_fare_summaries(
    warehouse: Warehouse, raw_fares: DataFrame, years: list[int] | None = None
) -> None:
    """Write the quarterly fare sketches used by rolling baselines for ``years`` (default: all)."""
    table = warehouse.table(layout.FARE_SUMMARIES)
    fares = clean_fares(raw_fares)
    if years is None:
        table.replace(build_fare_sketches(fares))
    else:
        table.replace_partitions(
            build_fare_sketches(fares.filter(F.col("year").isin(years))), years
        )


def _get_build_state(warehouse: Warehouse, job_name: str) -> Folder:
    return warehouse.state(
        f"{job_name}/build-{warehouse.state('score_builds').count()}"
    )


def _valid_fares_with_partitions(raw_fares: DataFrame) -> DataFrame:
    """Return the valid fares, preserving any partition columns used to identify new rows."""
    return clean_fares(
        raw_fares, sorted({"load_date", BATCH}.intersection(raw_fares.columns))
    )


def _season_filter(seasons: list[int]) -> Column:
    return null_safe_isin("travel_quarter", [*seasons, None], "bigint") & F.col(
        "quarter"
    ).isin(seasons)
