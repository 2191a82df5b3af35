"""Compaction and retention jobs that limit the growth of the raw snapshot table."""

import json
import logging
import math
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.operators.staging import stage_snapshots
from faregauge.primitives.joins import lookup_join
from faregauge.schemas import ROUTE
from faregauge.storage import layout
from faregauge.storage.scratch import materialize
from faregauge.storage.table import BATCH, PART, PartitionValues
from faregauge.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
RETENTION_DAYS = 30

_COMPACTED = "compacted"
_DAY_AND_ROUTE = ("poll_date", *ROUTE)


def snapshot_partition_stats(warehouse: Warehouse) -> DataFrame:
    """Return the raw table's current count of ``rows`` and data ``files`` per ``poll_date``."""
    table = warehouse.table(layout.SNAPSHOTS)
    table.settle()
    file_stats = table.scan().groupBy("poll_date", F.input_file_name()).count()
    daily_stats = file_stats.groupBy("poll_date").agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )
    return materialize(daily_stats, "snapshot-files")


def compact_snapshots(warehouse: Warehouse, file_rows: int = ROWS_PER_FILE) -> int:
    """Compact closed days to one file per ``file_rows`` rows and return how many were rewritten.

    Every day except the latest is closed. Days at or below the target file count are skipped. A
    compacted day still accepts late-arriving rows, and completed appends stay marked as completed.
    """
    _finish_expiry(warehouse)
    table = warehouse.table(layout.SNAPSHOTS)
    daily_stats = snapshot_partition_stats(warehouse)
    # Safe to collect: there is at most one row per calendar day.
    closed_days = sorted(daily_stats.collect())[:-1]
    fragmented_days = [
        day for day in closed_days if day.files > math.ceil(day.rows / file_rows)
    ]
    if fragmented_days:
        partitions = [{"poll_date": str(day.poll_date)} for day in fragmented_days]
        file_index = F.monotonically_increasing_id() % F.ceil(F.col("rows") / file_rows)
        df = lookup_join(
            table.scan().filter(table.in_any_of(partitions)), daily_stats, ["poll_date"]
        )
        df = df.withColumns({BATCH: F.lit(_COMPACTED), PART: file_index.cast("string")})
        table.rewrite(
            df.drop("rows", "files"),
            partitions,
            sum(day.rows for day in fragmented_days),
        )
    log.info("Compacted %d days of %s", len(fragmented_days), table.name)
    return len(fragmented_days)


def expire_snapshots(warehouse: Warehouse, keep_days: int = RETENTION_DAYS) -> int:
    """Roll up all but the latest ``keep_days`` into daily summaries; return the deleted row count.

    The expiry plan is recorded first, then the summaries are written, and only then are partitions
    cleared. The next run resumes an unfinished plan, so no row is counted twice.
    """
    if keep_days < 1:
        raise ValueError("At least the newest day must be kept")
    deleted_count = _finish_expiry(warehouse)
    table = warehouse.table(layout.SNAPSHOTS)
    (latest_date,) = table.scan().agg(F.max("poll_date")).first()
    if latest_date is not None:
        expired = table.scan().filter(
            F.col("poll_date") <= latest_date - timedelta(keep_days)
        )
        if partitions := table.partitions_holding(expired):
            expiry_id = _current_expiry_id(warehouse)
            warehouse.state("expiry/plans").write(expiry_id, json.dumps(partitions))
            warehouse.state("expiry/begun").write(expiry_id)
            deleted_count += _finish_expiry(warehouse)
    log.info("Removed %d rows from %s", deleted_count, table.name)
    return deleted_count


def daily_prices(warehouse: Warehouse) -> DataFrame:
    """Return count, min, max and mean of valid prices per route and day, including expired days."""
    table = warehouse.table(layout.SNAPSHOTS)
    summaries = warehouse.table(layout.EXPIRED_PRICES)
    is_summarised = summaries.has_batch(_current_expiry_id(warehouse))
    summarised_partitions = _expiring_partitions(warehouse) if is_summarised else []
    raw_daily_prices = _aggregate_daily_prices(
        table.scan().filter(~table.in_any_of(summarised_partitions))
    )
    mean_price = F.sum("total_price_usd").cast("double") / F.sum("snapshot_count")
    return (
        raw_daily_prices.withColumn("stored_as", F.lit("raw"))
        .unionByName(summaries.read().withColumn("stored_as", F.lit("summary")))
        .groupBy(*_DAY_AND_ROUTE)
        .agg(
            F.max("stored_as").alias("stored_as"),
            F.sum("snapshot_count").alias("snapshot_count"),
            F.min("low_price_usd").alias("low_price_usd"),
            F.max("high_price_usd").alias("high_price_usd"),
            mean_price.alias("mean_price_usd"),
        )
    )


def _aggregate_daily_prices(raw_snapshots: DataFrame) -> DataFrame:
    return (
        stage_snapshots(raw_snapshots, ["poll_date"])
        .groupBy(*_DAY_AND_ROUTE)
        .agg(
            F.count("*").alias("snapshot_count"),
            F.min("price_usd").alias("low_price_usd"),
            F.max("price_usd").alias("high_price_usd"),
            F.sum("price_usd").alias("total_price_usd"),
        )
    )


def _current_expiry_id(warehouse: Warehouse) -> str:
    return f"expiry-{warehouse.state('expiry/finished').count():06d}"


def _expiring_partitions(warehouse: Warehouse) -> list[PartitionValues]:
    expiry_id = _current_expiry_id(warehouse)
    has_started = warehouse.state("expiry/begun").has(expiry_id)
    return (
        json.loads(warehouse.state("expiry/plans").read(expiry_id))
        if has_started
        else []
    )


def _finish_expiry(warehouse: Warehouse) -> int:
    table = warehouse.table(layout.SNAPSHOTS)
    expiry_id = _current_expiry_id(warehouse)
    table.settle()
    partitions = sorted(_expiring_partitions(warehouse), key=itemgetter("poll_date"))
    if not partitions:
        return 0
    is_expiring = table.in_any_of(partitions)
    warehouse.table(layout.EXPIRED_PRICES).append(
        _aggregate_daily_prices(table.scan().filter(is_expiring)), expiry_id
    )
    deleted_count = table.read(is_expiring).count()

    # Rows appended after an interrupted run are not summarised, so keep them for the next expiry.
    in_expiring_days = table.in_partitions(
        {partition["poll_date"] for partition in partitions}
    )
    days_with_late_rows = table.partitions_of(
        table.read(in_expiring_days & ~is_expiring)
    )
    for day, day_partitions in groupby(partitions, itemgetter("poll_date")):
        for partition in (
            day_partitions if day in days_with_late_rows else [{"poll_date": day}]
        ):
            table.clear(partition)
    warehouse.state("expiry/finished").write(expiry_id)
    return deleted_count
