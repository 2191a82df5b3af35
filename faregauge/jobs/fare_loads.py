"""Load landed archives into the raw fare table."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from faregauge.operators.releases import PERIOD_KEYS, Releases, summarise_quarters
from faregauge.primitives.joins import lookup_join
from faregauge.sources.archives import (
    ACCEPTED_HEADERS,
    LOADED,
    DecodedArchives,
    decode_archives,
)
from faregauge.storage import layout
from faregauge.storage.scratch import materialize
from faregauge.storage.table import BATCH
from faregauge.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARTERS = (1, 2, 3, 4)
# Name prefix for batches that overwrite whole quarters.
RELEASE_BATCH = "release"


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for one load. Per-archive details are in the manifest table."""

    rows_loaded: int
    archives_failed: int


def select_releases(
    archives: DataFrame, year: int | None = None, quarters: Collection[int] = QUARTERS
) -> DataFrame:
    """Filter archives to the given quarters and, optionally, a single year.

    Archives with an unknown release are included so that the load reports them.
    """
    if invalid_quarters := sorted(set(quarters) - set(QUARTERS)):
        raise ValueError(
            f"Quarters run from 1 to 4, which leaves out {invalid_quarters}"
        )
    condition = F.col("release_quarter").isin(list(quarters))
    if year is not None:
        condition &= F.col("release_year") == year
    return archives.filter(condition | F.isnull("release_quarter"))


def import_fares(
    warehouse: Warehouse, raw_fares: DataFrame, batch: str | None = None
) -> int:
    """Append fares that already match the raw schema, such as an external historical dataset."""
    fares = raw_fares.withColumn("file_name", F.lit(None))
    return warehouse.table(layout.FARES).append(fares, batch)


def load_archives(
    warehouse: Warehouse, archives: DataFrame, batch: str | None = None
) -> LoadReport:
    """Append fares from all valid archives. Invalid ones are recorded without failing the load."""
    batch = batch or _next_batch_name(warehouse, "load")
    if warehouse.table(layout.FARE_MANIFEST).has_batch(batch):
        log.info("Load %s has finished before", batch)
        return LoadReport(0, 0)
    return _write_load(warehouse, decode_archives(archives), batch)


def load_new_files(warehouse: Warehouse, archives: DataFrame) -> LoadReport:
    """Load each file name once, using its first valid download.

    The manifest is the source of truth. Only archives missing from it are processed, regardless
    of age, and repeat downloads of an already loaded file are not decoded.
    """
    manifest = warehouse.table(layout.FARE_MANIFEST).read()
    unprocessed_ids = archives.select("archive_id").join(
        manifest, "archive_id", "left_anti"
    )
    new_ids = materialize(unprocessed_ids, "new-archives")
    (min_new_id,) = new_ids.agg(F.min("archive_id")).first()
    if min_new_id is None:
        return LoadReport(0, 0)
    recent_archives = archives.filter(F.col("archive_id") >= min_new_id)
    new_archives = lookup_join(recent_archives, new_ids, ["archive_id"], "left_semi")
    loaded_files = manifest.filter(F.col("status") == LOADED).select("file_name")
    decoded = _select_first_valid_downloads(
        new_archives, materialize(loaded_files, "loaded-files")
    )
    return _write_load(warehouse, decoded, _next_batch_name(warehouse, "files"))


def file_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the download count, first loaded archive ID and stored totals for each file name."""
    loaded_id = F.when(F.col("status") == LOADED, F.col("archive_id"))
    downloads = (
        warehouse.table(layout.FARE_MANIFEST)
        .read()
        .groupBy("file_name")
        .agg(F.min(loaded_id).alias("archive_id"), F.count("*").alias("download_count"))
    )
    fare_totals = (
        warehouse.table(layout.FARES)
        .read()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("passengers").alias("stored_passengers"),
        )
    )
    return downloads.join(fare_totals, "file_name", "left").fillna(
        0, fare_totals.columns[1:]
    )


def refresh_quarters(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Overwrite each quarter that has a complete release and return a summary of all quarters.

    Files of other quarters are left untouched. If the refresh is interrupted, readers see either
    the old or the new rows of the affected quarters.
    """
    table = warehouse.table(layout.FARES)
    releases = Releases(archives)
    table.settle()
    outcomes = materialize(releases.outcomes(table.read()), "outcomes")
    batch = _next_batch_name(warehouse, RELEASE_BATCH)
    partition_cols = [
        level.value().cast("string").alias(level.name)
        for level in table.spec.partitions[:2]
    ]
    partitions = [
        row.asDict()
        for row in releases.complete.select(partition_cols).distinct().collect()
    ]
    # Invalid quarters share a partition with others, so preserve the rows not being replaced.
    retained_fares = lookup_join(
        table.read(table.in_any_of(partitions)),
        releases.complete,
        PERIOD_KEYS,
        "left_anti",
    )
    fares = retained_fares.unionByName(
        releases.load.fares.select(*retained_fares.columns)
    )
    row_count = table.rewrite(
        table.in_new_files(fares.withColumn(BATCH, F.lit(batch))), partitions
    )
    table.state("batches").write(batch)
    _record(warehouse, releases.load, batch, row_count)
    return summarise_quarters(table.read(), outcomes)


def _select_first_valid_downloads(
    archives: DataFrame, loaded_files: DataFrame
) -> DecodedArchives:
    """Select the first valid download of each file name that is not in ``loaded_files``."""
    decoded = decode_archives(archives.join(loaded_files, "file_name", "left_anti"))
    first_valid = (
        decoded.manifest.filter(F.col("status") == LOADED)
        .groupBy("file_name")
        .agg(F.min("archive_id").alias("archive_id"))
    )
    skipped = archives.drop("zip_bytes", "zip_path").join(
        loaded_files, "file_name", "left_semi"
    )
    manifest = decoded.manifest.unionByName(skipped, allowMissingColumns=True)
    selected_ids = materialize(first_valid.select("archive_id"), "chosen-archives")
    return DecodedArchives(decoded.fares, manifest).restricted_to(selected_ids)


def _next_batch_name(warehouse: Warehouse, prefix: str) -> str:
    """Derive the next batch name from the manifest table, which records completed loads."""
    completed = warehouse.table(layout.FARE_MANIFEST).batches()
    return f"{prefix}-{sum(batch.startswith(f'{prefix}-') for batch in completed):06d}"


def _write_load(
    warehouse: Warehouse, decoded: DecodedArchives, batch: str
) -> LoadReport:
    row_count = warehouse.table(layout.FARES).write_batch(decoded.fares, batch)
    return _record(warehouse, decoded, batch, row_count)


def _record(
    warehouse: Warehouse, decoded: DecodedArchives, batch: str, row_count: int
) -> LoadReport:
    observation = Observation()
    manifest = decoded.manifest.observe(
        observation,
        F.count("error_kind").alias("failed"),
        *[
            F.count_if(F.array_contains("missing_columns", c)).alias(c)
            for c in ACCEPTED_HEADERS
        ],
    )
    warehouse.table(layout.FARE_MANIFEST).write_batch(manifest, batch)
    metrics = observation.get
    for column in ACCEPTED_HEADERS:
        if metrics[column]:
            log.warning("%d archives have no header for %s", metrics[column], column)
    log.info("Loaded %d rows; %d archives failed", row_count, metrics["failed"])
    return LoadReport(row_count, metrics["failed"])
