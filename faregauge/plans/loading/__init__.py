"""Plans that load fare archives, price snapshots and poll responses into the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.jobs import fare_loads, maintenance, snapshot_loads
from faregauge.jobs.lookups import read_scores
from faregauge.jobs.refresh import run_refresh, run_concurrently
from faregauge.operators.staging import audit_snapshot_ids
from faregauge.primitives.joins import lookup_join
from faregauge.schemas import RAW_FARES, RAW_SNAPSHOTS
from faregauge.sources.archives import audit_headers
from faregauge.sources.landing import LandingZone
from faregauge.sources.replay import iter_cumulative_batches, iter_batches
from faregauge.storage import layout
from faregauge.storage.warehouse import Warehouse

_APPENDS_BEFORE_COMPACTION = 8


def load_fare_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives in the landing zone and return the raw fare table."""
    warehouse = Warehouse.scratch(spark)
    fare_loads.load_archives(warehouse, LandingZone(spark, data_dir).archives())
    return warehouse.table(layout.FARES).read().select(*RAW_FARES)


def fare_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives and return the manifest of load results and failure reasons."""
    warehouse = Warehouse.scratch(spark)
    fare_loads.load_archives(warehouse, LandingZone(spark, data_dir).archives())
    return warehouse.table(layout.FARE_MANIFEST).read().drop("missing_columns")


def resume_fare_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file inventory after two incremental loads and a third with no new files."""
    warehouse = Warehouse.scratch(spark)
    archives = LandingZone(spark, data_dir).archives()
    for batch in (*iter_cumulative_batches(archives, "archive_id", 2), archives):
        fare_loads.load_new_files(warehouse, batch)
    return fare_loads.file_inventory(warehouse)


def refresh_fare_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite quarters that have a complete release and summarise the fare history by quarter."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, data_dir)
    fare_loads.import_fares(warehouse, landing.fares())
    return fare_loads.refresh_quarters(warehouse, landing.archives())


def archive_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each release's CSV headers to fare columns, flagging missing or ambiguous matches."""
    return audit_headers(LandingZone(spark, data_dir).archives())


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw snapshot table after an append, an overwrite and another append."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, data_dir)
    snapshot_loads.load_snapshots(warehouse, landing.deliveries())
    snapshot_loads.load_snapshots(warehouse, landing.snapshots(), mode="replace")
    snapshot_loads.load_snapshots(warehouse, landing.deliveries())
    return warehouse.table(layout.SNAPSHOTS).read()


def load_poll_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the poll responses and return the raw snapshot table."""
    warehouse = Warehouse.scratch(spark)
    snapshot_loads.load_poll_messages(
        warehouse, LandingZone(spark, data_dir).poll_messages()
    )
    return warehouse.table(layout.SNAPSHOTS).read()


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append several batches, compact, and return the raw snapshots with partition file counts."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, data_dir)
    snapshot_loads.load_snapshots(warehouse, landing.snapshots())
    for batch in iter_batches(
        landing.deliveries(), "delivery_id", _APPENDS_BEFORE_COMPACTION
    ):
        snapshot_loads.load_snapshots(warehouse, batch)

    before = maintenance.snapshot_partition_stats(warehouse).withColumnRenamed(
        "files", "files_before"
    )
    maintenance.compact_snapshots(warehouse)
    after = maintenance.snapshot_partition_stats(warehouse).withColumnRenamed(
        "files", "files_after"
    )

    (latest_poll_date,) = after.agg(F.max("poll_date")).first()
    snapshots = warehouse.table(layout.SNAPSHOTS).scan()
    return lookup_join(
        lookup_join(snapshots, before, ["poll_date"]), after, ["poll_date"]
    ).select(
        *RAW_SNAPSHOTS,
        "poll_date",
        (F.col("poll_date") < F.lit(latest_poll_date)).alias("is_closed"),
        "files_before",
        "files_after",
    )


def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire snapshots before and after appending deliveries, then return daily route prices."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, data_dir)
    for batch in (landing.snapshots(), landing.deliveries()):
        snapshot_loads.load_snapshots(warehouse, batch)
        maintenance.expire_snapshots(warehouse)
    return maintenance.daily_prices(warehouse)


def snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw snapshot's stored ID with the ID derived from its columns."""
    return audit_snapshot_ids(LandingZone(spark, data_dir).snapshots())


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh pipeline on top of the existing fares and snapshots and return the scores."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, data_dir)
    run_concurrently(
        spark,
        lambda: fare_loads.import_fares(warehouse, landing.fares()),
        lambda: snapshot_loads.load_snapshots(warehouse, landing.snapshots()),
    )
    run_refresh(warehouse, "first", landing.archives(), landing.poll_messages())
    return read_scores(warehouse)
