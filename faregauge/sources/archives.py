"""Read ticket samples from ZIP archives whose CSV headers vary between releases."""

from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faregauge.functions.parsing import parse_number, parse_whole_number
from faregauge.primitives.joins import lookup_join
from faregauge.schemas import RAW_FARES
from faregauge.sources import zipped_csv
from faregauge.storage.folders import get_modification_time_ms
from faregauge.storage.scratch import materialize

# CSV header aliases used for each column across releases, in priority order.
ACCEPTED_HEADERS = {
    "year": ("Year", "YEAR"),
    "quarter": ("Quarter", "QUARTER"),
    "origin": ("Origin", "ORIGIN"),
    "dest": ("Dest", "DEST", "OriginDest"),
    "airline_id": ("AirlineID", "AIRLINE_ID", "OpCarrierID"),
    "carrier": ("UniqueCarrier", "UNIQUE_CARRIER", "OpCarrier", "Carrier"),
    "mkt_fare_usd": ("MktFare", "MKT_FARE", "ItinFare", "ITIN_FARE"),
    "passengers": ("Passengers", "PASSENGERS"),
    "distance_miles": ("Distance", "DISTANCE", "MktDistance", "MKT_DISTANCE"),
}
OPTIONAL_COLUMNS = ("airline_id",)

RELEASE = ("release_year", "release_quarter")
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
MISSING_HEADER = "missing_header"
UNKNOWN_RELEASE = "unknown_release"
BLOCK_BYTES = 1 << 20

_ARCHIVE_ID_COLUMNS = ("archive_id", "file_name", *RELEASE)
_RELEASE_PATTERN = r"_(\d{4})_([1-4])[_.]"
_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_whole_number,
    "double": parse_number,
}


@dataclass(frozen=True)
class DecodedArchives:
    """Valid ``fares`` tagged with their archive, and a ``manifest`` with one row per archive."""

    fares: DataFrame
    manifest: DataFrame

    def restricted_to(
        self, selected: DataFrame, fare_filter: Column | None = None
    ) -> "DecodedArchives":
        """Filter to archives that match ``selected``, and to fares that pass ``fare_filter``.

        ``selected`` should be materialized. Other valid archives stay in the manifest as skipped.
        """
        fares = lookup_join(self.fares, selected, selected.columns, "left_semi")
        fares = fares if fare_filter is None else fares.filter(fare_filter)
        counts = fares.groupBy("archive_id").agg(F.count("*").alias("rows_loaded"))
        status = F.when(F.isnotnull("error_kind"), FAILED).when(
            F.col("is_chosen"), LOADED
        )
        manifest = (
            self.manifest.drop("rows_loaded")
            .join(
                selected.withColumn("is_chosen", F.lit(True)), selected.columns, "left"
            )
            .join(counts, "archive_id", "left")
            .withColumn("status", status.otherwise(SKIPPED))
            .fillna(0, ["records_read", "rows_loaded"])
        )
        return DecodedArchives(fares, manifest)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ZIP files under a folder as archive rows, with a ``zip_path`` instead of bytes.

    Executors stream the files through PyArrow's file systems, so they can be any size. The release
    is parsed from a name like ``sample_2025_1.zip``, and is null for other names. A file's id is
    its modification time in milliseconds followed by a 20-bit hash of its path, so later downloads
    have higher ids. Empty files are listed too, and fail as unreadable.
    """
    reader = spark.read.options(
        pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    file_name = F.substring_index("path", "/", -1)
    path_hash = F.pmod(F.xxhash64("path"), F.lit(1 << 20))
    listing = reader.load(folder, "binaryFile")
    non_empty_files = listing.select(
        "path", "modificationTime", F.col("_metadata.file_path").alias("uri")
    )
    return non_empty_files.unionByName(_find_empty_files(non_empty_files)).select(
        (F.shiftleft(F.unix_millis("modificationTime"), 20) + path_hash).alias(
            "archive_id"
        ),
        file_name.alias("file_name"),
        F.regexp_extract(file_name, _RELEASE_PATTERN, 1)
        .try_cast("bigint")
        .alias("release_year"),
        F.regexp_extract(file_name, _RELEASE_PATTERN, 2)
        .try_cast("bigint")
        .alias("release_quarter"),
        F.col("modificationTime").alias("landed_at"),
        F.col("uri").alias("zip_path"),
    )


def decode_archives(
    archives: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DecodedArchives:
    """Decode each archive once, using its own headers, into typed fares and a manifest.

    An archive fails entirely and produces no fares if its release is unknown, it is corrupt, it has
    no CSV or it lacks a required header. Records are kept only if they have a finite, positive fare
    and at least one passenger.
    """
    fare = F.col("mkt_fare_usd")
    records = (
        _records(archives, block_bytes)
        .select("*", F.posexplode_outer("records").alias("record_number", "record"))
        .select(
            *[f"archive.{name}" for name in (*_ARCHIVE_ID_COLUMNS, "loaded_at")],
            "block_number",
            "error_kind",
            "missing_columns",
            # Keep a block's record count on its first row only, so sums do not double count.
            F.when(F.col("record_number") > 0, 0)
            .otherwise(F.col("records_read"))
            .alias("read"),
            *[
                _PARSERS[RAW_FARES[name]](F.col("record")[name]).alias(name)
                for name in ACCEPTED_HEADERS
            ],
        )
        .withColumn(
            "kept", (fare > 0) & (fare < float("inf")) & (F.col("passengers") > 0)
        )
    )
    observation = Observation()
    is_late_corruption = (F.col("error_kind") == zipped_csv.UNREADABLE) & (
        F.col("block_number") > 0
    )
    records = materialize(
        records.observe(observation, F.count_if(is_late_corruption).alias("late")),
        "archives",
    )
    fares = records.filter("kept").select(*RAW_FARES, *_ARCHIVE_ID_COLUMNS)
    if observation.get["late"]:
        corrupt_archive_ids = materialize(
            records.filter(is_late_corruption).select("archive_id"), "damaged-archives"
        )
        fares = lookup_join(fares, corrupt_archive_ids, ["archive_id"], "left_anti")

    # If an archive has two errors, one is UNREADABLE, which takes precedence and sorts last.
    error = F.max("error_kind")
    is_readable = ~error.eqNullSafe(zipped_csv.UNREADABLE)
    counts_by_error = records.groupBy(
        *_ARCHIVE_ID_COLUMNS, "error_kind", "missing_columns"
    ).agg(F.sum("read").alias("read"), F.count_if("kept").alias("kept"))
    manifest = counts_by_error.groupBy(*_ARCHIVE_ID_COLUMNS).agg(
        error.alias("error_kind"),
        F.when(is_readable, F.max("missing_columns")).alias("missing_columns"),
        F.when(error.isNull(), F.sum("read")).otherwise(0).alias("records_read"),
        F.when(error.isNull(), F.sum("kept")).otherwise(0).alias("rows_loaded"),
        F.when(error.isNull(), LOADED).otherwise(FAILED).alias("status"),
    )
    return DecodedArchives(fares, manifest)


def audit_headers(archives: DataFrame) -> DataFrame:
    """Count the readable archives by release, target column and matched header."""
    header_matches = [
        F.struct(
            F.lit(column).alias("target_column"),
            _matching_headers(aliases).alias("present"),
        )
        for column, aliases in ACCEPTED_HEADERS.items()
    ]
    is_required = ~F.col("target_column").isin(*OPTIONAL_COLUMNS)
    return (
        _blocks(archives, BLOCK_BYTES, headers_only=True)
        .filter(F.isnull("error_kind"))
        .select("archive.*", F.inline(F.array(*header_matches)))
        .groupBy(*RELEASE, "target_column", F.get("present", 0).alias("matched_header"))
        .agg(
            F.count("*").alias("archive_count"),
            F.count_if(F.size("present") > 1).alias("ambiguous_count"),
        )
        .withColumn("blocks_load", F.isnull("matched_header") & is_required)
    )


def _find_empty_files(non_empty_files: DataFrame) -> DataFrame:
    """Return the zero-byte files, which the scan lists but produces no rows for.

    Only paths are collected, and Spark's file listing already holds those on the driver.
    """
    spark = non_empty_files.sparkSession
    scanned = {_location(uri) for (uri,) in non_empty_files.select("uri").collect()}
    skipped = [
        uri for uri in non_empty_files.inputFiles() if _location(uri) not in scanned
    ]
    rows = [
        (unquote(uri), get_modification_time_ms(spark, uri), uri) for uri in skipped
    ]
    files = spark.createDataFrame(rows, "path string, millis bigint, uri string")
    return files.select(
        "path", F.timestamp_millis("millis").alias("modificationTime"), "uri"
    )


def _location(uri: str) -> tuple[str, str]:
    """Normalize a URI to its authority and decoded path, so equivalent URIs compare equal."""
    parts = urlsplit(uri)
    return parts.netloc, unquote(parts.path)


def _matching_headers(aliases: tuple[str, ...]) -> Column:
    """Return the aliases present in an archive's headers, in priority order."""
    return F.filter(
        F.lit(list(aliases)), lambda header: F.array_contains("headers", header)
    )


def _blocks(archives: DataFrame, block_bytes: int, headers_only: bool) -> DataFrame:
    archive = F.struct(
        *_ARCHIVE_ID_COLUMNS, F.col("landed_at").alias("loaded_at")
    ).alias("archive")
    content = F.col("zip_path" if "zip_path" in archives.columns else "zip_bytes")
    arrow_input = archives.select(
        archive, F.when(F.isnotnull("release_year"), content).alias("content")
    )
    return arrow_input.mapInArrow(
        partial(
            zipped_csv.cut_into_blocks,
            block_bytes=block_bytes,
            headers_only=headers_only,
        ),
        f"archive {arrow_input.schema['archive'].dataType.simpleString()}, error_kind string, "
        "headers array<string>, block binary, block_number bigint",
    )


def _records(archives: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with an array of records holding the fare columns as strings."""
    positions = [
        F.array_position("headers", F.get(_matching_headers(aliases), 0)) - 1
        for aliases in ACCEPTED_HEADERS.values()
    ]
    names = list(ACCEPTED_HEADERS)
    missing = F.filter(
        F.lit(names), lambda _, index: F.isnull(F.get("positions", index))
    )
    is_missing_required = F.exists(
        "missing_columns", lambda name: ~name.isin(*OPTIONAL_COLUMNS)
    )
    release_error = F.when(F.isnull("archive.release_year"), UNKNOWN_RELEASE)
    error = F.coalesce(
        release_error, "error_kind", F.when(is_missing_required, MISSING_HEADER)
    )
    blocks = (
        _blocks(archives, block_bytes, headers_only=False)
        .repartition("archive.archive_id", "block_number")
        .withColumn("positions", F.array(*positions))
        .withColumn("missing_columns", F.when(F.isnull("error_kind"), missing))
        .withColumn("error_kind", error)
        .select(
            "archive",
            "block_number",
            "error_kind",
            "missing_columns",
            F.when(F.isnull("error_kind"), F.col("block")).alias("block"),
            F.size("headers").alias("width"),
            "positions",
        )
    )
    fields = ", ".join(f"{name} string" for name in names)
    return blocks.mapInArrow(
        partial(zipped_csv.split_into_fields, names=names),
        f"archive {blocks.schema['archive'].dataType.simpleString()}, block_number bigint, "
        "error_kind string, missing_columns array<string>, records_read bigint, "
        f"records array<struct<{fields}>>",
    )
