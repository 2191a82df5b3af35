"""Process releases. A release is the set of files containing one quarter's ticket samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.primitives.joins import lookup_join
from faregauge.schemas import RAW_FARES
from faregauge.sources.archives import RELEASE, decode_archives
from faregauge.storage.scratch import materialize

PERIOD_KEYS = ("year", "quarter")


class Releases:
    """Releases decoded from archives, using only the latest download of each file.

    A release is complete if all its files decode without error. ``quarters`` holds the year,
    quarter and ``is_complete`` flag of every release. ``load`` holds the fares from complete
    releases, restricted to each release's own quarter.
    """

    def __init__(self, archives: DataFrame):
        latest_downloads = archives.groupBy("file_name").agg(
            F.max("archive_id").alias("archive_id")
        )
        latest_ids = materialize(
            latest_downloads.select("archive_id"), "newest-downloads"
        )
        decoded = decode_archives(archives.join(latest_ids, "archive_id", "left_semi"))
        completeness = decoded.manifest.groupBy(*RELEASE).agg(
            F.count("error_kind") == 0
        )
        self.quarters = materialize(
            completeness.toDF(*PERIOD_KEYS, "is_complete"), "releases"
        )
        self.complete = self.quarters.filter("is_complete").select(*PERIOD_KEYS)
        in_release_quarter = F.expr("year = release_year AND quarter = release_quarter")
        self.load = decoded.restricted_to(
            self.complete.toDF(*RELEASE), in_release_quarter
        )

    def applied_to(self, raw_fares: DataFrame) -> DataFrame:
        """Return the fares as they would be after a refresh, without writing them."""
        unchanged_fares = lookup_join(
            raw_fares, self.complete, PERIOD_KEYS, "left_anti"
        )
        return unchanged_fares.select(*RAW_FARES).unionByName(
            self.load.fares.select(*RAW_FARES)
        )

    def outcomes(self, raw_fares: DataFrame) -> DataFrame:
        """Return the refresh outcome for each release's quarter: replaced, added or failed."""
        existing_quarters = (
            raw_fares.select(*PERIOD_KEYS)
            .distinct()
            .withColumn("is_present", F.lit(True))
        )
        outcome = F.when(~F.col("is_complete"), "failed").when(
            F.col("is_present"), "replaced"
        )
        return self.quarters.join(existing_quarters, list(PERIOD_KEYS), "left").select(
            *PERIOD_KEYS, outcome.otherwise("added").alias("outcome")
        )


def summarise_quarters(raw_fares: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the outcome, volume and last load time of each quarter with fares or a release."""
    quarter_stats = raw_fares.groupBy(*PERIOD_KEYS).agg(
        F.count("*").alias("rows"),
        F.sum("passengers").alias("passengers"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return (
        quarter_stats.unionByName(outcomes, allowMissingColumns=True)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.coalesce(F.max("outcome"), F.lit("kept")).alias("outcome"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.zeroifnull(F.sum("passengers")).alias("total_passengers"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
