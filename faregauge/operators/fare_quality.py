"""Data quality checks for fare loads. A load is all raw fares with the same ``loaded_at``."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.functions.keys import row_hash
from faregauge.functions.validity import fare_rules, verdict, validation_counts
from faregauge.primitives.joins import lookup_join
from faregauge.schemas import RAW_FARES
from faregauge.storage.scratch import materialize

_AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
_CONTENT_COLUMNS = tuple(name for name in RAW_FARES if name != "loaded_at")


def summarise_quality_by_load(raw_fares: DataFrame) -> DataFrame:
    """Count each load's staging rejections by reason, and its accepted rows with warnings."""
    has_valid_codes = F.col("origin").rlike(_AIRPORT_CODE_PATTERN) & F.col(
        "dest"
    ).rlike(_AIRPORT_CODE_PATTERN)
    warning_rules = {
        "odd_code": ~has_valid_codes,
        "bad_period": F.isnull("year") | ~F.zeroifnull("quarter").between(1, 4),
        "null_carrier": F.isnull("carrier"),
        "null_airline": F.isnull("airline_id"),
        "bad_distance": F.zeroifnull("distance_miles") <= 0,
    }
    return (
        raw_fares.withColumn("verdict", verdict(fare_rules()))
        .groupBy("loaded_at")
        .agg(*validation_counts(F.col("verdict"), fare_rules(), warning_rules))
    )


def find_duplicate_loads(raw_fares: DataFrame) -> DataFrame:
    """For each load, find the earliest prior load with exactly the same rows, if any.

    A single pass computes an order-independent fingerprint per load. Only loads that share a
    fingerprint are compared row by row, each against the earliest in its group. Any mismatches
    (hash collisions) are then compared with each other in the same way.
    """
    fingerprint = F.sum(row_hash(*_CONTENT_COLUMNS).cast("decimal(38,0)"))
    loads = raw_fares.groupBy("loaded_at").agg(
        F.count("*").alias("row_count"), fingerprint.alias("fingerprint")
    )
    loads = unresolved = materialize(loads, "load-fingerprints")
    earliest = F.min("loaded_at").over(Window.partitionBy("row_count", "fingerprint"))
    duplicates = []
    while not duplicates or not unresolved.isEmpty():
        candidates = unresolved.withColumn("repeat_of", earliest).filter(
            "repeat_of < loaded_at"
        )
        mismatched = materialize(
            _find_mismatched_loads(raw_fares, candidates), "different-loads"
        )
        duplicates.append(candidates.join(mismatched, "loaded_at", "left_anti"))
        unresolved = loads.join(mismatched, "loaded_at", "left_semi")
    originals = reduce(DataFrame.unionByName, duplicates).select(
        "loaded_at", "repeat_of"
    )
    return loads.join(originals, "loaded_at", "left").select(
        "loaded_at",
        "row_count",
        "repeat_of",
        F.isnotnull("repeat_of").alias("is_repeat"),
    )


def _find_mismatched_loads(raw_fares: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return candidate loads where any row's occurrence count differs from the presumed original.

    Both loads have the same total row count, so checking only the candidate's rows is sufficient.
    """
    group_members = candidates.select(
        "repeat_of", F.explode(F.array("loaded_at", "repeat_of")).alias("loaded_at")
    ).distinct()
    original_count = F.max(
        F.when(F.col("loaded_at") == F.col("repeat_of"), F.col("count"))
    )
    return (
        lookup_join(raw_fares, group_members, ["loaded_at"], "inner")
        .groupBy("repeat_of", *_CONTENT_COLUMNS, "loaded_at")
        .count()
        .withColumn(
            "expected",
            original_count.over(Window.partitionBy("repeat_of", *_CONTENT_COLUMNS)),
        )
        .filter(~F.col("count").eqNullSafe(F.col("expected")))
        .select("loaded_at")
        .distinct()
    )
