"""Staging transformations: drop invalid rows, normalise route direction, round money to cents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.keys import route_columns, snapshot_key, surrogate_key
from faregauge.functions.money import to_money
from faregauge.functions.validity import fare_rules, passes_all_rules, snapshot_rules
from faregauge.primitives.ordered import with_row_number
from faregauge.schemas import ROUTE, STAGED_SNAPSHOTS

_FARE_COLUMNS = (
    "year",
    "quarter",
    *ROUTE,
    "airline_id",
    "carrier",
    "fare_usd",
    "passengers",
    "distance_miles",
    "loaded_at",
)
_FARE_GROUP = ("year", "quarter", *ROUTE, "carrier")
_FARE_ORDER = ("fare_usd", "passengers", "distance_miles", "airline_id", "loaded_at")


def clean_fares(raw_fares: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid fares without IDs, avoiding a shuffle. Identical rows are separate tickets."""
    return (
        raw_fares.filter(passes_all_rules(fare_rules()))
        .withColumns({**route_columns(), "fare_usd": to_money(F.col("mkt_fare_usd"))})
        .select(*_FARE_COLUMNS, *keep)
    )


def stage_fares(raw_fares: DataFrame) -> DataFrame:
    """Clean fares and derive ``fare_id`` from the row number per period, route and carrier.

    IDs are unique but change when cheaper fares arrive, so they cannot be used as merge keys.
    """
    numbered = with_row_number(
        clean_fares(raw_fares), _FARE_GROUP, _FARE_ORDER, "position"
    )
    return numbered.select(
        surrogate_key(*_FARE_GROUP, "position").alias("fare_id"), *_FARE_COLUMNS
    )


def stage_snapshots(raw_snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid snapshots with the ``keep`` columns appended. Supports streaming."""
    return (
        raw_snapshots.filter(passes_all_rules(snapshot_rules()))
        .withColumns({**route_columns(), "price_usd": to_money(F.col("price_usd"))})
        .select(*STAGED_SNAPSHOTS, *keep)
    )


def audit_snapshot_ids(raw_snapshots: DataFrame) -> DataFrame:
    """Compare stored and derived snapshot IDs, filling null IDs with the derived value."""
    stored_id = F.col("stored_id")
    derived_id = F.col("derived_id")
    id_state = (
        F.when(derived_id.isNull(), "underivable")
        .when(stored_id.isNull(), "filled")
        .when(stored_id == derived_id, "match")
        .otherwise("differs")
    )
    ids = raw_snapshots.select(
        "polled_at",
        F.col("snapshot_id").alias("stored_id"),
        snapshot_key().alias("derived_id"),
    )
    return ids.select(
        F.coalesce(stored_id, derived_id).alias("snapshot_id"),
        "*",
        id_state.alias("id_state"),
    )


def with_quarter_bucket(fares: DataFrame) -> DataFrame:
    """Rename ``quarter`` to ``quarter_bucket``, the seasonal grouping key across years."""
    return fares.withColumnRenamed("quarter", "quarter_bucket")


def filter_valid_quarters(fares: DataFrame) -> DataFrame:
    """Keep fares with a quarter between 1 and 4."""
    return fares.filter(F.col("quarter").between(1, 4))


def filter_valid_periods(fares: DataFrame) -> DataFrame:
    """Keep fares with a valid quarter and a non-null year."""
    return filter_valid_quarters(fares).filter(F.isnotnull("year"))


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> Column:
    """Return the maximum value of a timestamp column, or null if there is none.

    The value is collected eagerly and returned as a literal to allow predicate pushdown.
    """
    (max_micros,) = df.agg(F.unix_micros(F.max(timestamp_col))).first()
    return F.timestamp_micros(F.lit(max_micros).cast("bigint"))
