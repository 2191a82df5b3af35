"""Table and view definitions for the warehouse, grouped by layer."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge import schemas
from faregauge.functions.utc import utc_day
from faregauge.operators.staging import stage_fares, stage_snapshots
from faregauge.schemas import (
    DESCRIPTIONS,
    ITINERARY,
    MARKET,
    MONEY,
    OFFER,
    QUARTILES,
    ROUTE,
    select_columns,
)
from faregauge.storage.table import Partition, TableSpec
from faregauge.storage.warehouse import ViewSpec

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
ANALYTICS = "analytics"


def _null_outside_range(low: int, high: int) -> Callable[[str], Column]:
    return lambda column: F.when(F.col(column).between(low, high), F.col(column))


_BY_POLL_DAY = (Partition("poll_date", "date", "polled_at", utc_day),)
_BY_QUARTER = (Partition("quarter_bucket", "bigint", "quarter_bucket"),)
# Once a month's flights have departed, its partition is no longer rewritten.
_BY_DEPARTURE_MONTH = (
    Partition(
        "departure_month",
        "date",
        "departure_date",
        lambda column: F.trunc(column, "month"),
    ),
)

_DELIVERY = select_columns(schemas.DELIVERIES, "delivery_id")
_ROUTE = select_columns(schemas.SCORES, *ROUTE)
_MARKET = select_columns(schemas.BASELINES, *MARKET)
_OBSERVATION = select_columns(
    schemas.SCORES, *ITINERARY, "polled_at", "price_usd", "baseline_median_usd"
)
_PRICE_DROP = {
    **select_columns(schemas.SCORES, "baseline_median_usd", "deal_score"),
    "saving_usd": MONEY,
}
_DELIVERED_PRICE_DROP = {
    **select_columns(schemas.SCORES, *OFFER),
    **_DELIVERY,
    "received_at": "timestamp",
    **_PRICE_DROP,
}

# Raw: unmodified source data.

FARES = TableSpec(
    RAW,
    "fares_historical",
    {**schemas.RAW_FARES, "file_name": "string"},
    # Loads append to a load date, and a re-release overwrites a quarter. Out-of-range years and
    # quarters map to null partitions, or a file with misaligned columns would create thousands.
    partitions=(
        Partition("travel_year", "bigint", "year", _null_outside_range(1970, 2099)),
        Partition("travel_quarter", "bigint", "quarter", _null_outside_range(1, 4)),
        Partition("load_date", "date", "loaded_at", utc_day),
    ),
    batched=True,
    description="Sampled ticket prices as the quarterly loads appended them; equal rows are valid.",
    column_descriptions=DESCRIPTIONS,
)

FARE_MANIFEST = TableSpec(
    RAW,
    "fare_load_manifest",
    {
        **select_columns(
            schemas.ARCHIVES,
            "archive_id",
            "file_name",
            "release_year",
            "release_quarter",
        ),
        "status": "string",
        "error_kind": "string",
        "records_read": "bigint",
        "rows_loaded": "bigint",
        "missing_columns": "array<string>",
    },
    batched=True,
)

SNAPSHOTS = TableSpec(
    RAW,
    "price_snapshots",
    schemas.RAW_SNAPSHOTS,
    _BY_POLL_DAY,
    batched=True,
    description="Every price seen at every poll, unchecked.",
    column_descriptions=DESCRIPTIONS,
)

QUARANTINED_MESSAGES = TableSpec(
    RAW,
    "quarantined_messages",
    {**schemas.POLL_MESSAGES, "reason": "string"},
    batched=True,
)

LATE_DELIVERIES = TableSpec(RAW, "late_deliveries", schemas.DELIVERIES, batched=True)

# Staging: cleaned rows. The two raw tables are staged as views.

FARES_VIEW = ViewSpec(
    STAGING,
    "staged_fares",
    FARES,
    stage_fares,
    "The valid fares in cents, on routes without direction, each with a key.",
    DESCRIPTIONS,
)

SNAPSHOTS_VIEW = ViewSpec(
    STAGING,
    "staged_snapshots",
    SNAPSHOTS,
    stage_snapshots,
    "The valid polled prices in cents, on routes without direction.",
    DESCRIPTIONS,
)

STAGED_SNAPSHOTS = TableSpec(
    STAGING,
    "stored_snapshots",
    {**schemas.STAGED_SNAPSHOTS, **_DELIVERY},
    _BY_POLL_DAY,
    batched=True,
    indexed="snapshot_id",
)

ON_TIME_SNAPSHOTS = TableSpec(
    STAGING, "on_time_snapshots", schemas.STAGED_SNAPSHOTS, _BY_POLL_DAY, batched=True
)

# Intermediate: baselines and state used for price comparisons.

BASELINES = TableSpec(
    INTERMEDIATE,
    "route_baselines",
    schemas.BASELINES,
    _BY_QUARTER,
    ROUTE,
    keyed=True,
    description="What each route usually costs in each quarter of the year.",
    column_descriptions=DESCRIPTIONS,
    built_from=(FARES_VIEW.name,),
)

BASELINE_CHANGES = TableSpec(
    INTERMEDIATE,
    "baseline_changes",
    {
        "load_date": "date",
        **_MARKET,
        "previous_median_usd": MONEY,
        "new_fare_count": "bigint",
    },
    (Partition("load_date", "date", "load_date"),),
)

BASELINE_HISTORY = TableSpec(
    INTERMEDIATE,
    "baseline_history",
    {
        **_MARKET,
        "version_number": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        **select_columns(schemas.BASELINES, *QUARTILES, "sample_size"),
    },
    _BY_QUARTER,
    ROUTE,
    keyed=True,
)

BASELINE_VERSIONS = TableSpec(
    INTERMEDIATE, "baseline_versions", schemas.BASELINES, batched=True
)

FARE_SUMMARIES = TableSpec(
    INTERMEDIATE,
    "fare_summaries",
    {
        **_ROUTE,
        "year": "bigint",
        "quarter": "bigint",
        "fare_count": "bigint",
        "sketch": "binary",
    },
    (Partition("year", "bigint", "year"),),
    ROUTE,
)

DEAL_SIGHTINGS = TableSpec(
    INTERMEDIATE, "deal_sightings", _OBSERVATION, _BY_POLL_DAY, batched=True
)

ITINERARY_STATES = TableSpec(
    INTERMEDIATE,
    "itinerary_states",
    {
        **select_columns(
            schemas.SCORES, *ITINERARY, "polled_at", "price_usd", "is_deal"
        ),
        **_DELIVERY,
    },
    _BY_DEPARTURE_MONTH,
    keyed=True,
)

# Analytics: tables that serve reporting, search and alerting.

SCORES = TableSpec(
    ANALYTICS,
    "deal_scores",
    {**schemas.SCORES, **_DELIVERY},
    _BY_POLL_DAY,
    ROUTE,
    keyed=True,
    indexed="snapshot_id",
    description="Every valid polled price against the baseline of its route and departure quarter.",
    column_descriptions=DESCRIPTIONS,
    built_from=(SNAPSHOTS_VIEW.name, BASELINES.name),
)

DELIVERY_SCORES = TableSpec(
    ANALYTICS,
    "delivery_scores",
    {**_DELIVERY, **schemas.SCORES},
    _BY_POLL_DAY,
    ROUTE,
    batched=True,
)

VERSIONED_SCORES = TableSpec(
    ANALYTICS,
    "versioned_scores",
    {**DELIVERY_SCORES.columns, "baseline_version": "bigint"},
    _BY_POLL_DAY,
    ROUTE,
    batched=True,
)

TEST_RESULTS = TableSpec(
    ANALYTICS,
    "test_results",
    {
        "model_name": "string",
        "column_name": "string",
        "test_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
    batched=True,
)

TEST_FAILURES = TableSpec(
    ANALYTICS,
    "test_failures",
    {
        **select_columns(
            TEST_RESULTS.columns, "model_name", "column_name", "test_name"
        ),
        "value": "string",
        "failing_row": "string",
    },
    description="The rows, as JSON, that failed the latest run of the model tests.",
)

EXPIRED_PRICES = TableSpec(
    ANALYTICS,
    "expired_prices",
    {
        "poll_date": "date",
        **_ROUTE,
        "snapshot_count": "bigint",
        "low_price_usd": MONEY,
        "high_price_usd": MONEY,
        "total_price_usd": "decimal(38,2)",
    },
    cluster_by=("poll_date", *ROUTE),
    batched=True,
    description="Prices per day and route of expired snapshots; late ones add further rows.",
)

PRICE_DROP_EVENTS = TableSpec(
    ANALYTICS,
    "price_drop_events",
    {**select_columns(schemas.SCORES, *OFFER), **_PRICE_DROP},
    _BY_POLL_DAY,
    batched=True,
)

DELIVERY_EVENTS = TableSpec(ANALYTICS, "delivery_events", _DELIVERED_PRICE_DROP)

ALERTS = TableSpec(
    ANALYTICS, "alerts", _DELIVERED_PRICE_DROP, batched=True, indexed="snapshot_id"
)

OUTBOX = TableSpec(
    ANALYTICS,
    "alert_outbox",
    {
        "watch_id": "bigint",
        "alert_date": "date",
        "channel": "string",
        **_ROUTE,
        "deal_count": "bigint",
        "first_polled_at": "timestamp",
        "low_price_usd": MONEY,
        "best_deal_score": "double",
    },
    (Partition("alert_date", "date", "alert_date"),),
)

CURRENT_PRICES = TableSpec(
    ANALYTICS,
    "current_prices",
    {
        **select_columns(schemas.SCORES, *ITINERARY),
        **_DELIVERY,
        **select_columns(
            schemas.SCORES, "snapshot_id", "polled_at", "price_usd", "seats_remaining"
        ),
        **select_columns(
            schemas.SCORES, "baseline_median_usd", "deal_score", "is_deal"
        ),
    },
    _BY_DEPARTURE_MONTH,
    ROUTE,
    keyed=True,
)

PRICE_HISTORY = TableSpec(
    ANALYTICS,
    "price_history",
    {
        **_ROUTE,
        "period_start": "timestamp",
        "period_end": "timestamp",
        "snapshot_count": "bigint",
        "low_price_usd": MONEY,
        "median_price_usd": MONEY,
        "high_price_usd": MONEY,
    },
    (Partition("poll_date", "date", "period_start", utc_day),),
    ROUTE,
    keyed=True,
)

THRESHOLD_CROSSINGS = TableSpec(
    ANALYTICS,
    "threshold_crossings",
    {
        **_DELIVERY,
        **select_columns(schemas.SCORES, *OFFER),
        "previous_price_usd": MONEY,
        "deal_score": "double",
        "crossing": "string",
    },
    batched=True,
)

CONFIRMED_DEALS = TableSpec(
    ANALYTICS,
    "confirmed_deals",
    {**_OBSERVATION, "confirmed_at": "timestamp", "confirmed_price_usd": MONEY},
    _BY_POLL_DAY,
    ROUTE,
    keyed=True,
)

FEED_METRICS = TableSpec(
    ANALYTICS,
    "feed_metrics",
    {
        "span_start": "timestamp",
        "span_end": "timestamp",
        "delivery_count": "bigint",
        "invalid_count": "bigint",
        "late_count": "bigint",
        "late_share": "double",
        "mean_delay_seconds": "double",
        "max_delay_seconds": "double",
    },
)

DASHBOARD_METRICS = TableSpec(
    ANALYTICS,
    "dashboard_metrics",
    {
        "week_start": "date",
        "carrier": "string",
        "cabin_class": "string",
        "all_weeks": "boolean",
        "all_carriers": "boolean",
        "all_cabins": "boolean",
        "snapshot_count": "bigint",
        "route_count": "bigint",
        "scored_count": "bigint",
        "deal_count": "bigint",
        "deal_rate": "double",
        "median_price_usd": MONEY,
    },
)
