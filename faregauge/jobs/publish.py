"""Write tables for downstream systems to read, without sending messages or waiting on consumers."""

from decimal import Decimal

from pyspark.sql import DataFrame

from faregauge.functions.money import DEAL_THRESHOLD
from faregauge.operators.alerts import price_drop_events
from faregauge.operators.reports import compute_dashboard_metrics
from faregauge.operators.watchlist import clean_watches, build_watch_alert_digest
from faregauge.storage import layout
from faregauge.storage.merge import append_missing_rows
from faregauge.storage.warehouse import Warehouse


def publish_price_drops(
    warehouse: Warehouse,
    scores: DataFrame,
    threshold: Decimal = DEAL_THRESHOLD,
    batch: str | None = None,
) -> DataFrame:
    """Append an event for each unpublished deal row, including duplicates, and return the table."""
    table = warehouse.table(layout.PRICE_DROP_EVENTS)
    append_missing_rows(table, price_drop_events(scores, threshold), batch)
    return table.read()


def publish_digest(
    warehouse: Warehouse, scores: DataFrame, raw_watches: DataFrame
) -> DataFrame:
    """Rebuild the outbox of daily notifications and return it."""
    table = warehouse.table(layout.OUTBOX)
    table.replace(build_watch_alert_digest(scores, clean_watches(raw_watches)))
    return table.read()


def publish_dashboard(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Rebuild the dashboard's metrics table and return it."""
    table = warehouse.table(layout.DASHBOARD_METRICS)
    table.replace(compute_dashboard_metrics(scores))
    return table.read()
