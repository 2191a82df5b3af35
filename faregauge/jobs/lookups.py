"""Read-only reports and lookups over an existing warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.functions.keys import is_route
from faregauge.operators import reports
from faregauge.operators.search import get_latest_scores
from faregauge.schemas import SCORES
from faregauge.storage import layout
from faregauge.storage.warehouse import Warehouse


def read_baselines(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(layout.BASELINES).read()


def read_scores(
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
    route: tuple[str, str] | None = None,
) -> DataFrame:
    """Read scores, optionally filtered by inclusive poll date range and route (either direction).

    The date filter prunes partitions, and data is sorted by route so Parquet can skip other routes.
    """
    condition = F.lit(True) if route is None else is_route(*route)
    if first_day is not None:
        condition &= F.col("poll_date") >= first_day
    if last_day is not None:
        condition &= F.col("poll_date") <= last_day
    return warehouse.table(layout.SCORES).read(condition).select(*SCORES)


def route_prices(
    warehouse: Warehouse, route: tuple[str, str] | None = None
) -> DataFrame:
    """Return the latest price and stored score of each itinerary, optionally for one route."""
    return get_latest_scores(read_scores(warehouse, route=route))


def top_deals(warehouse: Warehouse, count: int = 20) -> DataFrame:
    """Return the best-scoring prices in the score table."""
    return reports.get_top_deals(read_scores(warehouse), count)


def top_baselines(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the busiest markets in the baseline table."""
    return reports.get_top_baselines(read_baselines(warehouse), count)


def top_routes(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the busiest routes in the baseline table."""
    return reports.get_top_routes(read_baselines(warehouse), count)
