"""Plans for historical fare analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faregauge.operators import baselines, booking, connections, markets
from faregauge.plans.inputs import Inputs
from faregauge.schemas import MARKET
from faregauge.storage.scratch import materialize

# A fixed date keeps the calendar plan deterministic.
CALENDAR_AS_OF = date(2025, 12, 15)


def route_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quarter's fares with the route's full-year fares."""
    return markets.compute_route_seasonality(Inputs(spark, data_dir).fares)


def route_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year fare and traffic trends per route and quarter."""
    return markets.compute_route_fare_trend(Inputs(spark, data_dir).fares)


def carrier_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers on each route by median fare, premium, passenger share and price rank."""
    return markets.compare_carrier_pricing(Inputs(spark, data_dir).fares)


def fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare drift between each baseline's latest year and its earlier years."""
    return markets.compute_fare_drift(Inputs(spark, data_dir).fares)


def weighted_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger-weighted baselines and their shift from the unweighted median."""
    return baselines.compute_weighted_baselines(Inputs(spark, data_dir).fares)


def trimmed_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's fare range, excluding award tickets and premium outliers."""
    return baselines.trimmed_baselines(Inputs(spark, data_dir).fares)


def fare_calendar(
    spark: SparkSession, data_dir: str, as_of: date = CALENDAR_AS_OF
) -> DataFrame:
    """Return the expected fare per route for upcoming departure dates."""
    return booking.fare_calendar(
        baselines.route_baselines(Inputs(spark, data_dir).fares), as_of
    )


def cheapest_connections(
    spark: SparkSession, data_dir: str, start_airports: list[str] | None = None
) -> DataFrame:
    """Find the lowest typical cost on separate tickets, by default from the busiest airports."""
    medians = baselines.route_baselines(Inputs(spark, data_dir).fares)
    legs = materialize(
        medians.select(*MARKET, "median_fare_usd", "total_passengers"), "legs"
    )
    if start_airports is None:
        start_airports = connections.get_busiest_airports(legs)
    return connections.find_cheapest_connections(legs, start_airports)
