"""Traveller search and dashboard queries over price snapshots."""

from pyspark.sql import DataFrame, SparkSession

from faregauge.jobs.publish import publish_dashboard
from faregauge.operators import booking, itineraries, reports, search
from faregauge.plans.inputs import Inputs


def current_prices(
    spark: SparkSession, data_dir: str, route: tuple[str, str] | None = None
) -> DataFrame:
    """Return the latest price and score for each itinerary, optionally filtered by route."""
    inputs = Inputs(spark, data_dir)
    return search.get_current_prices(inputs.snapshots, inputs.baselines, route)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's minimum, median and maximum price per six-hour polling period."""
    return search.aggregate_price_history(Inputs(spark, data_dir).snapshots)


def route_search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest current offer, its score and the recent price range for each route."""
    inputs = Inputs(spark, data_dir)
    return search.build_route_search_cards(inputs.snapshots, inputs.baselines)


def best_deals_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's top five live deals, with at most one per destination."""
    inputs = Inputs(spark, data_dir)
    return search.find_best_deals_by_airport(
        inputs.snapshots, inputs.baselines, inputs.now
    )


def best_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's cheapest booking window, in days before departure."""
    return booking.find_best_booking_window(Inputs(spark, data_dir).snapshots)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes between consecutive polls of each itinerary."""
    return itineraries.detect_price_changes(Inputs(spark, data_dir).snapshots)


def deal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive polls in which an itinerary was a deal, with its duration."""
    inputs = Inputs(spark, data_dir)
    return itineraries.find_deal_episodes(inputs.snapshots, inputs.baselines)


def deal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each route's polled prices qualify as deals."""
    return reports.compute_deal_frequency(Inputs(spark, data_dir).scores)


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return scoring metrics by week, carrier and cabin, including all subtotals."""
    inputs = Inputs(spark, data_dir)
    return publish_dashboard(inputs.warehouse, inputs.scores)
