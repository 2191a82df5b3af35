"""Schemas and shared key columns for the input tables and core models."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY = "decimal(18,2)"

ROUTE = ("route_origin", "route_dest")
MARKET = (*ROUTE, "quarter_bucket")
ITINERARY = (*ROUTE, "carrier", "cabin_class", "departure_date")
OFFER = ("snapshot_id", "polled_at", *ITINERARY, "price_usd")
QUARTILES = ("p25_fare_usd", "median_fare_usd", "p75_fare_usd")

RAW_FARES = {
    "year": "bigint",
    "quarter": "bigint",
    "origin": "string",
    "dest": "string",
    "airline_id": "bigint",
    "carrier": "string",
    "mkt_fare_usd": "double",
    "passengers": "bigint",
    "distance_miles": "bigint",
    "loaded_at": "timestamp",
}

RAW_SNAPSHOTS = {
    "snapshot_id": "string",
    "polled_at": "timestamp",
    "origin": "string",
    "dest": "string",
    "carrier": "string",
    "cabin_class": "string",
    "price_usd": "double",
    "seats_remaining": "bigint",
    "departure_date": "date",
    "days_to_departure": "bigint",
}

DELIVERIES = {"delivery_id": "bigint", "received_at": "timestamp", **RAW_SNAPSHOTS}

POLL_MESSAGES = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

ARCHIVES = {
    "archive_id": "bigint",
    "file_name": "string",
    "release_year": "bigint",
    "release_quarter": "bigint",
    "landed_at": "timestamp",
    "zip_bytes": "binary",
}

WATCHLIST = {
    "watch_id": "bigint",
    "origin": "string",
    "dest": "string",
    "channel": "string",
    "added_at": "timestamp",
    "removed_at": "timestamp",
}

STAGED_SNAPSHOTS = {
    "snapshot_id": "string",
    "polled_at": "timestamp",
    "route_origin": "string",
    "route_dest": "string",
    "carrier": "string",
    "cabin_class": "string",
    "price_usd": MONEY,
    "seats_remaining": "bigint",
    "departure_date": "date",
    "days_to_departure": "bigint",
}

BASELINES = {
    "baseline_id": "string",
    "route_origin": "string",
    "route_dest": "string",
    "quarter_bucket": "bigint",
    "p25_fare_usd": MONEY,
    "median_fare_usd": MONEY,
    "p75_fare_usd": MONEY,
    "sample_size": "bigint",
    "total_passengers": "bigint",
    "earliest_year": "bigint",
    "latest_year": "bigint",
}

SCORES = {
    **STAGED_SNAPSHOTS,
    "departure_quarter": "bigint",
    "baseline_median_usd": MONEY,
    "baseline_p25_usd": MONEY,
    "baseline_p75_usd": MONEY,
    "baseline_sample_size": "bigint",
    "deal_score": "double",
    "is_deal": "boolean",
}

# Column descriptions, shared by all raw tables and core models.
DESCRIPTIONS = {
    "year": "Year of travel.",
    "quarter": "Calendar quarter of travel.",
    "origin": "Airport of departure, as delivered.",
    "dest": "Airport of arrival, as delivered.",
    "airline_id": "Number of the carrier; null in releases that lack it.",
    "carrier": "Code of the carrier, as delivered.",
    "mkt_fare_usd": "Fare per passenger, unchecked and unrounded.",
    "passengers": "Travellers who paid this fare.",
    "distance_miles": "Miles flown.",
    "loaded_at": "When the fare's archive was downloaded.",
    "fare_id": "Hash of period, route, carrier and the fare's rank among them; unique.",
    "fare_usd": "Fare per passenger, in cents.",
    "snapshot_id": "Airports, carrier, departure date and poll time; meant to be unique.",
    "polled_at": "When the price was seen.",
    "cabin_class": "Cabin that the price is for.",
    "price_usd": "Price on offer.",
    "seats_remaining": "Seats left at that price.",
    "departure_date": "Day of the flight.",
    "days_to_departure": "Lead time, as the poller worked it out.",
    "route_origin": "The airport of the route whose code sorts first.",
    "route_dest": "The airport of the route whose code sorts last.",
    "baseline_id": "Hash of route and quarter; unique.",
    "quarter_bucket": "Calendar quarter, with all years pooled.",
    "p25_fare_usd": "Lower quartile of the fares.",
    "median_fare_usd": "Median of the fares; the lower of two middle ones.",
    "p75_fare_usd": "Upper quartile of the fares.",
    "sample_size": "Number of fares behind the baseline.",
    "total_passengers": "Travellers who paid those fares.",
    "earliest_year": "First year with a fare.",
    "latest_year": "Last year with a fare.",
    "departure_quarter": "Calendar quarter of the flight, which picks the baseline.",
    "baseline_median_usd": "Median fare of the route in that quarter.",
    "baseline_p25_usd": "Lower quartile of the route's fares in that quarter.",
    "baseline_p75_usd": "Upper quartile of the route's fares in that quarter.",
    "baseline_sample_size": "Number of fares behind the baseline.",
    "deal_score": "Share by which the price is below the median; null without a baseline.",
    "is_deal": "Whether the score reaches the deal threshold.",
    "file_name": "Archive that the fare was loaded from; null if it was imported.",
    "delivery_id": "Delivery that supplied the row; null if a build did.",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def select_columns(columns: Columns, *names: str) -> dict[str, str]:
    """Return the named columns with their types, in the order given."""
    return {name: columns[name] for name in names}
