"""Route keys, surrogate keys and the human-readable snapshot id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.functions.utc import format_iso_utc

DEFAULT_CABIN = "economy"

_NULL_PLACEHOLDER = "_null_"


def route_columns() -> dict[str, Column]:
    """Return the undirected route key, with codes sorted. Both airports must be non-null."""
    return {
        "route_origin": F.least("origin", "dest"),
        "route_dest": F.greatest("origin", "dest"),
    }


def is_route(airport: str, other_airport: str) -> Column:
    """Check whether a staged row matches the route between two airports, in either order."""
    route_origin, route_dest = sorted((airport, other_airport))
    return (F.col("route_origin") == route_origin) & (F.col("route_dest") == route_dest)


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the columns as ``-``-separated strings, with a placeholder for nulls."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def snapshot_key() -> Column:
    """Build a raw snapshot's readable id; null if an airport, the carrier or a date is null."""
    dash, cabin = F.lit("-"), F.col("cabin_class")
    flight_part = F.concat("origin", dash, "dest", dash, "carrier")
    time_part = F.concat(
        F.col("departure_date").cast("string"), dash, format_iso_utc("polled_at")
    )
    suffix = F.when(cabin != DEFAULT_CABIN, F.concat(dash, cabin)).otherwise("")
    return F.concat(flight_part, dash, time_part, suffix)
