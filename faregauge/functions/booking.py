"""Column expressions for departure season, lead time and weekday."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAD_TIME_BUCKET_EDGES = (0, 7, 14, 30, 60, 120)
LATE_BOOKING_WINDOW_DAYS = 30
# Friday and Saturday as ISO weekdays (Monday = 1).
WEEKEND_DAYS = (5, 6)


def departure_quarter() -> Column:
    return F.quarter("departure_date").cast("bigint")


def departure_weekday() -> Column:
    """Return the ISO weekday of the departure (Monday = 1, Sunday = 7)."""
    return (F.weekday("departure_date") + 1).cast("bigint")


def departs_on_weekend() -> Column:
    return departure_weekday().isin(*WEEKEND_DAYS)


def late_booking_days() -> Column:
    """Return the number of days into the late-booking window, or 0 if booked before it."""
    return F.greatest(LATE_BOOKING_WINDOW_DAYS - F.col("days_to_departure"), F.lit(0))


def lead_bucket(edges: Sequence[int] = LEAD_TIME_BUCKET_EDGES) -> Column:
    """Return the largest bucket edge at or below the lead time, or null if there is none."""
    lead_days = F.col("days_to_departure")
    candidates = [
        F.when(lead_days >= edge, edge) for edge in sorted(edges, reverse=True)
    ]
    return F.coalesce(*candidates).cast("bigint")


def lead_bucket_end(
    start: Column, edges: Sequence[int] = LEAD_TIME_BUCKET_EDGES
) -> Column:
    """Return the inclusive upper bound of the bucket at ``start``, or null if it is open-ended."""
    return F.coalesce(*[F.when(start < edge, edge - 1) for edge in sorted(edges)]).cast(
        "bigint"
    )
