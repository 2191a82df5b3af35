"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
POLL_PERIOD = timedelta(hours=6)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing a timestamp; period 0 starts at the epoch."""
    return floor_div(F.unix_micros(instant), to_micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(index * to_micros(duration))


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def day_start(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def week_start(instant: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_day(instant), "week")


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down."""
    return floor_div(micros_between(start, end), 1_000_000)


def format_iso_utc(instant: Column | str) -> Column:
    """Format as ISO 8601, e.g. ``2025-10-03T06:04:09.250100+00:00``, omitting zero microseconds."""
    epoch_micros = F.unix_micros(instant)
    utc_ntz = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    fraction = F.pmod(epoch_micros, F.lit(1_000_000))
    return F.concat(
        F.translate(F.substring_index(utc_ntz.cast("string"), ".", 1), " ", "T"),
        F.when(fraction == 0, "").otherwise(
            F.concat(F.lit("."), F.lpad(fraction, 6, "0"))
        ),
        F.lit("+00:00"),
    )
