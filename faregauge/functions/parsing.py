"""Strict parsers for numbers, dates and timestamps. Invalid input becomes null.

Spark's casts alone are too lenient: they accept ``12d`` as a number and ``2026`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\s*+\z"
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}+(?:\.0*+)?\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A\d{4}(-?)\d\d\1\d\dT\d\d(?:(:?)\d\d(?:\2\d\d(?:[.,]\d+)?)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
# Convert ISO 8601 basic format to extended format, and pad missing minutes and seconds.
_ISO_NORMALIZATION_RULES = {
    r"\A(\d{4})(\d\d)(\d\d)T": "$1-$2-$3T",
    r"T(\d\d)(?=[Z+-])": "T$1:00",
    r"T(\d\d):?(\d\d)(?=[Z+-])": "T$1:$2:00",
    r"T(\d\d)(\d\d)(\d\d)": "T$1:$2:$3",
}


def parse_number(text: Column) -> Column:
    """Parse a double in decimal or scientific notation, without thousands separators."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_exact_integer(number: Column) -> Column:
    """Cast a number to bigint; null if it has a fractional part or overflows."""
    integer = number.try_cast("bigint")
    return F.when(integer == number, integer)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer, allowing a zero fractional part such as ``1.00``."""
    from_digits = F.substring_index(text, ".", 1).try_cast("bigint")
    from_decimal = to_exact_integer(text.try_cast("decimal(38,18)"))
    return F.when(text.rlike(_PLAIN_INTEGER_PATTERN), from_digits).when(
        text.rlike(_NUMBER_PATTERN), from_decimal
    )


def parse_date(text: Column) -> Column:
    """Parse a date in YYYY-MM-DD format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. ``Z`` or an offset is required to make it unambiguous."""
    normalized = F.translate(text, ",", ".")
    for pattern, replacement in _ISO_NORMALIZATION_RULES.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))
