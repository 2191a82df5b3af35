"""Display formatting for reports. Exact values are rounded half to even (banker's rounding)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEAL_LABEL = "✓ DEAL"


def route_label() -> Column:
    return F.concat("route_origin", F.lit("-"), "route_dest")


def dollars_label(amount: Column | str) -> Column:
    """Format an amount as whole dollars without thousands separators, e.g. ``$1310``."""
    return F.concat(F.lit("$"), F.bround(amount, 0).cast("string"))


def count_label(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``1,204``."""
    return F.format_number(count, 0)


def percent_label(amount: Column, base: Column) -> Column:
    """Format ``amount / base`` as a percentage, e.g. ``-2.5%``; null if ``base`` is zero."""
    scaled_amount = (amount * 1000).cast("decimal(22,2)")
    remainder = F.pmod(scaled_amount, F.nullif(base, F.lit(0)))
    per_mille = F.try_divide(scaled_amount - remainder, base).cast("decimal(22,0)")
    round_up = (remainder * 2 > base) | ((remainder * 2 == base) & (per_mille % 2 != 0))
    percent = (per_mille + round_up.cast("int")) * F.lit(Decimal("0.1"))
    return F.concat(percent.cast("string"), F.lit("%"))


def deal_label(is_deal: Column) -> Column:
    return F.when(is_deal, DEAL_LABEL).otherwise("")
