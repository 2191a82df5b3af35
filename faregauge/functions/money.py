"""Monetary arithmetic. Comparisons use exact decimals; only reported ratios are doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.schemas import MONEY

DEAL_THRESHOLD = Decimal("0.15")
IQR_MULTIPLIER = Decimal("1.5")

_AMOUNT_LIMIT = 1e16
_DECIMAL_SCALE_FACTOR = Decimal(10**18)


def is_valid_amount(raw_amount: Column) -> Column:
    """Check that a raw price is positive and fits ``MONEY``. In Spark, NaN exceeds the limit."""
    return (raw_amount > 0) & (raw_amount < _AMOUNT_LIMIT)


def to_money(raw_amount: Column) -> Column:
    """Cast a raw price to ``MONEY``, rounding its shortest decimal form half up to the cent."""
    return raw_amount.try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY)


def money_ratio(amount: Column, base: Column) -> Column:
    """Return ``amount / base`` as a double, or null if ``base`` is zero.

    Dividing whole cents ensures that equal ratios of different amounts yield the same double.
    """
    return F.try_divide(
        F.rint(amount.cast("double") * 100), F.rint(base.cast("double") * 100)
    )


def deal_score(price: Column, baseline: Column) -> Column:
    """Return the discount as a fraction of the baseline, or null if the baseline is zero."""
    return money_ratio(baseline - price, baseline)


def is_deal(
    price: Column, baseline: Column, threshold: Decimal = DEAL_THRESHOLD
) -> Column:
    """Check whether a price is at least ``threshold`` below its baseline; null for a zero baseline.

    Comparing the floating-point score would miss boundary cases such as 86.70 against 102.00.
    """
    return F.when(baseline != 0, price <= F.lit(1 - Decimal(str(threshold))) * baseline)


def deal_score_sort_keys(price: Column, baseline: Column) -> list[Column]:
    """Return sort keys that order rows by exact deal score, descending with nulls last.

    The floating-point score resolves nearly every comparison. Ties are broken on the quotient
    to 36 decimal places, which is enough to distinguish any two different monetary ratios.
    """
    divisor = F.when(baseline != 0, to_cents(baseline))
    keys = [deal_score(price, baseline).desc_nulls_last()]
    dividend = to_cents(price)
    for _ in range(3):
        keys.append(F.call_function("div", dividend, divisor).asc_nulls_last())
        dividend = (dividend % divisor).cast("decimal(18,0)") * F.lit(
            _DECIMAL_SCALE_FACTOR
        )
    return keys


def iqr_bounds(
    p25: Column, p75: Column, multiplier: Decimal = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return exact outlier bounds, ``multiplier`` times the IQR below p25 and above p75."""
    margin = (p75 - p25) * F.lit(Decimal(str(multiplier)))
    return p25 - margin, p75 + margin
