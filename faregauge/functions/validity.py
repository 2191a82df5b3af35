"""Validation rules for raw rows, shared by staging and the monitors that count rejected rows."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.functions.money import is_valid_amount

VALID = "valid"

# Maps each rejection reason to the condition that a valid row must satisfy.
Rules = Mapping[str, Column]


def airport_rules() -> Rules:
    origin, dest = F.col("origin"), F.col("dest")
    return {
        "missing_airport": origin.isNotNull() & dest.isNotNull(),
        "same_airport": origin != dest,
    }


def fare_rules() -> Rules:
    """Return the raw fare rules in order; the first failure sets the rejection reason."""
    return {
        "bad_fare": is_valid_amount(F.col("mkt_fare_usd")),
        "bad_passengers": F.col("passengers") > 0,
        **airport_rules(),
    }


def snapshot_rules() -> Rules:
    """Return the raw snapshot rules in order; the first failure sets the rejection reason."""
    return {"bad_price": is_valid_amount(F.col("price_usd")), **airport_rules()}


def passes_all_rules(rules: Rules) -> Column:
    """Combine all rules into one filter, using a plain conjunction to allow predicate pushdown."""
    return reduce(and_, rules.values())


def verdict(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or ``VALID``."""
    result = F.lit(VALID)
    for reason, condition in reversed(list(rules.items())):
        result = F.when(condition, result).otherwise(reason)
    return result


def validation_counts(
    status: Column, rules: Rules, warnings: Mapping[str, Column]
) -> list[Column]:
    """Return aggregates counting all rows, rows per status and valid rows per warning."""
    return [
        F.count("*").alias("row_count"),
        *[
            F.count_if(status == name).alias(f"{name}_count")
            for name in (*rules, VALID)
        ],
        *[
            F.count_if((status == VALID) & condition).alias(f"{name}_count")
            for name, condition in warnings.items()
        ],
    ]
