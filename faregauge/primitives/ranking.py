"""Top-k selection. Each task applies the limit locally, so only its top k rows are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def top_n(
    rows: DataFrame, count: int, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows, with a 1-based rank in the leading column ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return rows.orderBy(*order_by).limit(count).select(row_number.alias(rank_col), "*")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    count: int,
    order_by: Sequence[Column],
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based rank in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so a group's task
    receives at most ``count`` rows from each input partition, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_group(rows, keys, 1, order_by, "_position").drop("_position")
