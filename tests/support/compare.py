"""Helpers for comparing Spark results with DuckDB results and Python rows, ignoring row order."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from faregauge.plans.catalog import build_plan_sql
from faregauge.sources.landing import INPUT_TABLES

Row = Mapping[str, object]

_SPARK_TYPES = {"varchar": "string", "timestamp with time zone": "timestamp"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timezone-aware timestamps independent of the local time zone."""
    return df.toArrow().to_pylist()


def run_sql_file(data_dir: str, query_name: str) -> list[dict]:
    """Run the named SQL file in DuckDB and return its rows."""
    return (
        connect(data_dir).sql(build_plan_sql(query_name)).to_arrow_table().to_pylist()
    )


def sql_dtypes(data_dir: str, query_name: str) -> list[tuple[str, str]]:
    """Return the named SQL file's output schema as (column name, Spark type name) pairs."""
    relation = connect(data_dir).sql(build_plan_sql(query_name))
    types = [str(dtype).lower() for dtype in relation.types]
    return [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, types)
    ]


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several, with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def group_rows(rows: Iterable[Row], *columns: str) -> dict[tuple, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return dict(groups)


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: Iterable[Row]
) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        matches = row.keys() == other.keys() and all(
            _is_close(row[key], other[key]) for key in row
        )
        assert (
            matches
        ), f"found {row}\nwanted {other}\n({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Row) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    values = [row[name] for name in sorted(row)]
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in values
    ]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in values
    ]
