"""Registry of plans and their reference SQL.

The SQL runs on DuckDB, over views named after the input tables. It favours readability over
performance, and the tests compare plan output against it. A first-line directive such as
``-- uses: deal_scores`` declares a file's dependencies on other SQL files.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faregauge.plans import (
    alerting,
    core,
    history,
    incremental,
    loading,
    modelling,
    quality,
    scoring,
    search,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    loading,
    core,
    incremental,
    quality,
    history,
    scoring,
    search,
    alerting,
    modelling,
    streams,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

SQL_PLAN_NAMES = tuple(name for name in PLANS if name in _SQL_FILES)


def build_plan_sql(name: str) -> str:
    """Build a self-contained query for the named plan, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def collect_ctes(query_name: str) -> None:
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                collect_ctes(dependency.strip())
        sql_by_name.setdefault(query_name, sql)

    collect_ctes(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
