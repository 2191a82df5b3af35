"""Discover and describe a warehouse's tables and views from metadata persisted across sessions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.storage import layout
from faregauge.storage.table import TableSpec
from faregauge.storage.warehouse import ViewSpec, Warehouse

# These columns record how a row was ingested and are not part of the model.
_PROVENANCE_COLUMNS = ("file_name", "delivery_id")
_SPECS = {
    spec.name: spec
    for spec in vars(layout).values()
    if isinstance(spec, TableSpec | ViewSpec)
}


def open_relation(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table or view and register it for SQL queries in this session."""
    spec = _SPECS[name]
    if isinstance(spec, ViewSpec):
        return warehouse.create_view(spec)
    return warehouse.table(spec).read()


def open_all_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Open every table and view in the warehouse metadata and return them keyed by name."""
    names = [relation["name"] for relation in warehouse.relations()]
    return {name: open_relation(warehouse, name) for name in names}


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per raw table or model column, with its description, null and failure counts.

    ``failing_rows`` is null for columns with no stored test result.
    """
    join_keys = ["relation_name", "column_name"]
    relations = [
        relation
        for relation in warehouse.relations()
        if relation["column_descriptions"]
    ]
    if not relations:
        raise ValueError(f"There is no warehouse at {warehouse.root}")
    profiles = [
        _describe_relation(relation, open_relation(warehouse, relation["name"]))
        for relation in relations
    ]

    def read_failure_counts(spec: TableSpec, failures_per_row: int) -> DataFrame:
        df = warehouse.table(spec).read()
        return df.select("model_name", "column_name", F.lit(failures_per_row)).toDF(
            *join_keys, "rows"
        )

    counts = read_failure_counts(layout.TEST_RESULTS, 0).union(
        read_failure_counts(layout.TEST_FAILURES, 1)
    )
    failure_totals = counts.groupBy(join_keys).agg(F.sum("rows").alias("failing_rows"))
    catalog = reduce(DataFrame.union, profiles)
    return catalog.join(failure_totals, join_keys, "left").select(
        *catalog.columns, "failing_rows"
    )


def _describe_relation(relation: dict, df: DataFrame) -> DataFrame:
    def profile_column(position: int, name: str, data_type: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).cast("bigint").alias("column_position"),
            F.lit(data_type).alias("data_type"),
            _string_literal(relation["column_descriptions"].get(name)).alias(
                "column_description"
            ),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )

    columns = enumerate(df.drop(*_PROVENANCE_COLUMNS).dtypes, start=1)
    profile = df.agg(
        F.array(*[profile_column(pos, *column) for pos, column in columns]).alias(
            "entries"
        )
    )
    return profile.select(
        _string_literal(relation["layer"]).alias("layer"),
        _string_literal(relation["name"]).alias("relation_name"),
        _string_literal(relation["kind"]).alias("relation_kind"),
        _string_literal(",".join(relation["built_from"]) or None).alias("built_from"),
        _string_literal(relation["description"]).alias("relation_description"),
        F.inline("entries"),
    )


def _string_literal(value: str | None) -> Column:
    return F.lit(value).cast("string")
