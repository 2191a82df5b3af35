"""Parquet tables in the session catalog, with idempotent writes.

Concurrent writes to the same table are not supported.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faregauge.schemas import Columns, to_ddl
from faregauge.storage.folders import Folder, ManagedFolder

log = logging.getLogger(__name__)

BATCH, PART = "batch", "part"
# Batch name used for a full table overwrite.
BASE_BATCH = "base"

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAST_STARTED_MARKER = "last_begun"
# The data is mostly IDs and JSON text, which zstd compresses far better than Snappy.
_COMPRESSION = "zstd"
_STAGED = "staged"
_PUBLISHED = "published"
_PARTITIONS = "partitions.json"

# A partition spec: string values for all partition columns, or for a leading subset of them.
PartitionValues = Mapping[str, str | None]


@dataclass(frozen=True)
class Partition:
    """A partition column derived from one of the table's own columns."""

    name: str
    data_type: str
    source: str
    derive: Callable[[str], Column] = F.col

    def value(self) -> Column:
        return self.derive(self.source).cast(self.data_type)


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    A ``batched`` table supports appends. Each batch has its own subpartitions, so an interrupted
    append can be retried without duplicating rows. A ``keyed`` table supports upserts. Each of
    its files is a partition, since that is the smallest unit Spark can overwrite. An ``indexed``
    column gets Parquet bloom filters, so ID lookups skip most row groups.
    """

    layer: str
    name: str
    columns: Columns
    partitions: tuple[Partition, ...] = ()
    cluster_by: tuple[str, ...] = ()
    batched: bool = False
    keyed: bool = False
    indexed: str | None = None
    description: str = ""
    column_descriptions: Mapping[str, str] = field(default_factory=dict)
    built_from: tuple[str, ...] = ()

    @property
    def partition_columns(self) -> dict[str, str]:
        columns = {partition.name: partition.data_type for partition in self.partitions}
        return columns | dict.fromkeys(
            [BATCH] * self.batched + [PART] * self.keyed, "string"
        )

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns in catalog order, with partition columns last."""
        partition_cols = self.partition_columns
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in partition_cols
        } | partition_cols


def to_sql_literal(value: object) -> str:
    """Format a value as a SQL string literal, for DDL clauses that cannot be parameterized."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_safe_isin(
    expression: str, values: Collection[object], data_type: str = "string"
) -> Column:
    """Build an ``IN`` predicate for a SQL expression of the given type; null matches null."""
    non_null_literals = (
        f"CAST({to_sql_literal(value)} AS {data_type})"
        for value in values
        if value is not None
    )
    in_list = ", ".join(non_null_literals)
    predicate = F.expr(f"{expression} IN ({in_list})") if in_list else F.lit(False)
    return F.expr(f"{expression} IS NULL") | predicate if None in values else predicate


class Table:
    """A Parquet table. Every write enforces the declared schema and returns its row count."""

    def __init__(self, spark: SparkSession, spec: TableSpec, database: str, root: str):
        self.spark = spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.path = f"{root}/{spec.layer}/{spec.name}"
        self._state_path = f"{root}/state/tables/{spec.name}"
        self._folders: dict[str, Folder] = {}

    def create_if_absent(self) -> None:
        """Register the table in the catalog and recover any partitions from earlier sessions."""
        if self.spark.catalog.tableExists(self.name):
            return
        spec = self.spec
        partition_cols = ", ".join(self.spec.partition_columns)
        columns = {
            name: f"{dtype} COMMENT {to_sql_literal(spec.column_descriptions.get(name, ''))}"
            for name, dtype in spec.stored_columns.items()
        }
        folder = Folder(self.spark, self.path)
        folder.make()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)}) USING parquet "
            f"{_file_options(spec.indexed)} "
            f"{f'PARTITIONED BY ({partition_cols})' if partition_cols else ''} "
            f"LOCATION {to_sql_literal(self.path)} COMMENT {to_sql_literal(spec.description)}"
        )
        # For streaming file sink output, Spark discovers partitions from the sink's metadata log.
        if partition_cols and folder.count() and not folder.has("_spark_metadata"):
            self.spark.catalog.recoverPartitions(self.name)

    def state(self, subdir: str) -> Folder:
        """Return a persistent directory for this table's metadata, separate from its data."""
        if subdir not in self._folders:
            self._folders[subdir] = Folder(self.spark, f"{self._state_path}/{subdir}")
        return self._folders[subdir]

    def scan(self) -> DataFrame:
        """Return the current rows, including partition columns.

        An uncommitted append is excluded, and a staged but unpublished rewrite reads as complete.
        """
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if uncommitted_batch := self._unfinished_batch():
            df = df.filter(F.col(BATCH) != uncommitted_batch)
        for staging_dir in self._unpublished_rewrites():
            to_clear, to_write = json.loads(staging_dir.read(_PARTITIONS))
            staged_df = self._staged_rows(staging_dir).select(*df.columns)
            df = df.filter(~self.in_any_of([*to_clear, *to_write])).union(staged_df)
        return df

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table's declared columns. ``predicate`` may reference partition columns."""
        df = self.scan()
        return (df if predicate is None else df.filter(predicate)).select(
            *self.spec.columns
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read a committed batch. Safe to call while other appends are in progress."""
        self.spark.catalog.refreshTable(self.name)
        return (
            self.spark.table(self.name)
            .filter(F.col(BATCH) == batch)
            .select(*self.spec.columns)
        )

    def is_new(self) -> bool:
        """Return True if nothing has ever been written to the table's directory."""
        return Folder(self.spark, self.path).count() == 0

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct top-level partition values of ``df``, which are calendar-based."""
        partition_value = self.spec.partitions[0].value().cast("string")
        return [value for (value,) in df.select(partition_value).distinct().collect()]

    def in_partitions(self, values: Collection[object]) -> Column:
        """Build a predicate that prunes the scan to the given top-level partitions."""
        partition = self.spec.partitions[0]
        return null_safe_isin(partition.name, values, partition.data_type)

    def in_any_of(self, partitions: Sequence[PartitionValues]) -> Column:
        """Build a non-null predicate that prunes the scan to the given partitions at any level."""
        predicate = F.lit(False)
        for names in {tuple(partition) for partition in partitions}:
            cast_exprs = ", ".join(
                f"coalesce(CAST({name} AS string), '')" for name in names
            )
            level_values = (
                partition.values()
                for partition in partitions
                if tuple(partition) == names
            )
            paths = [
                "/".join(value or "" for value in values) for values in level_values
            ]
            predicate |= null_safe_isin(f"concat_ws('/', {cast_exprs})", paths)
        # The top-level predicate can be pushed down to the metastore.
        top_level_values = {
            partition[self.spec.partitions[0].name] for partition in partitions
        }
        return self.in_partitions(top_level_values) & predicate

    def partitions_holding(self, df: DataFrame) -> list[PartitionValues]:
        """Return the leaf partitions of ``df``, which must include the partition columns."""
        partition_cols = [
            F.col(name).cast("string") for name in self.spec.partition_columns
        ]
        return [
            partition.asDict()
            for partition in df.select(partition_cols).distinct().collect()
        ]

    def partitions_of_batch(self, batch: str) -> set[str | None]:
        """Query the catalog for the top-level partitions that a batch wrote to."""
        query = (
            f"SHOW PARTITIONS {self.name} PARTITION ({BATCH} = {to_sql_literal(batch)})"
        )
        values = {
            re.split("[=/]", path)[1] for (path,) in self.spark.sql(query).collect()
        }
        return {None if value == _NULL_PARTITION else value for value in values}

    def batches(self) -> list[str]:
        """List the committed batch names. Not intended for tables written by a stream."""
        return self.state("batches").names()

    def has_batch(self, batch: str) -> bool:
        """Return True if the batch was committed, even if its rows were later moved or removed."""
        return self.state("batches").has(batch)

    def next_batch(self) -> str:
        """Return the next batch name, which stays the same until that batch is committed."""
        return f"b{self.state('batches').count():06d}"

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        """Append rows exactly once per ``batch`` name, skipping an already committed batch."""
        batch = batch or self.next_batch()
        if self.has_batch(batch):
            log.info("%s already holds batch %s", self.name, batch)
            return 0
        return self.write_batch(df, batch)

    def write_batch(self, df: DataFrame, batch: str) -> int:
        """Write ``df`` as one batch, overwriting any output from a previous attempt."""
        if not self.spec.batched:
            raise ValueError(f"{self.name} is not laid out for appends")
        if not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"Batch names consist of letters, digits and '_.-', unlike {batch!r}"
            )
        self.settle()
        if self.has_batch(batch):
            self._clear_batch(batch)
        self.state("appends").write(_LAST_STARTED_MARKER, batch)
        row_count = self._overwrite(
            self.conform(df.withColumn(BATCH, F.lit(batch))), "dynamic"
        )
        self.state("batches").write(batch)
        return row_count

    def replace(self, df: DataFrame) -> int:
        """Overwrite the entire table with ``df``."""
        self.settle()
        row_count = self._overwrite(
            self.conform(df.withColumn(BATCH, F.lit(BASE_BATCH))), "static"
        )
        if self.spec.batched:
            self.state("batches").write(BASE_BATCH)
        return row_count

    def replace_partitions(self, df: DataFrame, values: Collection[object]) -> int:
        """Overwrite the given top-level partitions with ``df``, leaving other files untouched."""
        name = self.spec.partitions[0].name
        replaced_partitions = [
            {name: None if value is None else str(value)} for value in values
        ]
        return self.rewrite(self.in_new_files(df), replaced_partitions)

    def rewrite(
        self,
        df: DataFrame,
        replaced_partitions: Sequence[PartitionValues],
        expected: int | None = None,
    ) -> int:
        """Replace the given partitions with ``df``, without data loss if interrupted.

        ``df`` must have the stored columns and ``part``; each part of a partition becomes one file.
        All rows are staged first. If ``expected`` is given and the row count differs, nothing is
        replaced.
        """
        self.settle()
        staging_dir = ManagedFolder(self.spark, self.state("pending").path, "rewrite")
        partition_cols = [
            F.col(name).cast("string").alias(name)
            for name in self.spec.partition_columns
        ]
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.collect_set(
            F.struct(*partition_cols)
        ).alias("filled")
        df.observe(observation, *metrics).write.parquet(
            f"{staging_dir.path}/rows", compression=_COMPRESSION
        )
        row_count = observation.get["rows"]
        to_write = [values.asDict() for values in observation.get["filled"]]
        if expected not in (None, row_count):
            staging_dir.remove()
            raise RuntimeError(
                f"A rewrite of {self.name} holds {row_count} rows, not {expected}"
            )
        staged_partitions = {tuple(values.items()) for values in to_write}
        to_clear = [
            values
            for values in replaced_partitions
            if tuple(values.items()) not in staged_partitions
        ]
        staging_dir.write(_PARTITIONS, json.dumps([to_clear, to_write]))
        staging_dir.write(_STAGED)
        self._publish(staging_dir)
        staging_dir.remove()
        return row_count

    def settle(self) -> None:
        """Roll back an uncommitted append and publish staged rewrites. Runs before every write."""
        if uncommitted_batch := self._unfinished_batch():
            self._clear_batch(uncommitted_batch)
            self.state("appends").write(_LAST_STARTED_MARKER)
        for staging_dir in self._unpublished_rewrites():
            self._publish(staging_dir)

    def clear(self, partition: Mapping[str, object]) -> None:
        """Truncate the partitions whose leading partition columns match the given values."""
        partition_spec = ", ".join(
            f"{name} = {to_sql_literal(partition[name])}" if name in partition else name
            for name in self.spec.partition_columns
        )
        nulls = ", ".join(
            "NULL" for name in self.spec.stored_columns if name not in partition
        )
        self.spark.sql(
            f"{self._insert('static')} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the stored schema and layout.

        Rebalancing produces one file for a small partition and splits a skewed one into many.
        """
        return self.in_new_files(df) if self.spec.keyed else self._balanced(df)

    def in_new_files(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the stored schema, with ``part`` identifying each row's new file."""
        part_name = F.concat(F.lit(f"p{uuid4().hex[:12]}-"), F.spark_partition_id())
        return self._balanced(df).withColumn(PART, part_name)

    def typed(self, df: DataFrame) -> DataFrame:
        """Derive the partition columns and select the stored columns in their declared types."""
        derived_df = df.withColumns(
            {partition.name: partition.value() for partition in self.spec.partitions}
        )
        schema = self.spec.stored_columns
        names = [name for name in schema if name != PART or PART in df.columns]
        return derived_df.selectExpr(
            *[f"CAST({name} AS {schema[name]}) {name}" for name in names]
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        names = [partition.name for partition in self.spec.partitions]
        return self.typed(df).hint("rebalance", *names) if names else self.typed(df)

    def _unfinished_batch(self) -> str | None:
        """Return the name of the uncommitted batch, if any.

        Every write runs recovery first, so only the latest append can be uncommitted.
        """
        if not (self.spec.batched and self.state("appends").has(_LAST_STARTED_MARKER)):
            return None
        batch = self.state("appends").read(_LAST_STARTED_MARKER)
        return batch if batch and not self.has_batch(batch) else None

    def _clear_batch(self, batch: str) -> None:
        # An interrupted write can leave partition directories that are missing from the catalog.
        self.spark.catalog.recoverPartitions(self.name)
        batch_df = self.spark.table(self.name).filter(F.col(BATCH) == batch)
        for partition in self.partitions_holding(batch_df):
            self.clear(partition)

    def _unpublished_rewrites(self) -> Iterator[Folder]:
        pending_dir = self.state("pending")
        staging_dirs = (
            Folder(self.spark, f"{pending_dir.path}/{name}")
            for name in pending_dir.names()
        )
        return (
            folder
            for folder in staging_dirs
            if folder.has(_STAGED) and not folder.has(_PUBLISHED)
        )

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        schema = to_ddl(self.spec.stored_columns | {PART: "string"})
        return self.spark.read.schema(schema).parquet(f"{staging_dir.path}/rows")

    def _publish(self, staging_dir: Folder) -> None:
        to_clear, to_write = json.loads(staging_dir.read(_PARTITIONS))
        for partition in to_clear:
            self.clear(partition)
        if to_write:
            staged_df = self._staged_rows(staging_dir).repartition(
                *self.spec.partition_columns, PART
            )
            self._overwrite(staged_df.select(*self.spec.stored_columns), "dynamic")
        staging_dir.write(_PUBLISHED)

    def _insert(self, mode: str) -> str:
        return f"INSERT OVERWRITE TABLE {self.name} WITH (partitionOverwriteMode = '{mode}')"

    def _overwrite(self, df: DataFrame, mode: str) -> int:
        if self.spec.cluster_by:
            sort_cols = [*self.spec.partition_columns, *self.spec.cluster_by]
            df = df.sortWithinPartitions(sort_cols)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        df.sparkSession.sql(
            f"{self._insert(mode)} SELECT * FROM {{rows}}", rows=observed_df
        )
        log.info("Wrote %d rows to %s", observation.get["rows"], self.name)
        return observation.get["rows"]


def _file_options(indexed_col: str | None) -> str:
    options = {"compression": _COMPRESSION} | (
        _bloom_filter_options(indexed_col) if indexed_col else {}
    )
    assignments = (f"'{name}' = '{value}'" for name, value in options.items())
    return f"OPTIONS ({', '.join(assignments)})"


def _bloom_filter_options(column: str) -> dict[str, str]:
    """Return options for bloom filters sized per row group and selective for thousands of IDs."""
    settings = {
        f"enabled#{column}": "true",
        f"fpp#{column}": "0.00001",
        f"candidates.number#{column}": "11",
        "adaptive.enabled": "true",
        "max.bytes": str(4 << 20),
    }
    return {f"parquet.bloom.filter.{name}": value for name, value in settings.items()}
