"""A warehouse directory on shared storage, registered in the catalog as one database per layer."""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from faregauge.storage.folders import Folder
from faregauge.storage.scratch import create_scratch_folder
from faregauge.storage.table import Table, TableSpec, to_sql_literal


@dataclass(frozen=True)
class ViewSpec:
    """A view that applies the ``define`` transformation to the ``source`` table at read time."""

    layer: str
    name: str
    source: TableSpec
    define: Callable[[DataFrame], DataFrame]
    description: str
    column_descriptions: Mapping[str, str]

    @property
    def built_from(self) -> tuple[str, ...]:
        return (self.source.name,)


class Warehouse:
    """The tables under ``root``, in the databases ``<name>_raw``, ``<name>_staging`` and so on.

    All persistent state is stored under ``root``, so later sessions can resume without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "faregauge"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"Not usable in a database name: {name!r}")
        self.spark = spark
        self.root = Folder(spark, root).path
        self.name = name
        self._tables: dict[str, Table] = {}
        self._records = Folder(spark, f"{self.root}/state/relations")
        self._creating = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse that is deleted when the application exits."""
        return cls(
            spark, create_scratch_folder(spark, "warehouse"), f"scratch_{uuid4().hex}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it and its database if they do not exist."""
        with self._creating:
            if spec.name not in self._tables:
                table = Table(self.spark, spec, self._database(spec.layer), self.root)
                table.create_if_absent()
                self._record(spec, "table")
                self._tables[spec.name] = table
            return self._tables[spec.name]

    def create_view(
        self, spec: ViewSpec, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Register the temporary view ``<warehouse>_<name>`` and record its metadata.

        The view reads the warehouse's own source table unless ``source_df`` is given.
        """
        view_df = spec.define(
            self.table(spec.source).read() if source_df is None else source_df
        )
        view_df.createOrReplaceTempView(f"{self.name}_{spec.name}")
        self._record(spec, "view")
        return view_df

    def relations(self) -> list[dict]:
        """Return table and view metadata (kind, lineage, descriptions) recorded by any session."""
        return [json.loads(self._records.read(name)) for name in self._records.names()]

    def state(self, job_name: str) -> Folder:
        """Return a persistent directory for a job's progress markers or streaming checkpoint."""
        return Folder(self.spark, f"{self.root}/state/jobs/{job_name}")

    def _record(self, spec: TableSpec | ViewSpec, kind: str) -> None:
        metadata = {
            "layer": spec.layer,
            "name": spec.name,
            "kind": kind,
            "built_from": sorted(spec.built_from),
            "description": spec.description,
            "column_descriptions": dict(spec.column_descriptions),
        }
        metadata_json = json.dumps(metadata, indent=1)
        if (
            not self._records.has(spec.name)
            or self._records.read(spec.name) != metadata_json
        ):
            self._records.write(spec.name, metadata_json)

    def _database(self, layer: str) -> str:
        database = f"{self.name}_{layer}"
        location = f"{self.root}/{layer}"
        if not self.spark.catalog.databaseExists(database):
            ddl = f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(location)}"
            self.spark.sql(ddl)
        elif (
            existing_location := unquote(
                self.spark.catalog.getDatabase(database).locationUri
            )
        ) != location:
            raise ValueError(
                f"Database {database} belongs to another warehouse, at {existing_location}"
            )
        return database
