"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Where that is unset they go below ``spark.sql.warehouse.dir``, which executors share as well.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from faregauge.storage.folders import ManagedFolder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    folder = _create_managed_folder(spark, label)
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss. It also provides the size
    statistics that the optimizer needs to choose between a broadcast join and a shuffle join.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so streams do not fill the disk."""
    folder = _create_managed_folder(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.remove()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(spark, _get_scratch_root(spark), f"faregauge-{label}")


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/faregauge-scratch"
    )
