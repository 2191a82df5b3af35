"""Parquet file stream sources and sinks shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from faregauge import schemas
from faregauge.storage.table import TableSpec
from faregauge.storage.warehouse import Warehouse

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"


def read_delivery_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream snapshot deliveries from a directory. Deliveries must arrive in ID order."""
    return _read_file_stream(spark, inbox, schemas.DELIVERIES)


def read_message_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream poll responses from a directory."""
    return _read_file_stream(spark, inbox, schemas.POLL_MESSAGES)


def read_table_stream(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Stream the batches committed to a table by :func:`write_stream_to_table`."""
    return _read_file_stream(
        warehouse.spark, warehouse.table(spec).path, spec.stored_columns
    )


def write_stream_to_table(
    df: DataFrame, warehouse: Warehouse, job_name: str, spec: TableSpec
) -> DataStreamWriter:
    """Append a stream to a table, relying on the file sink's log for exactly-once writes."""
    if spec.cluster_by:
        raise ValueError(
            f"A file sink cannot sort, so {spec.name} needs for_each_batch"
        )
    table = warehouse.table(spec)
    return (
        _checkpointed_writer(table.conform(df), warehouse, job_name)
        .format("parquet")
        .partitionBy(*spec.partition_columns)
        .option("path", table.path)
    )


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_name)`` per micro-batch. A restart may replay the last one."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{job_name}-{batch_id}")

    return _checkpointed_writer(df, warehouse, job_name).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _read_file_stream(
    spark: SparkSession, path: str, columns: schemas.Columns
) -> DataFrame:
    reader = spark.readStream.schema(schemas.to_ddl(columns))
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(path)


def _checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    writer = df.writeStream.queryName(f"{warehouse.name}_{job_name}")
    return writer.option("checkpointLocation", warehouse.state(job_name).path)
