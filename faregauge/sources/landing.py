"""The landing zone for the six input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from faregauge import schemas

INPUT_TABLES = {
    "fares_historical": schemas.RAW_FARES,
    "price_snapshots": schemas.RAW_SNAPSHOTS,
    "snapshot_deliveries": schemas.DELIVERIES,
    "poll_messages": schemas.POLL_MESSAGES,
    "fare_archives": schemas.ARCHIVES,
    "route_watchlist": schemas.WATCHLIST,
}


def read_parquet(spark: SparkSession, path: str, columns: schemas.Columns) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema instead of inferring one."""
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path).select(*columns)


class LandingZone:
    """Lazy readers for the input tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def fares(self) -> DataFrame:
        return self._read("fares_historical")

    def snapshots(self) -> DataFrame:
        return self._read("price_snapshots")

    def deliveries(self) -> DataFrame:
        return self._read("snapshot_deliveries")

    def poll_messages(self) -> DataFrame:
        return self._read("poll_messages")

    def archives(self) -> DataFrame:
        return self._read("fare_archives")

    def watchlist(self) -> DataFrame:
        return self._read("route_watchlist")

    def _read(self, name: str) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.folder}/{name}.parquet", INPUT_TABLES[name]
        )
