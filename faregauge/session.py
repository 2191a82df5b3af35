"""SparkSession builders with the settings that the jobs are tuned for.

Results never depend on these settings, nor on the session's time zone or ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only to keys that the user has not set.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split a hot route's skewed join partition even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketch aggregates fall back to sort-based aggregation above this many groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}

_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Local runs process only megabytes, so the default split sizes would use a single core.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session from the ``spark-submit`` config and ``settings``, with tuned defaults."""
    builder = SparkSession.builder.appName("faregauge")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with ``cores`` worker threads."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**parallelism_settings, **_LOCAL_SETTINGS, **(settings or {})}
    )
