"""Helpers for measuring partition sizes and task counts."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the maximum task count across its stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)
