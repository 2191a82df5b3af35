"""Restartable pipeline from landed archives and poll responses to tested scores and events."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregauge.functions.money import DEAL_THRESHOLD
from faregauge.jobs.build import ModelBuild
from faregauge.jobs.fare_loads import load_archives
from faregauge.jobs.lookups import read_scores
from faregauge.jobs.publish import publish_price_drops
from faregauge.jobs.snapshot_loads import load_poll_messages
from faregauge.storage import layout
from faregauge.storage.table import BATCH
from faregauge.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_refresh(
    warehouse: Warehouse,
    run_id: str,
    archives: DataFrame,
    messages: DataFrame,
    exact: bool = True,
    threshold: Decimal = DEAL_THRESHOLD,
) -> DataFrame:
    """Load both sources, rebuild and test the models, publish deals and return the test results.

    Rerunning with the same ``run_id`` skips completed steps. Invalid archives, unreadable
    messages and test failures are recorded in their respective tables without failing the run.
    """
    batch = f"refresh-{run_id}"
    run_concurrently(
        warehouse.spark,
        lambda: load_archives(warehouse, archives, batch),
        lambda: load_poll_messages(warehouse, messages, batch),
    )
    build = ModelBuild.from_raw_layer(warehouse, exact, threshold)
    steps = {
        "baselines": build.rebuild_baselines,
        "scores": build.rebuild_scores,
        "tests": lambda: build.test(batch),
        "events": lambda: publish_price_drops(
            warehouse, read_scores(warehouse), threshold, batch
        ),
    }
    checkpoint = warehouse.state(batch)
    for name, step in steps.items():
        if checkpoint.has(name):
            log.info("Step %s of run %s has finished before", name, run_id)
            continue
        step()
        checkpoint.write(name)
    return warehouse.table(layout.TEST_RESULTS).read(F.col(BATCH) == batch)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> None:
    """Run tasks concurrently, waiting for all of them to finish before raising any exception."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    for future in futures:
        future.result()
