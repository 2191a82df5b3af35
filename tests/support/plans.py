"""Run full plans concurrently for tests, since small datasets leave them mostly waiting."""

from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from faregauge.plans.catalog import PLANS
from tests.support.compare import collect_rows


@dataclass(frozen=True)
class Result:
    dtypes: list[tuple[str, str]]
    rows: list[dict]


class PlanResults:
    """Cache of plan results, computed once per plan and named dataset."""

    def __init__(
        self, sessions: Mapping[str, SparkSession], data_dirs: Mapping[str, str]
    ):
        self._sessions = sessions
        self._data_dirs = data_dirs
        self._pool = ThreadPoolExecutor(4)
        self._runs: dict[tuple[str, str], Future[Result]] = {}

    def __enter__(self) -> "PlanResults":
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def start(self, runs: Iterable[tuple[str, str]]) -> None:
        """Submit each new (plan, dataset) pair for background execution."""
        for plan, dataset in runs:
            if (plan, dataset) not in self._runs:
                task = inheritable_thread_target(self._sessions[dataset])(self._run)
                self._runs[plan, dataset] = self._pool.submit(task, plan, dataset)

    def of(self, plan: str, dataset: str) -> Result:
        self.start([(plan, dataset)])
        return self._runs[plan, dataset].result()

    def rows(self, plan: str, dataset: str) -> list[dict]:
        return self.of(plan, dataset).rows

    def _run(self, plan: str, dataset: str) -> Result:
        df = PLANS[plan](self._sessions[dataset], self._data_dirs[dataset])
        return Result(df.dtypes, collect_rows(df))
