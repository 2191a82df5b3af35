import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from faregauge.primitives.skew import PARTITION_ROWS_SETTING, TASK_ROWS_SETTING
from faregauge.session import create_local_session
from faregauge.storage.warehouse import Warehouse
from tests.support import awkward
from tests.support.plans import PlanResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a DST time zone and a 40-row threshold for splitting skewed groups."""
    session = create_local_session(
        8,
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            TASK_ROWS_SETTING: "40",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_task_spark(spark: SparkSession) -> SparkSession:
    """Create a session that targets about 100 rows per sort or aggregation task."""
    session = spark.newSession()
    session.conf.set(PARTITION_ROWS_SETTING, "100")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return input directories by name for the shared sample and two generated datasets."""
    shared_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(shared_dir / "sf0.01"),
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def results(
    spark: SparkSession, shuffling_spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[PlanResults]:
    """Yield plan results, using shuffle joins for the skewed dataset and broadcasts otherwise."""
    sessions = dict.fromkeys(data_dirs, spark) | {"awkward": shuffling_spark}
    with PlanResults(sessions, data_dirs) as plan_results:
        yield plan_results


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}")


@pytest.fixture(params=["awkward", "sample"])
def data(request: pytest.FixtureRequest) -> str:
    return request.param


@pytest.fixture
def data_dir(data_dirs: dict[str, str], data: str) -> str:
    return data_dirs[data]


@pytest.fixture
def found(
    request: pytest.FixtureRequest, results: PlanResults, data: str
) -> list[dict]:
    """Return the result rows of the plan that the test is named after."""
    return results.rows(_get_plan_name(request.node), data)


@pytest.fixture(scope="session", autouse=True)
def head_start(request: pytest.FixtureRequest) -> None:
    """Start the plans needed by the selected tests so they run concurrently with other tests."""
    tests = filter(_reads_results, request.session.items)
    if runs := [(_get_plan_name(test), test.callspec.params["data"]) for test in tests]:
        request.getfixturevalue("results").start(runs)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=_reads_results)


def _reads_results(test: pytest.Function) -> bool:
    return {"results", "data"} <= set(test.fixturenames)


def _get_plan_name(test: pytest.Function) -> str:
    return test.callspec.params.get("plan", test.originalname.removeprefix("test_"))
