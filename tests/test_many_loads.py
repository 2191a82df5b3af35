"""Test the per-load plans with more loads than fit in one histogram, and with hundreds of loads."""

import pytest

from faregauge.plans.catalog import PLANS
from tests.support import awkward
from tests.support.compare import assert_same_rows, run_sql_file
from tests.support.rows import time_at, fare


@pytest.fixture(scope="module", params=[20, 900])
def folder(request, tmp_path_factory):
    tables = awkward.generate_tables()
    fares = [*tables["fares_historical"][::3], fare(9.5e15, dest="TOP")]
    tables["fares_historical"] = [
        row | {"loaded_at": time_at(hours=index * 7 % request.param)}
        for index, row in enumerate(fares)
    ]
    return awkward.write_tables(tmp_path_factory.mktemp("many_loads"), tables)


@pytest.mark.parametrize("plan", ["baseline_history", "point_in_time_scores"])
def test_plan_matches_reference_sql(spark, folder, plan):
    assert_same_rows(PLANS[plan](spark, folder), run_sql_file(folder, plan))
