"""Test that every plan returns the expected row count on empty input."""

import pytest

from faregauge.plans.catalog import PLANS, SQL_PLAN_NAMES

# These plans report on a fixed set of items, so they return rows even for empty input.
_EMPTY_INPUT_ROW_COUNTS = {
    "model_tests": 9,
    "source_freshness": 2,
    "backtest_thresholds": 6,
    "warehouse_catalog": 69,
}


@pytest.mark.parametrize("plan", PLANS)
@pytest.mark.parametrize("data", ["empty"])
def test_plan_handles_empty_input(results, plan, data):
    assert len(results.rows(plan, data)) == _EMPTY_INPUT_ROW_COUNTS.get(plan, 0)
