"""Data quality checks that fail on any violating row."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from faregauge.operators.data_tests import (
    find_unmatched_markets,
    find_unordered_quartiles,
)
from faregauge.operators.staging import clean_fares
from faregauge.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The rows that failed a check, and their count."""

    rows: DataFrame
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0


def check_relationship(baselines: DataFrame, raw_fares: DataFrame) -> CheckResult:
    """Check that every baseline has matching fares and every market with fares has a baseline."""
    return _evaluate_check(
        "relationship", find_unmatched_markets(baselines, clean_fares(raw_fares))
    )


def check_quartiles(baselines: DataFrame, strict: bool = True) -> CheckResult:
    """Check that every baseline's quartiles are in increasing order."""
    return _evaluate_check("quartiles", find_unordered_quartiles(baselines, strict))


def _evaluate_check(name: str, violations: DataFrame) -> CheckResult:
    materialized_df = materialize(violations, f"{name}-check")
    result = CheckResult(materialized_df, materialized_df.count())
    if result.passed:
        log.info("The %s check passed", name)
    else:
        log.warning("The %s check failed on %d rows", name, result.failures)
    return result
