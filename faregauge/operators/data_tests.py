"""Pass/fail data quality tests for the stored models and their sources."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.utc import POLL_PERIOD, whole_seconds_between
from faregauge.operators.baselines import has_min_samples
from faregauge.operators.staging import with_quarter_bucket
from faregauge.primitives.joins import lookup_join
from faregauge.primitives.skew import Groups, estimate_partition_count
from faregauge.schemas import MARKET, QUARTILES
from faregauge.storage.scratch import materialize

NOT_NULL, UNIQUE = "not_null", "unique"


class ColumnTest(NamedTuple):
    """A not-null or uniqueness test on one column of a model."""

    model_name: str
    column_name: str
    test_name: str

    def labels(self) -> list[Column]:
        return [F.lit(value).alias(name) for name, value in self._asdict().items()]


MODEL_TESTS = (
    ColumnTest("staged_fares", "fare_id", NOT_NULL),
    ColumnTest("staged_fares", "fare_id", UNIQUE),
    ColumnTest("staged_snapshots", "snapshot_id", NOT_NULL),
    ColumnTest("staged_snapshots", "snapshot_id", UNIQUE),
    ColumnTest("route_baselines", "baseline_id", NOT_NULL),
    ColumnTest("route_baselines", "baseline_id", UNIQUE),
    ColumnTest("deal_scores", "snapshot_id", NOT_NULL),
    ColumnTest("deal_scores", "snapshot_id", UNIQUE),
    ColumnTest("deal_scores", "deal_score", NOT_NULL),
)


def failing_rows(
    models: Mapping[str, DataFrame],
    tests: Sequence[ColumnTest] = MODEL_TESTS,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each test's failing rows, with the tested ``value`` and the ``failing_row`` as JSON.

    Duplicate detection runs eagerly across all models and reads only the tested columns. Full rows
    are then read only where duplicates were found. Choosing the partition count requires counting
    the values first, unless ``sizes`` provides the model's approximate row count.
    """
    value = F.col("value")
    duplicates = _find_duplicate_values(models, tests, sizes or {})

    def get_test_failures(test_index: int, test: ColumnTest) -> DataFrame:
        model = models[test.model_name]
        df = model.withColumn("value", F.col(test.column_name).cast("string"))
        if test_index in duplicates:
            df = lookup_join(
                df, duplicates[test_index].rows.select(value), ["value"], "left_semi"
            )
        else:
            df = df.filter(
                F.isnull(test.column_name) & F.lit(test.test_name == NOT_NULL)
            )
        row_json = F.to_json(F.struct(*model.columns), {"timeZone": "UTC"})
        return df.select(*test.labels(), value, row_json.alias("failing_row"))

    return reduce(
        DataFrame.union,
        [get_test_failures(*indexed_test) for indexed_test in enumerate(tests)],
    )


class _Duplicates(NamedTuple):
    """Materialized duplicate keys (``rows``) and their ``total`` number of occurrences."""

    rows: DataFrame
    total: int


def _find_duplicate_values(
    models: Mapping[str, DataFrame],
    tests: Sequence[ColumnTest],
    sizes: Mapping[str, int],
) -> dict[int, _Duplicates]:
    """Return the duplicate values for each failing uniqueness test, keyed by test index.

    IDs are long and mostly distinct, so only their hashes are shuffled. The actual values are
    compared only when a hash occurs more than once.
    """
    count = F.count("*").alias("count")
    values, groups = {}, {}
    for test_index, test in enumerate(tests):
        if test.test_name == UNIQUE:
            df = models[test.model_name].select(F.col(test.column_name).cast("string"))
            df = df.toDF("value").filter(F.isnotnull("value"))
            values[test_index] = df.withColumn("hash", _value_hash())
            groups[test_index] = (
                Groups(
                    ["hash"], None, estimate_partition_count(df, sizes[test.model_name])
                )
                if test.model_name in sizes
                else Groups.of(values[test_index], ["hash"])
            )

    def count_values(test_index: int, hashes: _Duplicates) -> DataFrame:
        df = lookup_join(
            values[test_index], hashes.rows.select("hash"), ["hash"], "left_semi"
        )
        resized_groups = replace(
            groups[test_index], partitions=estimate_partition_count(df, hashes.total)
        )
        return resized_groups.aggregate(df, ["value"], count).drop("hash")

    duplicate_hashes = _materialize_duplicates(
        {i: groups[i].aggregate(df, [], count) for i, df in values.items()}
    )
    return _materialize_duplicates(
        {i: count_values(i, hashes) for i, hashes in duplicate_hashes.items()}
    )


def _value_hash() -> Column:
    return F.xxhash64("value")


def _materialize_duplicates(counts: Mapping[int, DataFrame]) -> dict[int, _Duplicates]:
    """Materialize rows with ``count > 1`` in a single job, omitting tests with no duplicates."""
    if not counts:
        return {}
    tagged_counts = [
        df.withColumn("test", F.lit(test_index)) for test_index, df in counts.items()
    ]
    duplicates = materialize(
        reduce(DataFrame.union, tagged_counts).filter("count > 1"), "repeats"
    )
    return {
        test_index: _Duplicates(duplicates.filter(F.col("test") == test_index), total)
        for test_index, total in duplicates.groupBy("test").sum("count").collect()
    }


def summarise_column_tests(
    failures: DataFrame, tests: Sequence[ColumnTest] = MODEL_TESTS
) -> DataFrame:
    """Aggregate :func:`failing_rows` to one row per test. Each duplicated value counts once."""
    labels = F.array(*[F.struct(*test.labels()) for test in tests])
    all_tests = failures.sparkSession.range(0, 1, 1, 1).select(F.inline(labels))
    failure_count = F.count_if(
        F.isnull("value") & F.isnotnull("failing_row")
    ) + F.count_distinct("value")
    return (
        failures.unionByName(all_tests, allowMissingColumns=True)
        .groupBy(*ColumnTest._fields)
        .agg(failure_count.alias("failures"), (failure_count == 0).alias("passed"))
    )


def find_unmatched_markets(baselines: DataFrame, fares: DataFrame) -> DataFrame:
    """Return markets that have a baseline but no fares, or fares but no baseline."""
    baseline_markets = baselines.select(
        *MARKET, F.col("sample_size").alias("baselined")
    )
    fare_markets = with_quarter_bucket(fares).select(*MARKET, F.lit(1).alias("present"))
    return (
        baseline_markets.unionByName(fare_markets, allowMissingColumns=True)
        .groupBy(*MARKET)
        .agg(F.sum("baselined").alias("baselined"), F.sum("present").alias("present"))
        .filter(F.isnull("baselined") | F.isnull("present"))
        .select(
            *MARKET,
            F.when(F.isnull("present"), "no_fares")
            .otherwise("no_baseline")
            .alias("problem"),
            F.coalesce("baselined", "present").alias("row_count"),
        )
    )


def find_unordered_quartiles(baselines: DataFrame, strict: bool = True) -> DataFrame:
    """Return baselines whose quartiles are out of order. Ties fail only if ``strict`` is set."""
    p25, median, p75 = map(F.col, QUARTILES)
    lower_invalid, upper_invalid = (
        (p25 >= median, median >= p75) if strict else (p25 > median, median > p75)
    )
    return baselines.filter(lower_invalid | upper_invalid).select(
        *MARKET,
        *QUARTILES,
        "sample_size",
        F.when(lower_invalid & upper_invalid, "both")
        .when(lower_invalid, "lower")
        .otherwise("upper")
        .alias("violation"),
        has_min_samples().alias("is_well_sampled"),
    )


@dataclass(frozen=True)
class FreshnessRule:
    """Warning and error thresholds for the age of a source's latest ``stamp`` value."""

    source: str
    stamp: str
    warn_after: timedelta
    error_after: timedelta

    def with_limits(self, limits: Sequence[timedelta] | None) -> "FreshnessRule":
        """Return the rule with its warning and error thresholds set to ``limits``, if given."""
        return FreshnessRule(self.source, self.stamp, *limits) if limits else self


# One missed refresh is a warning and two are an error.
FARE_FRESHNESS = FreshnessRule(
    "fares_historical", "loaded_at", timedelta(31), timedelta(62)
)
SNAPSHOT_FRESHNESS = FreshnessRule(
    "price_snapshots", "polled_at", POLL_PERIOD, 2 * POLL_PERIOD
)


def check_freshness(rows: DataFrame, rule: FreshnessRule, as_of: datetime) -> DataFrame:
    """Return one row with the source's age and freshness status at ``as_of``."""
    if as_of.tzinfo is None:
        raise ValueError("The check time needs a time zone")
    age = F.col("age_seconds")
    status = (
        F.when(age.isNull() | (age > rule.error_after.total_seconds()), "error")
        .when(age > rule.warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return (
        rows.filter(F.col(rule.stamp) <= F.lit(as_of))
        .agg(
            F.lit(rule.source).alias("source_name"),
            F.max(rule.stamp).alias("newest_at"),
        )
        .withColumn("age_seconds", whole_seconds_between("newest_at", F.lit(as_of)))
        .withColumn("status", status)
    )


def source_freshness(
    raw_fares: DataFrame,
    raw_snapshots: DataFrame,
    as_of: datetime,
    fare_rule: FreshnessRule = FARE_FRESHNESS,
    snapshot_rule: FreshnessRule = SNAPSHOT_FRESHNESS,
) -> DataFrame:
    """Check the freshness of the raw fare and snapshot tables."""
    fare_freshness = check_freshness(raw_fares, fare_rule, as_of)
    return fare_freshness.unionByName(
        check_freshness(raw_snapshots, snapshot_rule, as_of)
    )
