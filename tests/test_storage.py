"""Tests for table storage, merges and incremental processing, with a focus on crash recovery."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import duckdb
import pytest
from pyspark.sql import functions as F

from faregauge.storage import merge
from faregauge.storage.folders import Folder
from faregauge.storage.merge import append_new_keys, read_matching_rows, upsert
from faregauge.storage.progress import process_new_rows
from faregauge.storage.scratch import materialized, create_scratch_folder
from faregauge.storage.table import PART, Partition, TableSpec
from faregauge.storage.warehouse import Warehouse
from tests.support.compare import collect_sorted_values
from tests.support.faults import get_file_mtimes, reopen_warehouse, fail_before_marker
from tests.support.rows import arrow_table

COLUMNS = {"key": "string", "day": "date", "version": "bigint"}
BY_DAY = (Partition("day", "date", "day"),)
LOG = TableSpec("raw", "log", COLUMNS, BY_DAY, batched=True)
STATE = TableSpec("raw", "state", COLUMNS, BY_DAY, keyed=True, indexed="key")
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FRIDAY = date(2025, 3, 7)


@pytest.fixture
def rows(spark):
    def make_df(*values):
        return spark.createDataFrame(
            arrow_table((dict(zip(COLUMNS, v)) for v in values), COLUMNS)
        )

    return make_df


def content(table):
    return collect_sorted_values(table.read(), *COLUMNS)


def test_named_batch_append_is_idempotent_after_reopening_warehouse(warehouse, rows):
    batch_df = rows(("a", MONDAY, 1), ("b", None, 1))
    assert warehouse.table(LOG).append(batch_df, "first") == 2

    table = reopen_warehouse(warehouse).table(LOG)

    assert table.append(batch_df, "first") == 0
    assert table.append(batch_df) == 2
    assert collect_sorted_values(table.read(), "key") == ["a", "a", "b", "b"]


def test_uncommitted_append_is_invisible_and_overwritten(warehouse, rows):
    with fail_before_marker("batches/"):
        warehouse.table(LOG).append(rows(("a", MONDAY, 1), ("b", None, 1)))
    table = reopen_warehouse(warehouse).table(LOG)
    assert content(table) == []

    table.append(rows(("c", TUESDAY, 1)))

    assert content(table) == [("c", TUESDAY, 1)]


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    warehouse, rows
):
    table = warehouse.table(STATE)
    table.replace(
        rows(("a", MONDAY, 1), ("b", TUESDAY, 1), ("c", None, 1), ("d", FRIDAY, 1))
    )
    friday_mtimes = get_file_mtimes(table, str(FRIDAY))

    table.replace_partitions(rows(("e", MONDAY, 2)), [MONDAY, TUESDAY, None])

    assert content(reopen_warehouse(warehouse).table(STATE)) == [
        ("d", FRIDAY, 1),
        ("e", MONDAY, 2),
    ]
    assert friday_mtimes and get_file_mtimes(table, str(FRIDAY)) == friday_mtimes


def test_only_new_keys_are_appended(warehouse, rows):
    table = warehouse.table(LOG)
    append_new_keys(table, rows(("a", MONDAY, 1), (None, None, 1)), ["key", "day"])
    batch_df = rows(
        ("a", MONDAY, 2), (None, None, 2), ("a", TUESDAY, 2), ("a", TUESDAY, 2)
    )
    assert append_new_keys(table, batch_df, ["key", "day"]) == 2
    assert append_new_keys(table, batch_df, ["key", "day"]) == 0


def test_upsert_moves_rows_between_partitions_and_ignores_older_versions(
    warehouse, rows
):
    table = warehouse.table(STATE)
    table.replace(rows(("a", MONDAY, None), ("a", None, None), ("b", FRIDAY, 5)))
    friday_mtimes = get_file_mtimes(table, str(FRIDAY))

    upsert(table, rows(("a", TUESDAY, 1), ("b", TUESDAY, 4)), ["key"], F.col("version"))

    assert content(reopen_warehouse(warehouse).table(STATE)) == [
        ("a", TUESDAY, 1),
        ("b", FRIDAY, 5),
    ]
    assert get_file_mtimes(table, str(FRIDAY)) == friday_mtimes
    assert table.state("pending").names() == []


def test_upsert_rewrites_only_files_containing_updated_keys(warehouse, rows):
    table = warehouse.table(STATE)
    table.replace(rows(("a", MONDAY, 1), ("b", MONDAY, 1)))
    initial_mtimes = get_file_mtimes(table)

    upsert(table, rows(("c", MONDAY, 2), ("d", MONDAY, 2)), ["key"], F.col("version"))
    upsert(table, rows(("c", MONDAY, 3)), ["key"], F.col("version"))

    assert collect_sorted_values(table.read(), "key", "version") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 2),
    ]
    assert (
        len(get_file_mtimes(table)) == 2
        and initial_mtimes.items() <= get_file_mtimes(table).items()
    )


def test_small_batch_key_lookup_uses_bloom_filters(warehouse, rows):
    table = warehouse.table(STATE)
    table.replace(rows(*[(f"key{i}", MONDAY, 1) for i in range(0, 400, 2)]))
    (path,) = get_file_mtimes(table)
    missing_keys_df = rows(*[(f"key{i}", MONDAY, 2) for i in range(1, 100, 2)])

    matched_df = read_matching_rows(table, missing_keys_df, ["key"])

    assert "In(key" in matched_df._jdf.queryExecution().executedPlan().toString()
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{path}', 'key', 'key11')"
    assert (
        duckdb.sql(probe_sql).fetchall() == [(True,)]
        and Path(path).stat().st_size < 50_000
    )


def test_large_batch_keys_are_not_broadcast(warehouse, rows, capsys):
    table = warehouse.table(STATE)
    table.replace(rows(*[(f"key{i}", MONDAY, 1) for i in range(100)]))
    batch_df = rows(*[(f"key{i}", MONDAY, 2) for i in range(98, 300)])

    matched_df = read_matching_rows(table, batch_df, ["key"])

    matched_df.explain()
    assert re.search(r"SortMergeJoin \[coalesce\(key", capsys.readouterr().out)
    assert collect_sorted_values(matched_df, "key") == ["key98", "key99"]


@pytest.mark.parametrize("spec", [LOG, STATE], ids=["batched", "keyed"])
def test_tables_use_zstd_compression(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.replace(rows(("a", MONDAY, 1)))
    (path,) = get_file_mtimes(table)
    codecs = duckdb.sql(f"SELECT DISTINCT compression FROM parquet_metadata('{path}')")
    assert codecs.fetchall() == [("ZSTD",)]


def test_file_rewrite_anti_joins_only_updated_keys(warehouse, rows):
    table = warehouse.table(STATE)
    match_keys = merge.match_keys
    anti_join_keys = []
    table.replace(rows(("a", MONDAY, 1), ("b", MONDAY, 1)))

    def spy_match_keys(stored_df, keys_df, key, how="left_semi"):
        if (key, how) == (["key"], "left_anti"):
            anti_join_keys.extend(collect_sorted_values(keys_df, "key"))
        return match_keys(stored_df, keys_df, key, how)

    with patch.object(merge, "match_keys", spy_match_keys):
        upsert(table, rows(("b", MONDAY, 2), ("c", MONDAY, 2)), ["key"])

    assert anti_join_keys == ["b"]
    assert collect_sorted_values(table.read(), "key", "version") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_read_does_not_list_partitions_or_commit_markers(warehouse, rows):
    table = warehouse.table(LOG)
    for version in range(3):
        table.append(rows(("a", MONDAY, version)))
    with (
        patch.object(table, "spark", wraps=table.spark) as mock_spark,
        patch.object(table.state("batches"), "names") as mock_names,
    ):
        assert table.read().count() == 3
    assert not mock_names.called and not mock_spark.sql.called


def test_rewrite_with_row_count_mismatch_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table(STATE)
    table.replace(rows(("a", MONDAY, 1), ("b", MONDAY, 1)))
    incomplete_df = rows(("a", MONDAY, 1)).withColumn(PART, F.lit("one"))
    with pytest.raises(RuntimeError, match="1 rows, not 2"):
        table.rewrite(incomplete_df, [{"day": str(MONDAY)}], expected=2)
    assert collect_sorted_values(table.read(), "key") == ["a", "b"]


def test_upsert_interrupted_after_partition_delete_loses_no_rows(warehouse, rows):
    table = warehouse.table(STATE)
    table.replace(rows(("a", MONDAY, 1), ("bystander", MONDAY, 1)))
    with fail_before_marker("/published"):
        upsert(table, rows(("a", TUESDAY, 2)), ["key"], F.col("version"))
    table.clear({"day": MONDAY})

    table = reopen_warehouse(warehouse).table(STATE)
    assert content(table) == [("a", TUESDAY, 2), ("bystander", MONDAY, 1)]
    upsert(table, rows(("c", MONDAY, 3)), ["key"], F.col("version"))

    assert content(table) == [
        ("a", TUESDAY, 2),
        ("bystander", MONDAY, 1),
        ("c", MONDAY, 3),
    ]


def test_upsert_interrupted_before_staged_marker_leaves_table_unchanged(
    warehouse, rows
):
    table = warehouse.table(STATE)
    table.replace(rows(("a", MONDAY, 1)))
    with fail_before_marker("/staged"):
        upsert(table, rows(("a", TUESDAY, 2)), ["key"])

    table.settle()

    assert content(table) == [("a", MONDAY, 1)]


def test_unfinished_batch_is_replayed_unchanged_before_new_rows(spark, tmp_path):
    progress_folder = Folder(spark, str(tmp_path))
    processed_batches = []

    def run(end):
        def record_batch(batch_df, batch_name):
            processed_batches.append(
                (batch_name, collect_sorted_values(batch_df, "id"))
            )

        return process_new_rows(
            spark.range(-2, end), "id", progress_folder, record_batch
        )

    run(0)
    with fail_before_marker("/finished_"):
        run(2)

    assert [run(3), run(3)] == [2, 0]
    assert processed_batches == [
        ("upto--1", [-2, -1]),
        *[("upto-1", [0, 1])] * 2,
        ("upto-2", [2]),
    ]


def test_two_folders_cannot_share_a_warehouse_name(spark, warehouse, tmp_path):
    warehouse.table(LOG)
    Warehouse(spark, warehouse.root, warehouse.name).table(LOG)
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.name).table(LOG)


def test_warehouse_path_supports_special_characters(spark, rows, tmp_path):
    warehouse = reopen_warehouse(Warehouse(spark, str(tmp_path / "it's a café")))
    warehouse.table(LOG).append(rows(("a", MONDAY, 1)))
    warehouse.table(STATE).replace(warehouse.table(LOG).read())
    assert content(reopen_warehouse(warehouse).table(STATE)) == [("a", MONDAY, 1)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with materialized(session.range(3), "test") as materialized_df:
        scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
        assert scratch_dir.parent == tmp_path
    assert tmp_path.exists() and not scratch_dir.exists()


def test_scratch_folder_falls_back_to_sql_warehouse_without_checkpoint_dir(
    spark, tmp_path
):
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={"spark.sql.warehouse.dir": tmp_path}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    assert create_scratch_folder(session, "test").startswith(f"file:{tmp_path}/")
