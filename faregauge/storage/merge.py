"""Upserts and deduplicating appends for plain Parquet tables, which lack ``MERGE INTO``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.primitives.joins import match_keys, null_safe_join
from faregauge.storage.scratch import materialized
from faregauge.storage.table import PART, Table, null_safe_isin

# Maximum number of IDs to push down to the scan. More would match nearly every row group.
MAX_PUSHDOWN_IDS = 2000


def read_matching_rows(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the table rows with a null-safe key match in the materialized ``rows``.

    If the key determines the partition, the scan is pruned to the partitions of ``rows``.
    Otherwise, if it includes the indexed column and there are few IDs, they are pushed down so
    that bloom filters can skip row groups.
    """
    existing_df, spec = table.scan(), table.spec
    if spec.partitions and spec.partitions[0].source in key:
        existing_df = existing_df.filter(table.in_partitions(table.partitions_of(rows)))
    elif spec.indexed in key:
        ids = [
            value for (value,) in rows.select(spec.indexed).take(MAX_PUSHDOWN_IDS + 1)
        ]
        existing_df = (
            existing_df
            if len(ids) > MAX_PUSHDOWN_IDS
            else existing_df.filter(null_safe_isin(spec.indexed, ids))
        )
    return match_keys(existing_df, rows, key)


def append_new_keys(
    table: Table, rows: DataFrame, key: Sequence[str], batch: str | None = None
) -> int:
    """Append the rows whose key is not already in the table.

    Keys are checked against the table itself, so no separate deduplication state accumulates.
    """
    if table.is_new() or (batch and table.has_batch(batch)):
        return table.append(rows, batch)
    with materialized(rows, "incoming") as incoming_df:
        existing_keys_df = (
            read_matching_rows(table, incoming_df, key).select(*key).distinct()
        )
        return table.append(
            null_safe_join(incoming_df, existing_keys_df, key, "left_anti"), batch
        )


def append_missing_rows(table: Table, rows: DataFrame, batch: str | None = None) -> int:
    """Append the rows missing from the table, preserving duplicate counts (``EXCEPT ALL``)."""
    if table.is_new() or (batch and table.has_batch(batch)):
        return table.append(rows, batch)
    with materialized(rows.select(*table.spec.columns), "incoming") as incoming_df:
        existing_df = table.read(table.in_partitions(table.partitions_of(incoming_df)))
        return table.append(incoming_df.exceptAll(existing_df), batch)


def upsert(
    table: Table, rows: DataFrame, key: Sequence[str], version: Column | None = None
) -> None:
    """Replace all existing rows for each incoming key, and insert rows with new keys.

    With a ``version``, keys must be unique, and a row is skipped if an existing row has the same
    or a higher version, which makes replays idempotent. Inserts go to new files. Only files that
    contain a replaced row are rewritten, and updates go to the same file where possible.
    """
    if not table.spec.keyed:
        raise ValueError(f"{table.name} is not laid out for upserts")
    table.settle()
    rows = rows.select(*table.spec.columns)
    if table.is_new():
        table.rewrite(table.in_new_files(rows), [])
        return
    with (
        materialized(rows, "incoming") as incoming_df,
        materialized(
            _resolve_upsert_rows(table, incoming_df, key, version), "winners"
        ) as upserts_df,
    ):
        affected_partitions = table.partitions_holding(
            upserts_df.select(F.inline("_vacated"))
        )
        output_df = table.in_new_files(upserts_df.filter(F.isnull(PART)))
        if affected_partitions:
            affected_df = table.scan().filter(table.in_any_of(affected_partitions))
            unchanged_df = match_keys(
                affected_df,
                upserts_df.filter(F.isnotnull("_vacated")),
                key,
                "left_anti",
            )
            in_place_df = table.typed(upserts_df.filter(F.isnotnull(PART)))
            output_df = output_df.unionByName(in_place_df).unionByName(unchanged_df)
        table.rewrite(output_df, affected_partitions)


def _resolve_upsert_rows(
    table: Table, rows: DataFrame, key: Sequence[str], version: Column | None
) -> DataFrame:
    """Return the rows to upsert, annotated with the files they affect.

    ``_vacated`` lists the files that contain the replaced rows. ``part`` names one of those files
    in the row's own partition, or is null if there is none.
    """
    existing_version = F.lit(None) if version is None else version
    existing_df = (
        read_matching_rows(table, rows, key)
        .groupBy(*key)
        .agg(
            F.max(existing_version).alias("_version"),
            F.bool_or(F.isnull(existing_version)).alias("_unversioned"),
            F.sort_array(F.collect_set(F.struct(*table.spec.partition_columns))).alias(
                "_vacated"
            ),
        )
    )
    joined_df = null_safe_join(rows, existing_df, key, "left")
    if version is not None:
        # Rebuilding a day can restore an unversioned row that this same version already replaced.
        needs_reapply = (version == F.col("_version")) & F.col("_unversioned")
        joined_df = joined_df.filter(
            F.isnull("_version") | (version > F.col("_version")) | needs_reapply
        )
    (partition,) = table.spec.partitions
    candidate_files = F.filter(
        "_vacated", lambda file: file[partition.name].eqNullSafe(partition.value())
    )
    return joined_df.select(
        *rows.columns, "_vacated", F.get(candidate_files, 0)[PART].alias(PART)
    )
