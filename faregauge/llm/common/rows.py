"""Deduplication, deterministic sampling and cumulative offsets for corpus rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.primitives.ordered import OrderedGroups
from faregauge.primitives.ranking import first_per_group
from faregauge.primitives.skew import shuffle_partitions

_SAMPLE_HASH_RANGE = 1 << 53
_RANGES_PER_PARTITION = 4


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row with the smallest ``content_col`` is kept, nulls last. If there are
    no duplicates, only the ids are shuffled.
    """
    non_null = df.filter(F.isnotnull(id_col))
    if non_null.groupBy(id_col).count().filter(F.col("count") > 1).count() == 0:
        return non_null
    packed = non_null.select(id_col, content_col, F.struct("*").alias("row"))
    order = [F.asc_nulls_last(content_col), F.xxhash64(F.col("row").cast("string"))]
    return first_per_group(packed, [id_col], order).select("row.*")


def sample_by_hash(
    df: DataFrame, total: int, size: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Sample about ``size`` of the ``total`` rows, adding a hash of ``hash_cols`` as ``lot``.

    The sample is deterministic. For a strict limit, take the ``size`` rows with the lowest ``lot``.
    """
    hashed = df.withColumn(
        "lot", F.pmod(F.xxhash64(*hash_cols), F.lit(_SAMPLE_HASH_RANGE))
    )
    return (
        hashed
        if total <= size
        else hashed.filter(F.col("lot") < _SAMPLE_HASH_RANGE * size // total)
    )


def with_cumulative_offsets(
    df: DataFrame, group_col: str, id_cols: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Add the exclusive running sum of ``size`` per group, ordered by a hash of ``id_cols``.

    Each group is split into hash ranges that are summed in parallel. ``df`` is read twice.
    """
    bits = (_RANGES_PER_PARTITION * shuffle_partitions(df)).bit_length()
    groups = OrderedGroups(
        [group_col], F.shiftright("_turn", 64 - bits), crowded=F.lit(True)
    )
    hashed = df.withColumn("_turn", F.xxhash64(*id_cols))
    summed = groups.before(hashed, ["_turn", *id_cols], _before=(F.sum, size))
    return summed.select(*df.columns, F.zeroifnull("_before").alias(output_col))
