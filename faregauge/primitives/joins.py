"""Null-safe joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.functions.keys import row_hash
from faregauge.primitives.skew import (
    find_skewed_buckets,
    key_bucket,
    shuffle_partitions,
    get_rows_per_task,
)

# Session config key for the maximum uncompressed size of a broadcast dimension.
BROADCAST_LIMIT_SETTING = "spark.faregauge.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

_MAX_COMPRESSION = 200
_FIELD_BYTES = 16
# Salts are hash-partitioned, so each split of a skewed key needs several to distribute evenly.
_SALTS_PER_SHARE = 4
_STREAM_SALTS = 16
# Bloom filter sizing: one 64-bit word for every few keys, up to a cap. Each key sets several bits.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_SIEVE_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.expr(f"`{key}` <=> `{alias}`") for key, alias in right_aliases.items()
    ]
    on = key_conditions if condition is None else [*key_conditions, condition]
    return left.join(right.withColumnsRenamed(right_aliases), on, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Null-safe join a large DataFrame to a materialized dimension with few rows per key.

    Broadcasts the dimension if it passes :func:`fits_broadcast`, and otherwise falls back to
    :func:`salted_join`. A stream's skew cannot be measured up front, so all its keys are salted.
    """
    if fits_broadcast(dimension):
        return null_safe_join(rows, F.broadcast(dimension), keys, how, condition)
    if rows.isStreaming:
        num_salts = min(_STREAM_SALTS, shuffle_partitions(rows))
        salted = rows.withColumn(
            "_salt", F.pmod(F.hash(*rows.columns), F.lit(num_salts))
        )
        replicated = dimension.withColumn(
            "_salt", F.explode(F.lit(list(range(num_salts))))
        )
        return null_safe_join(
            salted, replicated, [*keys, "_salt"], how, condition
        ).drop("_salt")
    return salted_join(rows, dimension, keys, how, condition)


def match_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Perform a null-safe ``left_semi`` or ``left_anti`` join with materialized data of any size.

    Large key sets are not collected to the driver. A bounded-size Bloom filter is broadcast
    instead, and only rows that pass the filter are shuffled for an exact comparison.
    """
    lookup_keys = others.select(
        [F.col(key).cast(rows.schema[key].dataType) for key in keys]
    )
    num_keys = lookup_keys.count()
    if num_keys <= get_rows_per_task(rows):
        return lookup_join(rows, lookup_keys.distinct(), keys, how)

    word_index = F.pmod(
        row_hash(*keys), F.lit(min(num_keys // _KEYS_PER_WORD + 1, _MAX_SIEVE_WORDS))
    )
    mask = F.lit(0)
    for seed in range(1, _BITS_PER_KEY + 1):
        bit_index = F.pmod(row_hash(*keys, seed=seed), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = F.broadcast(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )

    candidates = rows.join(bloom_filter, might_contain, "left_semi")
    # Force a sort-merge join, or Spark would broadcast the keys based on their compressed size.
    joined = null_safe_join(candidates, lookup_keys.distinct().hint("merge"), keys, how)
    return (
        joined
        if how == "left_semi"
        else joined.union(rows.join(bloom_filter, might_contain, how))
    )


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Null-safe join a large DataFrame to a dimension of any size with few rows per key.

    Skewed keys are salted, and only their dimension rows are replicated for each salt. Detecting
    skew takes an extra scan of the keys in ``rows``; the dimension is read only once.
    """
    skewed_buckets = F.broadcast(find_skewed_buckets(rows, keys))
    is_skewed = key_bucket(rows, keys) == F.col("_bucket")
    num_salts = F.coalesce(F.col("_shares") * _SALTS_PER_SHARE, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(skewed_buckets, is_skewed, "left").select(
            *df.columns, salt.alias("_salt")
        )

    # Salting by input partition also distributes identical rows and is deterministic on retry.
    salted = add_salt(rows, F.spark_partition_id() % num_salts)
    cast_dimension = dimension.withColumns(
        {k: F.col(k).cast(rows.schema[k].dataType) for k in keys}
    )
    replicated = add_salt(
        cast_dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcasting is enabled and a materialized DataFrame fits the size limit.

    Parquet files can be 100x smaller than the uncompressed data, so the rows are scanned to
    measure their size when the file size is inconclusive.
    """
    spark = rows.sparkSession
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    stored_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if spark._jconf.autoBroadcastJoinThreshold() < 0 or stored_bytes > limit:
        return False
    if stored_bytes * _MAX_COMPRESSION <= limit:
        return True
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, F.lit(_FIELD_BYTES * len(rows.columns)))
    (uncompressed_bytes,) = rows.agg(F.zeroifnull(F.sum(row_bytes))).first()
    return uncompressed_bytes <= limit
