"""Tiled all-pairs comparison within buckets of any size.

Each bucket is split into parts of bounded size, and each pair of parts forms a *tile*. Every pair
of members therefore belongs to exactly one tile, and a skewed bucket is spread over many tasks.
Pairs exist only inside a task and are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.common.arrays import rebatch_by_group
from faregauge.primitives.joins import salted_join
from faregauge.primitives.skew import shuffle_partitions


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. Tile ``t`` is ``rows[starts[t]:ends[t]]``.

    Its rows before ``middles[t]`` are compared with its remaining rows. If ``middles[t]`` equals
    ``starts[t]``, the tile pairs a part with itself, and each row is compared with all later rows.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray


def assign_tiles(members: DataFrame, part_rows: int) -> DataFrame:
    """Replicate each ``(bucket, id, ...)`` row to its tiles, adding ``tile`` and ``side``.

    Single-member buckets are dropped. ``members`` is read several times.
    """
    part_counts = (
        members.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket", F.ceil(F.col("count") / part_rows).alias("parts"))
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    other_part = F.col("other_part")
    return (
        salted_join(members, part_counts, ["bucket"], "inner")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            *members.columns,
            (
                F.least(part, other_part) * F.col("parts")
                + F.greatest(part, other_part)
            ).alias("tile"),
            F.sign(part - other_part).cast("int").alias("side"),
        )
    )


def map_tiles(
    df: DataFrame, compare: Callable[[Tiles], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compare`` to the output of :func:`assign_tiles`, one batch of tiles at a time."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["bucket", "tile"]):
            starts = offsets[:-1]
            ends = offsets[1:]
            side = batch["side"].to_numpy()
            middles = starts + np.add.reduceat(side < 0, starts, dtype=np.int64)
            # Hashing can leave a part empty, so skip tiles that have only one side.
            complete = side[starts] == -side[ends - 1]
            yield compare(
                Tiles(batch, starts[complete], middles[complete], ends[complete])
            )

    # Set the partition count explicitly: tiles cost far more than Spark estimates from their size.
    partitioned = df.repartition(shuffle_partitions(df), "bucket", "tile")
    return partitioned.sortWithinPartitions("bucket", "tile", "side").mapInArrow(
        compare_partition, schema
    )
