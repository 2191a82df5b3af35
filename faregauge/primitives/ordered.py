"""Running aggregates and row numbers over groups of any size.

A window function processes each group in a single task. This module detects skewed groups with a
cheap count and splits them into range buckets that are processed in parallel. One summary row per
bucket carries in the aggregate of the preceding buckets. Other groups use a regular window. The
same count sets the number of partitions, so the sort in each task does not grow with the table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faregauge.functions.utc import floor_div, to_micros, period_index
from faregauge.primitives.ranking import asc_nulls_last
from faregauge.primitives.skew import Groups, shuffle_partitions, get_rows_per_task

_TIME_BUCKET = timedelta(minutes=1)

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window operations over ordered groups of rows.

    Skewed groups, selected by the ``crowded`` predicate, are split into range buckets by ``piece``,
    which must be non-decreasing in the sort order. If ``crowded`` is None, no group is split. If
    ``partitions`` is None, Spark chooses the number of partitions.
    """

    keys: Sequence[str]
    piece: Column
    crowded: Column | None
    partitions: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], bucket: Column
    ) -> "OrderedGroups":
        """Create ordered groups, eagerly counting the rows per group to detect skew."""
        groups = Groups.of(rows, keys, bounded=True)
        return cls(keys, bucket, groups.crowded, groups.partitions)

    @classmethod
    def over_time(
        cls, rows: DataFrame, keys: Sequence[str], time_col: str
    ) -> "OrderedGroups":
        """Create groups ordered by the timestamp column ``time_col``."""
        return cls.of(rows, keys, period_index(time_col, _TIME_BUCKET))

    def apart(
        self,
        rows: DataFrame,
        transform: Callable[["OrderedGroups", DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``transform``, which must not mix groups, to skewed and other groups separately.

        Bucketing costs a shuffle per window pass. Splitting avoids that for the rest of a large table.
        """
        if self.crowded is None or self.partitions is None:
            return transform(self, rows)
        unskewed = transform(replace(self, crowded=None), rows.filter(~self.crowded))
        return unskewed.unionByName(
            transform(replace(self, crowded=F.lit(True)), rows.filter(self.crowded))
        )

    def aggregate(
        self, rows: DataFrame, group_by: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate within each group. If none is skewed, later window passes reuse this shuffle.

        For a large table, the rows of skewed groups are counted eagerly to size their partitioning.
        """

        def aggregate_subset(grouping: OrderedGroups, subset: DataFrame) -> DataFrame:
            if grouping.crowded is None or grouping.partitions is None:
                groups = Groups(grouping.keys, grouping.crowded, grouping.partitions)
                return groups.aggregate(subset, group_by, *measures)
            return Groups.of(
                subset, [*grouping.keys, *group_by], bounded=True
            ).aggregate(subset, [], *measures)

        return self.apart(rows, aggregate_subset)

    def before(
        self, rows: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over the preceding rows in each group; null for the first row."""
        return self._scan(rows, order_by, F.asc_nulls_last, aggregates)

    def after(
        self, rows: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over the following rows in each group; null for the last row."""
        return self._scan(rows, order_by, F.desc_nulls_first, aggregates)

    def lowest_ahead(
        self,
        rows: DataFrame,
        time_col: str,
        horizon: timedelta,
        value_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add the minimum of ``value_col`` over the rows up to ``horizon`` after each row.

        Timestamps must be unique within a group. Spark would recompute a sliding frame for every
        row, so time is split into blocks of length ``horizon``. The lookahead then reduces to two
        running minima: the rest of the row's block, and the next block up to the same offset.
        """
        block = F.col("_block")
        is_original = F.col("_own")
        with_blocks = rows.withColumns(
            {
                "_block": period_index(time_col, horizon),
                "_offset": F.pmod(F.unix_micros(time_col), F.lit(to_micros(horizon))),
            }
        )
        exploded = with_blocks.withColumn(
            "_own", F.explode(F.lit([True, False]))
        ).withColumn("_block", F.when(is_original, block).otherwise(block - 1))
        minute_bucket = floor_div(F.col("_offset"), to_micros(_TIME_BUCKET))
        blocks = OrderedGroups(
            [*self.keys, "_block"], minute_bucket, self.crowded, self.partitions
        )
        order_by = ["_offset", "_own"]
        exploded = blocks.before(
            exploded,
            order_by,
            _next_low=(F.min, F.when(~is_original, F.col(value_col))),
        )
        return (
            blocks.after(
                exploded.filter(is_original),
                order_by,
                _own_low=(F.min, F.col(value_col)),
            )
            .withColumn(output_col, F.least("_own_low", "_next_low"))
            .select(*rows.columns, output_col)
        )

    def _scan(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        direction: Callable[[str], Column],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in aggregates.items()
            }

        sort_keys = [direction(name) for name in order_by]
        inputs = rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        if self.crowded is None:
            return inputs.withColumns(
                aggregate_over(_preceding_rows_window(self.keys, sort_keys))
            )

        bucket_keys = [*self.keys, "_piece"]
        bucket = F.when(self.crowded, self.piece)
        inputs = inputs.withColumns({"_piece": bucket, "_carried": F.lit(False)})
        prefix_aggregates = (
            inputs.filter(self.crowded)
            .transform(self._placed, bucket_keys)
            .groupBy(*bucket_keys)
            .agg(
                *[
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregates.items()
                ]
            )
            .transform(self._placed, self.keys)
            .withColumns(
                aggregate_over(_preceding_rows_window(self.keys, [direction("_piece")]))
            )
            .withColumn("_carried", F.lit(True))
        )
        return (
            inputs.unionByName(prefix_aggregates, allowMissingColumns=True)
            .transform(self._placed, bucket_keys)
            .withColumns(
                aggregate_over(
                    _preceding_rows_window(
                        bucket_keys, [F.desc("_carried"), *sort_keys]
                    )
                )
            )
            .filter(~F.col("_carried"))
            .drop("_piece", "_carried")
        )

    def _placed(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            rows
            if self.partitions is None
            else rows.repartition(self.partitions, *keys)
        )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by`` ascending with nulls last.

    Group sizes are counted eagerly, and skewed groups are bucketed by the first sort column.
    Without skew, the plan is a single scan and a single window.
    """
    groups = Groups.of(rows, keys)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*asc_nulls_last(*order_by))
    )
    unskewed = rows if groups.crowded is None else rows.filter(~groups.crowded)
    # Small inputs rely on the window's own shuffle, which Spark prunes if the row number is unused.
    unskewed = unskewed if groups.partitions is None else groups.together(unskewed)
    numbered = unskewed.withColumn(output_col, row_number.cast("bigint"))
    if groups.crowded is None:
        return numbered
    return numbered.unionByName(
        _number_rows_by_bucket(rows.filter(groups.crowded), keys, order_by, output_col)
    )


def _number_rows_by_bucket(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Assign identical rows a range of row numbers, then chunk, repartition and explode it."""
    chunk_size = get_rows_per_task(rows)
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    ranges = OrderedGroups(keys, F.col(order_by[0]), crowded=F.lit(True)).before(
        row_counts, order_by, _earlier=(F.sum, F.col("_copies"))
    )
    offset = F.coalesce("_earlier", F.lit(0))
    range_end = offset + F.col("_copies")
    chunks = ranges.withColumn(
        "_first", F.explode(F.sequence(offset + 1, range_end, F.lit(chunk_size)))
    )
    row_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (chunk_size - 1), range_end)
    )
    # An explicit count stops AQE from coalescing these partitions, which are small until exploded.
    return chunks.repartition(shuffle_partitions(rows), *keys, "_first").select(
        *rows.columns, F.explode(row_numbers).alias(output_col)
    )
