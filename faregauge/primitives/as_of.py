"""As-of (point-in-time) join, which Spark's DataFrame API does not provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregauge.primitives.joins import lookup_join, null_safe_join
from faregauge.primitives.ordered import OrderedGroups

SHORT_TIMELINE_LIMIT = 32


def as_of_join(
    rows: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to its key's latest timeline entry where ``valid_from_col <= time_col``.

    The timeline must be materialized, with unique timestamps per key. Unmatched rows get nulls.
    If every key's timeline is short, this is a range join on validity intervals. Otherwise, entries
    are forward-filled over the rows' distinct timestamps and the result is joined back.
    """
    if (
        timeline.groupBy(*keys)
        .count()
        .filter(F.col("count") > SHORT_TIMELINE_LIMIT)
        .isEmpty()
    ):
        valid_until = F.lead(valid_from_col).over(
            Window.partitionBy(*keys).orderBy(valid_from_col)
        )
        in_effect = F.expr(
            f"{valid_from_col} <= {time_col} AND (_until IS NULL OR {time_col} < _until)"
        )
        intervals = timeline.withColumn("_until", valid_until)
        return lookup_join(rows, intervals, keys, "left", in_effect).drop("_until")

    entry = F.struct(
        valid_from_col, *timeline.drop(*keys, valid_from_col).columns
    ).alias("_entry")
    entries = timeline.select(*keys, F.col(valid_from_col).alias(time_col), entry)
    combined = entries.unionByName(
        rows.select(*keys, time_col), allowMissingColumns=True
    )
    groups = OrderedGroups.over_time(combined, keys, time_col)
    entries_by_time = groups.aggregate(
        combined, [time_col], F.max("_entry").alias("_entry")
    )
    in_effect = (
        groups.before(entries_by_time, [time_col], _earlier=(F.max, F.col("_entry")))
        .withColumn("_entry", F.coalesce("_entry", "_earlier"))
        .select(*keys, time_col, "_entry.*")
    )
    return null_safe_join(rows, in_effect, [*keys, time_col], "left")
