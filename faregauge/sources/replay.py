"""Replay a stored feed in batches, to backfill or test incremental jobs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_BATCHES = 3


def iter_cumulative_batches(
    feed: DataFrame, offset_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Yield the feed up to the end of each roughly equal batch, ending with the full feed."""
    for end_offset in _batch_end_offsets(feed, offset_col, num_batches):
        yield feed.filter(F.col(offset_col) <= end_offset)


def iter_batches(
    feed: DataFrame, offset_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Yield the feed as batches of roughly equal size, in offset order."""
    remaining = feed
    for end_offset in _batch_end_offsets(feed, offset_col, num_batches):
        yield remaining.filter(F.col(offset_col) <= end_offset)
        remaining = feed.filter(F.col(offset_col) > end_offset)


def write_batches_to_inbox(
    inbox: str, feed: DataFrame, offset_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[int]:
    """Append the feed's batches to a folder in order, yielding the batch index after each write."""
    for batch_index, batch in enumerate(iter_batches(feed, offset_col, num_batches)):
        batch.write.mode("append").parquet(inbox)
        yield batch_index


def _batch_end_offsets(feed: DataFrame, offset_col: str, num_batches: int) -> list[int]:
    percentiles = [
        batch_number / num_batches for batch_number in range(1, num_batches + 1)
    ]
    boundaries, max_offset = feed.agg(
        F.percentile_approx(offset_col, percentiles, 100), F.max(offset_col)
    ).first()
    return (
        []
        if max_offset is None
        else sorted(
            {*(offset for offset in boundaries[:-1] if offset < max_offset), max_offset}
        )
    )
