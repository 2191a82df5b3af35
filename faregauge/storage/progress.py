"""Offset checkpointing for incremental reads of a table with monotonically increasing IDs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.storage.folders import Folder

_BEGUN, _FINISHED = "begun_", "finished_"


def process_new_rows(
    df: DataFrame,
    offset_col: str,
    checkpoint_dir: Folder,
    handler: Callable[[DataFrame, str], object],
) -> int:
    """Pass the rows that arrived since the last run to ``handler(batch_df, batch_name)``.

    A batch's end offset is recorded before it is processed. If a run finds an uncommitted batch,
    it replays that exact batch under the same name before processing newer rows. Returns the
    number of batches processed; nothing is written if there is nothing to process.
    """
    markers = checkpoint_dir.names()
    last_committed, last_started = _latest_offset(markers, _FINISHED), _latest_offset(
        markers, _BEGUN
    )
    (max_offset,) = (
        _filter_after_offset(df, offset_col, last_started)
        .agg(F.max(offset_col))
        .first()
    )
    end_offsets = [
        offset
        for offset in (last_started, max_offset)
        if offset not in (None, last_committed)
    ]
    for end_offset in end_offsets:
        if end_offset != last_started:
            checkpoint_dir.write(f"{_BEGUN}{end_offset}")
        handler(
            _filter_after_offset(df, offset_col, last_committed).filter(
                F.col(offset_col) <= end_offset
            ),
            f"upto-{end_offset}",
        )
        checkpoint_dir.write(f"{_FINISHED}{end_offset}")
        last_committed = end_offset
    return len(end_offsets)


def _latest_offset(markers: list[str], prefix: str) -> int | None:
    offsets = [
        int(name.removeprefix(prefix)) for name in markers if name.startswith(prefix)
    ]
    return max(offsets, default=None)


def _filter_after_offset(
    df: DataFrame, offset_col: str, offset: int | None
) -> DataFrame:
    return df if offset is None else df.filter(F.col(offset_col) > offset)
