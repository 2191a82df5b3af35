"""Load polled prices into the raw snapshot table."""

from pyspark.sql import DataFrame

from faregauge.sources.polls import extract_snapshots, find_unreadable_messages
from faregauge.storage import layout
from faregauge.storage.warehouse import Warehouse

WRITE_MODES = ("append", "replace")


def load_snapshots(
    warehouse: Warehouse,
    raw_snapshots: DataFrame,
    mode: str = "append",
    batch: str | None = None,
) -> int:
    """Write snapshots unchanged and return the row count. ``replace`` mode overwrites the table."""
    if mode not in WRITE_MODES:
        raise ValueError(f"The mode must be one of {WRITE_MODES}, not {mode!r}")
    table = warehouse.table(layout.SNAPSHOTS)
    return (
        table.replace(raw_snapshots)
        if mode == "replace"
        else table.append(raw_snapshots, batch)
    )


def load_poll_messages(
    warehouse: Warehouse, messages: DataFrame, batch: str | None = None
) -> int:
    """Append offers from readable messages, quarantine the rest and return the offer count."""
    table = warehouse.table(layout.SNAPSHOTS)
    batch = batch or table.next_batch()
    if table.has_batch(batch):
        return 0
    warehouse.table(layout.QUARANTINED_MESSAGES).write_batch(
        find_unreadable_messages(messages), batch
    )
    return table.write_batch(extract_snapshots(messages), batch)
