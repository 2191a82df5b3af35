"""Helpers for injecting faults mid-job and inspecting the state visible to a later session."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest

from faregauge.storage.folders import Folder
from faregauge.storage.table import Table
from faregauge.storage.warehouse import Warehouse

_FAULT_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_before(
    owner: type, method: str, when: Callable[..., bool]
) -> Iterator[None]:
    """Inject a fault before the first ``method`` call matching ``when``; expect the block to raise.

    Background plans running on temporary warehouses are unaffected.
    """
    original_method = getattr(owner, method)

    def inject_fault(target: Folder | Table, *args, **kwargs):
        if "/faregauge-warehouse-" not in target.path and when(target, *args, **kwargs):
            raise InterruptedError(_FAULT_MESSAGE)
        return original_method(target, *args, **kwargs)

    with patch.object(owner, method, inject_fault), pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        yield


def fail_before_marker(path_fragment: str):
    """Fail after a step finishes, before it writes the marker whose path has ``path_fragment``."""
    return stopping_before(
        Folder,
        "write",
        lambda folder, name, *_: path_fragment in f"{folder.path}/{name}",
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory with no catalog entries to simulate a new session."""
    return Warehouse(warehouse.spark, warehouse.root, f"test_{uuid4().hex}")


def get_file_mtimes(
    owner: Table | Warehouse, path_fragment: str = ""
) -> dict[str, int]:
    """Map each file path containing ``path_fragment`` to its modification time."""
    root = Path(
        (owner.path if isinstance(owner, Table) else owner.root).removeprefix("file:")
    )
    files = (
        path
        for path in root.rglob("[!._]*")
        if path.is_file() and path_fragment in str(path)
    )
    return {str(path): path.stat().st_mtime_ns for path in files}
