"""Snapshots represent a store as a table, with one row per file or directory, including file contents.

``file_bytes`` is null for directories and for files that could not be read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame

from spoolway.folders import Scratch
from spoolway.settings import estimate_input_bytes
from spoolway.storage import Store
from spoolway.tasks import flat_map_rows, run_for_effect, repartition_work

# A snapshot with at least this many bytes per core already has enough scan tasks, so the shuffle is skipped.
_SCAN_TASK_BYTES = 128 << 20
_OPTIONAL_COLUMNS = {
    "mtime_ms": "bigint(NULL)",
    "byte_length": "0L",
    "file_bytes": "binary(NULL)",
}


def _with_optional_columns(snapshot: DataFrame) -> DataFrame:
    optional_exprs = (
        name if name in snapshot.columns else f"{default} AS {name}"
        for name, default in _OPTIONAL_COLUMNS.items()
    )
    return snapshot.selectExpr("file_path", "is_dir", *optional_exprs)


def snapshot_to_catalog(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to the catalog that listing its store would return."""
    return _with_optional_columns(snapshot).selectExpr(
        "file_path",
        "is_dir",
        "coalesce(length(file_bytes), byte_length) AS byte_length",
        "mtime_ms",
        "NOT is_dir AND file_bytes IS NOT NULL AS is_readable",
    )


def restore_snapshot(snapshot: DataFrame, store: Store) -> Store:
    """Write a snapshot's files and directories to ``store``, setting file modification times if it has ``mtime_ms``.

    Unreadable files are zero-filled to their recorded length (sparse where possible) and have no read permission.
    """

    def restore_entry(
        path: str,
        is_dir: bool,
        mtime_ms: int | None,
        length: int,
        content: bytes | None,
    ) -> Iterator[tuple]:
        if is_dir:
            store.make_dir(path)
        else:
            with store.publish(
                path, mtime_ms, is_readable=content is not None
            ) as handle:
                if content is None:
                    _write_zeros(handle, max(length, 0))
                else:
                    handle.write(content)
        yield (True,)

    entries = _with_optional_columns(snapshot)
    if (
        estimate_input_bytes(entries) or 0
    ) < _SCAN_TASK_BYTES * entries.sparkSession.sparkContext.defaultParallelism:
        entries = repartition_work(entries, "file_path")
    run_for_effect(
        flat_map_rows(
            entries, restore_entry, entries.columns, "restored boolean", keeps=[]
        )
    )
    return store


def _write_zeros(handle: BinaryIO, length: int) -> None:
    if isinstance(handle, io.BufferedWriter):
        handle.truncate(length)
    else:
        for offset in range(0, length, io.DEFAULT_BUFFER_SIZE):
            handle.write(bytes(min(length - offset, io.DEFAULT_BUFFER_SIZE)))


@contextmanager
def restored(snapshot: DataFrame) -> Iterator[Store]:
    """Restore a snapshot to a temporary store for the duration of a ``with`` block."""
    with Scratch(snapshot.sparkSession) as scratch:
        yield restore_snapshot(snapshot, scratch.store)
