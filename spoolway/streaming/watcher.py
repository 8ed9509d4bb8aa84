"""Monitor directories for files that other processes create or modify."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from spoolway.folders import Folder, workspace
from spoolway.functions.patterns import name_matches
from spoolway.operators.scanning import DEFAULT_SLEEP_SECONDS
from spoolway.sources.listing import (
    build_directory_table,
    poll_folders,
    require_directory,
)
from spoolway.storage import Store
from spoolway.streaming.flows import ScanFlow, TextFlow
from spoolway.streaming.polling import Poller


class FolderWatcher(Poller):
    """Polls folders and passes each new or modified file to ``flow`` exactly once.

    The default flow is a ``TextFlow``, which stores the files' lines. Other flows write the lines to rolling
    files, copy the files or load them into a table.

    Files are listed and read on the executors. Unlike Spark's file stream source, the watcher includes hidden
    files and reprocesses modified ones. ``folders`` is a list of paths or a DataFrame with a ``dir_path`` column.
    A missing folder is treated as empty, unless it is passed in a list and ``strict`` is set.

    Files modified less than ``settle_time`` seconds before a poll are deferred to the next poll. This prevents
    the cursor from skipping a file created during the listing or advancing to a future timestamp.
    Pass None to process files regardless of their modification time.
    """

    def __init__(
        self,
        source: Store,
        folders: Sequence[str] | DataFrame,
        out: Folder,
        flow: ScanFlow | None = None,
        *,
        pattern: str | None = None,
        sleep_time: float = DEFAULT_SLEEP_SECONDS,
        init_delay: float = 0.0,
        settle_time: float | None = 1.0,
        strict: bool = False,
    ):
        super().__init__(out, sleep_time, init_delay)
        if not (settle_time or 0) >= 0:
            raise ValueError("settle_time must not be negative")
        self._source = source
        self._strict = strict
        self._settle_time = settle_time
        self._wanted = name_matches(out.spark, "entry_name", pattern)
        self._has_polled = False
        self.flow = flow or TextFlow(source, out)
        saved_folders_df = out.load("folders")
        self._folders = (
            self._checked(folders) if saved_folders_df is None else saved_folders_df
        )

    def switch(self, folders: Sequence[str] | DataFrame) -> None:
        """Replace the watched folders and poll immediately. Persists across restarts; each folder keeps its cursor."""
        self._folders = self._out.save("folders", self._checked(folders))
        self._next_poll = self._first_poll

    def read_new_files(self, step: str) -> float:
        """List the folders once, process new files, and return the watermark up to which all changes are covered.

        Empty polls write no table, except for the first poll.
        """
        watermark = time.time() - (self._settle_time or 0)
        mtime_filter = (
            "true"
            if self._settle_time is None
            else f"mtime_ms < {int(watermark * 1000)}"
        )
        with workspace(self._out.spark):
            listing_df = (
                poll_folders(self._folders, self._source)
                .where(self._wanted)
                .where(mtime_filter)
            )
            if not (
                self._has_polled and self.flow.scanner.finds_nothing(listing_df, step)
            ):
                self.flow.process(listing_df, step)
        self._has_polled = True
        return watermark

    def _checked(self, folders: Sequence[str] | DataFrame) -> DataFrame:
        if isinstance(folders, DataFrame):
            return folders.select("dir_path")
        for folder in folders if self._strict else ():
            require_directory(self._source, folder)
        return build_directory_table(self._out.spark, *folders)

    def _poll(self, requests_df: DataFrame, step: str) -> float:
        return self.read_new_files(step)

    def _has_begun(self, step: str) -> bool:
        return self.flow.scanner.has_begun(step)
