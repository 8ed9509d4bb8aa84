"""Upsert the output of a streaming aggregation into a persisted table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spoolway.folders import Folder
from spoolway.streaming.state import KeyedStateTable


class UpsertTable:
    """A table that upserts each batch of changed rows by key."""

    def __init__(self, folder: Folder, keys: Sequence[str]):
        self._table = KeyedStateTable(folder, keys)

    def upsert(self, changes: DataFrame, step: str) -> None:
        if self._table.steps.has(step):
            # A replayed batch must still be evaluated, or Spark would not commit the aggregation state.
            changes.count()
        self._table.upsert(step, lambda: changes)
        self._table.tidy(step)

    def current(self) -> DataFrame | None:
        return self._table.read()
