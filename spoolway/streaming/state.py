"""Keyed state that persists across restarts. Each batch rewrites only the keys it updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, save_with_metrics, pinned
from spoolway.operators.joins import lookup_join
from spoolway.settings import is_small, estimate_input_bytes
from spoolway.streaming.steps import StepTables

_DEPENDENCIES_KEY = "builds_on"


class KeyedStateTable:
    """A persisted table in which each step replaces all rows for the keys it writes.

    A step saves only its own keys as a layer and records the earlier layers it depends on in schema metadata.
    The latest layers are compacted once they reach a similar size, which keeps the layer count logarithmic.
    A small table is cheaper to rewrite than to search, so it is always fully compacted.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        self._keys = list(keys)
        self.steps = StepTables(folder)

    def read(self, before: str | None = None) -> DataFrame | None:
        """Return the current state, or the state before a given step. Return None if there is no earlier step."""
        layers = self._layers(self.steps.latest_step(before))
        return self._merged(list(layers.values())) if layers else None

    def around(self, keys: DataFrame, step: str) -> DataFrame | None:
        """Return the state before ``step`` for at least ``keys``, pushing their range down to the file scan."""
        table = self.read(step)
        if table is None or is_small(table):
            return table
        first_key = self._keys[0]
        keys, min_key, max_key = save_with_metrics(
            keys.select(self._keys).distinct(), f"min({first_key})", f"max({first_key})"
        )
        layers = self._layers(self.steps.latest_step(step)).values()
        pruned_layers = [
            layer.where(F.col(first_key).between(min_key, max_key)) for layer in layers
        ]
        return pinned(
            self._merged(
                [layer.join(keys, self._keys, "left_semi") for layer in pruned_layers]
            )
        )

    def revise(self, step: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Like ``upsert``, but the rows must cover every key returned by ``around``."""
        table = self.read(step)
        return (
            self.overwrite(step, build_df)
            if table is None or is_small(table)
            else self.upsert(step, build_df)
        )

    def upsert(self, step: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Save the step's rows idempotently and return them. After compaction, the result may include other keys."""
        layers = self._layers(self.steps.latest_step(step))
        names = list(layers)
        tables = list(layers.values())
        sizes, num_retained = [estimate_input_bytes(table) for table in tables], len(
            tables
        )
        if num_retained > 1 and sizes[-2] <= 2 * sizes[-1]:
            num_retained -= 2
            while num_retained and sizes[num_retained - 1] <= 2 * sum(
                sizes[num_retained:]
            ):
                num_retained -= 1
        if tables and is_small(self._merged(tables)):
            num_retained = 0

        def build_compacted_layer() -> DataFrame:
            return (
                self._merged([*tables[num_retained:], pinned(build_df())])
                if tables[num_retained:]
                else build_df()
            )

        return self._put(step, build_compacted_layer, names[:num_retained])

    def overwrite(self, step: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return self._put(step, build_df, [])

    def is_whole(self, step: str) -> bool:
        """Return whether the step saved a full snapshot of all keys."""
        return len(self._layers(step)) == 1

    def tidy(self, step: str) -> None:
        """Delete layers made obsolete by a completed step. Only layers written by this instance are deleted."""
        active_layers = self._layers(step)
        self.steps.discard(
            lambda saved_step: saved_step < step and saved_step not in active_layers
        )

    def _put(
        self, step: str, build_df: Callable[[], DataFrame], dependencies: list[str]
    ) -> DataFrame:
        saved = self.steps.put(
            step,
            lambda: build_df().withMetadata(
                self._keys[0], {_DEPENDENCIES_KEY: dependencies}
            ),
        )
        return saved.withMetadata(self._keys[0], {})

    def _layers(self, step: str | None) -> dict[str, DataFrame]:
        """Return the layers that make up the state after ``step``, oldest first."""
        if step is None:
            return {}
        top_layer = self.steps.get(step)
        tables = {
            name: self.steps.get(name)
            for name in top_layer.schema[self._keys[0]].metadata.get(
                _DEPENDENCIES_KEY, []
            )
        }
        tables[step] = top_layer
        return {
            name: table.withMetadata(self._keys[0], {})
            for name, table in tables.items()
            if table is not None
        }

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        def drop_superseded_rows(index: int) -> DataFrame:
            newer_keys = reduce(
                DataFrame.union,
                (layer.select(self._keys) for layer in layers[index + 1 :]),
            )
            return layers[index].join(newer_keys, self._keys, "left_anti")

        return reduce(
            DataFrame.unionByName,
            map(drop_superseded_rows, range(len(layers) - 1)),
            layers[-1],
        )


class HighWaterMark:
    """Tracks the highest position seen in a stream sorted by ``order``, either per ``key`` or globally.

    A row at or below the high-water mark is a duplicate, regardless of which batch redelivers it.
    """

    def __init__(self, folder: Folder, order: Sequence[str], key: str | None = None):
        self._order = list(order)
        self._key = F.col(key) if key else F.lit(0)
        self._marks = KeyedStateTable(folder, ["stream"])

    def unseen(self, rows: DataFrame, step: str) -> DataFrame:
        marks = self._marks.around(rows.select(self._key.alias("stream")), step)
        if marks is None:
            return rows
        marks = marks.selectExpr("stream AS _stream", "mark AS _mark")
        joined = lookup_join(
            rows.withColumn("_stream", self._key), marks, ["_stream"], self._order
        )
        return joined.where(
            F.isnull("_mark") | (F.struct(*self._order) > F.col("_mark"))
        ).select(rows.columns)

    def has_passed(self, step: str) -> bool:
        return self._marks.steps.has(step)

    def advance(self, new_rows: DataFrame, step: str) -> None:
        """Advance each high-water mark to the highest position among this step's new rows."""
        max_position = F.max(F.struct(*self._order)).alias("mark")
        self._marks.upsert(
            step, lambda: new_rows.groupBy(self._key.alias("stream")).agg(max_position)
        )
        self._marks.tidy(step)
