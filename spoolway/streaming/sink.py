"""A file sink whose files stay open across micro-batches and restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, save_with_metrics, run_concurrently, workspace
from spoolway.functions.times import timestamp, utc_now
from spoolway.operators.ordering import OrderedFrame
from spoolway.operators.sink_state import (
    close_states,
    filter_unprocessed_rows,
    advance_states,
)
from spoolway.operators.sinks import FileSink
from spoolway.streaming.state import HighWaterMark, KeyedStateTable
from spoolway.streaming.steps import StepTables, step_after


class RollingWriter:
    """Writes batches exactly once. Batches must arrive in the sink's sort order.

    Not every store supports appends, so an open file's content is staged as write-once pieces in ``out/open``.
    When the file closes, it is assembled under ``out/files`` and recorded in ``out/manifest``. Rows at or before
    their key's last position are dropped as duplicates. Rows that the sink rejects, such as those missing a
    required file name, are written once to ``out/quarantine`` and counted by key and reason in
    ``out/rejected``.

    ``arrange`` orders a batch and defaults to the sink's ``stream``.
    """

    def __init__(
        self,
        sink: FileSink,
        out: Folder,
        arrange: Callable[[DataFrame], OrderedFrame] | None = None,
    ):
        self._sink = sink
        self._arrange = arrange or sink.stream
        self._spark = out.spark
        self._files = out.files
        self._states = KeyedStateTable(out.child("state"), [sink.key])
        self._quarantined = HighWaterMark(
            out.child("quarantined"), sink.order, sink.key
        )
        self._pieces, self._open, self._manifests, self.quarantine, self.rejected = (
            StepTables(out.child(name))
            for name in ("pieces", "open", "manifest", "quarantine", "rejected")
        )

    def is_done(self, step: str) -> bool:
        return self._manifests.has(step) and self._open.has(step)

    def last_step(self) -> str | None:
        return self._states.steps.latest_step()

    def write(self, batch: DataFrame, step: str, expired: str | None = None) -> None:
        """Write one batch. Files whose first ``ts`` matches the SQL predicate ``expired`` are closed immediately."""
        if self.is_done(step):
            return
        if (rejected_rows := self._sink.left_out(batch)) is not None:
            self._set_aside(rejected_rows, step)
        sink = self._sink
        keys = batch.select(self._sink.key)
        if expired and (all_states := self._states.read(step)) is not None:
            keys = keys.union(
                all_states.withColumn("ts", F.col("opened_at"))
                .where(expired)
                .select(sink.key)
            )
        prev_states = self._states.around(keys, step)
        new_rows = (
            batch
            if prev_states is None
            else filter_unprocessed_rows(batch, prev_states, sink)
        )
        pieces = self._pieces.put(step, lambda: sink.pieces(self._arrange(new_rows)))
        states, closed_since, open_since = save_with_metrics(
            advance_states(pieces, prev_states, sink, step, expired or "false"),
            "min(closed_since)",
            "min(open_since)",
            save=lambda new_states: self._states.revise(step, lambda: new_states),
        )

        join_keys = [sink.key, "file_num"]
        to_publish = pieces.join(states, join_keys, "left_anti")
        if closed_since is not None and self._open.read(closed_since, step) is not None:
            to_publish = to_publish.unionByName(
                self._held_pieces(
                    prev_states.join(states, join_keys, "left_anti"), closed_since, step
                )
            )
        run_concurrently(
            self._spark,
            lambda: self._publish(
                step, to_publish, "name_change" if sink.name_column else "limit"
            ),
            lambda: self._open.put(
                step, lambda: pieces.join(states, join_keys, "left_semi")
            ),
        )
        self._pieces.discard_before(step_after(step))
        self._states.tidy(step)
        # The oldest open file can only be determined from a step that holds the state of all keys.
        if self._open.latest_step(before=open_since or step) and self._states.is_whole(
            step
        ):
            self._open.discard_before(
                states.agg(F.min("open_since")).first()[0] or step
            )

    def finish(self) -> DataFrame | None:
        """End the stream: close any open files and return the manifest. Later batches start new files."""
        last_step = self.last_step()
        if last_step is None:
            return None
        step = step_after(last_step)
        if not self.is_done(step.removesuffix("-end")):
            raise RuntimeError(
                "the last batch was interrupted; restart the query before finishing"
            )
        prev_states = self._states.read(step)
        open_since = prev_states.agg(F.min("open_since")).first()[0]
        if open_since is not None:
            with workspace(self._spark):
                self._publish(
                    step, self._held_pieces(prev_states, open_since, step), "end"
                )
        self._states.overwrite(step, lambda: close_states(prev_states))
        return self.manifest()

    def manifest(self) -> DataFrame | None:
        """Return one row per closed file, or None before the first batch."""
        return self._manifests.read()

    def states(self) -> DataFrame | None:
        """Return the current state of each key, or None before the first batch."""
        return self._states.read()

    def _set_aside(self, rows: DataFrame, step: str) -> None:
        rows = self.quarantine.put(step, lambda: self._quarantined.unseen(rows, step))
        counts = rows.groupBy(self._sink.key, "reason").agg(
            F.count("*").alias("row_count")
        )
        run_concurrently(
            self._spark,
            lambda: self.rejected.put(step, lambda: counts),
            lambda: self._quarantined.advance(rows, step),
        )

    def _held_pieces(self, states: DataFrame, since: str, step: str) -> DataFrame:
        """Return the pieces staged by earlier steps for the files that are open in ``states``."""
        join_keys = [self._sink.key, "file_num"]
        return self._open.read(since, step).join(
            states.where("open_rows > 0").select(join_keys), join_keys, "left_semi"
        )

    def _publish(self, step: str, pieces: DataFrame, default_reason: str) -> None:
        """Write closed files, using ``default_reason`` where none of a file's rows sets ``closed_by``."""
        close_cols = {
            "closed_by": F.coalesce("closed_by", F.lit(default_reason)),
            "closed_at": timestamp(utc_now()),
        }
        self._manifests.put(
            step,
            lambda: self._sink.write_pieces(pieces, self._files).withColumns(
                close_cols
            ),
        )
