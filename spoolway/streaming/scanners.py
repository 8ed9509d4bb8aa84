"""Scanners that persist their cursors across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, workspace
from spoolway.operators.scanning import advance_cursors, filter_after_cursors, scan
from spoolway.operators.switching import (
    build_control_spans,
    get_file_entries,
    build_poll_index,
    scan_spans_keeping_cursor,
)
from spoolway.streaming.state import KeyedStateTable
from spoolway.streaming.steps import StepTables, step_after


class PollScanner:
    """Emits each new or modified file exactly once from a stream of complete polls."""

    def __init__(self, out: Folder, *, by_name: bool = True):
        self._by_name = by_name
        self._cursors = KeyedStateTable(out.child("cursors"), ["dir_path"])
        self._emissions = StepTables(out.child("emissions"))

    def scan(self, polls: DataFrame, step: str) -> DataFrame:
        """Process one batch of polls and return the emitted files."""
        prev_cursors = self._cursors.around(polls, step)
        emitted = self._emissions.put(
            step, lambda: scan(polls, by_name=self._by_name, cursors=prev_cursors)
        )
        self._cursors.revise(step, lambda: advance_cursors(prev_cursors, emitted))
        self._cursors.tidy(step)
        return emitted

    def finds_nothing(self, polls: DataFrame, step: str) -> bool:
        """Return whether the step can be skipped because it has not started and would emit nothing."""
        if self.has_begun(step):
            return False
        return filter_after_cursors(
            polls.where("NOT is_dir"), self._cursors.around(polls, step), self._by_name
        ).isEmpty()

    def has_begun(self, step: str) -> bool:
        return self._emissions.has(step)

    def emissions(self) -> DataFrame | None:
        return self._emissions.read()


class ControlledPollScanner:
    """Applies a stream of control rows to a recorded poll log, with one cursor per scanner.

    A span's polls are only known once the next span starts, so each scanner's last span stays open across
    batches until ``finish``. Log entries are stored once, sorted by time, and each batch reads only the
    time range that its spans cover.
    """

    def __init__(self, listings: DataFrame, catalog: DataFrame, home: str, out: Folder):
        self._catalog, self._home = catalog, home
        entries = get_file_entries(
            listings.repartitionByRange("polled_at", "dir_path", "entry_name")
        )
        self._entries = out.save("entries", entries.sortWithinPartitions("polled_at"))
        self._polls = out.save("polls", build_poll_index(listings, self._entries))
        self._spans, self._cursors = (
            KeyedStateTable(out.child(name), ["scanner_id"])
            for name in ("spans", "cursors")
        )
        self._emissions = StepTables(out.child("emissions"))

    def follow(self, controls: DataFrame, step: str) -> None:
        """Process one batch of control rows."""

        def find_spans() -> DataFrame:
            return self._find_spans(
                controls, self._spans.around(controls, step)
            ).withColumn("step", F.lit(step))

        self._scan(
            self._spans.revise(step, find_spans).where(
                f"step = '{step}' AND ends_at IS NOT NULL"
            ),
            step,
        )
        self._spans.tidy(step)

    def finish(self) -> DataFrame | None:
        """End the control stream: scan each open span to the end of the log and return all emitted files."""
        if last_step := self._spans.steps.latest_step():
            with workspace(self._entries.sparkSession):
                self._scan(
                    self._spans.read().where("ends_at IS NULL"), step_after(last_step)
                )
        return self._emissions.read()

    def _find_spans(
        self, controls: DataFrame, prev_spans: DataFrame | None
    ) -> DataFrame:
        if prev_spans is not None:
            open_spans = prev_spans.where("ends_at IS NULL")
            span_starts = open_spans.selectExpr(
                "scanner_id", "struct(sent_at, control_id) AS _start"
            )
            controls = (
                controls.join(span_starts, "scanner_id", "left")
                .where("_start IS NULL OR struct(sent_at, control_id) > _start")
                .drop("_start")
                .unionByName(
                    open_spans.selectExpr(
                        "scanner_id", "control_id", "sent_at", "dir_path AS dir_name"
                    )
                )
            )
        return build_control_spans(controls, self._catalog, self._home)

    def _scan(self, spans: DataFrame, step: str) -> None:
        prev_cursors = self._cursors.around(spans, step)
        emitted = self._emissions.put(
            step,
            lambda: scan_spans_keeping_cursor(
                spans, self._polls, self._entries, prev_cursors
            ),
        )
        candidates = (
            emitted if prev_cursors is None else emitted.unionByName(prev_cursors)
        )
        latest = F.expr(
            "max(struct(emit_no, control_id, file_path, mtime_ms)) AS newest"
        )
        self._cursors.revise(
            step,
            lambda: candidates.groupBy("scanner_id")
            .agg(latest)
            .select("scanner_id", "newest.*"),
        )
        self._cursors.tidy(step)
