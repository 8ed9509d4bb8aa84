"""Live directory scanners that switch directories in response to a control stream."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import (
    Folder,
    save_with_metrics,
    pinned,
    run_concurrently,
    workspace,
)
from spoolway.operators.joins import fan_out_join, lookup_join
from spoolway.operators.scanning import DEFAULT_SLEEP_SECONDS
from spoolway.operators.switching import assess_ordered_controls
from spoolway.schemas import SCAN_CONTROLS_SCHEMA, require_columns
from spoolway.sources.blocks import checksums
from spoolway.sources.listing import list_folders
from spoolway.sources.text import explode_lines, read_text
from spoolway.storage import Store
from spoolway.streaming.polling import Poller
from spoolway.streaming.state import KeyedStateTable
from spoolway.streaming.steps import StepTables

_FILE_COLUMNS = ["dir_path", "file_path", "mtime_ms"]
_SPAN_COLUMNS = ["scanner_id", "sent_at", "control_id", "dir_path", "mark"]


class ControlledFolderWatcher(Poller):
    """Runs multiple scanners, each watching the directory named by its latest valid row in the ``controls`` stream.

    A scanner reads files modified after its high-water mark, then advances the mark to the latest mtime. A switch
    resets the mark to 0 and triggers an immediate poll. Rows naming the current directory, or one not in ``folders``
    (a ``dir_path`` table), go to ``ignored``. The directory and mark persist across restarts.

    A poll lists each directory and reads each file once, even if scanners share it. ``deliveries`` has one row
    per scanner and file, with the file's ``line_count`` and ``content_md5``.
    """

    def __init__(
        self,
        source: Store,
        folders: DataFrame,
        controls: DataFrame,
        out: Folder,
        *,
        home: str = "/",
        sleep_time: float = DEFAULT_SLEEP_SECONDS,
        init_delay: float = 0.0,
    ):
        require_columns(controls, SCAN_CONTROLS_SCHEMA, "control rows")
        super().__init__(out, sleep_time, init_delay, controls)
        self._source, self._home = source, home
        self._catalog = folders.selectExpr(
            "dir_path AS file_path", "true AS is_dir"
        ).distinct()
        self._scanners = KeyedStateTable(out.child("scanners"), ["scanner_id"])
        self._due, self._texts, self.deliveries, self.ignored, self.skipped = (
            StepTables(out.child(name))
            for name in ("due", "text", "deliveries", "ignored_controls", "skipped")
        )

    def follow(self, controls: DataFrame, step: str) -> None:
        """Poll each scanner's directory, then apply one batch of control rows, which may be empty."""
        if self._scanners.steps.has(step):
            return
        prev_state = self._scanners.read(step)
        with workspace(self._out.spark) as scratch:
            new_controls, control_count = save_with_metrics(
                self._assessed(controls, prev_state), "count(*)"
            )
            spans = (
                new_controls.where("status = 'switched'")
                .withColumn("mark", F.lit(0).cast("long"))
                .select(_SPAN_COLUMNS)
            )
            if prev_state is not None:
                spans = spans.unionByName(
                    prev_state.where("dir_path IS NOT NULL").select(_SPAN_COLUMNS)
                )
            files = (
                self._due.get(step) if self._due.has(step) else self._new_files(spans)
            )
            if prev_state is not None and not control_count and files.isEmpty():
                return
            files = self._due.put(step, lambda: files)
            self._deliver(files, spans, new_controls, scratch, step)
            self._scanners.overwrite(
                step,
                lambda: _update_scanner_state(prev_state, new_controls, spans, files),
            )
        self._scanners.tidy(step)
        self._due.discard_before(step)

    def lines(self) -> DataFrame | None:
        """Return the lines each scanner has read so far, with the ``control_id`` of the switch that led to them."""
        pieces = self._texts.read()
        return None if pieces is None else explode_lines(pieces).drop("lines_before")

    def _assessed(self, controls: DataFrame, prev_state: DataFrame | None) -> DataFrame:
        """Return new control rows with their ``status``, evaluated starting from each scanner's current directory."""
        if prev_state is None:
            return assess_ordered_controls(controls, self._catalog, self._home).result()
        joined = lookup_join(
            controls,
            prev_state.select("scanner_id", "seen"),
            ["scanner_id"],
            ["control_id"],
        )
        new_controls = joined.where(
            "seen IS NULL OR struct(sent_at, control_id) > seen"
        ).select(controls.columns)
        current_dirs = prev_state.where("dir_path IS NOT NULL").withColumnRenamed(
            "dir_path", "dir_name"
        )
        assessed = assess_ordered_controls(
            new_controls.unionByName(current_dirs, allowMissingColumns=True),
            self._catalog,
            self._home,
        )
        return assessed.result().join(current_dirs, "control_id", "left_anti")

    def _new_files(self, spans: DataFrame) -> DataFrame:
        listing = list_folders(
            spans.groupBy("dir_path").agg(F.min("mark").alias("mark")), self._source
        )
        return listing.where("NOT is_dir AND mtime_ms > mark").select(_FILE_COLUMNS)

    def _deliver(
        self,
        files: DataFrame,
        spans: DataFrame,
        controls: DataFrame,
        scratch: Folder,
        step: str,
    ) -> None:
        def fan_out_to_scanners(rows: DataFrame) -> DataFrame:
            joined = fan_out_join(rows, spans, ["dir_path"], ["file_path"])
            return joined.where("mtime_ms > mark").drop("mark", "sent_at", "dir_path")

        spark = self._out.spark
        texts, file_checksums = run_concurrently(
            spark,
            lambda: read_text(files, self._source, scratch),
            lambda: pinned(checksums(files, self._source)),
        )
        line_counts = texts.pieces.groupBy(_FILE_COLUMNS).agg(
            F.sum("line_count").alias("line_count")
        )
        run_concurrently(
            spark,
            lambda: self._texts.put(step, lambda: fan_out_to_scanners(texts.pieces)),
            lambda: self.deliveries.put(
                step,
                lambda: fan_out_to_scanners(
                    line_counts.join(file_checksums, _FILE_COLUMNS)
                ),
            ),
            lambda: self.skipped.put(step, lambda: texts.failures),
            lambda: self.ignored.put(
                step,
                lambda: controls.where("status != 'switched'").select(
                    *_SPAN_COLUMNS[:-1], "status"
                ),
            ),
        )

    def _poll(self, controls: DataFrame, step: str) -> float:
        started_at = time.time()
        self.follow(controls, step)
        return started_at

    def _has_begun(self, step: str) -> bool:
        return self._due.has(step)


def _update_scanner_state(
    prev_state: DataFrame | None,
    controls: DataFrame,
    spans: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Return each scanner's latest span, updated high-water mark and last ``seen`` control row."""
    candidates = controls.selectExpr(
        "scanner_id", "struct(sent_at, control_id) AS seen"
    )
    if prev_state is not None:
        candidates = candidates.unionByName(prev_state.select(candidates.columns))
    candidates = candidates.unionByName(
        spans.select("scanner_id", F.struct(*_SPAN_COLUMNS[1:]).alias("span")),
        allowMissingColumns=True,
    )
    latest = candidates.groupBy("scanner_id").agg(
        F.max("seen").alias("seen"), F.max("span").alias("span")
    )
    max_mtimes = files.groupBy("dir_path").agg(F.max("mtime_ms").alias("newest"))
    joined = lookup_join(
        latest.select("scanner_id", "seen", "span.*"),
        max_mtimes,
        ["dir_path"],
        ["scanner_id"],
    )
    return joined.withColumn("mark", F.greatest("mark", "newest")).select(
        *_SPAN_COLUMNS, "seen"
    )
