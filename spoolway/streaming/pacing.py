"""Generate a stream of numbered records at a fixed wall-clock rate."""

from __future__ import annotations

import math
import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spoolway.folders import Folder, save_with_metrics
from spoolway.functions.times import timestamp, utc_now
from spoolway.sources.generator import generate_records
from spoolway.streaming.steps import (
    BatchHandler,
    StepTables,
    await_condition,
    start,
    create_tick_stream,
)

_TICK_SECONDS = 0.1
_MILLISECOND = timedelta(milliseconds=1)


class RateLimitedGenerator:
    """Generates ``size_column`` records for each row of ``sizes``; see ``generate_records``.

    The stream starts ``init_delay`` seconds after the query, and record n is due n periods after that. Each batch
    contains all records that are due, with their release time as ``ts``. The schedule is preserved across restarts.
    """

    def __init__(
        self,
        sizes: DataFrame,
        size_column: str,
        out: Folder,
        *,
        period_ms: float,
        init_delay: float = 0.0,
    ):
        if not (0 <= period_ms < math.inf and 0 <= init_delay < math.inf):
            raise ValueError(
                "the period and the start delay must be finite and not negative"
            )
        self._sizes, min_size, max_size = save_with_metrics(
            sizes, f"min({size_column})", f"max({size_column})"
        )
        if (min_size or 0) < 0:
            raise ValueError("a row count must not be negative")
        self._size_column = size_column
        self._longest = max_size or 0
        self._out = out
        self._period_ms = period_ms
        self._init_delay = init_delay
        self._releases = StepTables(out.child("releases"))
        self._last: Row | None = None

    def run(self, handler: BatchHandler) -> datetime:
        """Pass all records to ``handler`` in batches, then stop the query and return the stream's start time."""
        start_time = time.monotonic() + self._init_delay

        def on_tick(_: DataFrame, step: str) -> None:
            if self._releases.has(step) or time.monotonic() >= start_time:
                self._release(handler, step)

        query = start(
            create_tick_stream(self._out.spark), on_tick, self._out, _TICK_SECONDS
        )
        try:
            await_condition(
                query,
                lambda: self._last is not None and self._last.until >= self._longest,
            )
        finally:
            query.stop()
        return self._last.started_at

    def _release(self, handler: BatchHandler, step: str) -> None:
        """Emit the records that are due. Their range is saved first so that a replay emits the same records."""
        if not self._releases.has(step):
            if self._last is None and (saved := self._releases.latest()) is not None:
                self._last = saved.first()
            now = utc_now()
            now -= timedelta(microseconds=now.microsecond % 1000)
            started_at, since = (
                (self._last.started_at, self._last.until) if self._last else (now, 0)
            )
            due_count = (
                (now - started_at) / _MILLISECOND // self._period_ms + 1
                if self._period_ms
                else math.inf
            )
            until = int(min(due_count, self._longest))
            if self._last and until <= since:
                return
            release_cols = (
                timestamp(started_at),
                timestamp(now),
                F.lit(since),
                F.lit(until),
            )
            one_row = self._out.spark.range(0, 1, 1, 1)
            self._releases.put(
                step,
                lambda: one_row.select(*release_cols).toDF(
                    "started_at", "ts", "since", "until"
                ),
            )
        release = self._releases.get(step).first()
        records = generate_records(
            self._sizes, self._size_column, range(release.since, release.until)
        )
        handler(records.withColumn("ts", timestamp(release.ts)), step)
        self._last = release
        self._releases.discard_before(step)
