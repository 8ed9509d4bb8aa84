"""Processing-time file rolling: close each file a fixed number of seconds after it was opened."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spoolway.folders import Folder
from spoolway.functions.times import timestamp, utc_now
from spoolway.operators.sinks import FileSink
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.steps import await_condition, start, create_tick_stream


class WallClockWriter:
    """Timestamps rows with their micro-batch's processing time and rolls files based on that time.

    The input is unioned with a tick stream so that batches run even when no data arrives. A file is closed by
    the first batch that starts at least ``seconds_per_file`` after the batch that opened it.
    """

    def __init__(self, sink: FileSink, out: Folder):
        if not sink.policy.seconds_per_file:
            raise ValueError("the sink's policy must set seconds_per_file")
        self._lifetime = timedelta(seconds=sink.policy.seconds_per_file)
        self._out = out
        self._next_due: datetime | None = datetime.min
        self._batches_begun = self._batches_done = 0
        self.writer = RollingWriter(sink, out)

    def start(
        self, stream_df: DataFrame, interval_seconds: float = 1.0
    ) -> StreamingQuery:
        tick_df = create_tick_stream(self._out.spark).selectExpr("true AS _is_tick")
        return start(
            stream_df.unionByName(tick_df, allowMissingColumns=True),
            self._handle,
            self._out,
            interval_seconds,
        )

    def write(self, batch_df: DataFrame, step: str, now: datetime) -> None:
        """Write one possibly empty micro-batch at processing time ``now`` (a naive UTC datetime)."""
        is_due = self._next_due is not None and now >= self._next_due
        if not is_due and batch_df.isEmpty():
            return
        timestamped_df = batch_df.withColumn("ts", timestamp(now))
        self.writer.write(
            timestamped_df,
            step,
            expired=f"ts <= TIMESTAMP_NTZ '{now - self._lifetime}'",
        )
        min_opened_at = self.writer.states().agg(F.min("opened_at")).first()[0]
        self._next_due = (
            None if min_opened_at is None else min_opened_at + self._lifetime
        )

    def await_all_closed(self, query: StreamingQuery) -> None:
        """Block until all rows received so far are written and their files have expired and been closed."""
        # The next batch may have already planned its input, so wait for the one after it as well.
        required_batches = self._batches_begun + 2
        await_condition(
            query,
            lambda: self._batches_done >= required_batches and self._next_due is None,
        )

    def _handle(self, batch_df: DataFrame, step: str) -> None:
        self._batches_begun += 1
        self.write(batch_df.where("_is_tick IS NULL").drop("_is_tick"), step, utc_now())
        self._batches_done += 1
