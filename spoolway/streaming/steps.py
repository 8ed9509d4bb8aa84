"""Exactly-once micro-batch processing backed by ordinary tables.

Spark's keyed state sends all of a key's rows in a batch to one task, unsorted. The operators here instead
run the batch operators, including their hot-key handling, inside ``foreachBatch`` and store state and output
as one table per *step*. Each table is written at most once, so a batch that Spark replays after a crash
reuses its completed tables and computes only the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spoolway.folders import Folder, workspace

BatchHandler = Callable[[DataFrame, str], object]


def step_after(step: str) -> str:
    """Return a step ID that sorts between ``step`` and the next batch, for end-of-stream work."""
    return step.removesuffix("-end") + "-end"


class StepTables:
    """A series of write-once tables, one per step."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def has(self, step: str) -> bool:
        return self._folder.locate(step) is not None

    def get(self, step: str) -> DataFrame | None:
        return self._folder.load(step)

    def put(self, step: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the step's table, building and saving it unless a previous attempt already did."""
        return self._folder.save_once(step, build_df)

    def latest_step(self, before: str | None = None) -> str | None:
        """Return the latest step with a complete table, optionally limited to steps earlier than ``before``."""
        return next(filter(self.has, reversed(self._begun("", before))), None)

    def latest(self, before: str | None = None) -> DataFrame | None:
        """Return the table for ``latest_step``."""
        step = self.latest_step(before)
        return None if step is None else self._folder.load(step)

    def read(self, since: str = "", before: str | None = None) -> DataFrame | None:
        """Return the rows of all steps from ``since`` (inclusive) to ``before`` (exclusive)."""
        return self._folder.load(*self._begun(since, before))

    def discard_before(self, step: str) -> None:
        """Delete the tables this instance wrote before ``step``. Tables from previous runs are retained."""
        self.discard(lambda saved_step: saved_step < step)

    def discard(self, is_obsolete: Callable[[str], bool]) -> None:
        self._folder.discard(is_obsolete)

    def _begun(self, since: str, before: str | None) -> list[str]:
        steps = {
            entry.file_path[1:].partition(".")[0]
            for entry in self._folder.store.entries("/")
            if entry.is_dir
        }
        return sorted(
            step
            for step in steps
            if since <= step and (before is None or step < before)
        )


def start(
    stream: DataFrame,
    handler: BatchHandler,
    out: Folder,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, step)`` per micro-batch, resuming from the checkpoint in ``out``.

    With an interval, the query runs until stopped. Otherwise it terminates after processing all available input.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(out.spark):
            handler(batch, f"{batch_id:012d}")

    writer = stream.writeStream.foreachBatch(on_batch).outputMode("update")
    writer = writer.option("checkpointLocation", f"{out.uri}/checkpoint")
    if interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{int(interval_seconds * 1000)} milliseconds"
    ).start()


def stop_before_commit(stream: DataFrame, handler: BatchHandler, out: Folder) -> None:
    """Call ``handler`` for the next batch, then stop the query before it commits so that a restart replays it."""
    results = []

    def handle_and_stop(batch: DataFrame, step: str) -> None:
        results.append(handler(batch, step))
        raise InterruptedError("the query was stopped inside a batch")

    try:
        start(stream, handle_and_stop, out).awaitTermination()
    except StreamingQueryException:
        if not results:
            raise


def await_condition(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until ``condition`` is true; raise if the query fails or terminates first."""
    while not condition():
        if query.awaitTermination(0.05):
            raise RuntimeError("the streaming query has ended")


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per trigger, for work driven by time rather than by incoming data."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
