"""Replay recorded data: a table as a stream, as in a backfill, or file versions into real directories."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, Scratch
from spoolway.functions.paths import child
from spoolway.functions.times import epoch_micros
from spoolway.operators.ordering import assign_range_bucket
from spoolway.sources.snapshots import restore_snapshot
from spoolway.streaming.steps import BatchHandler, start
from spoolway.tasks import flat_map_rows, run_for_effect, repartition_work


class TableReplay(Scratch):
    """Replays a table's rows unchanged, in chunks, through a file ``stream`` with the same schema.

    Chunks are ordered by ``position``. They are roughly equal in size unless ``bounds`` gives their exclusive
    upper bounds. Duplicate rows are delivered one chunk after the original to simulate a producer
    that retries.
    """

    def __init__(
        self,
        table: DataFrame,
        position: Column,
        portions: int = 3,
        bounds: Sequence[int] | None = None,
    ):
        super().__init__(table.sparkSession)
        self._table = table
        self._position = position
        self._bounds = bounds
        self._portions = portions if bounds is None else len(bounds) + 1
        self.store.make_dir("/inbox")
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{self.uri}/inbox")

    def deliver(self, chunk_id: int) -> bool:
        """Deliver one chunk to the stream. Return False if it has no rows."""
        if self.locate("waiting") is None:
            self.save("waiting", self._portioned(), ["portion"])
        if has_rows := self.store.exists(f"/waiting/portion={chunk_id}"):
            self.rename(f"waiting/portion={chunk_id}", f"inbox/{chunk_id}")
        return has_rows

    def deliveries(self) -> Iterator[int]:
        """Deliver one chunk per iteration and yield its ID. An empty table is delivered as one empty chunk."""
        chunk_id = None
        for chunk_id in filter(self.deliver, range(self._portions)):
            yield chunk_id
        if chunk_id is None:
            self.save("nothing", self._table)
            self.rename("nothing", "inbox/0")
            yield 0

    def _portioned(self) -> DataFrame:
        if self._bounds is None:
            bucket = assign_range_bucket(self._table, self._position, self._portions)
        else:
            bucket = sum(
                ((self._position >= bound).cast("int") for bound in self._bounds),
                F.lit(0),
            )
        row_counts = self._table.groupBy(self._table.columns).agg(
            F.count("*").alias("_copies")
        )
        copies = row_counts.withColumn(
            "_copy", F.expr("explode(sequence(1L, _copies))")
        )
        chunk_id = F.least(
            bucket + (F.col("_copy") > 1).cast("int"), F.lit(self._portions - 1)
        )
        return copies.select(*self._table.columns, chunk_id.alias("portion"))


def replay_table(
    table: DataFrame,
    position: Column,
    handler: BatchHandler,
    out: Folder,
    portions: int = 3,
) -> None:
    """Process a table as a stream ordered by ``position``.

    The query runs until it has caught up and then stops, like a scheduled incremental job. Each subsequent
    chunk restarts it from its checkpoint in ``out``.
    """
    with TableReplay(table, position, portions) as replay:
        for _ in replay.deliveries():
            start(replay.stream, handler, out).awaitTermination()


class FolderSimulator(Scratch):
    """Applies a table of file versions to real, initially empty ``folders`` in the ``files`` store.

    ``moments`` holds the change timestamps in epoch microseconds.
    """

    def __init__(self, versions: DataFrame):
        super().__init__(versions.sparkSession)
        self._versions = versions
        self.moments = sorted(
            micros
            for (micros,) in versions.select(epoch_micros("changed_at"))
            .distinct()
            .collect()
        )
        self.folders = self.save("folders", versions.select("dir_path").distinct())
        restore_snapshot(
            self.folders.selectExpr("dir_path AS file_path", "true AS is_dir"),
            self.files,
        )

    def play(self, changed_at_micros: int) -> None:
        """Apply the changes recorded at the given timestamp. A version with null content deletes its file."""
        store, remove = self.files, self.file_remover()

        def apply_change(
            path: str, mtime_ms: int, content: bytes | None
        ) -> Iterator[tuple]:
            if content is None:
                remove("/files" + path)
            else:
                with store.publish(path, mtime_ms) as handle:
                    handle.write(content)
            yield (True,)

        versions = self._versions.where(epoch_micros("changed_at") == changed_at_micros)
        versions = repartition_work(
            versions.withColumn("file_path", child("dir_path", "entry_name")),
            "file_path",
        )
        latest = versions.groupBy("file_path").agg(
            F.expr("max_by(struct(mtime_ms, file_bytes), version_id) AS newest")
        )
        changes = latest.select("file_path", "newest.*")
        run_for_effect(
            flat_map_rows(
                changes, apply_change, changes.columns, "changed boolean", keeps=[]
            )
        )
