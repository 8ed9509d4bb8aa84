"""Shared storage folders for job tables and files.

A run only deletes data that it created. Saving a table again therefore writes a new generation alongside
the old one (``manifest``, ``manifest.2``, ...), and readers use the latest complete generation.
"""

from __future__ import annotations

import atexit
import json
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cached_property, partial
from itertools import count
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoolway.settings import REMOVE_ENTRIES, is_small
from spoolway.storage import Store, open_store
from spoolway.tasks import flat_map_rows, repartition_work

# Written last, so it also serves as the commit marker for a generation.
_SCHEMA_FILE = "_schema.json"
_OBSERVATION_POLLS = 100
_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_workspace_uri: ContextVar[str | None] = ContextVar("workspace_uri", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="spoolway-"))
    return sc.getCheckpointDir()


def new_intermediate_uri(spark: SparkSession, label: str) -> str:
    """Return a unique URI in the active ``workspace`` or, if there is none, one that is cleaned up at exit."""
    active_workspace_uri = _workspace_uri.get()
    uri = Folder(
        spark, _unique_uri(active_workspace_uri or get_shared_root(spark), label)
    ).uri
    if active_workspace_uri is None:
        atexit.register(_remove_temp_dir, uri)
    return uri


def pinned(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size. It is
    deleted when the active ``workspace`` closes, or at process exit if there is none.
    """
    return _materialize_parquet(
        frame, new_intermediate_uri(frame.sparkSession, "table")
    )


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and clean up its intermediate tables."""
    uri = new_intermediate_uri(spark, "table")
    with workspace(spark, tables_only=True):
        return _materialize_parquet(build(), uri)


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing it is cheaper."""
    return frame if is_small(frame) else pinned(frame)


def save_with_metrics(
    frame: DataFrame, *aggregates: str, save: Callable[[DataFrame], DataFrame] = pinned
) -> tuple:
    """Save a DataFrame and return the saved table, followed by the values of the given SQL aggregates.

    The metrics are observed during the write and delivered as a listener event, which a busy application may
    drop. After a short timeout, they are computed from the saved table instead.
    """
    metric_exprs = [F.expr(aggregate) for aggregate in aggregates]
    observation = Observation()
    saved_df = save(frame.observe(observation, *metric_exprs))
    for _ in range(_OBSERVATION_POLLS):
        if observation._jo.future().isCompleted() and observation.get:
            return saved_df, *observation.get.values()
        time.sleep(0.005)
    return saved_df, *saved_df.agg(*metric_exprs).first()


@contextmanager
def workspace(spark: SparkSession, *, tables_only: bool = False) -> Iterator[Scratch]:
    """Yield a scratch folder that also holds the block's intermediate data. Results must be saved elsewhere."""
    with Scratch(spark, tables_only=tables_only) as scratch:
        token = _workspace_uri.set(scratch.uri)
        try:
            yield scratch
        finally:
            _workspace_uri.reset(token)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class Folder:
    """A folder of tables, accessed through Spark, and plain files, accessed by tasks through ``store``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = (
            uri.rstrip("/")
            if ":/" in uri
            else _resolve_hadoop_path(spark, uri)[1].toString()
        )
        self._saved: dict[str, str] = {}

    @staticmethod
    def fresh(spark: SparkSession, label: str) -> Folder:
        """Return a uniquely named folder under the shared root."""
        return Folder(spark, _unique_uri(get_shared_root(spark), label))

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    @cached_property
    def store(self) -> Store:
        return open_store(self.uri)

    @property
    def files(self) -> Store:
        """The store for a job's output files, located alongside its tables."""
        return self.child("files").store

    def save(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``frame`` as a new generation of a Parquet table and return the saved table."""
        uri = self._write(
            name, frame.schema, frame.write.format("parquet"), partition_by
        )
        return self.spark.read.schema(frame.schema).parquet(uri)

    def save_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load a table if a previous attempt saved it; otherwise build, save and return it."""
        existing_df = self.load(name)
        return self.save(name, build()) if existing_df is None else existing_df

    def save_csv(self, name: str, frame: DataFrame) -> None:
        """Write ``frame`` as a new generation of a CSV dataset."""
        self._write(
            name, frame.schema, frame.write.format("csv").options(**_CSV_OPTIONS)
        )

    def locate(self, name: str) -> str | None:
        """Return the folder name of a table's latest complete generation, or None."""
        generations = reversed(self._generations(name)[:-1])
        return next(
            (gen for gen in generations if self.store.exists(f"/{gen}/{_SCHEMA_FILE}")),
            None,
        )

    def load(self, *names: str) -> DataFrame | None:
        """Read same-schema Parquet tables as one DataFrame, or return None if none has a complete generation."""
        generations = list(filter(None, map(self.locate, names)))
        if not generations:
            return None
        with self.store.open(f"/{generations[0]}/{_SCHEMA_FILE}") as handle:
            schema = StructType.fromJson(json.loads(handle.read()))
        return self.spark.read.schema(schema).parquet(
            *(f"{self.uri}/{gen}" for gen in generations)
        )

    def discard(self, is_obsolete: Callable[[str], bool]) -> None:
        """Delete obsolete tables. Only tables saved by this instance are affected."""
        for name in list(filter(is_obsolete, self._saved)):
            open_store(self._saved.pop(name))._remove_root()

    def _write(
        self,
        name: str,
        schema: StructType,
        writer: DataFrameWriter,
        partition_by: Sequence[str] = (),
    ) -> str:
        generation = self._generations(name)[-1]
        uri = f"{self.uri}/{generation}"
        writer.save(uri, mode="errorifexists", partitionBy=list(partition_by) or None)
        with self.store.publish(f"/{generation}/{_SCHEMA_FILE}") as handle:
            handle.write(schema.json().encode())
        self._saved[name] = uri
        return uri

    def _generations(self, name: str) -> list[str]:
        """Return the folder names of the table's existing generations, followed by the next available name."""
        names = [name]
        for generation_num in count(2):
            if not self.store.exists("/" + names[-1]):
                return names
            names.append(f"{name}.{generation_num}")


class Scratch(Folder):
    """A temporary folder under the shared root, deleted when its ``with`` block exits.

    Large cleanups run as Spark tasks. ``tables_only`` skips these, since tables have few files for their size.
    """

    def __init__(self, spark: SparkSession, *, tables_only: bool = False):
        super().__init__(spark, _unique_uri(get_shared_root(spark), "scratch"))
        self._tables_only = tables_only
        self.store.make_dir("/")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            # After an error the session may be unable to run jobs.
            if exc_type is None and not self._tables_only:
                self._clear()
        finally:
            _remove_temp_dir(self.uri)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table or subfolder within this folder."""
        file_system, source = _resolve_hadoop_path(self.spark, f"{self.uri}/{name}")
        if not file_system.rename(
            source, _resolve_hadoop_path(self.spark, f"{self.uri}/{new_name}")[1]
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.uri}")

    def file_remover(self) -> Callable[[str], None]:
        """Return a function that tasks can call to delete files this run wrote to the folder."""
        store = self.store

        def remove_file(path: str) -> None:
            if ".." in path.split("/"):
                raise ValueError(f"{path} leads out of the scratch folder")
            with suppress(FileNotFoundError, NotADirectoryError):
                store._remove_file("/" + path.lstrip("/"))

        return remove_file

    def _clear(self) -> None:
        """Delete one batch on the driver. If files remain, each task deletes a batch and defers the rest to the next job."""
        store = self.store
        batch_size = REMOVE_ENTRIES.get(self.spark)
        if next(store._remove_share("/", batch_size), None) is None:
            return

        def remove_batch(path: str) -> Iterator[tuple]:
            return (
                (remaining_path,)
                for remaining_path in store._remove_share(path, batch_size)
            )

        queue_folder = Folder.fresh(self.spark, "leftovers")
        paths_df = self.spark.range(0, 1, 1, 1).selectExpr("'/' AS path")
        pending_count = 1
        try:
            while pending_count:
                remaining_df = flat_map_rows(
                    repartition_work(paths_df, "path"),
                    remove_batch,
                    ["path"],
                    "path string",
                    keeps=[],
                )
                paths_df, pending_count = save_with_metrics(
                    remaining_df, "count(*)", save=partial(queue_folder.save, "paths")
                )
        finally:
            _remove_temp_dir(queue_folder.uri)


def _materialize_parquet(frame: DataFrame, uri: str) -> DataFrame:
    frame.write.parquet(uri)
    return frame.sparkSession.read.schema(frame.schema).parquet(uri)


def _remove_temp_dir(uri: str) -> None:
    """Delete a folder whose URI this run generated with ``_unique_uri``."""
    with suppress(OSError):
        open_store(uri)._remove_root()


def _unique_uri(root: str, label: str) -> str:
    return f"{root.rstrip('/')}/spoolway/{label}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and fully qualified path that Spark would use for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
