"""List directories on the executors. Unlike Spark's file sources, this includes hidden and empty files.

Directories can change, so every listing is eagerly materialized to keep it consistent across actions.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, pinned
from spoolway.functions.paths import base_name, to_directory_path
from spoolway.functions.times import timestamp, utc_now
from spoolway.schemas import CATALOG_SCHEMA
from spoolway.settings import WALK_ENTRIES
from spoolway.storage import CatalogEntry, Store
from spoolway.tasks import flat_map_rows, repartition_work, repartition_distinct

_METADATA_MISSING = "isnull(is_dir)"


def build_directory_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Return a DataFrame of distinct ``dir_path`` values. Input paths may be relative or have a trailing slash."""
    raw_paths = spark.range(1).select(F.explode(F.lit(list(paths))).alias("name"))
    return raw_paths.select(to_directory_path("name", "/").alias("dir_path")).distinct()


def require_directory(store: Store, dir_path: str) -> None:
    """Raise if ``dir_path`` is missing or is a file. Strict scans use this instead of treating it as empty."""
    entry = store.describe(dir_path and "/" + dir_path.strip("/"))
    if entry is None:
        raise FileNotFoundError(f"no directory {dir_path!r}")
    if not entry.is_dir:
        raise NotADirectoryError(f"{dir_path!r} is a file")


def _with_file_metadata(df: DataFrame, store: Store, keeps: Sequence[str]) -> DataFrame:
    """Fetch metadata for each ``file_path``, dropping rows whose path does not exist."""

    def fetch_metadata(path: str | None) -> Iterator[tuple]:
        return filter(None, [store.describe(path)])

    return pinned(
        flat_map_rows(df, fetch_metadata, ["file_path"], CATALOG_SCHEMA, keeps)
    )


def look_up_paths(paths: DataFrame, store: Store) -> DataFrame:
    """Return catalog entries for the existing paths in the single-column DataFrame ``paths``."""
    return _with_file_metadata(
        repartition_distinct(paths.toDF("file_path")), store, keeps=[]
    )


def list_folders(folders: DataFrame, store: Store) -> DataFrame:
    """Add the direct children of each row's ``dir_path`` as catalog columns. A missing folder is treated as empty.

    One task lists each folder. For very large folders, metadata lookups are distributed across tasks.
    """
    entry_limit = WALK_ENTRIES.get(folders.sparkSession)
    entries = flat_map_rows(
        repartition_work(folders, "dir_path"),
        lambda path: store.entries(path, entry_limit),
        ["dir_path"],
        CATALOG_SCHEMA,
    )
    entries, pending_count = save_with_metrics(
        entries, f"count_if({_METADATA_MISSING})"
    )
    if not pending_count:
        return entries
    pending_entries = repartition_work(entries.where(_METADATA_MISSING), "file_path")
    return entries.where(f"NOT {_METADATA_MISSING}").unionByName(
        _with_file_metadata(pending_entries, store, folders.columns)
    )


def poll_folders(folders: DataFrame, store: Store) -> DataFrame:
    """List folders using the poll log schema, with the current time as ``polled_at``."""
    return list_folders(
        folders.withColumn("polled_at", timestamp(utc_now())), store
    ).select(
        "dir_path",
        "polled_at",
        base_name("file_path").alias("entry_name"),
        "is_dir",
        "byte_length",
        "mtime_ms",
    )


def walk_store(spark: SparkSession, store: Store) -> DataFrame:
    """Recursively list everything under the root of a store as a catalog.

    Each task traverses until it exceeds the entry limit; entries without metadata and unvisited folders are then
    repartitioned for the next round. A small tree takes one job, and a large one quickly fans out across the cluster.
    """
    entry_limit = WALK_ENTRIES.get(spark)

    def walk_subtree(root_path: str) -> Iterator[CatalogEntry]:
        folder_queue = deque()
        entry_count = 0
        entries = filter(None, [store.describe(root_path)])
        while True:
            for entry in entries:
                entry_count += 1
                if entry.is_dir:
                    folder_queue.append(entry)
                else:
                    yield entry
            if not folder_queue or entry_count > entry_limit:
                break
            entries = store.entries(folder_queue[0].file_path, entry_limit)
            yield folder_queue.popleft()
        yield from (CatalogEntry(folder.file_path) for folder in folder_queue)

    levels = []
    frontier = spark.range(0, 1, 1, 1).selectExpr("'/' AS file_path")
    while True:
        listing, pending_count = save_with_metrics(
            flat_map_rows(frontier, walk_subtree, ["file_path"], CATALOG_SCHEMA, []),
            f"count_if({_METADATA_MISSING})",
        )
        levels.append(listing.where(f"NOT {_METADATA_MISSING} AND file_path != '/'"))
        if not pending_count:
            return reduce(DataFrame.unionByName, levels)
        frontier = repartition_work(listing.where(_METADATA_MISSING), "file_path")
