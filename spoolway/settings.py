"""Tuning settings that control how work is partitioned. None of them affects results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Hot key detection is skipped for inputs below this stored size, since any key fits in one task.
SMALL_INPUT_BYTES = Setting("spark.spoolway.smallInputBytes", 8 << 20)
# Bounds on the number of rows per key that one task processes.
MIN_CHUNK_ROWS = Setting("spark.spoolway.minChunkRows", 100_000)
MAX_CHUNK_ROWS = Setting("spark.spoolway.maxChunkRows", 4_000_000)
# File content is processed in chunks of about this size.
PIECE_BYTES = Setting("spark.spoolway.pieceBytes", 1 << 20)
# Files larger than this are split across multiple read tasks.
SPLIT_BYTES = Setting("spark.spoolway.splitBytes", 32 << 20)
# After this many entries, a listing task defers remaining metadata lookups and subfolders to other tasks.
WALK_ENTRIES = Setting("spark.spoolway.walkEntries", 10_000)
# After this many entries, scratch folder cleanup defers the remaining deletes to other tasks.
REMOVE_ENTRIES = Setting("spark.spoolway.removeEntries", 5_000)
# Number of requests from one group of dependent copies that are processed in memory at a time.
FOLD_REQUESTS = Setting("spark.spoolway.foldRequests", 200_000)

_MAX_TASK_BYTES = 512 << 20
_UNKNOWN_BYTES = (1 << 63) - 1


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Estimate the total size of the distinct tables that ``df`` reads, without running a job; None if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        table.semanticHash(): table for table in map(leaves.apply, range(leaves.size()))
    }
    size = sum(int(table.stats().sizeInBytes()) for table in tables.values())
    return size if size < _UNKNOWN_BYTES else None


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is known and below ``SMALL_INPUT_BYTES``."""
    size = estimate_input_bytes(df)
    return size is not None and size < SMALL_INPUT_BYTES.get(df.sparkSession)


def estimate_rows_per_task(df: DataFrame, total_rows: int) -> int:
    """Return the target row count per task: an even split within the configured bounds, reduced for wide rows."""
    spark = df.sparkSession
    even_split_rows = total_rows // (4 * spark.sparkContext.defaultParallelism)
    target_rows = max(
        MIN_CHUNK_ROWS.get(spark), min(even_split_rows, MAX_CHUNK_ROWS.get(spark))
    )
    max_rows_by_size = total_rows * _MAX_TASK_BYTES // (estimate_input_bytes(df) or 1)
    return min(target_rows, max(max_rows_by_size, 1))
