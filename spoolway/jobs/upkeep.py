"""Storage maintenance jobs: archiving, compaction and file history tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, workspace
from spoolway.functions.paths import parent
from spoolway.operators.deadlines import compute_deadline_triggers
from spoolway.operators.inventory import merge_polls
from spoolway.operators.ordering import OrderedFrame, running_sum
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sinks import FileSink
from spoolway.operators.writer import (
    ShuffleStrategy,
    build_key_path,
    save_manifest,
    write_pieces,
)
from spoolway.schemas import DIR_LISTINGS_SCHEMA, require_columns
from spoolway.sources.blocks import (
    DEFAULT_BLOCK_SIZE,
    probe_files,
    read_blocks,
    read_ranges,
)
from spoolway.storage import Store
from spoolway.streaming.state import KeyedStateTable

# Number of raw bytes that count as one row when balancing partitions.
_BYTES_PER_ROW = 256


def archive_blocks(
    files: DataFrame,
    source: Store,
    out: Folder,
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    bytes_per_file: int = 16384,
) -> DataFrame:
    """Concatenate each directory's files block by block, oldest first, into archive files rolled by size."""
    sort_columns = ("mtime_ms", "file_path", "byte_offset")
    policy = RollPolicy(bytes_per_file=bytes_per_file)
    sink = FileSink(
        "output%FILENUM.bin",
        policy,
        key="dir_path",
        order=sort_columns,
        data_column="block_bytes",
        binary=True,
    )
    file_metadata = probe_files(
        files.select("file_path", "mtime_ms", parent("file_path").alias("dir_path")),
        source,
    )
    ranges = file_metadata.selectExpr(
        "dir_path",
        "mtime_ms",
        "file_path",
        "0L AS start",
        "file_length AS stop",
        "_version",
    )
    with workspace(out.spark) as scratch:
        blocks = scratch.save("blocks", read_blocks(ranges, source, block_size))
        ordered_blocks = OrderedFrame.of(
            blocks,
            ["dir_path"],
            sort_columns,
            weight=F.lit(1 + block_size // _BYTES_PER_ROW),
        )
        return sink.write(sink.with_payload(ordered_blocks), out)


def compact(
    files: DataFrame,
    out: Folder,
    *,
    smaller_than: int = 4096,
    target_bytes: int = 16384,
) -> DataFrame:
    """Compact each directory's small files, oldest first, into target files of at most ``target_bytes``.

    ``files`` must have file_path, mtime_ms and file_bytes columns. Returns the saved ``index``, which maps each
    source file to its target file, offset and size. Source files are not modified.
    """
    if not 0 < smaller_than <= target_bytes + 1:
        raise ValueError("every small file must fit into a target")
    small_files = (
        files.where(f"length(file_bytes) < {smaller_than}")
        .select(
            "file_path",
            "mtime_ms",
            F.expr("file_bytes AS data"),
            parent("file_path").alias("dir_path"),
        )
        .selectExpr(
            "*",
            "bigint(length(data)) AS size",
            f"1 + length(data) DIV {_BYTES_PER_ROW} AS weight",
        )
    )
    sort_columns = ["mtime_ms", "file_path"]
    target_key = ["dir_path", "target_no"]
    next_threshold_sql = f"through - size + {target_bytes + 1}"
    assignments = compute_deadline_triggers(
        OrderedFrame.of(
            small_files, ["dir_path"], sort_columns, weight=F.col("weight")
        ).running(through=running_sum("size")),
        reach=F.col("through"),
        renew=F.expr(next_threshold_sql),
        keep=["through", "size", "data"],
    ).result()
    assignments = assignments.selectExpr(
        "*", "trips - 1 AS target_no", f"{next_threshold_sql} - deadline AS byte_offset"
    )
    with workspace(out.spark) as scratch:
        members = scratch.save("members", assignments)
        path = build_key_path(
            "dir_path", F.expr("concat('compacted', target_no, '.bin')")
        )
        pieces = members.selectExpr(
            *target_key, *sort_columns, "1L AS row_count", "data"
        ).withColumn("path", path)
        manifest = save_manifest(
            out,
            write_pieces(
                pieces, out.files, target_key, sort_columns, ShuffleStrategy.SHUFFLE
            ),
        )
        index = members.selectExpr(
            "file_path", *target_key, "byte_offset", "size AS file_size"
        ).join(
            manifest.selectExpr(
                *target_key, "path AS target_path", "content_md5 AS target_md5"
            ),
            target_key,
        )
        return out.save("index", index)


def read_compacted(index: DataFrame, store: Store) -> DataFrame:
    """Return ``file_bytes`` for each file in an index from ``compact``, reading only the required byte ranges."""
    ranges = index.selectExpr(
        "file_path AS member",
        "target_path AS file_path",
        "byte_offset AS start",
        "byte_offset + file_size AS stop",
    )
    return read_ranges(ranges, store).selectExpr(
        "member AS file_path", "data AS file_bytes"
    )


def update_history(listings: DataFrame, out: Folder) -> DataFrame:
    """Merge polls into the stored file ``history`` table and return it; see ``inventory.merge_polls``.

    Only directories that appear in the polls are rewritten.
    """
    require_columns(listings, DIR_LISTINGS_SCHEMA, "poll log")
    history = KeyedStateTable(out.child("history"), ["dir_path"])
    step = f"{int(history.steps.latest_step() or 0) + 1:012d}"
    with workspace(out.spark):
        history.revise(
            step, lambda: merge_polls(history.around(listings, step), listings)
        )
    return history.read()
