"""Jobs that read files by path: in full, on request, from a checkpoint, or by tailing.

Jobs that return lines store the text in the ``text`` table of their output folder. The
``text/status=skipped`` partition logs files that could not be opened or have an unsupported charset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, run_concurrently, workspace
from spoolway.functions.paths import child
from spoolway.jobs.ingest import number_lines, write_text
from spoolway.operators.deployments import resolve_read_requests
from spoolway.operators.ordering import OrderedFrame, preceding_max
from spoolway.schemas import (
    DIR_LISTINGS_SCHEMA,
    READ_CHECKPOINTS_SCHEMA,
    READ_REQUESTS_SCHEMA,
    require_columns,
)
from spoolway.sources.blocks import (
    DEFAULT_BLOCK_SIZE,
    probe_files,
    read_blocks,
    read_ranges,
)
from spoolway.sources.text import explode_lines, read_text
from spoolway.storage import Store

_EOF_MARKER_POSITION = 1 << 61


def export_text(files: DataFrame, source: Store, out: Folder) -> DataFrame:
    """Return the numbered lines of UTF-8 files, and write each file's lines to its path under ``files/``."""
    read_result = read_text(files.select("file_path"), source, out)
    write_text(read_result.pieces, out, "file_path", None)
    return read_result.lines()


def decode_lines(files: DataFrame, source: Store, out: Folder) -> DataFrame:
    """Decode each file using its ``charset_name`` and return the numbered lines."""
    return read_text(
        files.select("file_path", "charset_name"), source, out, charset="charset_name"
    ).lines()


def transcode(files: DataFrame, source: Store, out: Folder) -> DataFrame:
    """Transcode files from their ``charset_name`` to UTF-8 with LF endings under ``files/``; return the manifest."""
    with workspace(out.spark) as scratch:
        read_result = read_text(
            files.select("file_path", "charset_name"),
            source,
            scratch,
            charset="charset_name",
        )
        manifest, _ = run_concurrently(
            out.spark,
            lambda: write_text(read_result.pieces, out, "file_path", None),
            lambda: out.save("skipped", read_result.failures),
        )
    return manifest


def read_requested(
    requests: DataFrame, source: Store, out: Folder, *, home: str
) -> DataFrame:
    """Return the lines of each reader's requested files, with an EOF marker after each file."""
    require_columns(requests, READ_REQUESTS_SCHEMA, "read requests")
    pieces = read_text(resolve_read_requests(requests, home), source, out).pieces
    eof_markers = pieces.where("lines_before = 0").withColumns(
        {
            "lines_before": F.lit(_EOF_MARKER_POSITION),
            "line_count": F.lit(1),
            "text": F.lit("\n"),
        }
    )
    lines = number_lines(pieces.unionByName(eof_markers), "reader_id", ["request_id"])
    flagged_lines = lines.withColumn(
        "is_marker", F.col("lines_before") == _EOF_MARKER_POSITION
    )
    return flagged_lines.withColumn(
        "line_text", F.expr("IF(is_marker, NULL, line_text)")
    )


def _get_latest_checkpoints(checkpoints: DataFrame, is_binary: bool) -> DataFrame:
    require_columns(checkpoints, READ_CHECKPOINTS_SCHEMA, "read checkpoints")
    latest_checkpoint = F.expr(
        "max(struct(checkpoint_id, file_path, is_binary, lines_done, bytes_done)) AS newest"
    )
    readers = (
        checkpoints.groupBy("reader_id")
        .agg(latest_checkpoint)
        .select("reader_id", "newest.*")
    )
    return readers.where(f"is_binary = {is_binary}")


def resume_lines(checkpoints: DataFrame, source: Store, out: Folder) -> DataFrame:
    """Return the lines after each text reader's latest checkpoint, and save the new ``positions``."""
    readers = _get_latest_checkpoints(checkpoints, is_binary=False).select(
        "reader_id", "file_path", "lines_done"
    )
    pieces = read_text(readers, source, out, skip_lines="lines_done").pieces
    end_position = F.expr(
        "max(greatest(lines_done, lines_before + line_count)) AS lines_done"
    )
    out.save("positions", pieces.groupBy("reader_id", "file_path").agg(end_position))
    return explode_lines(pieces)


def resume_blocks(
    checkpoints: DataFrame,
    source: Store,
    out: Folder,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return the blocks after each binary reader's latest checkpoint, without reading earlier bytes.

    ``positions`` records each reader's new offset, or the ``problem`` with its file.
    """
    readers = _get_latest_checkpoints(checkpoints, is_binary=True)
    file_metadata = probe_files(
        readers.selectExpr(
            "reader_id", "file_path", "greatest(bytes_done, 0) AS start"
        ),
        source,
    )
    positions = out.save(
        "positions",
        file_metadata.selectExpr("*", "greatest(start, file_length) AS bytes_done"),
    )
    ranges = positions.selectExpr(
        "reader_id", "file_path", "start", "file_length AS stop", "_version"
    )
    return read_blocks(ranges, source, block_size)


def tail_files(listings: DataFrame, source: Store, out: Folder) -> DataFrame:
    """For each poll, return the bytes appended to each file since it was last read.

    ``positions`` stores each file's read offset; the next run with the same ``out`` resumes from it.
    Offsets are committed after the data is saved, so an interrupted run loses no data.
    """
    require_columns(listings, DIR_LISTINGS_SCHEMA, "poll log")
    sizes = (
        listings.where("NOT is_dir AND byte_length > 0")
        .groupBy(child("dir_path", "entry_name").alias("file_path"), "byte_length")
        .agg(F.expr("min(polled_at) AS polled_at"))
    )
    tracked_files = sizes.selectExpr("file_path", "byte_length", "0L AS position")
    if (saved_positions := out.load("positions")) is not None:
        tracked_files = tracked_files.unionByName(
            saved_positions.selectExpr("file_path", "0L AS byte_length", "position")
        )
    files = tracked_files.groupBy("file_path").agg(
        F.expr("max(byte_length) AS listed"), F.expr("max(position) AS resumed_at")
    )
    end_position_sql = (
        "greatest(resumed_at, least(listed, coalesce(file_length, 0))) AS position"
    )
    with workspace(out.spark) as scratch:
        positions = scratch.save(
            "positions", probe_files(files, source).selectExpr("*", end_position_sql)
        )
        growing_files = sizes.join(
            positions.where("position > resumed_at"), "file_path"
        )
        ranges = (
            OrderedFrame.of(growing_files, ["file_path"], ["polled_at"], pin=True)
            .with_columns(stop="least(byte_length, position)")
            .running(start=preceding_max("stop"))
            .with_columns(start="greatest(start, resumed_at)")
            .where("start < stop")
            .rows.select("file_path", "polled_at", "start", "stop")
        )
        appended = out.save(
            "appended",
            read_ranges(ranges, source).withColumnRenamed("data", "new_bytes"),
        )
        out.save("positions", positions.select("file_path", "position", "problem"))
    return appended
