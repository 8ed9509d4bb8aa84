"""Batch jobs that checkpoint at every poll or marker and can resume from any checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, run_concurrently, workspace
from spoolway.operators.scanning import build_poll_checkpoints, scan
from spoolway.operators.sink_state import filter_unprocessed_rows, compute_marker_states
from spoolway.operators.sinks import FileSink
from spoolway.operators.writer import build_key_path, save_manifest
from spoolway.schemas import DIR_LISTINGS_SCHEMA, require_columns
from spoolway.settings import PIECE_BYTES
from spoolway.sources.blocks import read_ranges


def scan_with_checkpoints(
    listings: DataFrame, out: Folder, resume_from: DataFrame | None = None
) -> DataFrame:
    """Scan a poll log, save the ``emissions`` and per-poll ``checkpoints``, and return the checkpoints.

    Pass saved checkpoints as ``resume_from`` to resume each directory after its latest checkpoint, if it has one.
    """
    require_columns(listings, DIR_LISTINGS_SCHEMA, "poll log")
    polls = listings.select("dir_path", "polled_at").distinct()
    cursors = None
    with workspace(out.spark) as scratch:
        if resume_from is not None:
            latest_cursor = F.expr(
                "max(struct(polled_at AS done_at, last_mtime_ms, last_name, emitted)) AS newest"
            )
            cursors = scratch.save(
                "cursors", resume_from.groupBy("dir_path").agg(latest_cursor)
            ).select("*", "newest.*")
            polls = polls.join(cursors, "dir_path", "left").where(
                "done_at IS NULL OR polled_at > done_at"
            )
        emissions = out.save("emissions", scan(listings, cursors=cursors))
        return out.save(
            "checkpoints", build_poll_checkpoints(polls, emissions, cursors)
        )


def write_with_checkpoints(
    df: DataFrame, sink: FileSink, out: Folder, resume_from: DataFrame | None = None
) -> DataFrame:
    """Write a stream, checkpointing the sink state at every marker, and return the saved checkpoints.

    Pass saved checkpoints as ``resume_from`` to resume each key from its latest state. The file open at that
    point is truncated to its checkpointed size before appending, so rows written later are not duplicated.
    """
    if sink.gzip_level is not None or [
        dict(df.dtypes).get(name) for name in sink.order
    ] != ["bigint"]:
        raise ValueError(
            "this needs plain files in the order of one bigint column; use the streaming writer"
        )
    with workspace(out.spark) as scratch:
        states = (
            None
            if resume_from is None
            else scratch.save("states", _get_latest_states(resume_from, sink.key))
        )
        stream = sink.stream(
            df if states is None else filter_unprocessed_rows(df, states, sink),
            keep_markers=True,
        )
        stream = stream.with_columns(marker=f"IF(is_marker, {sink.order[0]}, NULL)")
        pieces = sink.pieces(stream, split_by=["marker"]).selectExpr(
            "* EXCEPT (marker)", "true AS is_new"
        )
        if states is not None:
            pieces = pieces.unionByName(
                _restore_open_files(states, sink, out), allowMissingColumns=True
            )
        pieces = scratch.save("pieces", pieces)
        marker_states = compute_marker_states(
            pieces.where("is_new"), states, sink
        ).withColumn("ts", F.col("opened_at"))
        new_checkpoints = marker_states.withColumn(
            "file_name", F.when(F.expr("open_rows > 0"), sink.file_name())
        ).drop("ts")
        checkpoints, _ = run_concurrently(
            out.spark,
            lambda: scratch.save("checkpoints", new_checkpoints),
            lambda: save_manifest(
                out, sink.write_pieces(pieces.drop("is_new"), out.files)
            ),
        )
        # Commit checkpoints only after the data they reference has been written.
        return out.save("checkpoints", checkpoints)


def _get_latest_states(checkpoints: DataFrame, key: str) -> DataFrame:
    latest_state = F.max_by(
        F.struct(*(name for name in checkpoints.columns if name != key)), "position"
    )
    return (
        checkpoints.groupBy(key).agg(latest_state.alias("state")).select(key, "state.*")
    )


def _restore_open_files(states: DataFrame, sink: FileSink, out: Folder) -> DataFrame:
    """Read each open file up to its checkpointed size, as pieces that sort before all new rows."""
    bytes_written_sql = "open_size - open_rows" if sink.binary else "open_size"
    ranges = states.where("open_rows > 0").selectExpr(
        "*", "0L AS start", f"{bytes_written_sql} AS stop"
    )
    ranges = ranges.withColumn("file_path", build_key_path(sink.key, "file_name"))
    return read_ranges(ranges, out.files, PIECE_BYTES.get(out.spark)).selectExpr(
        sink.key,
        "file_num",
        f"position - open_size + byte_offset AS {sink.order[0]}",
        "opened_at AS ts",
        "byte_offset = 0 AS opens",
        "IF(byte_offset = 0, open_rows, 0) AS row_count",
        "data",
        *(("raw_name", "numbered_names") if sink.name_column else ()),
    )
