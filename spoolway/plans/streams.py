"""Plans that run the streaming operators on a replayed input table.

The table is replayed in three increments. The query stops after each one and restarts from its
checkpoint, so open files and cursors are recovered just as they would be after a crash.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import Folder
from spoolway.functions.paths import to_absolute_path
from spoolway.functions.times import epoch_micros
from spoolway.operators.copying import Site
from spoolway.operators.deployed_sinks import DeployedSinks
from spoolway.operators.metrics import compute_hourly_copy_counters
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sinks import FileSink
from spoolway.plans import sinks
from spoolway.plans.reading import LINE_TOTAL_COLUMNS
from spoolway.plans.recording import (
    FETCH_DIR,
    REMOTE_HOME,
    REMOTE_URI,
    TEXT_SUFFIXES,
    load_snapshot_files,
    filter_snapshot_by_paths,
    get_output_folder,
    load_remote_catalog,
)
from spoolway.sources.snapshots import restored
from spoolway.sources.tables import load_table
from spoolway.streaming.flows import FileCopyFlow, IngestFlow, ReadWriteFlow
from spoolway.streaming.replay import TableReplay, replay_table
from spoolway.streaming.scanners import PollScanner, ControlledPollScanner
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.steps import BatchHandler, start
from spoolway.streaming.upserts import UpsertTable
from spoolway.streaming.wall_clock import WallClockWriter


def _run_rolling_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None, sink: FileSink
) -> DataFrame:
    out = get_output_folder(spark, output_dir)
    writer = RollingWriter(sink, out)
    replay_table(
        load_table(spark, data_dir, "sink_tuples"), F.col("seq"), writer.write, out
    )
    return writer.finish()


def _replay_polls(
    spark: SparkSession, data_dir: str, handle: BatchHandler, out: Folder
) -> None:
    replay_table(
        load_table(spark, data_dir, "dir_listings"),
        epoch_micros("polled_at"),
        handle,
        out,
    )


def stream_roll_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll files every 100 rows; ``closed_by`` distinguishes full files from those closed at end of stream."""
    return _run_rolling_sink(spark, data_dir, output_dir, sinks.ROW_COUNT_SINK).select(
        *sinks.NUMBERED_FILE_COLUMNS, "closed_by"
    )


def stream_roll_bytes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll files at about 16 KiB, with the same file boundaries as a batch run."""
    return _run_rolling_sink(spark, data_dir, output_dir, sinks.BYTE_SIZE_SINK).select(
        *sinks.NUMBERED_FILE_COLUMNS, "closed_by"
    )


def stream_roll_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one file per window, even when a window spans micro-batches."""
    return _run_rolling_sink(spark, data_dir, output_dir, sinks.MARKER_SINK).select(
        *sinks.NUMBERED_FILE_COLUMNS, "closed_by"
    )


def stream_roll_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll files after one hour of event time, without dropping late rows."""
    sink = replace(sinks.TIME_SINK, template="output%FILENUM.txt")
    return _run_rolling_sink(spark, data_dir, output_dir, sink).select(
        *sinks.NUMBERED_FILE_COLUMNS, "opened_at"
    )


def stream_dynamic_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write files whose names come from the rows; rows without a file name go to ``quarantine``."""
    manifest = _run_rolling_sink(spark, data_dir, output_dir, sinks.DYNAMIC_NAME_SINK)
    return manifest.selectExpr(
        "sink_id", "file_num AS run_no", "file_name", *sinks.FILE_CONTENT_COLUMNS
    )


def stream_configured_sinks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all deployed sinks in one streaming query, each with its own configuration.

    Each batch reports sinks with invalid or missing configuration in ``rejected``. Their rows go to ``quarantine``.
    """
    sink = DeployedSinks(configs=load_table(spark, data_dir, "operator_configs"))
    return _run_rolling_sink(spark, data_dir, output_dir, sink).select(
        *sinks.NUMBERED_FILE_COLUMNS
    )


def stream_roll_wall_clock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seconds_per_file: float = 2.0,
) -> DataFrame:
    """Roll files on wall-clock time, so that an idle sink still flushes its rows.

    This query keeps running between increments, so file boundaries depend on processing speed. The
    final files are closed only by the timeout.
    """
    sink = FileSink(
        "output%FILENUM_%TIME.txt", RollPolicy(seconds_per_file=seconds_per_file)
    )
    wall_clock_writer = WallClockWriter(sink, get_output_folder(spark, output_dir))
    with TableReplay(
        load_table(spark, data_dir, "sink_tuples"), F.col("seq")
    ) as replay:
        increments = replay.deliveries()
        next(increments)
        query = wall_clock_writer.start(
            replay.stream, interval_seconds=seconds_per_file / 10
        )
        try:
            time.sleep(seconds_per_file)
            for _ in increments:
                time.sleep(seconds_per_file)
            wall_clock_writer.await_all_closed(query)
        finally:
            query.stop()
    return wall_clock_writer.writer.manifest().select(
        *sinks.NUMBERED_FILE_COLUMNS, "opened_at", "closed_at"
    )


def stream_scan_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan a stream of polls with a (time, name) cursor, emitting each file version exactly once."""
    out = get_output_folder(spark, output_dir)
    scanner = PollScanner(out)
    _replay_polls(spark, data_dir, scanner.scan, out)
    return scanner.emissions().drop("entry_name")


def stream_scan_switching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Switch scanner directories from a control stream, keeping each scanner's cursor across switches.

    After a switch, a scanner therefore emits only files newer than everything it has already emitted.
    """
    listings = load_table(spark, data_dir, "dir_listings")
    out = get_output_folder(spark, output_dir)
    scanner = ControlledPollScanner(
        listings, load_remote_catalog(spark, data_dir), REMOTE_HOME, out
    )
    replay_table(
        load_table(spark, data_dir, "scan_controls"),
        epoch_micros("sent_at"),
        scanner.follow,
        out,
    )
    return scanner.finish()


def stream_scan_read_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the main ingest flow into 100-line files; the cursor and open file are recovered together on restart."""
    out = get_output_folder(spark, output_dir)
    with restored(
        load_snapshot_files(spark, data_dir, "remote_files", *TEXT_SUFFIXES)
    ) as source:
        flow = IngestFlow(source, out, RollPolicy(rows_per_file=100))
        _replay_polls(spark, data_dir, flow.process, out)
    return flow.writer.finish().selectExpr(
        "dir_path", "file_num", "file_name", *LINE_TOTAL_COLUMNS
    )


def stream_scan_and_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy files found in a stream of polls to a local folder; return each file with its copy count."""
    out = get_output_folder(spark, output_dir)
    with restored(load_snapshot_files(spark, data_dir, "remote_files")) as source:
        flow = FileCopyFlow(
            Site(source, uri=REMOTE_URI), Site(out.files), FETCH_DIR, out
        )
        _replay_polls(spark, data_dir, flow.process, out)
    return flow.fetched_files()


def stream_relay_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the files named in a stream and write one numbered file per readable, non-empty input."""
    requests = load_table(spark, data_dir, "read_requests")
    out = get_output_folder(spark, output_dir)
    files = filter_snapshot_by_paths(
        load_table(spark, data_dir, "remote_files"),
        requests.select(to_absolute_path("file_name", REMOTE_HOME)),
    )
    with restored(files) as source:
        flow = ReadWriteFlow(source, out, REMOTE_HOME)
        replay_table(requests, F.col("request_id"), flow.process, out)
    return flow.manifests.read().selectExpr(
        "reader_id", "file_num", "request_id", "source_path", *LINE_TOTAL_COLUMNS
    )


def stream_copy_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert running hourly file, byte and error totals per copier into the ``counters`` table.

    Each row is counted exactly once, even if it is duplicated, out of order or arbitrarily late.
    """
    out = get_output_folder(spark, output_dir)
    counters = UpsertTable(out.child("counters"), ["copier_id", "hour_start"])
    with TableReplay(
        load_table(spark, data_dir, "transfer_log"), F.col("log_id")
    ) as replay:
        for _ in replay.deliveries():
            start(
                compute_hourly_copy_counters(replay.stream), counters.upsert, out
            ).awaitTermination()
    return counters.current()
