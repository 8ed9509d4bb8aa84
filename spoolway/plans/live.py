"""Streaming plans driven by live directory changes or wall-clock time.

Recorded file versions are replayed into real directories in timestamp order. The job discovers them only by polling,
and is stopped halfway through and restarted from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import Folder, save_with_metrics, workspace
from spoolway.functions.records import PERSON
from spoolway.functions.times import epoch_micros, timestamp
from spoolway.jobs.ingest import TEXT_FILE_PATTERN
from spoolway.jobs.sinks import bucket_name
from spoolway.operators.copying import Site
from spoolway.operators.ordering import mark_last
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sinks import FileSink
from spoolway.plans.reading import LINE_TOTAL_COLUMNS
from spoolway.plans.recording import (
    FETCH_DIR,
    REMOTE_HOME,
    REMOTE_URI,
    get_output_folder,
)
from spoolway.sources.tables import load_table
from spoolway.storage import Store
from spoolway.streaming.flows import IngestFlow, ScanFlow, TableFlow, VerifiedFetchFlow
from spoolway.streaming.handover import WriteAndScanFlow
from spoolway.streaming.pacing import RateLimitedGenerator
from spoolway.streaming.polling import Poller
from spoolway.streaming.replay import FolderSimulator, TableReplay, replay_table
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.steering import ControlledFolderWatcher
from spoolway.streaming.watcher import FolderWatcher


def _replay_changes[P: Poller](
    make_poller: Callable[[], P], changes: Sequence[Callable[[], object]]
) -> P:
    """Apply the changes in order, polling after each and restarting halfway through. Return the last poller."""
    changes = changes or [lambda: None]
    for run_changes in filter(
        None, (changes[: len(changes) // 2], changes[len(changes) // 2 :])
    ):
        poller = make_poller()
        with poller.running() as query:
            for apply_change in run_changes:
                with poller.holding_still(query):
                    apply_change()
    return poller


def _run_watched_flow[S: ScanFlow](
    data_dir: str, out: Folder, make_flow: Callable[[Store], S], pattern: str | None
) -> S:
    with FolderSimulator(load_table(out.spark, data_dir, "file_versions")) as simulator:

        def make_watcher() -> FolderWatcher:
            flow = make_flow(simulator.files)
            return FolderWatcher(
                simulator.files,
                simulator.folders,
                out,
                flow,
                pattern=pattern,
                settle_time=None,
            )

        return _replay_changes(
            make_watcher,
            [partial(simulator.play, event_time) for event_time in simulator.moments],
        ).flow


def stream_live_folder_roll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main streaming job: write lines from new and modified text files to rolling files of about 16 KiB."""
    out = get_output_folder(spark, output_dir)
    policy = RollPolicy(bytes_per_file=16384)
    flow = _run_watched_flow(
        data_dir, out, lambda source: IngestFlow(source, out, policy), TEXT_FILE_PATTERN
    )
    return flow.writer.finish().selectExpr("dir_path", "file_num", *LINE_TOTAL_COLUMNS)


def stream_live_folder_copy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Download each new or modified file in the watched directories and verify it against the source blocks."""
    out = get_output_folder(spark, output_dir)

    def make_copy_flow(source: Store) -> VerifiedFetchFlow:
        return VerifiedFetchFlow(
            Site(source, uri=REMOTE_URI), Site(out.files), FETCH_DIR, out
        )

    copy_log = _run_watched_flow(data_dir, out, make_copy_flow, None).log.read()
    flagged_log = mark_last(copy_log, ["target_path", "ok"], ["mtime_ms"], "is_last")
    copy_columns = (
        "source_path",
        "mtime_ms",
        "target_path",
        "block_count",
        "file_size",
        "content_md5",
    )
    return flagged_log.selectExpr(*copy_columns, "ok AND is_last AS is_final")


def stream_live_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load person records from watched CSV files into a typed table. A re-ingested file replaces its earlier rows."""
    out = get_output_folder(spark, output_dir)
    return _run_watched_flow(
        data_dir, out, lambda source: TableFlow(source, out, PERSON), r"(?s).*\.csv"
    ).current()


def stream_live_folder_switching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the files that scanners read while a control stream switches them between live directories.

    File changes and control messages are replayed in timestamp order, with file changes first on ties.
    """
    out = get_output_folder(spark, output_dir)
    controls = load_table(spark, data_dir, "scan_controls")
    with (
        FolderSimulator(load_table(spark, data_dir, "file_versions")) as simulator,
        TableReplay(
            controls, epoch_micros("sent_at"), bounds=simulator.moments
        ) as control_replay,
    ):

        def replay_period(period: int) -> None:
            if period:
                simulator.play(simulator.moments[period - 1])
            control_replay.deliver(period)

        watcher = _replay_changes(
            lambda: ControlledFolderWatcher(
                simulator.files,
                simulator.folders,
                control_replay.stream,
                out,
                home=REMOTE_HOME,
            ),
            [
                partial(replay_period, period)
                for period in range(len(simulator.moments) + 1)
            ],
        )
    file_columns = "file_path", "mtime_ms", "content_md5", "line_count"
    return watcher.deliveries.read().select("scanner_id", "control_id", *file_columns)


def stream_publish_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 100-row files at each sink's temporary path and return the published files that a scanner picks up."""
    out = get_output_folder(spark, output_dir)
    flow = WriteAndScanFlow(
        load_table(spark, data_dir, "operator_configs"),
        out,
        RollPolicy(rows_per_file=100),
    )
    replay_table(
        load_table(spark, data_dir, "sink_tuples"), F.col("seq"), flow.process, out
    )
    received = flow.finish()
    file_columns = ("sink_id", "file_num", "temp_name", "file_name")
    published = flow.writer.manifest().selectExpr(*file_columns, "path AS file_path")
    return received.join(published, "file_path").select(
        *file_columns, "file_size", "content_md5"
    )


def stream_paced_generator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seconds: float = 4.0,
) -> DataFrame:
    """Generate one numbered line per feed record at a fixed rate, writing to files named by number and time.

    The rate is set so that the largest feed takes ``seconds`` to generate.
    """
    out = get_output_folder(spark, output_dir)
    sink = FileSink(
        name_column="name",
        unique_names=True,
        key="feed_id",
        order=("n",),
        data_column="message",
    )
    writer = RollingWriter(sink, out)
    records = load_table(spark, data_dir, "feed_records")
    feed_sizes = records.groupBy("feed_id").agg(
        F.countDistinct("record_id").alias("size")
    )
    with workspace(spark):
        feed_sizes, max_feed_size = save_with_metrics(
            feed_sizes, "coalesce(max(size), 1)"
        )
        period_ms = 1000 * seconds / max_feed_size
        generator = RateLimitedGenerator(feed_sizes, "size", out, period_ms=period_ms)
        started_at = generator.run(
            lambda batch, step: writer.write(
                batch.withColumn("name", bucket_name("n")), step
            )
        )
    manifest = writer.finish()
    out.save_csv("names", manifest.select("feed_id", "file_name", "file_size"))
    timing_columns = F.lit(period_ms).alias("period_ms"), timestamp(started_at).alias(
        "started_at"
    )
    content_columns = "row_count", "file_size", "content_md5"
    return manifest.select(
        "feed_id",
        "file_num",
        *content_columns,
        *timing_columns,
        "opened_at",
        "closed_at",
        "file_name",
    )
