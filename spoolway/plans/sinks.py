"""Plans that write the recorded sink streams to files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import run_concurrently
from spoolway.jobs import checkpointed, sinks, upkeep
from spoolway.operators.copying import Site
from spoolway.operators.ordering import assign_range_bucket
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sinks import FileSink
from spoolway.plans.recording import (
    REMOTE_HOME,
    load_snapshot_files,
    filter_snapshot_by_paths,
    get_output_folder,
)
from spoolway.sources.gzip_text import read_gzip_text
from spoolway.sources.snapshots import snapshot_to_catalog, restore_snapshot, restored
from spoolway.sources.tables import load_table

ROW_COUNT_SINK = FileSink("output%FILENUM.txt", RollPolicy(rows_per_file=100))
BYTE_SIZE_SINK = FileSink("output%FILENUM.txt", RollPolicy(bytes_per_file=16384))
TIME_SINK = FileSink("output%FILENUM_%TIME.txt", RollPolicy(seconds_per_file=3600))
MARKER_SINK = FileSink("output%FILENUM.txt", RollPolicy(close_on_marker=True))
DYNAMIC_NAME_SINK = FileSink(name_column="raw_name")

FILE_CONTENT_COLUMNS = ("first_seq", "row_count", "file_size", "content_md5")
NUMBERED_FILE_COLUMNS = ("sink_id", "file_num", "file_name", *FILE_CONTENT_COLUMNS)


def _load_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sink_tuples")


def _load_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "operator_configs")


def sink_roll_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sink streams to files of 100 rows, for batch consumers.

    Like the other rolling plans, it returns the manifest: one row per file with its first row, size and MD5.
    """
    return ROW_COUNT_SINK.write(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir)
    ).select(*NUMBERED_FILE_COLUMNS)


def sink_roll_bytes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sink streams to evenly sized files of about 16 KiB.

    A file rolls over when another row the size of its last would exceed the limit.
    """
    return BYTE_SIZE_SINK.write(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir)
    ).select(*NUMBERED_FILE_COLUMNS)


def sink_roll_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sink streams to files that roll over an hour after their first row, which bounds latency.

    Late rows go to the currently open file, and idle periods produce no files.
    """
    manifest = TIME_SINK.write(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir)
    )
    return manifest.select(
        "sink_id", "file_num", "opened_at", "file_name", *FILE_CONTENT_COLUMNS
    )


def sink_roll_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sink streams to one file per marker-delimited window, so the producer controls file boundaries."""
    return MARKER_SINK.write(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir)
    ).select(*NUMBERED_FILE_COLUMNS)


def sink_roll_encoded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charset: str = "UTF-16LE",
) -> DataFrame:
    """Write the sink streams in ``charset`` to files of about 16 KiB, measured after encoding."""
    sink = replace(BYTE_SIZE_SINK, charset=charset)
    return sink.write(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir)
    ).select(*NUMBERED_FILE_COLUMNS)


def sink_roll_gzip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sink streams to gzip files of about 16 KiB uncompressed, and count the lines read back from each."""
    out = get_output_folder(spark, output_dir)
    manifest = replace(
        BYTE_SIZE_SINK, template="output%FILENUM.txt.gz", gzip_level=6
    ).write(_load_tuples(spark, data_dir), out)
    file_columns = ["sink_id", "file_num", "file_name", "row_count"]
    decompressed = read_gzip_text(
        manifest.selectExpr(*file_columns, "path AS file_path"), out.files, out
    ).pieces
    return decompressed.groupBy(file_columns).agg(
        F.expr("sum(line_count) AS lines_read")
    )


def sink_roll_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each remote directory into volumes of about 16 KiB.

    Files are written oldest first in 4096-byte blocks, so the concatenated volumes equal the concatenated files.
    """
    files = load_snapshot_files(spark, data_dir, "remote_files")
    with restored(files) as source:
        manifest = upkeep.archive_blocks(
            files, source, get_output_folder(spark, output_dir)
        )
    return manifest.selectExpr(
        "dir_path",
        "file_num",
        "file_name",
        "row_count AS block_count",
        "file_size",
        "content_md5",
    )


def dynamic_name_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one file per run of consecutive rows with the same file name, for producers that route their output.

    Returns every run, including those overwritten by a later run. A second set of files, prefixed with
    ``rev_``, is written to ``reversed/`` from rows whose data column precedes their name column.
    """
    tuples = _load_tuples(spark, data_dir)
    out = get_output_folder(spark, output_dir)
    reordered = tuples.selectExpr(
        "* EXCEPT (raw_name)", "concat('rev_', nullif(raw_name, '')) AS reversed_name"
    )
    manifest, _ = run_concurrently(
        spark,
        lambda: sinks.write_by_file_name(tuples, DYNAMIC_NAME_SINK, out),
        lambda: sinks.write_by_file_name(
            reordered, FileSink(name_column="reversed_name"), out.child("reversed")
        ),
    )
    return manifest.selectExpr(
        "sink_id", "file_num AS run_no", "file_name", *FILE_CONTENT_COLUMNS
    )


def sink_overwrite_last_wins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the final files on disk and the number of rows overwritten when file names are reused.

    The affected names are saved to ``overwritten``, and a warning is logged.
    """
    out = get_output_folder(spark, output_dir)
    files = sinks.report_overwrites(
        DYNAMIC_NAME_SINK.write(_load_tuples(spark, data_dir), out), out
    )
    return files.select(
        "sink_id", "file_name", "times_written", "rows_lost", *FILE_CONTENT_COLUMNS
    )


def sink_bucket_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sink streams to files named by bucket: four files of 30 rows and one for the remainder."""
    manifest = sinks.write_buckets(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir)
    )
    return manifest.select(*NUMBERED_FILE_COLUMNS).drop("first_seq")


def sink_hourly_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the sink streams into ``yyyy/MM/dd/HH`` directories by event time.

    Each run of rows for an hour gets its own file number, so a late row cannot overwrite an earlier file.
    """
    return sinks.write_hourly(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir)
    ).select(*NUMBERED_FILE_COLUMNS)


def parallel_sink_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, width: int = 3
) -> DataFrame:
    """Distribute each sink stream round-robin across ``width`` files, which are written in parallel."""
    manifest = sinks.write_round_robin(
        _load_tuples(spark, data_dir), get_output_folder(spark, output_dir), width
    )
    return manifest.select(
        "sink_id", "channel_no", "file_name", "row_count", "file_size", "content_md5"
    )


def sink_encoded_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one file per sink in its configured charset.

    Unencodable characters are replaced with '?'. Sinks with an unknown charset are saved to ``unsupported``.
    """
    out = get_output_folder(spark, output_dir)
    manifest = sinks.write_encoded(
        _load_tuples(spark, data_dir), _load_configs(spark, data_dir), out
    )
    return manifest.select(
        "sink_id", "charset_used", "row_count", "file_size", "content_md5"
    )


def sink_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the file name templates, returning the names each sink would use at 100 rows per file."""
    return sinks.configured_file_names(
        _load_configs(spark, data_dir), _load_tuples(spark, data_dir)
    )


def configured_sinks_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every sink in the deployment with its configured roll limit, marker handling and name template.

    Returns all closed files, including overwritten ones. Sinks that cannot run are saved to ``rejected``.
    """
    out = get_output_folder(spark, output_dir)
    manifest = sinks.run_configured_sinks(
        _load_configs(spark, data_dir), _load_tuples(spark, data_dir), out
    )
    return manifest.select("sink_id", *FILE_CONTENT_COLUMNS)


def sink_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically publish one file per sink to its configured remote path.

    The ``files/`` folder simulates the remote store and is seeded with the files to be overwritten. Each row shows
    whether its file replaced an existing one, and whether it is the final version.
    """
    configs = _load_configs(spark, data_dir)
    out = get_output_folder(spark, output_dir)
    snapshot = load_table(spark, data_dir, "remote_files")
    existing_files = filter_snapshot_by_paths(
        snapshot,
        sinks.resolve_publish_targets(configs, REMOTE_HOME).select("target_path"),
    )
    target = Site(
        restore_snapshot(existing_files, out.files),
        snapshot_to_catalog(snapshot),
        REMOTE_HOME,
    )
    return sinks.publish(
        configs, _load_tuples(spark, data_dir), target, out
    ).selectExpr(
        "sink_id",
        "path AS target_path",
        "file_size",
        "content_md5",
        "target_exists AS replaced",
        "is_final",
    )


def sink_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sink's full recovery state at every marker: its closed file count and open file state.

    The job actually stops halfway through the stream and resumes from the saved checkpoints.
    """
    tuples = _load_tuples(spark, data_dir)
    out = get_output_folder(spark, output_dir)
    first_half = tuples.where(assign_range_bucket(tuples, F.col("seq"), 2) == 0)
    initial_checkpoints = checkpointed.write_with_checkpoints(
        first_half, BYTE_SIZE_SINK, out
    )
    resumed_checkpoints = checkpointed.write_with_checkpoints(
        tuples, BYTE_SIZE_SINK, out, resume_from=initial_checkpoints
    )
    return initial_checkpoints.unionByName(resumed_checkpoints).selectExpr(
        "sink_id",
        "position AS seq",
        "file_num AS closed_files",
        "open_rows",
        "open_size",
    )
