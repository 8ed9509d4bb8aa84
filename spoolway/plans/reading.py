"""Plans that read files as lines or bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolway.functions.paths import to_absolute_path, has_suffix
from spoolway.jobs import ingest, reading
from spoolway.operators.deployments import check_read_requests
from spoolway.plans.recording import (
    REMOTE_HOME,
    TEXT_SUFFIXES,
    load_snapshot_files,
    filter_snapshot_by_paths,
    get_output_folder,
    load_remote_catalog,
)
from spoolway.sources.blocks import DEFAULT_BLOCK_SIZE
from spoolway.sources.file_source import FileSource
from spoolway.sources.snapshots import restore_snapshot, restored
from spoolway.sources.tables import check_tables, load_table

LINE_TOTAL_COLUMNS = ("row_count AS line_count", "file_size", "content_md5")


def _load_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snapshot_files(spark, data_dir, "remote_files", *TEXT_SUFFIXES)


def _load_encoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_snapshot_files(spark, data_dir, "remote_files").where(
        ~has_suffix("file_path", ".gz", ".bin")
    )


def scan_read_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main ingest job: rewrite each directory's new text files into files of about 16 KiB.

    A scan with a (time, name) cursor finds the ``.txt`` and ``.log`` files, and their lines are written in scan
    order as UTF-8 with LF line endings. Returns the manifest, with the line count, size and MD5 of each file.
    """
    check_tables(spark, data_dir, "dir_listings", "remote_files")
    listings = load_table(spark, data_dir, "dir_listings")
    with restored(_load_text_files(spark, data_dir)) as source:
        manifest = ingest.scan_read_write(
            listings, source, get_output_folder(spark, output_dir)
        )
    return manifest.selectExpr("dir_path", "file_num", "file_name", *LINE_TOTAL_COLUMNS)


def scan_and_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every line that a scan with a time-only cursor would emit downstream.

    Lines are numbered per directory in arrival order. A modified file is reread in full.
    """
    listings = load_table(spark, data_dir, "dir_listings")
    with restored(_load_text_files(spark, data_dir)) as source:
        lines = ingest.scan_and_read(
            listings, source, get_output_folder(spark, output_dir)
        )
    return lines.select("dir_path", "out_no", "polled_at", "file_path", "line_text")


def scan_and_read_switching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines that scanners emit as they switch between directories.

    Each switch resets the cursor, so returning to a directory rereads its files.
    """
    controls, listings = (
        load_table(spark, data_dir, name) for name in ("scan_controls", "dir_listings")
    )
    catalog = load_remote_catalog(spark, data_dir)
    out = get_output_folder(spark, output_dir)
    with restored(_load_text_files(spark, data_dir)) as source:
        lines = ingest.scan_and_read_switching(
            controls, listings, catalog, source, out, home=REMOTE_HOME
        )
    return lines.select(
        "scanner_id", "control_id", "polled_at", "entry_name", "line_no", "line_text"
    )


def text_files_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all remote ``.txt`` and ``.log`` files as numbered lines.

    Each file is also exported with normalized line endings.
    """
    files = _load_text_files(spark, data_dir)
    with restored(files) as source:
        lines = reading.export_text(files, source, get_output_folder(spark, output_dir))
    return lines.select("file_path", "line_no", "line_text")


def read_decoded_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the remote files as Unicode lines, decoding each with its declared charset.

    Gzip and binary files are excluded, and files with an unknown charset are logged.
    """
    files = _load_encoded_files(spark, data_dir)
    with restored(files) as source:
        lines = reading.decode_lines(
            files, source, get_output_folder(spark, output_dir)
        )
    return lines.select("file_path", "line_no", "line_text")


def transcode_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transcode the remote text files to UTF-8 with LF line endings, for tools that require that format.

    Returns the manifest. Files with no lines produce no output file.
    """
    files = _load_encoded_files(spark, data_dir)
    with restored(files) as source:
        manifest = reading.transcode(
            files, source, get_output_folder(spark, output_dir)
        )
    return manifest.selectExpr("file_path AS source_path", *LINE_TOTAL_COLUMNS)


def read_named_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each reader's output stream: the lines of the requested files, with a marker after each file.

    Requests that do not resolve to a readable file are logged and skipped.
    """
    requests = load_table(spark, data_dir, "read_requests")
    files = filter_snapshot_by_paths(
        load_table(spark, data_dir, "remote_files"),
        requests.select(to_absolute_path("file_name", REMOTE_HOME)),
    )
    with restored(files) as source:
        output = reading.read_requested(
            requests, source, get_output_folder(spark, output_dir), home=REMOTE_HOME
        )
    return output.select(
        "reader_id", "out_no", "request_id", "file_path", "is_marker", "line_text"
    )


def read_request_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid read requests with their failure reasons.

    The reason is an empty name, a missing file, a directory, or an unreadable file.
    """
    requests = load_table(spark, data_dir, "read_requests")
    return check_read_requests(
        requests, load_remote_catalog(spark, data_dir), REMOTE_HOME
    ).where("reason IS NOT NULL")


def resume_from_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume each text reader from its latest checkpoint and return the remaining lines."""
    checkpoints = load_table(spark, data_dir, "read_checkpoints")
    paths = checkpoints.where("NOT is_binary").select("file_path")
    with restored(
        filter_snapshot_by_paths(load_table(spark, data_dir, "remote_files"), paths)
    ) as source:
        lines = reading.resume_lines(
            checkpoints, source, get_output_folder(spark, output_dir)
        )
    return lines.select("reader_id", "file_path", "line_no", "line_text")


def resume_from_byte(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume each binary reader from its latest checkpoint and return the remaining blocks.

    Blocks are read lazily, so the files are kept under ``source/`` in the output folder.
    """
    checkpoints = load_table(spark, data_dir, "read_checkpoints")
    out = get_output_folder(spark, output_dir)
    paths = checkpoints.where("is_binary").select("file_path")
    source = restore_snapshot(
        filter_snapshot_by_paths(load_table(spark, data_dir, "remote_files"), paths),
        out.child("source").store,
    )
    blocks = reading.resume_blocks(checkpoints, source, out)
    return blocks.select("reader_id", "file_path", "byte_offset", "block_bytes")


def read_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Read all remote files as raw blocks with byte offsets, for content that is not line-delimited.

    Blocks are read lazily, so the files are kept under ``source/`` in the output folder.
    """
    files = load_snapshot_files(spark, data_dir, "remote_files")
    source = restore_snapshot(
        files, get_output_folder(spark, output_dir).child("source").store
    )
    blocks = FileSource(source, names=files.select("file_path")).blocks(
        spark, block_size
    )
    return blocks.select("file_path", "block_no", "byte_offset", "block_bytes")


def read_appended_bytes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each appended byte range in the poll log once, like ``tail -f``.

    A file's ranges start at byte 0 and have no gaps or overlaps.
    """
    listings = load_table(spark, data_dir, "dir_listings")
    with restored(load_snapshot_files(spark, data_dir, "remote_files")) as source:
        return reading.tail_files(
            listings, source, get_output_folder(spark, output_dir)
        )
