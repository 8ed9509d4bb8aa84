"""Plans that convert between files and typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolway.functions.records import FEED_BINARY, FEED_TEXT, PERSON
from spoolway.jobs import formats
from spoolway.plans.reading import LINE_TOTAL_COLUMNS
from spoolway.plans.recording import load_snapshot_files, get_output_folder
from spoolway.sources.snapshots import restored
from spoolway.sources.tables import load_table


def person_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the local person CSV files into a typed table with one row per input line.

    Each row has either seven parsed fields or, if the line is not exactly one record, its raw text in ``bad_line``.
    """
    files = load_snapshot_files(spark, data_dir, "local_files", ".csv")
    with restored(files) as source:
        lines = formats.load_csv(
            files.select("file_path"), source, get_output_folder(spark, output_dir)
        )
    return lines.select("file_path", "line_no", "ok", *PERSON, "bad_line")


def person_csv_to_literals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert valid person records in the local CSV files to self-describing ``{id=1,...}`` literals.

    One text file is written per input file, and invalid lines are quarantined.
    """
    files = load_snapshot_files(spark, data_dir, "local_files", ".csv")
    with restored(files) as source:
        literals = formats.csv_to_literals(
            files.select("file_path"), source, get_output_folder(spark, output_dir)
        )
    return literals.select("file_path", "line_no", "record_text")


def person_csv_to_sized_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each local directory's person records as literals, in files of about 16 KiB.

    Input files are processed oldest first. Returns the manifest.
    """
    files = load_snapshot_files(spark, data_dir, "local_files", ".csv")
    with restored(files) as source:
        manifest = formats.csv_to_sized_files(
            files, source, get_output_folder(spark, output_dir)
        )
    return manifest.selectExpr("dir_path", "file_num", *LINE_TOTAL_COLUMNS)


def record_literals_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the remote ``.rec`` files into typed person records and write them as CSV.

    Lines that are not exactly one literal are quarantined with their file and line number.
    """
    files = load_snapshot_files(spark, data_dir, "remote_files", ".rec")
    with restored(files) as source:
        persons = formats.literals_to_csv(
            files.select("file_path"), source, get_output_folder(spark, output_dir)
        )
    return persons.select("file_path", "line_no", *PERSON)


def quoted_lines_to_sized_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unquote the strings in each local ``.lst`` file and write them to files of about 100 bytes.

    Lines that are not a single quoted string are quarantined. Returns the manifest.
    """
    files = load_snapshot_files(spark, data_dir, "local_files", ".lst")
    output = get_output_folder(spark, output_dir)
    with restored(files) as source:
        manifest = formats.quoted_lines_to_sized_files(
            files.select("file_path"), source, output
        )
    return manifest.selectExpr(
        "file_path AS source_path", "file_num", "file_name", *LINE_TOTAL_COLUMNS
    )


def gzip_csv_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read records from the remote ``.gz`` files.

    A corrupt file yields no records, so a partial delivery is never mistaken for a complete one.
    """
    files = load_snapshot_files(spark, data_dir, "remote_files", ".gz")
    with restored(files) as source:
        parsed = formats.read_gzip_csv(
            files, source, get_output_folder(spark, output_dir)
        )
    return parsed.select("file_path", "line_no", *FEED_TEXT)


def gzip_csv_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one gzip CSV file per feed and verify it by reading it back.

    Returns the records as read from the files. Records with a null or non-finite field are quarantined.
    """
    read_back = formats.write_gzip_csv(
        load_table(spark, data_dir, "feed_records"),
        get_output_folder(spark, output_dir),
    )
    return read_back.select("feed_id", "record_no", *FEED_TEXT)


def binary_records_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read records and their byte offsets from the remote ``.bin`` files.

    A truncated or corrupt file is reported, and its records up to the error are returned.
    """
    files = load_snapshot_files(spark, data_dir, "remote_files", ".bin")
    with restored(files) as source:
        parsed = formats.read_binary_files(
            files, source, get_output_folder(spark, output_dir)
        )
    return parsed.select("file_path", "record_no", "byte_offset", *FEED_BINARY)


def binary_records_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Each feed as packed binary records in both stores, plus a CSV copy, from a single sort.

    Returns the record count, size and MD5 of each feed's binary file.
    """
    manifest = formats.write_binary_feeds(
        load_table(spark, data_dir, "feed_records"),
        get_output_folder(spark, output_dir),
    )
    remote_files = manifest.where("startswith(path, '/remote/')")
    return remote_files.selectExpr(
        "feed_id", "row_count AS record_count", "file_size", "content_md5"
    )
