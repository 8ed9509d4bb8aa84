"""Jobs that convert between files and typed records. Invalid input is quarantined, never silently dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, run_concurrently, workspace
from spoolway.functions import binary, records
from spoolway.functions.paths import parent
from spoolway.functions.records import FEED_BINARY, FEED_TEXT, PERSON, Layout
from spoolway.operators.batches import ArrowPass, Batches
from spoolway.operators.copying import Site, copy_files
from spoolway.operators.ordering import OrderedFrame, running_sum
from spoolway.operators.packing import pack
from spoolway.operators.rolling import LINE_END, RollPolicy
from spoolway.operators.sinks import FileSink
from spoolway.operators.writer import write_files
from spoolway.schemas import FEED_RECORDS_SCHEMA, require_columns
from spoolway.sources.binary_records import read_binary_records
from spoolway.sources.blocks import DEFAULT_BLOCK_SIZE
from spoolway.sources.gzip_text import read_gzip_members, read_gzip_text
from spoolway.sources.text import TextReadResult, read_text
from spoolway.storage import Store

_VALID_FEED_CONDITION = "message IS NOT NULL AND an_int IS NOT NULL AND coalesce(abs(a_float) < double('inf'), false)"


def _parse_and_save(
    read_result: TextReadResult, parse: Callable[[DataFrame], DataFrame], out: Folder
) -> DataFrame:
    """Parse lines once into ``lines/status=valid`` and ``lines/status=quarantined``; log ``skipped`` files."""
    parsed_lines = parse(read_result.lines().drop("lines_before")).selectExpr(
        "* EXCEPT (line_text)",
        "IF(ok, NULL, line_text) AS bad_line",
        "IF(ok, 'valid', 'quarantined') AS status",
    )
    lines, _ = run_concurrently(
        out.spark,
        lambda: out.save("lines", parsed_lines, ["status"]),
        lambda: out.save("skipped", read_result.failures),
    )
    return lines


def _load_text_files(
    files: DataFrame,
    source: Store,
    parse: Callable[[DataFrame], DataFrame],
    out: Folder,
) -> DataFrame:
    with workspace(out.spark) as scratch:
        return _parse_and_save(read_text(files, source, scratch), parse, out)


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where("status = 'valid'")


def _line_bytes(text: Column) -> Column:
    return F.concat(text.cast("binary"), F.lit(LINE_END))


def load_csv(
    files: DataFrame, source: Store, out: Folder, layout: Layout = PERSON
) -> DataFrame:
    """Parse CSV files and return every line with an ``ok`` flag and either its typed fields or ``bad_line``."""
    return _load_text_files(
        files, source, lambda lines: records.parse_csv(lines, layout), out
    )


def literals_to_csv(
    files: DataFrame, source: Store, out: Folder, layout: Layout = PERSON
) -> DataFrame:
    """Parse files of record literals, write the valid records to ``csv/``, and return them."""
    valid_records = _filter_valid_lines(
        _load_text_files(
            files, source, lambda lines: records.parse_literals(lines, layout), out
        )
    )
    out.save_csv("csv", valid_records.select(*layout))
    return valid_records


def csv_to_literals(
    files: DataFrame, source: Store, out: Folder, layout: Layout = PERSON
) -> DataFrame:
    """Write the records of each CSV file as literals to ``files/<path>.txt``; return them as ``record_text``."""
    literals = _filter_valid_lines(load_csv(files, source, out, layout)).withColumn(
        "record_text", records.format_literal(layout)
    )
    stream = OrderedFrame.of(literals, ["file_path"], ["line_no"]).with_columns(
        data=_line_bytes(F.col("record_text"))
    )
    pieces = pack(stream).selectExpr("*", "concat(file_path, '.txt') AS path")
    write_files(pieces, out, ["file_path"], ["line_no"])
    return literals


def csv_to_sized_files(
    files: DataFrame,
    source: Store,
    out: Folder,
    layout: Layout = PERSON,
    bytes_per_file: int = 16384,
) -> DataFrame:
    """Write each directory's CSV records as literals, oldest file first, rolling output files by size."""
    policy = RollPolicy(bytes_per_file=bytes_per_file)
    sink = FileSink(
        "output%FILENUM.txt",
        policy,
        key="dir_path",
        order=("mtime_ms", "file_path", "line_no"),
    )
    valid_records = _filter_valid_lines(
        load_csv(files.select("file_path", "mtime_ms"), source, out, layout)
    )
    literals = valid_records.withColumns(
        {"dir_path": parent("file_path"), "line_text": records.format_literal(layout)}
    )
    return sink.write(literals, out)


def quoted_lines_to_sized_files(
    files: DataFrame, source: Store, out: Folder, bytes_per_file: int = 100
) -> DataFrame:
    """Unquote lines and write them to numbered files, rolled by size, in a folder named after the input file."""
    policy = RollPolicy(bytes_per_file=bytes_per_file)
    sink = FileSink(
        "pattern0%FILENUM.txt",
        policy,
        key="file_path",
        order=("line_no",),
        data_column="value",
    )

    def parse_quoted_lines(lines: DataFrame) -> DataFrame:
        flagged_lines = lines.withColumn("ok", records.is_quoted("line_text"))
        return flagged_lines.withColumn(
            "value", F.when(F.col("ok"), records.unquote("line_text"))
        )

    return sink.write(
        _filter_valid_lines(_load_text_files(files, source, parse_quoted_lines, out)),
        out,
    )


def read_gzip_csv(
    files: DataFrame, source: Store, out: Folder, layout: Layout = FEED_TEXT
) -> DataFrame:
    """Return the valid records of gzip CSV files and write them to ``csv/``. Corrupt files are logged in ``skipped``."""
    with workspace(out.spark) as scratch:
        read_result = read_gzip_text(files.select("file_path"), source, scratch)
        valid_records = _filter_valid_lines(
            _parse_and_save(
                read_result, lambda lines: records.parse_csv(lines, layout), out
            )
        )
    out.save_csv("csv", valid_records.select(*layout))
    return valid_records


def _build_feed_pieces(
    feeds: DataFrame,
    out: Folder,
    scratch: Folder,
    pack_fn: Callable[[OrderedFrame], DataFrame],
) -> DataFrame:
    """Sort each feed's valid records once, add a ``csv`` column and pack them; quarantine invalid records."""
    require_columns(feeds, FEED_RECORDS_SCHEMA, "feed records")
    stream = OrderedFrame.of(
        feeds.where(_VALID_FEED_CONDITION),
        ["feed_id"],
        ["record_id"],
        drop_repeats=True,
    )
    pieces, _ = run_concurrently(
        out.spark,
        lambda: scratch.save(
            "pieces",
            pack_fn(
                stream.with_columns(csv=_line_bytes(records.format_csv(FEED_TEXT)))
            ),
        ),
        lambda: out.save(
            "quarantine",
            feeds.where(f"NOT ({_VALID_FEED_CONDITION})").dropDuplicates(["record_id"]),
        ),
    )
    return pieces


def _write_feeds(
    pieces: DataFrame, out: Folder, outputs: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Write one file per feed for each (folder, suffix, data column) tuple in ``outputs``."""
    stack_args = ", ".join(
        f"concat('/{folder}/', feed_id, '{suffix}'), {data_column}"
        for folder, suffix, data_column in outputs
    )
    output_pieces = pieces.selectExpr(
        "feed_id",
        "record_id",
        "row_count",
        f"stack({len(outputs)}, {stack_args}) AS (path, data)",
    )
    return write_files(output_pieces, out, ["path"], ["record_id"])


def write_gzip_csv(feeds: DataFrame, out: Folder, level: int = 6) -> DataFrame:
    """Write ``files/feeds/<feed>.csv.gz`` and an uncompressed copy, then read back and return the records.

    Pieces are compressed in parallel as gzip members before reaching the task that writes their file. Member
    offsets are saved as ``members`` to allow parallel reads, including the read-back in this job.
    """

    def pack_and_compress(stream: OrderedFrame) -> DataFrame:
        members = pack(stream, data=["csv"]).withColumn(
            "gzip", binary.gzip_member("csv", level)
        )
        return members.withColumn("gzip_bytes", F.length("gzip"))

    with workspace(out.spark) as scratch:
        pieces = _build_feed_pieces(feeds, out, scratch, pack_and_compress)
        members, _ = run_concurrently(
            out.spark,
            lambda: out.save("members", _build_member_index(pieces)),
            lambda: _write_feeds(
                pieces, out, [("feeds", ".csv", "csv"), ("feeds", ".csv.gz", "gzip")]
            ),
        )
    lines = F.posexplode(
        F.regexp_extract_all("text", F.lit(records.MULTILINE_RECORD), 1)
    ).alias("index", "line_text")
    raw_records = read_gzip_members(members, out.files).select(
        "feed_id", "records_before", lines
    )
    numbered_records = raw_records.selectExpr(
        "feed_id", "records_before + index + 1 AS record_no", "line_text"
    )
    return records.parse_multiline_csv(numbered_records, FEED_TEXT)


def _build_member_index(pieces: DataFrame) -> DataFrame:
    sizes = OrderedFrame.of(
        pieces.select("feed_id", "record_id", "row_count", "gzip_bytes"),
        ["feed_id"],
        ["record_id"],
    )
    return sizes.running(
        stop=running_sum("gzip_bytes"), records=running_sum("row_count")
    ).rows.selectExpr(
        "feed_id",
        "concat('/feeds/', feed_id, '.csv.gz') AS file_path",
        "stop - gzip_bytes AS start",
        "stop",
        "records - row_count AS records_before",
    )


def write_binary_feeds(feeds: DataFrame, out: Folder) -> DataFrame:
    """Write each feed as ``local/<feed>.csv``, ``local/<feed>.bin`` and ``remote/<feed>.bin`` under ``files/``."""

    def add_packed_column(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "packed",
                binary.pack_records([batch[name] for name in FEED_BINARY], FEED_BINARY),
            )

    def pack_csv_and_binary(stream: OrderedFrame) -> DataFrame:
        columns = [*stream.groups, "record_id", "row_count", "csv", *FEED_BINARY]
        arrow_pass = ArrowPass.over(
            stream.with_columns(row_count="1L").arranged(*columns)
        )
        return pack(
            stream,
            data=["csv", "packed"],
            after=arrow_pass.then(add_packed_column, columns, "packed binary"),
        )

    outputs = [
        ("local", ".csv", "csv"),
        ("local", ".bin", "packed"),
        ("remote", ".bin", "packed"),
    ]
    with workspace(out.spark) as scratch:
        return _write_feeds(
            _build_feed_pieces(feeds, out, scratch, pack_csv_and_binary), out, outputs
        )


def read_binary_files(
    files: DataFrame,
    source: Store,
    out: Folder,
    layout: Layout = FEED_BINARY,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return the records of binary files; also copy the files to ``files/`` and write the records to ``csv/``.

    Files that could not be opened or have unparsed trailing bytes are logged in ``problems``.
    """
    copy_requests = files.selectExpr(
        "file_path AS source_path", "file_path AS target_path"
    )
    with workspace(out.spark) as scratch:
        read_result = read_binary_records(
            files.select("file_path"), source, scratch, layout, block_size
        )
        parsed_records, *_ = run_concurrently(
            out.spark,
            lambda: out.save("records", read_result.records),
            lambda: out.save("problems", read_result.failures),
            lambda: out.save(
                "copy_log", copy_files(copy_requests, Site(source), Site(out.files))
            ),
        )
    out.save_csv("csv", parsed_records.select(*layout))
    return parsed_records
