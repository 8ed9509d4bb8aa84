"""Jobs that discover text files in a log of directory polls and read them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, run_concurrently, workspace
from spoolway.functions.patterns import name_matches
from spoolway.operators import switching
from spoolway.operators.ordering import OrderedFrame, running_sum
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.scanning import scan
from spoolway.operators.sinks import FileSink
from spoolway.operators.writer import build_key_path, write_files
from spoolway.schemas import DIR_LISTINGS_SCHEMA, SCAN_CONTROLS_SCHEMA, require_columns
from spoolway.sources.text import explode_lines, read_text
from spoolway.storage import Store

TEXT_FILE_PATTERN = r"(?s).*\.(txt|log)"


def directory_sink(policy: RollPolicy) -> FileSink:
    """Create a sink that writes lines to numbered files, with one folder per scanned directory."""
    return FileSink(
        "output%FILENUM.txt", policy, key="dir_path", order=("emit_no", "line_no")
    )


def scan_read_write(
    listings: DataFrame,
    source: Store,
    out: Folder,
    *,
    pattern: str | None = TEXT_FILE_PATTERN,
    bytes_per_file: int = 16384,
) -> DataFrame:
    """Discover new files, write their lines to output files rolled by size, and return the manifest.

    Writes ``files/``, ``manifest`` and ``skipped`` (files that could not be opened) to ``out``. Each
    file is written atomically, and the job is idempotent.
    """
    require_columns(listings, DIR_LISTINGS_SCHEMA, "poll log")
    sink = directory_sink(RollPolicy(bytes_per_file=bytes_per_file))
    new_files = scan(listings.where(name_matches(out.spark, "entry_name", pattern)))
    with workspace(out.spark) as scratch:
        read_result = read_text(
            new_files.select("dir_path", "emit_no", "file_path"), source, scratch
        )
        manifest, _ = run_concurrently(
            out.spark,
            lambda: sink.write(sink.stream_of_text(read_result.pieces), out),
            lambda: out.save("skipped", read_result.failures),
        )
    return manifest


def number_lines(pieces: DataFrame, key: str, file_order: Sequence[str]) -> DataFrame:
    """Explode text pieces into lines, numbered by ``out_no`` across all files with the same key."""
    stream = OrderedFrame.of(
        pieces, [key], [*file_order, "lines_before"], weight=F.col("line_count")
    )
    with_offsets = stream.running(_through=running_sum("line_count")).with_columns(
        _base="_through - line_count - lines_before"
    )
    return explode_lines(with_offsets.result()).selectExpr(
        "* EXCEPT (_through, _base)", "_base + line_no AS out_no"
    )


def write_text(
    pieces: DataFrame,
    out: Folder,
    key: str,
    file_name: str | None,
    file_order: Sequence[str] = (),
) -> DataFrame:
    """Write each key's text pieces to ``<key>/<file_name>``, or to ``<key>`` if ``file_name`` is None."""
    path = F.col(key) if file_name is None else build_key_path(key, F.lit(file_name))
    sort_columns = [*file_order, "lines_before"]
    content = pieces.selectExpr(
        key, *sort_columns, "line_count AS row_count", "binary(text) AS data"
    ).withColumn("path", path)
    return write_files(content, out, [key], sort_columns)


def scan_and_read(
    listings: DataFrame,
    source: Store,
    out: Folder,
    *,
    pattern: str | None = TEXT_FILE_PATTERN,
) -> DataFrame:
    """Scan for files by modification time only and return their lines in discovery order.

    Each directory's lines are also written to ``files/<directory>/contents.txt``, and files that could
    not be opened are logged in ``text/status=skipped``.
    """
    require_columns(listings, DIR_LISTINGS_SCHEMA, "poll log")
    new_files = scan(
        listings.where(name_matches(out.spark, "entry_name", pattern)), by_name=False
    )
    read_result = read_text(
        new_files.select("dir_path", "emit_no", "polled_at", "file_path"), source, out
    )
    write_text(read_result.pieces, out, "dir_path", "contents.txt", ["emit_no"])
    return number_lines(read_result.pieces, "dir_path", ["emit_no"])


def scan_and_read_switching(
    controls: DataFrame,
    listings: DataFrame,
    catalog: DataFrame,
    source: Store,
    out: Folder,
    *,
    home: str,
    pattern: str | None = TEXT_FILE_PATTERN,
) -> DataFrame:
    """Like ``scan_and_read``, but a control stream switches scanners between directories.

    Each scanner's lines are written to ``files/<scanner>/contents.txt``. Control messages that had no effect
    are logged in ``ignored_controls``.
    """
    require_columns(controls, SCAN_CONTROLS_SCHEMA, "control rows")
    require_columns(listings, DIR_LISTINGS_SCHEMA, "poll log")
    entries = switching.get_file_entries(
        listings.where(name_matches(out.spark, "entry_name", pattern))
    )
    with workspace(out.spark) as scratch:
        spans, polls, _ = run_concurrently(
            out.spark,
            lambda: scratch.save(
                "spans", switching.build_control_spans(controls, catalog, home)
            ),
            lambda: scratch.save(
                "polls", switching.build_poll_index(listings, entries)
            ),
            lambda: out.save(
                "ignored_controls",
                switching.assess_controls(controls, catalog, home).where(
                    "status != 'switched'"
                ),
            ),
        )
        read_result = read_text(
            switching.scan_spans_resetting_cursor(spans, polls, entries), source, out
        )
    discovery_order = ["sent_at", "control_id", "polled_at", "mtime_ms", "entry_name"]
    write_text(read_result.pieces, out, "scanner_id", "contents.txt", discovery_order)
    return read_result.lines()
