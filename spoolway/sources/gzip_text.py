"""Read gzip files as lines, with no partial output from corrupt files.

Gzip is not splittable, so one task streams through each file; the text is repartitioned in chunks, so parsing
runs in parallel. Spark's built-in reader would either fail the job on a corrupt file or keep its partial content.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from spoolway.folders import Folder, save_with_metrics
from spoolway.settings import PIECE_BYTES
from spoolway.sources.blocks import read_exactly
from spoolway.sources.text import TextReadResult, normalise_lines, with_sizes
from spoolway.storage import FileOpenError, Store
from spoolway.tasks import flat_map_rows, repartition_work

_PIECE_SCHEMA = (
    "lines_before bigint, line_count bigint, text string, problem string, status string"
)


def read_gzip_text(
    files: DataFrame, store: Store, table_folder: Folder
) -> TextReadResult:
    """Decompress each ``file_path``, concatenating its members, and save the UTF-8 text in ``table_folder``.

    A file that is empty, truncated, not gzip or fails its checksum produces no text, only a failure
    whose ``problem`` starts with 'damaged'.
    """
    chunk_bytes = PIECE_BYTES.get(files.sparkSession)

    def read_file(path: str) -> Iterator[tuple]:
        lines_before = 0
        try:
            with store.open(path) as handle:
                if not handle.read(1):
                    raise EOFError("the file is empty")
                handle.seek(0)
                for data in _pieces(
                    gzip.GzipFile(fileobj=handle, mode="rb"), chunk_bytes
                ):
                    text = normalise_lines(data.decode("utf-8", "replace"))
                    line_count = text.count("\n")
                    yield lines_before, line_count, text, None, "read"
                    lines_before += line_count
        except FileOpenError as error:
            yield 0, 0, None, error.reason, "skipped"
        except (gzip.BadGzipFile, EOFError, zlib.error) as error:
            yield lines_before, 0, None, f"damaged: {error}", "skipped"

    decompressed = flat_map_rows(
        repartition_work(files, "file_path"), read_file, ["file_path"], _PIECE_SCHEMA
    )
    results, partial_read_count = save_with_metrics(
        with_sizes(repartition_work(decompressed, "file_path", "lines_before")),
        "count_if(problem IS NOT NULL AND lines_before > 0)",
        save=lambda df: table_folder.save("text", df, ["status"]),
    )
    chunks = results.where("status = 'read'")
    failures = results.where("status = 'skipped'")
    if partial_read_count:
        chunks = chunks.join(failures.select("file_path"), "file_path", "left_anti")
    return TextReadResult.of(chunks, failures, files.columns)


def read_gzip_members(members: DataFrame, store: Store) -> DataFrame:
    """Add the UTF-8 ``text`` of the gzip member between ``start`` and ``stop`` in ``file_path``.

    Members are independent, so a file can be read in parallel if its writer recorded their offsets.
    """

    def read_member(path: str, start: int, stop: int) -> Iterator[tuple]:
        with store.open(path) as handle:
            yield (
                gzip.decompress(read_exactly(handle, start, stop)).decode(
                    "utf-8", "replace"
                ),
            )

    return flat_map_rows(
        repartition_work(members, "file_path", "start"),
        read_member,
        ["file_path", "start", "stop"],
        "text string",
    )


def _pieces(stream: BinaryIO, chunk_bytes: int) -> Iterator[bytes]:
    """Yield a stream's bytes in chunks that end on line boundaries."""
    buffer = b""
    while data := stream.read(max(chunk_bytes, len(buffer))):
        buffer += data
        # A trailing CR may be the first half of a CRLF.
        if end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1:
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer
