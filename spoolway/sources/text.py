"""Read text files as numbered lines.

Lines end at LF, CR or CRLF, and a trailing terminator does not add a line. Each maximal malformed byte sequence
is replaced with one U+FFFD. A byte order mark is preserved, unless it determines the byte order of UTF-16.

Tasks read and decode *pieces* (chunks of complete lines), which Spark then splits into rows. The pieces are
persisted as a table, so each file is read once, and downstream steps and retried tasks all see the same text
even if the file changes in the meantime.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoolway.folders import Folder, save_with_metrics
from spoolway.functions.charsets import READABLE_CHARSETS, canonical_charset
from spoolway.functions.paths import ColumnOrName
from spoolway.settings import PIECE_BYTES, SPLIT_BYTES
from spoolway.sources.blocks import read_exactly
from spoolway.storage import FileOpenError, HotFileCache, Store
from spoolway.tasks import flat_map_rows, repartition_work

_PIECE_SCHEMA = """lines_before bigint, line_count bigint, text string, more_splits bigint, _version string,
    problem string, status string"""
_FIRST_SPLIT_EXPRS = (
    "0L AS split_no",
    "0L AS lines_before",
    "string(NULL) AS _version",
)
_UNBOUNDED = 1 << 62
_SIZE_EXPRS = {
    "text_bytes": "bigint(octet_length(text))",
    "last_line_bytes": r"octet_length(substring_index(text, '\n', -2)) - 1",
}
_CODE_UNITS = {"utf-16-le": np.dtype("<u2"), "utf-16-be": np.dtype(">u2")}
_CR, _LF = 13, 10
_SEARCH_BYTES = 1 << 16


@dataclass(frozen=True)
class TextReadResult:
    """The result of ``read_text``. Both DataFrames also include the request columns.

    ``pieces``
        The LF-terminated ``text``, its ``line_count``, ``text_bytes`` and ``last_line_bytes``, and its line
        offset in the file, ``lines_before``. Every file that was opened has at least one piece, possibly empty.
    ``failures``
        The ``problem`` for each failed request: 'missing', 'is_directory', 'unreadable' or
        'unsupported_charset'.
    """

    pieces: DataFrame
    failures: DataFrame

    @classmethod
    def of(
        cls, pieces: DataFrame, failures: DataFrame, request_cols: Sequence[str]
    ) -> TextReadResult:
        """Build a result with only the request columns and the documented output columns."""
        selected_pieces = pieces.select(
            *request_cols, "lines_before", "line_count", *_SIZE_EXPRS, "text"
        )
        return cls(selected_pieces, failures.select(*request_cols, "problem"))

    def lines(self) -> DataFrame:
        return explode_lines(self.pieces)


def with_sizes(pieces: DataFrame) -> DataFrame:
    """Add byte size columns so that downstream steps can plan without rereading the text."""
    return pieces.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _SIZE_EXPRS.items())
    )


def explode_lines(pieces: DataFrame) -> DataFrame:
    """Explode pieces into one row per line, with ``line_no`` (1-based within the file) and ``line_text``."""
    return (
        pieces.selectExpr(
            "* EXCEPT (text)", r"posexplode(split(text, '\n')) AS (line_no, line_text)"
        )
        .where("line_no < line_count")
        .withColumn("line_no", F.expr("lines_before + line_no + 1"))
        .drop("line_count", *_SIZE_EXPRS)
    )


def normalise_lines(text: str) -> str:
    """Convert line endings to LF and ensure that the last line is terminated."""
    if "\r" in text:
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    return text + "\n" if text and not text.endswith("\n") else text


def read_text(
    files: DataFrame,
    store: Store,
    output_folder: Folder,
    *,
    charset: ColumnOrName | None = None,
    skip_lines: ColumnOrName | None = None,
) -> TextReadResult:
    """Read the file at ``file_path`` for each row of ``files``, which must not contain duplicate rows.

    ``charset`` is a column and defaults to UTF-8 when omitted or null. The first ``skip_lines`` lines of a
    file are dropped but still count towards line numbers.

    The result is saved as the ``text`` table in ``output_folder``. Its ``status=skipped`` partition logs the
    files that could not be opened. An error partway through a file fails the job instead.

    One pass reads the first split of every file. If any file has more splits, additional tasks count their
    lines and then read them into ``text_continued``, so lines are numbered without shuffling the text.
    Each of these tasks verifies that it read the same file version as the first. A file that changed in the
    meantime is reread as a single split, through one handle, into ``text_reread``.
    """
    read_options = {
        "charset": F.lit("UTF-8") if charset is None else canonical_charset(charset),
        "_skip": F.lit(0) if skip_lines is None else F.greatest(skip_lines, F.lit(0)),
    }
    request_cols = [*files.columns, *read_options]
    first_pieces = _read_splits(
        files.withColumns(read_options).selectExpr(*request_cols, *_FIRST_SPLIT_EXPRS),
        store,
    )
    pieces, max_remaining_splits = save_with_metrics(
        first_pieces,
        "max(more_splits)",
        save=lambda df: output_folder.save("text", df, ["status"]),
    )
    if max_remaining_splits:
        remaining_pieces = _read_splits(
            _plan_remaining_splits(
                pieces.where("_version IS NOT NULL"), request_cols, store
            ),
            store,
        )
        remaining_pieces, changed_count = save_with_metrics(
            remaining_pieces,
            "count(problem)",
            save=lambda df: output_folder.save("text_continued", df),
        )
        pieces = pieces.unionByName(remaining_pieces)
        if changed_count:
            changed_files = (
                remaining_pieces.where("problem IS NOT NULL")
                .selectExpr(*request_cols, *_FIRST_SPLIT_EXPRS)
                .distinct()
            )
            stale_keys = changed_files.select(F.struct(*request_cols).alias("_request"))
            pieces = pieces.join(
                stale_keys, F.struct(*request_cols) == F.col("_request"), "left_anti"
            )
            pieces = pieces.unionByName(
                output_folder.save(
                    "text_reread", _read_splits(changed_files, store, is_whole=True)
                )
            )
    return TextReadResult.of(
        pieces.where("status = 'read'"),
        pieces.where("status = 'skipped'"),
        files.columns,
    )


@dataclass(frozen=True)
class _SplitReader:
    """Reads splits into ``_PIECE_SCHEMA`` rows within a task. A file's first split reports how many remain."""

    store: Store
    files: HotFileCache
    piece_bytes: int
    split_bytes: int

    def read(
        self,
        path: str,
        charset: str,
        skip_lines: int,
        split_no: int,
        lines_before: int,
        version: str,
    ) -> Iterator[tuple]:
        if split_no:
            return self._continue(
                path,
                READABLE_CHARSETS[charset],
                skip_lines,
                split_no,
                lines_before,
                version,
            )
        return self._begin(path, READABLE_CHARSETS.get(charset), skip_lines)

    def _begin(
        self,
        path: str | None,
        codec: str | None,
        skip_lines: int,
        version: str | None = None,
    ) -> Iterator[tuple]:
        try:
            with self.files.open(path) as handle:
                if codec is None:
                    raise FileOpenError(path, "unsupported_charset")
                file_size = handle.seek(0, os.SEEK_END)
                more_splits = max(file_size - 1, 0) // self.split_bytes
                if more_splits and version is None:
                    # Capture the version before opening the handle, or it could belong to a replacement file.
                    yield from self._begin(
                        path, codec, skip_lines, self.store.version(path)
                    )
                    return
                pieces = _with_line_counts(
                    self._texts(handle, file_size, codec, 0), 0, skip_lines
                )
                yield *next(pieces, (0, 0, "")), more_splits, version, None, "read"
                yield from ((*piece, 0, version, None, "read") for piece in pieces)
        except FileOpenError as error:
            yield 0, 0, None, 0, None, error.reason, "skipped"

    def _continue(
        self,
        path: str,
        codec: str,
        skip_lines: int,
        split_no: int,
        lines_before: int,
        version: str,
    ) -> Iterator[tuple]:
        try:
            with self.store.open(path) as handle:
                chunks = self._texts(
                    handle, handle.seek(0, os.SEEK_END), codec, split_no
                )
                yield from (
                    (*piece, 0, version, None, "read")
                    for piece in _with_line_counts(chunks, lines_before, skip_lines)
                )
        except OSError:
            if self.store.version(path) == version:
                raise
        if self.store.version(path) != version:
            yield 0, 0, None, 0, version, "changed", "skipped"

    def _texts(
        self, handle: BinaryIO, file_size: int, codec: str, split_no: int
    ) -> Iterator[str]:
        byte_range = range(
            split_no * self.split_bytes,
            min((split_no + 1) * self.split_bytes, file_size),
        )
        return decode_span(handle, codec, byte_range, file_size, self.piece_bytes)


def _with_line_counts(
    chunks: Iterator[str], lines_before: int, skip_lines: int
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(lines_before, line_count, text)`` per chunk, dropping the file's first ``skip_lines`` lines."""
    for text in chunks:
        line_count = text.count("\n")
        skipped = min(max(skip_lines - lines_before, 0), line_count)
        yield lines_before + skipped, line_count - skipped, (
            text.split("\n", skipped)[-1] if skipped < line_count else ""
        )
        lines_before += line_count


def _read_splits(splits: DataFrame, store: Store, is_whole: bool = False) -> DataFrame:
    """Read each split into pieces, numbering lines from its ``lines_before`` offset."""
    spark = splits.sparkSession
    split_bytes = _UNBOUNDED if is_whole else max(SPLIT_BYTES.get(spark), 4)
    reader = _SplitReader(
        store, HotFileCache(store), PIECE_BYTES.get(spark), split_bytes
    )
    input_cols = [
        "file_path",
        "charset",
        "_skip",
        "split_no",
        "lines_before",
        "_version",
    ]
    passthrough_cols = [
        name for name in splits.columns if name not in ("lines_before", "_version")
    ]
    return with_sizes(
        flat_map_rows(
            repartition_work(splits),
            reader.read,
            input_cols,
            _PIECE_SCHEMA,
            passthrough_cols,
        )
    )


def _plan_remaining_splits(
    first_pieces: DataFrame, request_cols: Sequence[str], store: Store
) -> DataFrame:
    """Return each file's remaining splits that contain a line start, with their ``lines_before`` offsets."""
    remaining_splits = first_pieces.where("more_splits > 0").selectExpr(
        *request_cols,
        "explode(sequence(1L, more_splits)) AS split_no",
        "0L AS lines_before",
        "_version",
    )
    line_counts = _read_splits(
        remaining_splits.withColumns(
            {"_own_skip": F.col("_skip"), "_skip": F.lit(_UNBOUNDED)}
        ),
        store,
    )
    # This window processes one row per split of a file, not one per line.
    preceding_window = (
        Window.partitionBy(*request_cols)
        .orderBy("split_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_pieces.unionByName(
            line_counts.drop("_skip").withColumnRenamed("_own_skip", "_skip")
        )
        .groupBy(*request_cols, "split_no", "_version")
        .agg(F.expr("max(lines_before + line_count) AS line_count"))
        .select(
            *request_cols,
            "split_no",
            F.sum("line_count").over(preceding_window).alias("lines_before"),
            "_version",
        )
        .where("split_no > 0")
    )


def decode_span(
    handle: BinaryIO, codec: str, byte_range: range, file_size: int, piece_bytes: int
) -> Iterator[str]:
    """Decode the lines that start within ``byte_range`` and yield them in chunks."""
    text_start = 0
    if codec == "utf-16":
        bom = read_exactly(handle, 0, min(2, file_size))
        codec = "utf-16-le" if bom == codecs.BOM_UTF16_LE else "utf-16-be"
        text_start = 2 if bom in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE) else 0
    unit_dtype = _CODE_UNITS.get(codec, np.dtype("u1"))
    start = (
        _find_line_start(handle, byte_range.start, file_size, unit_dtype)
        if byte_range.start
        else text_start
    )
    while start < byte_range.stop:
        stop = _find_line_start(
            handle, min(start + piece_bytes, byte_range.stop), file_size, unit_dtype
        )
        yield normalise_lines(
            read_exactly(handle, start, stop).decode(codec, "replace")
        )
        start = stop


def _find_line_start(
    handle: BinaryIO, position: int, file_size: int, unit_dtype: np.dtype
) -> int:
    """Return the first offset at or after ``position`` that follows a line terminator, or ``file_size`` if none."""
    if position >= file_size:
        return file_size
    width = unit_dtype.itemsize
    end = file_size // width * width
    for offset in range((position - 1) // width * width, end, _SEARCH_BYTES):
        code_units = np.frombuffer(
            read_exactly(handle, offset, min(offset + _SEARCH_BYTES + width, end)),
            unit_dtype,
        )
        search_units = code_units[: _SEARCH_BYTES // width]
        for index in np.flatnonzero((search_units == _CR) | (search_units == _LF))[
            :1
        ].tolist():
            is_crlf = code_units[index : index + 2].tolist() == [_CR, _LF]
            return offset + (index + 1 + is_crlf) * width
    return file_size
