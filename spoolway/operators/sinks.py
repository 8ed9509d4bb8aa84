"""File sink that writes ordered rows to named files, with one directory per key."""

from __future__ import annotations

import os
import socket
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, save_with_metrics, pinned, workspace
from spoolway.functions.binary import gzip_member
from spoolway.functions.charsets import WRITABLE_CHARSETS, encode
from spoolway.functions.templates import (
    DEFAULT_TIME_FORMAT,
    expand_template,
    validate_template,
)
from spoolway.operators.chunks import CHUNK_COLUMN
from spoolway.operators.ordering import OrderedFrame
from spoolway.operators.rolling import RollPolicy, roll_files
from spoolway.operators.spooling import spool_pieces
from spoolway.operators.text_rolling import roll_text
from spoolway.operators.writer import (
    ShuffleStrategy,
    resolve_path_conflicts,
    build_key_path,
    save_manifest,
    write_chunks,
    write_named_files,
    write_pieces,
)
from spoolway.settings import is_small
from spoolway.storage import Store

# When balancing partitions, this many lines in a text piece count as one regular row.
_LINES_PER_ROW = 4
# The only columns that determine file boundaries, apart from per-row file names.
_CONTROL_COLUMNS = {
    "payload_bytes",
    "ts",
    "is_marker",
    "_state",
    *(field.name for field in fields(RollPolicy)),
}
_MAX_BROADCAST_FILES = 500_000
_NAME_COLUMNS = ("file_name", "path", "temp_name", "temp_path")
_PIECE_ONLY_COLUMNS = ("opens", "size", "position", "numbered_names")
# Used by pieces and manifests, so not allowed as key or order column names.
_RESERVED_COLUMNS = {
    *_PIECE_ONLY_COLUMNS,
    *(
        "payload",
        "data",
        "raw_name",
        "tripped",
        "trips",
        "deadline",
        "step",
        "row_count",
        "closed_by",
        "is_final",
    ),
    *(
        "file_num",
        "file_size",
        "content_md5",
        "status",
        "problem",
        "payload_bytes",
        "is_displaced",
    ),
    *_NAME_COLUMNS,
}


class RuntimeContext(NamedTuple):
    """The values of %HOST, %PROCID, %PEID and %PELAUNCHNUM.

    They describe the application, not the executor, so a task that is run again writes the same names.
    """

    host_name: str
    process_name: str
    element_no: int = 0
    launch_count: int = 0

    @classmethod
    def here(cls) -> RuntimeContext:
        host = socket.gethostname()
        return cls(host, f"{os.getpid()}@{host}")


@dataclass(frozen=True)
class FileSink:
    """Configuration for writing a stream to files, shared by batch and streaming jobs.

    Each ``key`` gets its own directory, and its rows are sorted by the ``order`` columns. Key and order
    columns must not be null; rows that match on all of them are deduplicated as redeliveries.

    Files are named by ``template`` or by the template in each row's ``name_column``, in which case a
    file closes when that value changes. %TIME is the ``ts`` of a file's first row. If a name repeats,
    the later file overwrites the earlier one. Set ``unique_names`` to skip conflict detection when per-row
    names are known not to repeat. Without ``runtime``, its four variables are left unexpanded.

    Each file is written to a temporary path and renamed once complete. That path is the ``temp_file``
    template in the key's directory if set, or else a hidden name next to the final path.

    Text rows are encoded in ``charset`` and terminated with LF; with ``binary``, rows are concatenated as is.
    Setting ``gzip_level`` compresses each file with gzip; size limits still apply to the uncompressed bytes.
    """

    template: str | None = None
    policy: RollPolicy = RollPolicy()
    name_column: str | None = None
    unique_names: bool = False
    key: str = "sink_id"
    order: tuple[str, ...] = ("seq",)
    data_column: str = "line_text"
    binary: bool = False
    charset: str = "UTF-8"
    gzip_level: int | None = None
    time_format: str = DEFAULT_TIME_FORMAT
    runtime: RuntimeContext | None = None
    temp_file: str | None = None

    def __post_init__(self) -> None:
        if (self.template is None) == (self.name_column is None):
            raise ValueError(
                "name the files by exactly one of template and name_column"
            )
        for template in (self.template, self.temp_file):
            if template is not None:
                validate_template(template)
        if self.charset.upper() not in WRITABLE_CHARSETS:
            raise ValueError(
                f"cannot write {self.charset!r}; the charsets are {', '.join(WRITABLE_CHARSETS)}"
            )
        if not self.time_format:
            raise ValueError("the time format must not be empty")
        object.__setattr__(
            self,
            "policy",
            replace(self.policy, close_on_name_change=self.template is None),
        )

    @property
    def names_can_repeat(self) -> bool:
        return not (self.unique_names or "%FILENUM" in (self.template or ""))

    def check(self, df: DataFrame) -> None:
        """Validate the input schema, raising ``ValueError`` for missing, mistyped or reserved columns."""
        actual_types = dict(df.dtypes)
        required_types = {self.data_column: "binary" if self.binary else "string"}
        if self.name_column:
            required_types[self.name_column] = "string"
        if "is_marker" in actual_types or self.policy.close_on_marker:
            required_types["is_marker"] = "boolean"
        if (
            "ts" in actual_types
            or self.policy.seconds_per_file
            or "%TIME" in f"{self.template or '%TIME'}{self.temp_file}"
        ):
            required_types["ts"] = "timestamp_ntz"
        errors = [
            f"{name} must be {dtype}"
            for name, dtype in required_types.items()
            if actual_types.get(name) != dtype
        ]
        errors += [
            f"{name} is missing"
            for name in (self.key, *self.order)
            if name not in actual_types
        ]
        errors += [
            f"{name} is a reserved name"
            for name in (self.key, *self.order)
            if name in _RESERVED_COLUMNS
        ]
        if errors:
            raise ValueError(f"rows for the sink: {'; '.join(errors)}")

    def unnamed(self, df: DataFrame) -> DataFrame:
        """Return the data rows that ``stream`` drops because their file name is null or empty."""
        is_data = "NOT is_marker" if "is_marker" in df.columns else "true"
        unnamed_rows = df.where(f"{is_data} AND coalesce({self.name_column}, '') = ''")
        return unnamed_rows.dropDuplicates([self.key, *self.order])

    def left_out(self, df: DataFrame) -> DataFrame | None:
        """Return the deduplicated data rows that ``stream`` drops, with a ``reason``; None if it never drops any."""
        return (
            self.unnamed(df).withColumn("reason", F.lit("no_name"))
            if self.name_column
            else None
        )

    def stream(self, df: DataFrame, keep_markers: bool = False) -> OrderedFrame:
        """Build an ordered stream, deduplicating redelivered rows and treating null payloads as empty."""
        self.check(df)
        is_marker = "is_marker" if "is_marker" in df.columns else "false"
        if not (keep_markers or self.policy.close_on_marker):
            df = df.where(f"NOT {is_marker}").drop("is_marker")
            is_marker = "false"
        if self.name_column:
            df = df.withColumn("raw_name", F.col(self.name_column)).where(
                f"{is_marker} OR raw_name != ''"
            )
        df = df.withColumns(self._payload())
        control_columns = [
            name
            for name in df.columns
            if name in _CONTROL_COLUMNS or (name == "raw_name" and self.name_column)
        ]
        stream = OrderedFrame.of(
            df, [self.key], self.order, drop_repeats=True, outline=control_columns
        )
        # Recompute the length from the payload to avoid shuffling both.
        return replace(
            stream,
            rows=stream.rows.withColumn(
                "payload_bytes", F.expr("bigint(length(payload))")
            ),
        )

    def stream_of_text(self, pieces: DataFrame) -> OrderedFrame:
        """Order pieces from ``read_text``. Requires a UTF-8 sink whose last order column is ``line_no``."""
        if (
            self.binary
            or self.charset.upper() != "UTF-8"
            or self.order[-1] != "line_no"
        ):
            raise ValueError(
                "this sink needs its text as rows; give it the lines instead of the pieces"
            )
        non_empty = pieces.where("line_count > 0").selectExpr(
            "*", "lines_before + 1 AS line_no"
        )
        return OrderedFrame.of(
            non_empty,
            [self.key],
            self.order,
            weight=F.expr(f"1 + line_count DIV {_LINES_PER_ROW}"),
        )

    def pieces(self, stream: OrderedFrame, split_by: Sequence[str] = ()) -> DataFrame:
        """Split a row or text stream into files and return their pieces; see ``rolling.roll_files``."""
        if "payload" in stream.rows.columns:
            separator = (
                b""
                if self.binary
                else "\n".encode(WRITABLE_CHARSETS[self.charset.upper()])
            )
            pieces = roll_files(
                stream, self.policy, separator=separator, split_by=split_by
            )
        else:
            pieces = roll_text(stream, self.policy, split_by)
        return (
            pieces
            if self.gzip_level is None
            else pieces.withColumn("data", gzip_member("data", self.gzip_level))
        )

    def file_name(self, template: str | None = None) -> Column:
        """Build a file's name from the columns of its first piece, optionally using a different ``template``."""
        template = template or self.template
        file_num = "file_num" if self.template else F.expr("numbered_names - 1")
        runtime = [F.lit(value) for value in self.runtime or ()]
        formatted_time = F.date_format("ts", self.time_format)
        return expand_template(
            F.lit(template) if template else "raw_name",
            file_num,
            formatted_time,
            runtime,
        )

    def with_names(self, pieces: DataFrame) -> DataFrame:
        """Add ``file_name``, ``path`` and any temporary equivalents, treating each piece as its file's first."""
        named_pieces = pieces.withColumn("file_name", self.file_name()).withColumn(
            "path", build_key_path(self.key, "file_name")
        )
        if self.temp_file is None:
            return named_pieces
        named_pieces = named_pieces.withColumn(
            "temp_name", self.file_name(self.temp_file)
        )
        return named_pieces.withColumn(
            "temp_path", build_key_path(self.key, "temp_name")
        )

    def write_pieces(
        self, pieces: DataFrame, store: Store, in_place: bool = False
    ) -> DataFrame:
        """Write complete files; see ``writer.write_pieces``.

        Set ``in_place`` when the pieces come directly from packing and have no unresolved path conflicts.
        Otherwise they are read twice if names can repeat or ``temp_file`` is set.
        """
        file_keys = [self.key, "file_num"]
        strategy = (
            ShuffleStrategy.SHUFFLE
            if self.policy.rows_per_file or self.policy.bytes_per_file
            else ShuffleStrategy.SPOOL
        )
        if in_place and CHUNK_COLUMN in pieces.columns:
            named_pieces = self.with_names(pieces).drop(
                *set(_PIECE_ONLY_COLUMNS) - {"opens"}
            )
            files = write_chunks(named_pieces, store, file_keys, self.order, strategy)
        elif in_place or not (self.names_can_repeat or self.temp_file):
            named_pieces = self.with_names(pieces).drop(*_PIECE_ONLY_COLUMNS)
            files = write_pieces(
                named_pieces,
                store,
                file_keys,
                self.order,
                ShuffleStrategy.IN_PLACE if in_place else strategy,
            )
        else:
            files = write_named_files(
                pieces.drop(*_PIECE_ONLY_COLUMNS),
                self._claims(pieces),
                store,
                file_keys,
                self.order,
            )
        return files.withColumnRenamed("ts", "opened_at")

    def write(self, stream: OrderedFrame | DataFrame, output: Folder) -> DataFrame:
        """Write an entire stream under ``output/files``, then save and return the manifest."""
        with workspace(output.spark):
            stream = stream if isinstance(stream, OrderedFrame) else self.stream(stream)
            if (pieces := self._pieces_in_place(stream)) is not None:
                return save_manifest(
                    output, self.write_pieces(pieces, output.files, in_place=True)
                )
            return save_manifest(
                output,
                self.write_pieces(
                    pinned(spool_pieces(self.pieces(stream))), output.files
                ),
            )

    def _pieces_in_place(self, stream: OrderedFrame) -> DataFrame | None:
        """Return pieces that the packing tasks can write directly, or None if another shuffle is needed.

        Path conflicts are resolved up front on the rows without their payload, and the displaced or replaced
        files are broadcast. For a small stream, the second shuffle is cheaper than this extra pass.
        """
        file_keys = [self.key, "file_num"]
        chunk_columns = [CHUNK_COLUMN] if stream.is_split else []
        if self.temp_file:
            return None
        if not self.names_can_repeat:
            return self.pieces(stream, chunk_columns)
        if is_small(stream.rows):
            return None
        size_expr = "payload_bytes" if self.policy.bytes_per_file else "0L"
        metadata_stream = (
            stream.with_columns(payload="X''", payload_bytes=size_expr)
            if "payload" in stream.rows.columns
            else stream
        )
        resolved_files = self._claims(self.pieces(metadata_stream))
        skipped_files = resolved_files.where("is_displaced OR NOT is_final").select(
            *file_keys, "is_displaced", "is_final"
        )
        skipped_files, skipped_count = save_with_metrics(skipped_files, "count(*)")
        if skipped_count > _MAX_BROADCAST_FILES:
            return None
        flagged_pieces = self.pieces(stream, chunk_columns).join(
            F.broadcast(skipped_files), file_keys, "left"
        )
        return flagged_pieces.fillna({"is_displaced": False, "is_final": True})

    def _claims(self, pieces: DataFrame) -> DataFrame:
        """Return one row per file with its names, plus the ``resolve_path_conflicts`` flags if names can repeat."""
        file_keys = [self.key, "file_num"]
        first_pieces = self.with_names(pieces.where("opens AND row_count > 0"))
        file_names = first_pieces.select(
            *file_keys,
            *(name for name in _NAME_COLUMNS if name in first_pieces.columns),
        )
        return (
            resolve_path_conflicts(file_names, file_keys)
            if self.names_can_repeat
            else file_names
        )

    def with_payload(self, stream: OrderedFrame) -> OrderedFrame:
        """Add the encoded data column and its byte length to an already ordered stream."""
        return stream.with_columns(**self._payload())

    def _payload(self) -> dict[str, Column]:
        data = F.col(self.data_column)
        payload = F.coalesce(
            data if self.binary else encode(data, self.charset.upper()), F.lit(b"")
        )
        return {"payload": payload, "payload_bytes": F.length(payload).cast("bigint")}
