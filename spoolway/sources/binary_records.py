"""Reading files of packed binary records, as ``format_binary`` writes them.

A record's start is only known from the end of the one before, so one task skips through each file, from
length to length. It hands out pieces of whole records, which are cut up and decoded in parallel.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spoolway.folders import Folder
from spoolway.functions.binary import LONG_STRING, NUMBER_TYPES, parse_binary
from spoolway.functions.records import Layout
from spoolway.operators.batches import (
    ArrowPass,
    Batches,
    as_binary,
    concat_ranges,
    raw_bytes,
)
from spoolway.settings import PIECE_BYTES
from spoolway.sources.blocks import DEFAULT_BLOCK_SIZE, read_exactly
from spoolway.storage import FileOpenError, Store
from spoolway.tasks import flat_map_rows, repartition_work

_PIECE_SCHEMA = "byte_offset bigint, records_before bigint, edges array<int>, data binary, problem string"
_RECORD_SCHEMA = "record_no bigint, byte_offset bigint, packed binary"


class BinaryReadResult(NamedTuple):
    """Complete ``records``, plus ``failures`` for files that cannot be opened or have unparsed trailing bytes."""

    records: DataFrame
    failures: DataFrame


def read_binary_records(
    files: DataFrame,
    store: Store,
    table_folder: Folder,
    layout: Layout,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> BinaryReadResult:
    """Parse each ``file_path`` into a 1-based ``record_no``, ``byte_offset`` and the fields of ``layout``.

    Reading stops at the first record that is incomplete or has an invalid length byte, and its offset is
    reported as a failure. Records may span blocks. The raw chunks are saved in ``table_folder``.
    """
    if block_size <= 0:
        raise ValueError("the block size must be positive")
    widths = [
        None if field_type == "string" else NUMBER_TYPES[field_type].itemsize
        for field_type in layout.values()
    ]
    chunk_bytes = max(PIECE_BYTES.get(files.sparkSession) // block_size, 1) * block_size

    def read_file(path: str) -> Iterator[tuple]:
        try:
            with store.open(path) as handle:
                yield from _pieces(handle, widths, chunk_bytes)
        except FileOpenError as error:
            yield None, None, None, None, error.reason

    chunks = flat_map_rows(
        repartition_work(files, "file_path"), read_file, ["file_path"], _PIECE_SCHEMA
    )
    chunks = table_folder.save(
        "packed", repartition_work(chunks, "file_path", "byte_offset")
    )
    keep_columns = files.columns
    packed = ArrowPass.over(chunks.where("problem IS NULL")).then(
        lambda batches: _explode_records(batches, keep_columns),
        keep_columns,
        _RECORD_SCHEMA,
    )
    failures = chunks.where("problem IS NOT NULL").select(
        *files.columns, "byte_offset", "problem"
    )
    return BinaryReadResult(parse_binary(packed, layout), failures)


def _explode_records(batches: Batches, keep_columns: Sequence[str]) -> Batches:
    """Explode chunks into one row per record. Records are zero-copy slices of the chunk buffer."""
    for batch in batches:
        data, bounds = raw_bytes(batch["data"])
        record_counts = batch["edges"].value_lengths().to_numpy() - 1
        chunk_indices = np.repeat(np.arange(len(record_counts)), record_counts)
        starts = (
            batch["edges"]
            .flatten()
            .to_numpy()[np.arange(len(chunk_indices)) + chunk_indices]
        )
        records = {
            "record_no": concat_ranges(
                batch["records_before"].to_numpy() + 1, record_counts
            ),
            "byte_offset": batch["byte_offset"].to_numpy()[chunk_indices] + starts,
            "packed": as_binary(
                data, np.append(bounds[chunk_indices] + starts, len(data))
            ),
        }
        yield pa.record_batch(
            {name: batch[name].take(chunk_indices) for name in keep_columns} | records
        )


def _pieces(
    handle: BinaryIO, widths: Sequence[int | None], chunk_bytes: int
) -> Iterator[tuple]:
    file_length = handle.seek(0, os.SEEK_END)
    offset = records_before = min_record_bytes = 0
    while offset < file_length:
        if offset + min_record_bytes > file_length:
            yield offset, records_before, None, None, "unparsed_rest"
            return
        data = read_exactly(
            handle, offset, min(offset + min_record_bytes + chunk_bytes, file_length)
        )
        boundaries, min_record_bytes = _find_record_boundaries(data, widths)
        if len(boundaries) > 1:
            yield offset, records_before, boundaries, data[: boundaries[-1]], None
        offset = offset + boundaries[-1]
        records_before = records_before + len(boundaries) - 1


def _find_record_boundaries(
    data: bytes, widths: Sequence[int | None]
) -> tuple[list[int], float]:
    """Return the boundaries of the complete records and the minimum length of the next record."""
    boundaries, offset, size = [0], 0, len(data)
    while True:
        for width in widths:
            if width:
                offset += width
            elif offset >= size:
                offset += 1
            elif data[offset] < LONG_STRING:
                offset += 1 + data[offset]
            elif data[offset] == LONG_STRING:
                offset += 5 + int.from_bytes(data[offset + 1 : offset + 5], "big")
            else:
                return boundaries, math.inf
        if offset > size:
            return boundaries, offset - boundaries[-1]
        boundaries.append(offset)
