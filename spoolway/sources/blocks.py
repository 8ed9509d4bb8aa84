"""Read files as raw bytes: lengths, byte ranges, fixed-size blocks and checksums."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.operators.batches import (
    ArrowPass,
    Batches,
    as_binary,
    lengths_to_bounds,
    raw_bytes,
)
from spoolway.settings import PIECE_BYTES, SPLIT_BYTES
from spoolway.storage import FileOpenError, Store
from spoolway.tasks import flat_map_rows, build_flat_map_pass, repartition_work

DEFAULT_BLOCK_SIZE = 4096

_RANGE_COLUMNS = ("start", "stop", "_version")


def read_exactly(handle: BinaryIO, start: int, stop: int) -> bytes:
    """Read exactly the bytes from ``start`` to ``stop``. Raise ``OSError`` on a short read."""
    handle.seek(start)
    data = handle.read(stop - start)
    if len(data) != stop - start:
        raise OSError(
            f"file ends at byte {start + len(data)}, expected at least {stop}"
        )
    return data


def probe_files(files: DataFrame, store: Store) -> DataFrame:
    """Try to open each ``file_path``; add ``file_length`` and ``_version``, or the failure reason in ``problem``."""

    def probe_file(path: str | None) -> Iterator[tuple]:
        try:
            version = store.version(path)
            with store.open(path) as handle:
                yield handle.seek(0, os.SEEK_END), version, None
        except FileOpenError as error:
            yield None, None, error.reason

    return flat_map_rows(
        repartition_work(files),
        probe_file,
        ["file_path"],
        "file_length bigint, _version string, problem string",
    )


def read_ranges(
    ranges: DataFrame, store: Store, chunk_bytes: int | None = None
) -> DataFrame:
    """Read ``file_path`` from ``start`` to ``stop`` as ``byte_offset`` and ``data``, optionally in chunks."""
    return _read_range_pieces(ranges, store, chunk_bytes).result()


def _read_range_pieces(
    ranges: DataFrame, store: Store, chunk_bytes: int | None
) -> ArrowPass:
    def read_range(
        path: str, start: int, stop: int, version: str | None = None
    ) -> Iterator[tuple]:
        step = chunk_bytes or max(stop - start, 1)
        with store.open(path) as handle:
            for offset in range(start, max(stop, start + 1), step):
                yield offset, read_exactly(handle, offset, min(offset + step, stop))
        if version is not None and store.version(path) != version:
            raise OSError(f"{path} changed while it was being read")

    input_columns = [
        "file_path",
        *(name for name in _RANGE_COLUMNS if name in ranges.columns),
    ]
    keep_columns = [name for name in ranges.columns if name not in _RANGE_COLUMNS]
    return build_flat_map_pass(
        repartition_work(ranges),
        read_range,
        input_columns,
        "byte_offset bigint, data binary",
        keep_columns,
    )


def read_blocks(
    ranges: DataFrame, store: Store, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Read ranges as ``byte_offset`` and ``block_bytes``, in blocks aligned to ``start``.

    Only a range's last block can be short, and none is empty. Large ranges are split across tasks. If a range
    has the ``_version`` from ``probe_files``, a file modified since then raises an error, preventing torn reads.
    """
    if block_size <= 0:
        raise ValueError("the block size must be positive")
    spark = ranges.sparkSession
    chunk_bytes = max(PIECE_BYTES.get(spark) // block_size, 1) * block_size
    split_bytes = max(SPLIT_BYTES.get(spark) // chunk_bytes, 1) * chunk_bytes
    splits = (
        ranges.where("start < stop")
        .withColumn(
            "start",
            F.expr(f"explode(sequence(bigint(start), stop - 1, {split_bytes}L))"),
        )
        .withColumn("stop", F.expr(f"least(stop, start + {split_bytes})"))
    )
    keep_columns = [name for name in ranges.columns if name not in _RANGE_COLUMNS]

    def explode_blocks(batches: Batches) -> Batches:
        """Explode chunks into one row per block. Blocks are zero-copy slices of the chunk buffer."""
        for batch in batches:
            data, bounds = raw_bytes(batch["data"])
            block_counts = -(-np.diff(bounds) // block_size)
            chunk_indices = np.repeat(np.arange(len(block_counts)), block_counts)
            offsets_in_chunk = (
                np.arange(len(chunk_indices))
                - lengths_to_bounds(block_counts)[chunk_indices]
            ) * block_size
            blocks = {
                "byte_offset": batch["byte_offset"].to_numpy()[chunk_indices]
                + offsets_in_chunk,
                "block_bytes": as_binary(
                    data, np.append(bounds[chunk_indices] + offsets_in_chunk, len(data))
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(chunk_indices) for name in keep_columns}
                | blocks
            )

    return (
        _read_range_pieces(splits, store, chunk_bytes)
        .then(explode_blocks, keep_columns, "byte_offset bigint, block_bytes binary")
        .result()
    )


def checksums(files: DataFrame, store: Store) -> DataFrame:
    """Add ``file_size``, ``content_md5`` and ``content_crc32``; all null for a file that cannot be opened."""
    chunk_bytes = PIECE_BYTES.get(files.sparkSession)

    def compute_checksums(path: str) -> Iterator[tuple]:
        size = 0
        md5 = hashlib.md5(usedforsecurity=False)
        crc = 0
        try:
            with store.open(path) as handle:
                while data := handle.read(chunk_bytes):
                    md5.update(data)
                    size, crc = size + len(data), zlib.crc32(data, crc)
            yield size, md5.hexdigest(), crc
        except FileOpenError:
            yield None, None, None

    checksum_schema = "file_size bigint, content_md5 string, content_crc32 bigint"
    return flat_map_rows(
        repartition_work(files, "file_path"),
        compute_checksums,
        ["file_path"],
        checksum_schema,
    )


def compare_blocks(
    pairs: DataFrame, source: Store, target: Store, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Compare each ``source_path`` with its ``target_path`` block by block; add ``block_count`` and ``is_identical``.

    Each file is read through one handle, so a concurrent change or delete only fails the comparison, not the job.
    """
    if block_size <= 0:
        raise ValueError("the block size must be positive")

    def compare_files(source_path: str, target_path: str) -> Iterator[tuple]:
        block_count, is_identical = 0, True
        try:
            with source.open(source_path) as source_file, target.open(
                target_path
            ) as target_file:
                while block := source_file.read(block_size):
                    block_count, is_identical = (
                        block_count + 1,
                        is_identical and target_file.read(len(block)) == block,
                    )
                yield block_count, is_identical and not target_file.read(1)
        except FileOpenError:
            yield None, False

    path_columns = ["source_path", "target_path"]
    return flat_map_rows(
        repartition_work(pairs, *path_columns),
        compare_files,
        path_columns,
        "block_count bigint, is_identical boolean",
    )
