"""Spool the content of very large files to keep it out of the shuffle.

A single task writes all pieces of a file. If the file has no size limit, sorting them in that task could fill
the executor's disk. Large pieces are therefore staged in shared storage, and only their addresses are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spoolway.folders import new_intermediate_uri
from spoolway.operators.batches import Batches
from spoolway.settings import PIECE_BYTES, is_small
from spoolway.sources.blocks import read_exactly
from spoolway.storage import open_store

SPOOL_ADDRESS_COLUMN = "_address"
_SPOOL_ADDRESS_TYPE = (
    "struct<folder: string, path: string, start: bigint, stop: bigint>"
)


def spool_pieces(pieces: DataFrame) -> DataFrame:
    """Move the ``data`` of large pieces into one spool file per task attempt, in the enclosing workspace.

    Small or already spooled inputs are returned unchanged.
    """
    if SPOOL_ADDRESS_COLUMN in pieces.columns or is_small(pieces):
        return pieces
    threshold_bytes = PIECE_BYTES.get(pieces.sparkSession) // 16
    folder = new_intermediate_uri(pieces.sparkSession, "spools")
    schema = pieces.schema.toNullable().add(
        SPOOL_ADDRESS_COLUMN, StructType.fromDDL(_SPOOL_ADDRESS_TYPE)
    )

    def spool_partition(batches: Batches) -> Batches:
        path = f"/{uuid.uuid4().hex}"
        spool_file = None
        bytes_written = 0
        with ExitStack() as stack:
            for batch in batches:
                lengths = pc.binary_length(batch["data"]).to_numpy().astype("int64")
                is_large = lengths > threshold_bytes
                for piece in batch["data"].filter(is_large):
                    spool_file = spool_file or stack.enter_context(
                        open_store(folder).create(path)
                    )
                    spool_file.write(piece.as_buffer())
                end_offsets = bytes_written + (lengths * is_large).cumsum()
                bytes_written += lengths[is_large].sum()
                address_fields = [
                    pa.repeat(folder, len(end_offsets)),
                    pa.repeat(path, len(end_offsets)),
                    end_offsets - lengths,
                    end_offsets,
                ]
                addresses = pa.StructArray.from_arrays(
                    address_fields,
                    schema[SPOOL_ADDRESS_COLUMN].dataType.names,
                    mask=pa.array(~is_large),
                )
                inline_data = pc.if_else(is_large, None, batch["data"])
                columns = [
                    inline_data if name == "data" else batch[name]
                    for name in batch.schema.names
                ]
                yield pa.record_batch([*columns, addresses], schema.names)

    return pieces.mapInArrow(spool_partition, schema)


def load_spooled_pieces(pieces: Iterable[dict]) -> Iterator[dict]:
    """Yield pieces one at a time, loading any spooled data from storage."""
    get_store = cache(open_store)
    with ExitStack() as stack:
        current_path = spool_file = None
        for piece in pieces:
            if address := piece.get(SPOOL_ADDRESS_COLUMN):
                folder, path, start, stop = address.values()
                if path != current_path:
                    stack.close()
                    current_path, spool_file = path, stack.enter_context(
                        get_store(folder).open(path)
                    )
                piece = piece | {"data": read_exactly(spool_file, start, stop)}
            yield piece
