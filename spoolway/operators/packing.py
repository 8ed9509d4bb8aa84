"""Pack ordered rows into *pieces*: consecutive rows of one file, concatenated into a size-bounded binary value."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spoolway.operators.batches import ArrowPass, Batches, with_group_starts
from spoolway.operators.ordering import OrderedFrame
from spoolway.settings import PIECE_BYTES


def pack(
    frame: OrderedFrame,
    split_by: Sequence[str] = (),
    *,
    data: Sequence[str] = ("data",),
    firsts: Sequence[str] = (),
    lasts: Sequence[str] = (),
    sums: Sequence[str] = (),
    after: ArrowPass | None = None,
) -> DataFrame:
    """Concatenate the binary ``data`` columns of consecutive rows with equal keys and ``split_by`` values.

    Each piece takes the order and ``firsts`` columns from its first row and the ``lasts`` columns from its last.
    The ``sums`` columns and ``row_count`` are summed; ``row_count`` defaults to 1 per row if the column is missing.
    ``after`` is an optional upstream Arrow pass that already yields the frame's rows in order.
    """
    group_cols, sums = list(dict.fromkeys([*frame.groups, *split_by])), [
        "row_count",
        *sums,
    ]
    firsts = list(dict.fromkeys([*frame.keys, *split_by, *frame.order, *firsts]))
    output_cols = [*firsts, *lasts, *sums, *data]
    piece_bytes = PIECE_BYTES.get(frame.rows.sparkSession)
    if after is None:
        counted_frame = (
            frame
            if "row_count" in frame.rows.columns
            else frame.with_columns(row_count="1L")
        )
        after = ArrowPass.over(counted_frame.arranged(*group_cols, *output_cols))

    def pack_batches(batches: Batches) -> Batches:
        for batch, is_start in with_group_starts(batches, group_cols):
            size_buckets = (
                pc.binary_length(batch[data[0]]).to_numpy().cumsum() // piece_bytes
            )
            is_start[0] = True
            is_start[1:] |= size_buckets[1:] != size_buckets[:-1]
            offsets = np.append(np.flatnonzero(is_start), batch.num_rows).astype(
                np.int32
            )
            arrays = [batch[name].take(offsets[:-1]) for name in firsts]
            arrays += [batch[name].take(offsets[1:] - 1) for name in lasts]
            arrays += [
                np.add.reduceat(batch[name].to_numpy(), offsets[:-1]) for name in sums
            ]
            for values in batch.select(list(data)).columns:
                arrays.append(
                    pc.binary_join(
                        pa.ListArray.from_arrays(offsets, values),
                        pa.scalar(b"", values.type),
                    )
                )
            yield pa.record_batch(arrays, output_cols)

    return after.then(pack_batches, output_cols).result()
