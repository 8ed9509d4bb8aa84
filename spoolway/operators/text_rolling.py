"""File rolling for text read from files, without creating a Spark row per line.

The result matches ``rolling.roll_files`` applied to the individual lines. However, the text is shuffled and sorted
in its original pieces, and lines exist only as offsets into Arrow buffers while file boundaries are computed.
"""

from __future__ import annotations

from collections.abc import Sequence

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
from spoolway.operators.deadlines import compute_deadline_triggers_from
from spoolway.operators.ordering import OrderedFrame, previous_value, running_sum
from spoolway.operators.rolling import (
    NO_LIMIT,
    PER_ROW_COLUMNS,
    RollPolicy,
    pack_triggered_rows,
    with_state,
)

_LF = 10
_LINE_SCHEMA = (
    "line_no bigint, data binary, row_count bigint, size bigint, "
    "_reach bigint, _renew bigint, _forced boolean, _next_reach bigint"
)
_LINES_PER_BATCH = 1 << 16


def roll_text(
    stream: OrderedFrame, policy: RollPolicy, split_by: Sequence[str] = ()
) -> DataFrame:
    """Split text pieces into files by row count or byte size.

    The last order column must be ``line_no``, the number of each piece's first line.
    """
    if policy.seconds_per_file or policy.close_on_marker or policy.close_on_name_change:
        raise ValueError("text from files can only be cut by rows or by bytes")
    by_bytes = policy.bytes_per_file > 0
    limit = min(policy.bytes_per_file or policy.rows_per_file or NO_LIMIT, NO_LIMIT)
    size_column, state_field = (
        ("text_bytes", "open_size") if by_bytes else ("line_count", "open_rows")
    )
    stream = (
        with_state(stream)
        .with_columns(
            _sizes=r"transform(slice(split(text, '\n'), 1, int(line_count)), line -> octet_length(line) + 1)"
        )
        .running(
            _through=running_sum(size_column),
            _size_before=previous_value("last_line_bytes"),
        )
        .with_columns(
            _start=f"_through - {size_column} + coalesce(_state.{state_field}, 0)",
            _size_before="coalesce(_size_before, 0)",
            _text="binary(text)",
            _ends_file="false",
        )
    )

    def build_line_pass(pieces: OrderedFrame, columns: Sequence[str]) -> ArrowPass:
        passthrough_columns = [
            name
            for name in columns
            if name in pieces.rows.columns and name != "line_no"
        ]

        def explode_lines(batches: Batches) -> Batches:
            for batch in batches:
                slice_ids = batch["line_count"].to_numpy().cumsum() // _LINES_PER_BATCH
                boundaries = [
                    0,
                    *np.flatnonzero(np.diff(slice_ids)) + 1,
                    batch.num_rows,
                ]
                for start, stop in zip(boundaries, boundaries[1:]):
                    yield _split_into_lines(
                        batch[start:stop], passthrough_columns, limit, by_bytes
                    )

        # Finding file boundaries only requires line sizes, so that pass does not shuffle the text.
        content_column = "_text" if "data" in columns else "_sizes"
        sorted_pieces = pieces.arranged(
            *passthrough_columns,
            "line_no",
            "line_count",
            content_column,
            "_start",
            "_size_before",
        )
        return ArrowPass.over(sorted_pieces).then(
            explode_lines, passthrough_columns, _LINE_SCHEMA
        )

    first_deadline = F.expr(f"IF(_was_open, {limit + by_bytes}L, NULL)")
    return pack_triggered_rows(
        stream,
        compute_deadline_triggers_from(
            stream, build_line_pass, [*PER_ROW_COLUMNS, *split_by], first_deadline
        ),
        split_by,
    )


def _split_into_lines(
    pieces: pa.RecordBatch,
    passthrough_columns: Sequence[str],
    limit: int,
    by_bytes: bool,
) -> pa.RecordBatch:
    """Return one row per line, with the values that ``rolling`` would compute for the same limit."""
    if "_text" in pieces.schema.names:
        text, _ = raw_bytes(pieces["_text"])
        offsets = np.append(0, np.flatnonzero(text == _LF) + 1)
        data = as_binary(text, offsets)
    else:
        offsets = lengths_to_bounds(pieces["_sizes"].flatten().to_numpy())
        data = pa.nulls(len(offsets) - 1, pa.binary())
    line_counts = pieces["line_count"].to_numpy()
    line_sizes = np.diff(offsets)
    piece_index = np.repeat(np.arange(len(line_counts)), line_counts)
    first_lines = line_counts.cumsum() - line_counts
    line_index = np.arange(len(line_sizes)) - first_lines[piece_index]
    piece_start = pieces["_start"].to_numpy()[piece_index]
    if by_bytes:
        start = piece_start + offsets[:-1] - offsets[first_lines][piece_index]
        previous_sizes = np.roll(line_sizes - 1, 1)
        previous_sizes[first_lines] = pieces["_size_before"].to_numpy()
        position = start + np.minimum(previous_sizes, limit)
        new_deadline = start + limit + 1
        next_position = start + 2 * line_sizes - 1
    else:
        position = piece_start + line_index
        new_deadline = position + limit
        next_position = position + 1
    line_columns = {
        "line_no": pieces["line_no"].to_numpy()[piece_index] + line_index,
        "data": data,
        "row_count": np.ones_like(line_sizes),
        "size": line_sizes,
        "_reach": position,
        "_renew": new_deadline,
        "_forced": np.zeros(len(line_sizes), bool),
        "_next_reach": next_position,
    }
    return pa.record_batch(
        {name: pieces[name].take(piece_index) for name in passthrough_columns}
        | line_columns
    )
