"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spoolway.operators.batches import lengths_to_bounds

SLICE_BYTES = 1 << 20


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds ``limit`` by at most the size of their last item."""
    slice_ids = lengths_to_bounds(sizes)[:-1] // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of about ``limit`` bytes, bounding a task's working memory for any batch size."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slice_by_size(lengths.fill_null(0).to_numpy(), limit)


def make_batched_udf(
    func: Callable[..., pa.Array], return_type: str, max_rows: int = 4096
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that passes it at most ``max_rows`` rows per call."""
    return _make_sliced_udf(
        func,
        return_type,
        lambda first_column: slice_by_size(
            np.ones(len(first_column), np.int64), max_rows
        ),
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Like ``make_batched_udf``, but each call gets about ``limit`` bytes or list elements of the first argument."""
    return _make_sliced_udf(
        func, return_type, lambda first_column: text_slices(first_column, limit)
    )


def _make_sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    get_slices: Callable[[pa.Array], Iterator[slice]],
) -> Callable[..., Column]:
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in get_slices(columns[0])
            ]
        )

    # Marked non-deterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
