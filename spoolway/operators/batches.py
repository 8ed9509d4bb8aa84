"""Utilities for processing the sorted Arrow batches of a partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ArrowPass:
    """Chains batch transforms in a single ``mapInArrow`` call, so that rows are converted only once."""

    source: DataFrame
    schema: StructType
    functions: tuple[Callable[[Batches], Batches], ...] = ()

    @classmethod
    def over(cls, source: DataFrame) -> ArrowPass:
        return cls(source, source.schema)

    def then(
        self,
        function: Callable[[Batches], Batches],
        keep_cols: Sequence[str],
        added_schema: str = "",
    ) -> ArrowPass:
        """Append a transform that outputs ``keep_cols`` followed by the columns in the DDL string ``added_schema``."""
        fields = [self.schema[name] for name in keep_cols] + (
            StructType.fromDDL(added_schema).fields if added_schema else []
        )
        return ArrowPass(self.source, StructType(fields), (*self.functions, function))

    def result(self) -> DataFrame:
        functions = self.functions

        def apply_functions(batches: Batches) -> Batches:
            for function in functions:
                batches = function(batches)
            return batches

        return self.source.mapInArrow(apply_functions, self.schema)


def with_group_starts(
    batches: Batches, key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a mask of rows whose key differs from the previous row's, even across batches."""
    previous_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        is_group_start = np.zeros(batch.num_rows, bool)
        is_group_start[0] = [
            batch[name][0].as_py() for name in key_cols
        ] != previous_key
        for name in key_cols:
            previous = batch[name][:-1]
            current = batch[name][1:]
            has_changed = pc.coalesce(
                pc.not_equal(previous, current),
                pc.xor(previous.is_null(), current.is_null()),
            )
            is_group_start[1:] |= has_changed.to_numpy(zero_copy_only=False)
        previous_key = [batch[name][-1].as_py() for name in key_cols]
        yield batch, is_group_start


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def as_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. This is the inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
