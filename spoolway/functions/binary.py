"""Binary formats: big-endian serialization of typed records, and gzip compression."""

from __future__ import annotations

import gzip
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from spoolway.functions.paths import ColumnOrName
from spoolway.functions.records import Layout
from spoolway.operators.batches import ArrowPass, Batches, as_binary, raw_bytes

# In binary records, strings of at least this many bytes are prefixed with this marker byte and a four-byte length.
LONG_STRING = 128
NUMBER_TYPES = {
    "int": np.dtype(">i4"),
    "bigint": np.dtype(">i8"),
    "float": np.dtype(">f4"),
    "double": np.dtype(">f8"),
}


def format_binary(layout: Layout) -> Column:
    """Serialize a record's columns as big-endian binary, with strings as length-prefixed UTF-8."""

    def pack(*columns: pa.Array) -> pa.Array:
        return pack_records(columns, layout)

    return F.arrow_udf(pack, BinaryType())(*layout)


def pack_records(columns: Sequence[pa.Array], layout: Layout) -> pa.Array:
    """Serialize Arrow arrays with the ``format_binary`` encoding. A record with any null field becomes null."""
    parts = []
    for values, field_type in zip(columns, layout.values()):
        if field_type == "string":
            lengths = pc.binary_length(values)
            length_byte = _encode_big_endian(
                pc.min_element_wise(lengths, LONG_STRING), np.dtype("u1")
            )
            extended_length = pc.if_else(
                pc.less(lengths, LONG_STRING),
                b"",
                _encode_big_endian(lengths, NUMBER_TYPES["int"]),
            )
            parts += [length_byte, extended_length, values.cast(pa.binary())]
        else:
            parts.append(_encode_big_endian(values, NUMBER_TYPES[field_type]))
    return pc.binary_join_element_wise(*parts, b"")


def _encode_big_endian(numbers: pa.Array, dtype: np.dtype) -> pa.Array:
    with np.errstate(over="ignore"):
        data = numbers.fill_null(0).to_numpy().astype(dtype).view(np.uint8)
    return pc.if_else(
        numbers.is_valid(),
        as_binary(data, np.arange(len(numbers) + 1) * dtype.itemsize),
        None,
    )


def parse_binary(rows: DataFrame | ArrowPass, layout: Layout) -> DataFrame:
    """Replace the ``packed`` column, which holds one complete ``format_binary`` record, with its decoded fields."""
    rows = rows if isinstance(rows, ArrowPass) else ArrowPass.over(rows)
    passthrough_cols = [name for name in rows.schema.names if name != "packed"]

    def unpack(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols}
                | _unpack_fields(batch["packed"], layout)
            )

    raw_schema = ", ".join(
        f"`{name}` {'binary' if field_type == 'string' else field_type}"
        for name, field_type in layout.items()
    )
    string_exprs = {
        name: F.expr(f"make_valid_utf8(string(`{name}`))")
        for name, field_type in layout.items()
        if field_type == "string"
    }
    return (
        rows.then(unpack, passthrough_cols, raw_schema)
        .result()
        .withColumns(string_exprs)
    )


def _unpack_fields(
    records: pa.Array, layout: Layout
) -> dict[str, np.ndarray | pa.Array]:
    """Decode one field at a time, vectorized across all records."""
    data, record_offsets = raw_bytes(records)
    offsets, fields = record_offsets[:-1], {}
    for name, field_type in layout.items():
        if field_type == "string":
            lengths = data[offsets].astype(np.int64)
            is_long = lengths == LONG_STRING
            lengths[is_long] = _read_numbers(
                data, offsets[is_long] + 1, NUMBER_TYPES["int"]
            )
            offsets = offsets + 1 + 4 * is_long + lengths
            strings_and_gaps = as_binary(
                data,
                np.append(np.column_stack([offsets - lengths, offsets]), len(data)),
            )
            fields[name] = strings_and_gaps.take(np.arange(len(offsets)) * 2)
        else:
            fields[name], offsets = (
                _read_numbers(data, offsets, NUMBER_TYPES[field_type]),
                offsets + NUMBER_TYPES[field_type].itemsize,
            )
    return fields


def _read_numbers(data: np.ndarray, offsets: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return (
        data[offsets[:, None] + np.arange(dtype.itemsize)]
        .ravel()
        .view(dtype)
        .astype(dtype.newbyteorder("="))
    )


def gzip_member(data: ColumnOrName, level: int = 6) -> Column:
    """Compress each value as a gzip member. Concatenated members form a standard gzip file."""

    def compress(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [gzip.compress(chunk, level, mtime=0) for chunk in chunks.to_pylist()],
            pa.binary(),
        )

    return F.arrow_udf(compress, BinaryType())(data)
