"""Supported character encodings for reading and writing files."""

from __future__ import annotations

import codecs
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spoolway.functions.paths import ColumnOrName

# Maps supported charset names (uppercase) to Python codecs.
WRITABLE_CHARSETS = {
    "UTF-8": "utf-8",
    "UTF-16LE": "utf-16-le",
    "UTF-16BE": "utf-16-be",
    "ISO-8859-1": "latin-1",
    "US-ASCII": "ascii",
    "WINDOWS-1252": "cp1252",
}
# Plain UTF-16 gets its endianness from a byte order mark (BOM), which is read but never written.
READABLE_CHARSETS = {**WRITABLE_CHARSETS, "UTF-16": "utf-16"}


def register_charset(name: str, codec: str | None = None) -> None:
    """Register a charset for reading and writing, defaulting to the Python codec of the same name.

    Files are split on CR and LF bytes, so the charset must encode these the same way as ASCII.
    """
    codec = codecs.lookup(codec or name).name
    if "\r\n".encode(codec) != b"\r\n" or codec.startswith(("iso2022", "utf-7", "hz")):
        raise ValueError(f"the lines of {name} cannot be decoded one by one")
    WRITABLE_CHARSETS[name.upper()] = READABLE_CHARSETS[name.upper()] = codec


def canonical_charset(name: ColumnOrName) -> Column:
    """Normalize a charset name to uppercase, defaulting to UTF-8 if null."""
    return F.coalesce(
        F.translate(name, ascii_lowercase, ascii_uppercase), F.lit("UTF-8")
    )


def encode(text: Column, charset: str) -> Column:
    """Encode text in a writable charset, replacing each unmappable code point with '?'."""
    if charset == "UTF-8":
        return text.cast("binary")
    if charset.startswith("UTF-16"):
        return F.encode(text, charset)
    if not _is_single_byte(WRITABLE_CHARSETS[charset]):
        return _encode_with_udf(text, WRITABLE_CHARSETS[charset])
    # Spark rejects unmappable code points and does not support windows-1252, so first translate each
    # character to the ISO-8859-1 character that encodes to the target byte.
    supported_chars = bytes(range(256)).decode(WRITABLE_CHARSETS[charset], "ignore")
    remapped_chars = "".join(
        char
        for char in supported_chars
        if ord(char) != char.encode(WRITABLE_CHARSETS[charset])[0]
    )
    unmappable_pattern = (
        "[^" + "".join(f"\\u{ord(char):04x}" for char in supported_chars) + "]"
    )
    text = F.regexp_replace(text, unmappable_pattern, "?")
    if remapped_chars:
        text = F.translate(
            text,
            remapped_chars,
            remapped_chars.encode(WRITABLE_CHARSETS[charset]).decode("latin-1"),
        )
    return F.encode(text, "ISO-8859-1")


def _is_single_byte(codec: str) -> bool:
    """Return True if the codec decodes every byte without needing further input."""
    return all(
        codecs.getincrementaldecoder(codec)("replace").decode(bytes([byte]))
        for byte in range(256)
    )


def _encode_with_udf(text: Column, codec: str) -> Column:
    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and value.encode(codec, "replace") for value in texts.to_pylist()],
            pa.binary(),
        )

    return F.arrow_udf(encode_batch, "binary")(text)


def encode_by_row(text: Column, charset: Column) -> Column:
    """Like ``encode``, but read the charset from a column. Return null where the charset is not writable."""
    return F.coalesce(
        *(F.when(charset == name, encode(text, name)) for name in WRITABLE_CHARSETS)
    )
