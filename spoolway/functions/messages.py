"""Column expressions for formatting and parsing file copy result messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spoolway.functions.paths import ColumnOrName, null_if_empty

# Success and error formats, which log consumers match on, and the regex for parsing success messages.
SUCCESS_FORMAT = "%d bytes successfully copied from %s to %s ."
ERROR_PREFIX = "ERROR :"
_SUCCESS_PATTERN = (
    r"(?s)\A([0-9]{1,15}) bytes successfully copied from (?>.+? to ).{3,}+(?<= \.)"
)


def success_message(
    size: ColumnOrName, source: ColumnOrName, target: ColumnOrName
) -> Column:
    return F.format_string(SUCCESS_FORMAT, size, source, target)


def error_message(reason: ColumnOrName) -> Column:
    return F.concat(F.lit(ERROR_PREFIX), reason)


def is_error(message: ColumnOrName) -> Column:
    return F.startswith(message, F.lit(ERROR_PREFIX))


def extract_size_text(message: ColumnOrName) -> Column:
    """Extract the byte count from a success message as a string, or null for any other message."""
    return null_if_empty(F.regexp_extract(message, _SUCCESS_PATTERN, 1))


def is_upload(message: ColumnOrName) -> Column:
    """Check whether the source in a success message is a local path."""
    return F.rlike(message, F.lit(r"\A[0-9]+ bytes successfully copied from /"))


def extract_remote_server(message: ColumnOrName) -> Column:
    """Extract ``scheme://authority`` from a success message, or '' if absent."""
    return F.regexp_extract(
        message, r" (?:from|to) ([A-Za-z][A-Za-z0-9+.\-]*://[^/ ]*)", 1
    )
