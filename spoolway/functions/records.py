"""Parse and format typed records as CSV lines or record literals such as ``{id=1,name="Zo"}``.

Parsing is strict: each line either yields exactly one record or is flagged as malformed. Quoted
strings use double quotes and support only the ``\\"`` and ``\\\\`` escapes. Whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spoolway.functions.paths import ColumnOrName

# A layout is a record schema: an ordered mapping of field name to type (string, int, bigint, float or double).
Layout = Mapping[str, str]

PERSON: Layout = {
    "id": "int",
    "fname": "string",
    "lname": "string",
    "age": "int",
    "gender": "string",
    "score": "float",
    "total": "double",
}
FEED_TEXT: Layout = {"message": "string", "an_int": "int", "a_float": "double"}
FEED_BINARY: Layout = {"message": "string", "a_float": "float", "an_int": "int"}

QUOTED_STRING = r'"(?:[^"\\]++|\\["\\])*+"'
# Matches one CSV record and its trailing LF; quoted strings may contain line breaks.
MULTILINE_RECORD = rf'((?:[^"\n]++|{QUOTED_STRING})*+)\n'
_BARE_STRING = r'[^,"]*+'
_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _DECIMAL,
    "double": _DECIMAL,
}


def quote(text: ColumnOrName) -> Column:
    escaped = F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')
    )
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def unquote(text: ColumnOrName) -> Column:
    """Strip the quotes from a well-formed quoted string and unescape its contents."""
    return F.regexp_replace(text, r'\\(["\\])|"', "$1")


def is_quoted(text: ColumnOrName) -> Column:
    return F.rlike(text, F.lit(rf"\A{QUOTED_STRING}\z"))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_csv(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line_text`` as comma-separated fields with quoted or unquoted strings.

    Adds an ``ok`` flag and one column per field; all fields are null where ``ok`` is false.
    """
    return _with_parsed_fields(
        lines, layout, _extract_line_groups(_csv_pattern(layout), len(layout))
    )


def parse_multiline_csv(lines: DataFrame, layout: Layout) -> DataFrame:
    """Like ``parse_csv``, but allow line breaks in quoted strings, at the cost of one regex match per field."""
    pattern = rf"\A{_csv_pattern(layout)}\z"
    groups = F.array(
        F.lit(""),
        *(F.regexp_extract("line_text", pattern, i + 1) for i in range(len(layout))),
    )
    return _with_parsed_fields(
        lines, layout, F.when(F.rlike("line_text", F.lit(pattern)), groups)
    )


def parse_literals(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line_text`` as a record literal; adds the same columns as ``parse_csv``."""
    field_patterns = (
        f"{name}=({_NUMBER_PATTERNS.get(field_type, QUOTED_STRING)})"
        for name, field_type in layout.items()
    )
    return _with_parsed_fields(
        lines,
        layout,
        _extract_line_groups(r"\{" + ",".join(field_patterns) + r"\}", len(layout)),
    )


def _csv_pattern(layout: Layout) -> str:
    string_pattern = f"{QUOTED_STRING}|{_BARE_STRING}"
    return ",".join(
        f"({_NUMBER_PATTERNS.get(field_type, string_pattern)})"
        for field_type in layout.values()
    )


def _extract_line_groups(pattern: str, group_count: int) -> Column:
    """Extract all capture groups in one match, starting at index 1. LF is a safe delimiter, as no line contains it."""
    template = "".join(f"\n${i}" for i in range(1, group_count + 1))
    return F.split(F.regexp_replace("line_text", rf"\A{pattern}\z", template), "\n")


def _with_parsed_fields(lines: DataFrame, layout: Layout, groups: Column) -> DataFrame:
    typed_df = lines.withColumn("_groups", groups).withColumns(
        {
            name: _cast_field(F.get("_groups", i), field_type)
            for i, (name, field_type) in enumerate(layout.items(), 1)
        }
    )
    flagged_df = typed_df.withColumn(
        "ok", F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in layout))
    )
    return flagged_df.selectExpr(
        *lines.columns,
        "ok",
        *(f"IF(ok, `{name}`, NULL) AS `{name}`" for name in layout),
    )


def _cast_field(text: Column, field_type: str) -> Column:
    if field_type == "string":
        return F.when(F.startswith(text, F.lit('"')), unquote(text)).otherwise(text)
    number = text.try_cast(field_type)
    return (
        F.when(is_finite(number), number)
        if field_type in ("float", "double")
        else number
    )


def format_csv(layout: Layout) -> Column:
    """Format a record's columns as a CSV line with quoted strings."""
    return F.concat_ws(
        ",",
        *(
            quote(name) if field_type == "string" else name
            for name, field_type in layout.items()
        ),
    )


def format_literal(layout: Layout) -> Column:
    """Format a record's columns as a record literal."""
    formatters = {"string": quote, "float": plain_decimal, "double": plain_decimal}
    fields = (
        F.concat_ws("=", F.lit(name), formatters.get(field_type, F.col)(name))
        for name, field_type in layout.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a float as its shortest round-trip decimal, with no exponent and at least one decimal place.

    Casting to string is not sufficient: before Java 19, it produces extra digits for some values.
    """

    def format_floats(numbers: pa.Array) -> pa.Array:
        text = pc.cast(numbers, pa.string())
        has_exponent = pc.fill_null(pc.match_substring(text, "e"), False)
        scientific_values = numbers.filter(has_exponent).to_numpy()
        positional_text = pa.array(
            [
                np.format_float_positional(value, trim="0")
                for value in scientific_values
            ],
            pa.string(),
        )
        text = pc.replace_substring_regex(text, r"^(-?[0-9]+)$", r"\1.0")
        return pc.replace_with_mask(text, has_exponent, positional_text)

    return F.arrow_udf(format_floats, StringType())(number)
