"""File name patterns: Java regular expressions that must match the entire name."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spoolway.functions.paths import ColumnOrName, null_if_empty


def full_match_regex(pattern: ColumnOrName) -> Column:
    """Return the pattern as an anchored regex for ``rlike``, or null if it is invalid.

    A null or empty pattern matches every name. A pattern may end inside a ``\\Q`` quote or a comment,
    which would consume the closing anchor, so the first suffix that compiles is used.
    """
    pattern = F.coalesce(null_if_empty(pattern), F.lit("(?s).*"))
    suffixes = (r")\z", r"\E)\z", "\n" + r")\z")
    anchored = [
        _try_compile_regex(F.concat(F.lit(r"\A(?:"), pattern, F.lit(suffix)))
        for suffix in suffixes
    ]
    return F.when(_try_compile_regex(pattern).isNotNull(), F.coalesce(*anchored))


def name_matches(
    spark: SparkSession, name: ColumnOrName, pattern: str | None
) -> Column:
    """Build a filter predicate for a constant pattern. Raise ``ValueError`` eagerly if it is invalid."""
    if not pattern:
        return F.lit(True)
    regex = spark.sql("VALUES (0)").select(full_match_regex(F.lit(pattern))).first()[0]
    if regex is None:
        raise ValueError(f"{pattern!r} is not a valid regular expression")
    return F.rlike(name, F.lit(regex))


def _try_compile_regex(regex: Column) -> Column:
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), regex)
