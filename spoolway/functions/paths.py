"""Column expressions for paths and URIs. Names are compared exactly, with no trimming, case folding or decoding."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_URI_PREFIX_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.\-]*)://([^/]*)"


def null_if_empty(column: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(column, F.lit(""))


def to_absolute_path(path: ColumnOrName, base_dir: str) -> Column:
    """Resolve a path against ``base_dir`` if it is relative. Return null for a null or empty path."""
    prefix = F.when(F.startswith(path, F.lit("/")), "").otherwise(
        base_dir.rstrip("/") + "/"
    )
    return F.concat(prefix, null_if_empty(path))


def to_directory_path(path: ColumnOrName, base_dir: str) -> Column:
    """Like ``to_absolute_path``, but also strip the directory's trailing slash."""
    return to_absolute_path(F.regexp_replace(path, r"(?s)(?<=.)/\z", ""), base_dir)


def resolve_configured_path(location: ColumnOrName, base_dir: str) -> Column:
    """Resolve a configured location (relative path, absolute path or full URI) to an absolute path."""
    return to_directory_path(uri_path(location), base_dir)


def child(folder: ColumnOrName, name: ColumnOrName) -> Column:
    """Append ``name`` to the ``folder`` path, which may have a trailing slash."""
    return F.concat(
        folder, F.when(F.endswith(folder, F.lit("/")), "").otherwise("/"), name
    )


def base_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def parent(path: ColumnOrName) -> Column:
    """Return the parent directory of an absolute path."""
    return F.regexp_replace(path, r"(?s)(?<=.)/[^/]*+\z|(?<=\A/)[^/]++\z", "")


def self_and_ancestors(path: ColumnOrName) -> Column:
    """Return an array containing an absolute path and all its ancestors, including the root."""
    segments = F.split(path, "/")
    prefixes = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    return F.array_union(F.array(F.lit("/")), F.array_remove(prefixes, ""))


def normalise_path(path: ColumnOrName) -> Column:
    """Return the canonical form of an absolute path, resolving empty, ``.`` and ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        special_cases = F.when(
            segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", "")
        ).when(segment.isin("", "."), acc)
        return special_cases.otherwise(F.concat(acc, F.lit("/"), segment))

    normalized = F.aggregate(
        F.split(path, "/"),
        F.lit(""),
        apply_segment,
        lambda acc: F.coalesce(null_if_empty(acc), F.lit("/")),
    )
    return F.when(F.rlike(path, F.lit(r"/\.{0,2}(/|\z)")), normalized).otherwise(
        F.concat(path)
    )


def is_file_name(path: ColumnOrName) -> Column:
    """Check that a path is valid for a sink: not a directory path, and free of ``..`` segments and NUL characters."""
    return ~F.rlike(path, F.lit(r"/\.?\z|/\.\.(/|\z)|\x00"))


def extension(name: ColumnOrName) -> Column:
    """Return the file extension after the last dot, or '' if there is no dot."""
    return F.regexp_extract(name, r"\.([^.]*+)\z", 1)


def has_suffix(name: ColumnOrName, *suffixes: str) -> Column:
    return reduce(or_, (F.endswith(name, F.lit(suffix)) for suffix in suffixes))


def uri_scheme(uri: ColumnOrName) -> Column:
    """Extract the URI scheme, or null if the input is not a URI."""
    return null_if_empty(F.regexp_extract(uri, _URI_PREFIX_PATTERN, 1))


def uri_authority(uri: ColumnOrName) -> Column:
    """Extract the URI authority (host and port), or '' if absent."""
    return F.regexp_extract(uri, _URI_PREFIX_PATTERN, 2)


def uri_file_system(uri: ColumnOrName) -> Column:
    """Return ``scheme://authority``, ``scheme:///`` if there is no authority, or null for non-URI input."""
    return F.concat(
        uri_scheme(uri),
        F.lit("://"),
        F.coalesce(null_if_empty(uri_authority(uri)), F.lit("/")),
    )


def uri_path(uri: ColumnOrName) -> Column:
    """Extract the URI path, defaulting to '/'. Non-URI input is returned unchanged."""
    return F.regexp_replace(uri, _URI_PREFIX_PATTERN + "/?", "/")
