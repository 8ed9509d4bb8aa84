"""File-level reconciliation of a mirror against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.operators.copying import check_targets


def _get_files_under(entries: DataFrame, root: str, **columns: str) -> DataFrame:
    """Return the files under ``root``, keyed by their relative path ``rel_path``."""
    prefix = root.rstrip("/") + "/"
    files = entries.where("NOT is_dir").where(F.col("file_path").startswith(prefix))
    select_exprs = (f"{expr} AS {name}" for name, expr in columns.items())
    return files.selectExpr(
        f"substring(file_path, {len(prefix) + 1}) AS rel_path", *select_exprs
    )


def verify_mirror(
    source: DataFrame, source_root: str, mirror: DataFrame, mirror_root: str
) -> DataFrame:
    """Compare two snapshots and return a ``status`` per file. Contents are hashed first to avoid shuffling them."""
    fingerprint = (
        "struct(bigint(length(file_bytes)) AS size, sha2(file_bytes, 256) AS digest)"
    )
    status = """CASE WHEN local IS NULL THEN 'remote_only'
                     WHEN remote IS NULL THEN 'local_only'
                     WHEN remote.size IS NULL OR local.size IS NULL THEN 'unreadable'
                     WHEN remote.size != local.size THEN 'size_differs'
                     WHEN remote.digest != local.digest THEN 'content_differs' ELSE 'same' END"""
    return (
        _get_files_under(source, source_root, remote=fingerprint)
        .join(
            _get_files_under(mirror, mirror_root, local=fingerprint), "rel_path", "full"
        )
        .selectExpr(
            "rel_path",
            "remote.size AS remote_size",
            "local.size AS local_size",
            f"{status} AS status",
        )
    )


def plan_sync(
    source: DataFrame, source_root: str, mirror: DataFrame, mirror_root: str
) -> DataFrame:
    """Determine each file's ``sync_action`` from its size and mtime in two catalogs, without reading contents."""
    metadata = "struct(file_path, byte_length, mtime_ms, is_readable)"
    file_pairs = (
        _get_files_under(source, source_root, remote=metadata)
        .join(_get_files_under(mirror, mirror_root, local=metadata), "rel_path", "full")
        .withColumn(
            "target_path", F.concat(F.lit(mirror_root.rstrip("/") + "/"), "rel_path")
        )
    )
    action = """CASE WHEN remote IS NULL THEN 'extra'
                     WHEN NOT remote.is_readable OR target_blocked THEN 'failed'
                     WHEN local IS NULL THEN 'added'
                     WHEN NOT local.is_readable OR remote.byte_length != local.byte_length
                          OR remote.mtime_ms > local.mtime_ms THEN 'updated' ELSE 'kept' END"""
    return check_targets(file_pairs, mirror).selectExpr(
        "rel_path",
        "remote.file_path AS source_path",
        "target_path",
        "remote.mtime_ms",
        f"{action} AS sync_action",
    )
