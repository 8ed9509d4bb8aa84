"""Resolution of file/directory conflicts, where one target path is an ancestor of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, pinned
from spoolway.functions.paths import self_and_ancestors
from spoolway.operators.joins import lookup_join


def flag_path_conflicts(
    df: DataFrame, target_path: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_displaced``: true if an earlier row wrote a file at a strict ancestor or descendant of ``target_path``.

    Rows with a null path never conflict. No sequential scan is needed: the first row to reference a path
    determines whether it is a file or a directory, and a row wins if it agrees on its path and all ancestors.
    """
    df = pinned(df.withColumn("_claim", target_path))
    paths = df.select(
        "_claim",
        F.struct(*order_cols).alias("_at"),
        F.explode(self_and_ancestors("_claim")).alias("_name"),
    )
    is_file = F.expr(
        "min(_at) FILTER (WHERE _name = _claim) < min(_at) FILTER (WHERE _name != _claim) AS _is_file"
    )
    conflicts, num_conflicts = save_with_metrics(
        paths.groupBy("_name").agg(is_file).where("_is_file IS NOT NULL"), "count(*)"
    )
    if not num_conflicts:
        return df.selectExpr("* EXCEPT (_claim)", "false AS is_displaced")
    resolved_paths = lookup_join(paths, conflicts, ["_name"], ["_at"], "inner")
    rejected_paths = (
        resolved_paths.where("_is_file != (_name = _claim)")
        .selectExpr("_claim", "true AS is_displaced")
        .distinct()
    )
    return (
        lookup_join(df, pinned(rejected_paths), ["_claim"], order_cols)
        .fillna({"is_displaced": False})
        .drop("_claim")
    )
