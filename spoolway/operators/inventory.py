"""Current and historical storage inventory: directory totals and a file catalog built from polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import materialize_if_large
from spoolway.functions import paths
from spoolway.operators.joins import lookup_join

_VERSION_KEYS = ["dir_path", "entry_name", "mtime_ms", "byte_length"]


def compute_directory_totals(entries: DataFrame) -> DataFrame:
    """Compute recursive file, directory and byte totals for each directory, including the directory itself.

    Entries are pre-aggregated by directory, so only one row per directory is exploded to its ancestors.
    """
    aggregations = {
        "file_count": "count_if(NOT is_dir)",
        "dir_count": "count_if(is_dir)",
        "total_bytes": "sum(IF(is_dir, 0, byte_length))",
        "space_consumed": "sum(IF(is_dir, 0, byte_length * replicas))",
    }
    folder = F.when(F.col("is_dir"), F.col("file_path")).otherwise(
        paths.parent("file_path")
    )
    return (
        entries.groupBy(folder.alias("folder"))
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in aggregations.items()
            )
        )
        .withColumn("dir_path", F.explode(paths.self_and_ancestors("folder")))
        .groupBy("dir_path")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in aggregations),
            F.expr("bool_or(folder = dir_path AND dir_count > 0) AS is_listed"),
        )
        .where("is_listed")
        .drop("is_listed")
    )


def merge_polls(history: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Upsert polls into a history table with one row per file version.

    A version missing from its directory's latest poll is retained with ``is_present`` set to false. The
    merge is idempotent because it only uses min and max aggregates.
    """
    observations = listings.where("NOT is_dir").selectExpr(
        *_VERSION_KEYS, "polled_at AS first_seen", "polled_at AS last_seen"
    )
    polls = listings.selectExpr("dir_path", "polled_at AS last_poll")
    if history is not None:
        observations = observations.unionByName(history.select(observations.columns))
        polls = polls.unionByName(history.select(polls.columns))
    versions = observations.groupBy(_VERSION_KEYS).agg(
        F.expr("min(first_seen) AS first_seen"), F.expr("max(last_seen) AS last_seen")
    )
    last_polls = polls.groupBy("dir_path").agg(F.expr("max(last_poll) AS last_poll"))
    merged = lookup_join(
        materialize_if_large(versions),
        materialize_if_large(last_polls),
        ["dir_path"],
        ["entry_name"],
        "inner",
    )
    return merged.selectExpr("*", "last_seen = last_poll AS is_present")


def build_file_catalog(history: DataFrame) -> DataFrame:
    """Return one row per file in the history, with its latest observed metadata."""
    return history.groupBy("dir_path", "entry_name").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("max_by(byte_length, last_seen) AS byte_length"),
        F.expr("max_by(mtime_ms, last_seen) AS mtime_ms"),
        F.expr("count(*) AS version_count"),
        F.expr("bool_or(is_present) AS is_present"),
    )
