"""Path conventions for a recorded file flow, and helpers for accessing its remote and local stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolway.folders import Folder
from spoolway.functions.paths import has_suffix
from spoolway.sources.snapshots import snapshot_to_catalog
from spoolway.sources.tables import load_table

# Base directories for relative paths, the remote store URI used in messages, and copy target directories.
REMOTE_HOME = "/user/flow"
LOCAL_HOME = "/edge/data"
REMOTE_URI = "dfs://nn1.example:8020"
MIRROR_DIR = "/edge/mirror"
FETCH_DIR = "/edge/data/fetched"
WORK_DIR = "/user/flow/work"

TEXT_SUFFIXES = (".txt", ".log")


def get_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    return (
        Folder.fresh(spark, "output")
        if output_dir is None
        else Folder(spark, output_dir)
    )


def load_snapshot_files(
    spark: SparkSession, data_dir: str, table: str, *suffixes: str
) -> DataFrame:
    """Load the files in a snapshot table, including unreadable ones, optionally filtered by ``suffixes``."""
    files = load_table(spark, data_dir, table).where("NOT is_dir")
    return files.where(has_suffix("file_path", *suffixes)) if suffixes else files


def load_remote_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_to_catalog(load_table(spark, data_dir, "remote_files"))


def filter_snapshot_by_paths(snapshot: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the snapshot rows whose path appears in the single-column DataFrame ``paths``."""
    return snapshot.join(paths.toDF("file_path").distinct(), "file_path", "left_semi")
