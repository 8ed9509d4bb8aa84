"""Load and validate the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolway.schemas import TABLE_SCHEMAS, require_columns


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def check_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``ValueError`` if a stored table lacks a declared column, which would otherwise read as nulls."""
    for name in names:
        require_columns(
            spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name], name
        )
