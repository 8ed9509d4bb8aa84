"""Counters and approximate metrics for file pipelines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolway.functions import messages, paths
from spoolway.functions.times import hour_start
from spoolway.operators.joins import salted_join
from spoolway.operators.ordering import OrderedFrame, count
from spoolway.operators.scanning import scan

# Quantile rank error is at most 1/2000 of the group size; distinct counts have a 0.8% standard error.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14


def parse_transfers(transfer_log: DataFrame) -> DataFrame:
    """Add ``outcome`` ('upload', 'download', 'error' or 'other'), ``file_size`` and ``size_digits``."""
    direction = F.when(messages.is_upload("message"), "upload").otherwise("download")
    outcome = (
        F.when(F.isnotnull("_size"), direction)
        .when(messages.is_error("message"), "error")
        .otherwise("other")
    )
    return (
        transfer_log.withColumn("_size", messages.extract_size_text("message"))
        .withColumn("outcome", outcome)
        .selectExpr(
            "* EXCEPT (_size)",
            "bigint(_size) AS file_size",
            "length(_size) AS size_digits",
        )
    )


def _parse_and_deduplicate(transfer_log: DataFrame, *columns: str) -> DataFrame:
    """Parse the log before deduplicating it, to shuffle a few parsed fields instead of the full messages."""
    return parse_transfers(transfer_log).select("log_id", *columns).distinct()


def summarise_copiers(transfer_log: DataFrame) -> DataFrame:
    """Aggregate volume, duration and throughput by copier and outcome."""
    return (
        _parse_and_deduplicate(
            transfer_log, "copier_id", "outcome", "file_size", "elapsed_ms"
        )
        .groupBy("copier_id", "outcome")
        .agg(
            F.expr("count(*) AS copy_count"),
            F.expr("sum(file_size) AS total_bytes"),
            F.expr("sum(elapsed_ms) AS total_ms"),
            F.expr("max(elapsed_ms) AS max_ms"),
        )
        .selectExpr(
            "*", "try_divide(1000D * total_bytes, total_ms) AS bytes_per_second"
        )
    )


def compute_hourly_copy_counters(transfer_log: DataFrame) -> DataFrame:
    """Count files, bytes and errors by copier and clock hour. Supports streaming input."""
    return (
        parse_transfers(transfer_log)
        .select(
            "log_id",
            "copier_id",
            hour_start("finished_at").alias("hour_start"),
            "outcome",
            "file_size",
        )
        .dropDuplicates(["log_id"])
        .groupBy("copier_id", "hour_start")
        .agg(
            F.expr("count(file_size) AS copied_files"),
            F.expr("sum(coalesce(file_size, 0)) AS copied_bytes"),
            F.expr("count_if(outcome = 'error') AS error_count"),
        )
    )


def _compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    *exact_aggs: Column,
) -> DataFrame:
    estimates = F.percentile_approx(
        value_column, list(quantiles.values()), _QUANTILE_ACCURACY
    ).alias("_quantiles")
    quantile_exprs = (
        f"_quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return (
        df.groupBy(*keys)
        .agg(*exact_aggs, estimates)
        .selectExpr("* EXCEPT (_quantiles)", *quantile_exprs)
    )


def compute_copy_time_quantiles(transfer_log: DataFrame) -> DataFrame:
    """Estimate duration quantiles for successful copies, by direction and order of magnitude of file size."""
    copies = _parse_and_deduplicate(
        transfer_log, "outcome", "size_digits", "elapsed_ms"
    ).where("size_digits IS NOT NULL")
    return _compute_quantiles(
        copies.selectExpr("*", "outcome = 'upload' AS is_upload"),
        ["is_upload", "size_digits"],
        "elapsed_ms",
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        F.expr("count(*) AS copy_count"),
    )


def compute_file_size_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate file size quantiles by extension, using each file's latest listed size."""
    sizes = (
        listings.where("NOT is_dir")
        .groupBy("dir_path", "entry_name")
        .agg(F.expr("max_by(byte_length, polled_at) AS size"))
        .withColumn("extension", paths.extension("entry_name"))
    )
    return _compute_quantiles(
        sizes,
        ["extension"],
        "size",
        {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99},
        F.expr("count(*) AS file_count"),
        F.expr("max(size) AS max_bytes"),
    )


def estimate_distinct_files_by_hour(listings: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct file counts, using one HyperLogLog sketch per hour."""
    files = listings.where("NOT is_dir").withColumn(
        "hour_start", hour_start("polled_at")
    )
    polls = files.groupBy("hour_start").agg(
        F.expr("count(DISTINCT dir_path, polled_at) AS poll_count")
    )
    sketches = files.groupBy("hour_start").agg(
        F.hll_sketch_agg(F.xxhash64("dir_path", "entry_name"), _SKETCH_BITS).alias(
            "sketch"
        )
    )
    # The unpartitioned window is safe: it has one row per clock hour, regardless of the file count.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("hour_start"))
    estimates = sketches.select(
        "hour_start",
        F.hll_sketch_estimate("sketch").alias("files_in_hour"),
        F.hll_sketch_estimate(cumulative_sketch).alias("files_so_far"),
    )
    return polls.join(estimates, "hour_start")


def audit_replays(sink_rows: DataFrame) -> DataFrame:
    """Measure duplicate rows, duplicate bytes and runs of consecutive replayed rows for each sink.

    Runs are found with gaps-and-islands grouping: rows in the same run are preceded by the same number of
    rows that were delivered exactly once.
    """
    deliveries = (
        sink_rows.where("NOT is_marker")
        .groupBy("sink_id", "seq")
        .agg(
            F.expr("count(*) - 1 AS extra"),
            F.expr("max(coalesce(octet_length(line_text), 0)) + 1 AS size"),
        )
    )
    return (
        OrderedFrame.of(deliveries, ["sink_id"], ["seq"], pin=True)
        .running(stretch=count(F.expr("extra = 0")))
        .rows.groupBy("sink_id", F.expr("IF(extra > 0, stretch, NULL)"))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("sum(extra) AS extra"),
            F.expr("sum(extra * size) AS bytes"),
        )
        .groupBy("sink_id")
        .agg(
            F.expr("sum(rows) AS distinct_rows"),
            F.expr("sum(extra) AS extra_rows"),
            F.expr("sum(bytes) AS extra_bytes"),
            F.expr("count_if(extra > 0) AS replay_count"),
            F.expr("max(IF(extra > 0, rows, 0)) AS longest_replay"),
        )
    )


def _build_counter(
    df: DataFrame, operator_column: str, counter_name: str, count_expr: str
) -> DataFrame:
    counts = df.groupBy(operator_column).agg(F.expr(f"{count_expr} AS file_count"))
    return counts.selectExpr(
        f"{operator_column} AS operator_id",
        f"'{counter_name}' AS counter_name",
        "file_count",
    )


def count_scanned_files(scanners: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the files emitted by a timestamp-only scan of each scanner's directory."""
    directory_counts = scan(listings, by_name=False).groupBy("dir_path").count()
    scanner_dirs = scanners.select("operator_id", "dir_path")
    joined = salted_join(
        scanner_dirs, directory_counts, ["dir_path"], ["operator_id"], "left"
    )
    return joined.selectExpr(
        "operator_id", "'scanned' AS counter_name", "coalesce(count, 0) AS file_count"
    )


def count_opened_files(checked_requests: DataFrame) -> DataFrame:
    return _build_counter(
        checked_requests, "reader_id", "opened", "count_if(reason IS NULL)"
    )


def count_written_files(sink_rows: DataFrame, rows_per_file: int) -> DataFrame:
    row_count_expr = "count(DISTINCT IF(is_marker, NULL, seq))"
    return _build_counter(
        sink_rows,
        "sink_id",
        "written",
        f"({row_count_expr} + {rows_per_file - 1}) DIV {rows_per_file}",
    )


def count_copied_files(transfer_log: DataFrame) -> DataFrame:
    return _build_counter(
        parse_transfers(transfer_log),
        "copier_id",
        "copied",
        "count(DISTINCT nvl2(file_size, log_id, NULL))",
    )
