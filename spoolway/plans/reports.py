"""Plans that validate configuration and report on stores, logs and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolway.folders import Scratch, pinned, run_concurrently
from spoolway.jobs import upkeep
from spoolway.operators import copy_times, deployments, inventory, lineage, metrics
from spoolway.plans.recording import (
    REMOTE_HOME,
    load_snapshot_files,
    get_output_folder,
    load_remote_catalog,
)
from spoolway.sources.blocks import checksums
from spoolway.sources.generator import generate_records
from spoolway.sources.snapshots import restore_snapshot
from spoolway.sources.tables import load_table


def _load_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "operator_configs")


def resolve_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each configured path into file system and plain path, flagging conflicts with ``fs_uri``."""
    return deployments.split_uris(_load_configs(spark, data_dir))


def scan_startup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preflight checks on the scanners, reporting each problem and whether it is fatal."""
    return deployments.check_scanners(
        _load_configs(spark, data_dir),
        load_remote_catalog(spark, data_dir),
        REMOTE_HOME,
    )


def source_startup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preflight checks on the file readers, verifying their configs and that their files can be opened."""
    return deployments.check_sources(
        _load_configs(spark, data_dir),
        load_remote_catalog(spark, data_dir),
        REMOTE_HOME,
    )


def sink_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preflight checks on the sink configs, returning one row per rule violation."""
    return deployments.check_sinks(_load_configs(spark, data_dir))


def lineage_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the static file paths that jobs read and write, by server, as ``lineage`` for a data catalog."""
    return get_output_folder(spark, output_dir).save(
        "lineage", lineage.build_file_registry(_load_configs(spark, data_dir))
    )


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's downstream jobs and their distance in the lineage graph, for failure impact analysis."""
    return lineage.find_downstream_jobs(
        lineage.build_job_edges(_load_configs(spark, data_dir), REMOTE_HOME)
    )


def content_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, folders, bytes and replicated bytes under each remote directory, like ``du``."""
    return inventory.compute_directory_totals(
        load_table(spark, data_dir, "remote_files")
    )


def file_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the size, MD5 and CRC-32 of every file in both stores as ``checksums`` for later verification."""
    with Scratch(spark) as scratch:

        def compute_checksums(store: str) -> DataFrame:
            files = load_snapshot_files(spark, data_dir, f"{store}_files")
            restored_store = restore_snapshot(files, scratch.child(store).store)
            return checksums(
                files.selectExpr(f"'{store}' AS store", "file_path"), restored_store
            )

        remote, local = run_concurrently(
            spark,
            lambda: compute_checksums("remote"),
            lambda: compute_checksums("local"),
        )
        return get_output_folder(spark, output_dir).save(
            "checksums", remote.unionByName(local)
        )


def compact_small_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact remote files under 4 KiB into target files of up to 16 KiB to reduce small-file overhead.

    Returns an index with the target, offset and size of each source file.
    """
    index = upkeep.compact(
        load_snapshot_files(spark, data_dir, "remote_files"),
        get_output_folder(spark, output_dir),
    )
    return index.select(
        "file_path", "dir_path", "target_no", "byte_offset", "file_size", "target_md5"
    )


def compacted_files_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the small files and read them back to show that compaction is lossless."""
    out = get_output_folder(spark, output_dir)
    index = upkeep.compact(load_snapshot_files(spark, data_dir, "remote_files"), out)
    return upkeep.read_compacted(index, out.files)


def generate_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic numbered records, matching the distinct record count of each real feed."""
    records = (
        load_table(spark, data_dir, "feed_records")
        .select("feed_id", "record_id")
        .distinct()
    )
    return generate_records(records.groupBy("feed_id").count(), "count")


def flow_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput per operator: files scanned, opened, written (at 100 rows each) and copied."""
    configs, listings, requests, tuples, transfer_log = (
        load_table(spark, data_dir, name)
        for name in (
            "operator_configs",
            "dir_listings",
            "read_requests",
            "sink_tuples",
            "transfer_log",
        )
    )
    checked_requests = deployments.check_read_requests(
        requests, load_remote_catalog(spark, data_dir), REMOTE_HOME
    )
    return (
        metrics.count_scanned_files(
            deployments.get_scanners(configs, REMOTE_HOME), listings
        )
        .unionByName(metrics.count_opened_files(checked_requests))
        .unionByName(metrics.count_written_files(tuples, rows_per_file=100))
        .unionByName(metrics.count_copied_files(transfer_log))
    )


def sink_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and bytes that each sink would write under at-least-once delivery.

    Also reports the number of replays (runs of consecutive duplicate rows) and the longest one.
    """
    return metrics.audit_replays(load_table(spark, data_dir, "sink_tuples"))


def copy_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each copier's uploads, downloads and errors, parsed from its result messages."""
    return metrics.summarise_copiers(load_table(spark, data_dir, "transfer_log"))


def copy_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail copy times by direction and file size magnitude, for setting timeouts."""
    return metrics.compute_copy_time_quantiles(
        load_table(spark, data_dir, "transfer_log")
    )


def copy_time_model(
    spark: SparkSession, data_dir: str, learn_before: str = "2024-03-06 00:00:00"
) -> DataFrame:
    """Train a model on copies that finished before ``learn_before`` and predict the durations of the rest."""
    copies = pinned(
        copy_times.get_successful_copies(load_table(spark, data_dir, "transfer_log"))
    )
    train_filter = f"finished_at < TIMESTAMP_NTZ '{learn_before}'"
    predictions = copy_times.predict(
        copy_times.fit(copies.where(train_filter)), copies.where(f"NOT {train_filter}")
    )
    return predictions.select("log_id", "file_size", "elapsed_ms", "predicted_ms")


def file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail file sizes per extension, for tuning block, roll and compaction sizes."""
    return metrics.compute_file_size_quantiles(
        load_table(spark, data_dir, "dir_listings")
    )


def distinct_files_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly and cumulative counts of distinct files."""
    return metrics.estimate_distinct_files_by_hour(
        load_table(spark, data_dir, "dir_listings")
    )
