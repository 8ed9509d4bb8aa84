"""Plans that list and scan directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spoolway.functions.paths import parent
from spoolway.functions.times import epoch_micros
from spoolway.jobs import checkpointed, upkeep
from spoolway.operators import deployments, inventory, scanning, switching
from spoolway.operators.ordering import assign_range_bucket
from spoolway.plans.recording import REMOTE_HOME, get_output_folder, load_remote_catalog
from spoolway.sources.listing import list_folders
from spoolway.sources.snapshots import restored
from spoolway.sources.tables import load_table


def _scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployments.get_scanners(
        load_table(spark, data_dir, "operator_configs"), REMOTE_HOME
    )


def _split_into_increments(listings: DataFrame, num_increments: int) -> list[DataFrame]:
    bucket = assign_range_bucket(listings, epoch_micros("polled_at"), num_increments)
    return [listings.where(bucket == bucket_id) for bucket_id in range(num_increments)]


def list_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files currently in each scanner's directory.

    Returns one row per scanner and file, numbered by age and then path. The listing is not recursive, and an invalid
    directory is treated as empty. Real directories are listed, so hidden and empty files are included.
    """
    scanners = _scanners(spark, data_dir)
    # Listing only needs names, sizes and timestamps, so restore the snapshot without file contents.
    file_metadata = load_table(spark, data_dir, "remote_files").drop("file_bytes")
    with restored(file_metadata) as store:
        entries = list_folders(scanners.select("dir_path").distinct(), store)
    listings = deployments.get_scanner_listings(scanners, entries)
    return listings.select(
        "operator_id", "list_no", "file_path", "byte_length", "mtime_ms"
    )


def scan_pattern_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the files that match each scanner's file name pattern.

    A pattern must match the entire base name; it is not a substring search or a glob. Scanners
    whose pattern does not compile match no files and are saved to ``invalid_patterns``.
    """
    scanners = _scanners(spark, data_dir)
    get_output_folder(spark, output_dir).save(
        "invalid_patterns", deployments.find_invalid_patterns(scanners)
    )
    entries = load_remote_catalog(spark, data_dir).withColumn(
        "dir_path", parent("file_path")
    )
    return deployments.get_matching_files(scanners, entries)


def scan_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files emitted by a scan that uses only modification time as its cursor.

    Modified files are emitted again. Late-arriving files that are no newer than the cursor are never emitted.
    """
    return scanning.scan(
        load_table(spark, data_dir, "dir_listings"), by_name=False
    ).drop("entry_name", "byte_length")


def scan_by_time_and_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files emitted by a scan that uses a (time, name) cursor.

    The pair defines a total order, so a restarted scan can resume at exactly the right file.
    """
    return scanning.scan(load_table(spark, data_dir, "dir_listings")).drop(
        "entry_name", "byte_length"
    )


def scan_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each poll's cursor and the number of files that a restart from it would emit.

    The second half of the log is scanned by actually resuming from the checkpoints saved by the first half.
    """
    out = get_output_folder(spark, output_dir)
    first_half, second_half = _split_into_increments(
        load_table(spark, data_dir, "dir_listings"), 2
    )
    initial_checkpoints = checkpointed.scan_with_checkpoints(first_half, out)
    resumed_checkpoints = checkpointed.scan_with_checkpoints(
        second_half, out, resume_from=initial_checkpoints
    )
    return scanning.with_replay_counts(
        initial_checkpoints.unionByName(resumed_checkpoints)
    ).drop("emitted")


def scan_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scanner's poll schedule, based on its delay and sleep settings.

    Each poll includes the number of files listed, which shows the load that the settings put on the store.
    """
    return scanning.schedule_polls(
        _scanners(spark, data_dir), load_table(spark, data_dir, "dir_listings")
    )


def scan_control_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each control message that tells a scanner to switch directories.

    Shows why a message was ignored, the directory watched afterwards, and where a strict scanner would have failed.
    """
    controls = load_table(spark, data_dir, "scan_controls")
    return switching.assess_controls(
        controls, load_remote_catalog(spark, data_dir), REMOTE_HOME
    )


def scan_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving file versions that a time-only cursor misses.

    Each row shows whether a (time, name) cursor would have detected it, and whether the file is missed entirely.
    """
    return scanning.find_missed_versions(load_table(spark, data_dir, "dir_listings"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed by diffing consecutive polls, for directories with no native change feed.

    Returns one row per added, modified or removed file, with its size before and after.
    """
    return scanning.diff_listings(load_table(spark, data_dir, "dir_listings"))


def file_catalog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a catalog of every file listed by any poll, with when it was seen and whether it still exists.

    Polls are merged into a persisted history in three increments to simulate a scheduled job.
    """
    out = get_output_folder(spark, output_dir)
    for increment in _split_into_increments(
        load_table(spark, data_dir, "dir_listings"), 3
    ):
        history = upkeep.update_history(increment, out)
    return inventory.build_file_catalog(history)
