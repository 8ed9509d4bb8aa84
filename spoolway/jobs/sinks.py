"""Jobs that write multiple sink streams at once, producing ``files/`` and ``manifest`` in ``out``."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, save_with_metrics, run_concurrently, workspace
from spoolway.functions.charsets import (
    WRITABLE_CHARSETS,
    canonical_charset,
    encode_by_row,
)
from spoolway.functions.paths import resolve_configured_path, self_and_ancestors
from spoolway.functions.templates import expand_template
from spoolway.operators.copying import Site, check_targets
from spoolway.operators.deployed_sinks import DeployedSinks, build_file_name
from spoolway.operators.deployments import get_named_sinks
from spoolway.operators.ordering import OrderedFrame, count
from spoolway.operators.packing import pack
from spoolway.operators.sinks import FileSink
from spoolway.operators.writer import (
    resolve_path_conflicts,
    build_key_path,
    save_manifest,
    write_files,
    write_named_files,
)
from spoolway.schemas import SINK_TUPLES_SCHEMA, require_columns

# File name prefixes for consecutive row buckets; the last prefix is used for all remaining buckets.
BUCKET_PREFIXES = ("firstFile", "secondFile", "thirdFile", "fourthFile", "restFile")

_LINE_BYTES_SQL = "concat(coalesce(binary(line_text), X''), X'0A')"

_log = logging.getLogger(__name__)


def _data_rows(df: DataFrame) -> OrderedFrame:
    require_columns(df, SINK_TUPLES_SCHEMA, "sink rows")
    return OrderedFrame.of(
        df.where("NOT is_marker"), ["sink_id"], ["seq"], drop_repeats=True
    )


def write_by_file_name(df: DataFrame, sink: FileSink, out: Folder) -> DataFrame:
    """Write each row to the file it specifies and return the manifest, including overwritten files.

    Rows without a file name are saved to ``quarantine``. File names and sizes are written to ``names/`` as CSV.
    """
    sink.check(df)
    manifest, _ = run_concurrently(
        out.spark,
        lambda: sink.write(df, out),
        lambda: out.save("quarantine", sink.unnamed(df)),
    )
    out.save_csv("names", manifest.select(sink.key, "file_name", "file_size"))
    return manifest


def report_overwrites(manifest: DataFrame, out: Folder) -> DataFrame:
    """Return the latest manifest entry per sink and file name, with its write count and rows lost to overwrites.

    Replaced files are saved as ``overwritten``, including those replaced by a different name that resolves to
    the same path. A warning is logged if any rows were lost.
    """
    file_key = ["sink_id", "file_name"]
    latest_entry = F.max_by(F.struct(*manifest.columns), "file_num").alias("last")
    file_stats = manifest.groupBy(file_key).agg(
        latest_entry,
        F.expr("count(*) AS times_written"),
        F.expr("sum(row_count) AS rows"),
    )
    replaced_files = manifest.where("status = 'replaced'")
    _, lost_row_count = save_with_metrics(
        replaced_files, "sum(row_count)", save=partial(out.save, "overwritten")
    )
    if lost_row_count:
        _log.warning(
            "%d rows were lost to recurring file names; see %s/overwritten",
            lost_row_count,
            out.uri,
        )
    return file_stats.selectExpr(
        "last.*", "times_written", "rows - last.row_count AS rows_lost"
    )


def bucket_name(row_index_sql: str, rows_per_bucket: int = 30) -> Column:
    """Return the file name template for a row's bucket, given a SQL expression for its zero-based index."""
    if rows_per_bucket <= 0:
        raise ValueError("a bucket must hold at least one row")
    bucket = F.expr(
        f"int(least(({row_index_sql}) DIV {rows_per_bucket}, {len(BUCKET_PREFIXES) - 1}))"
    )
    return F.concat(
        F.get(F.lit(list(BUCKET_PREFIXES)), bucket), F.lit("%FILENUM_%TIME.txt")
    )


def write_buckets(df: DataFrame, out: Folder, rows_per_bucket: int = 30) -> DataFrame:
    """Bucket rows by row number and write them to files named after their bucket."""
    template = bucket_name("row_no - 1", rows_per_bucket)
    sink = FileSink(name_column="raw_name", unique_names=True)
    return sink.write(
        sink.with_payload(
            _data_rows(df).running(row_no=count()).with_columns(raw_name=template)
        ),
        out,
    )


def write_hourly(df: DataFrame, out: Folder) -> DataFrame:
    """Partition rows into hourly folders by ``ts``. A late-arriving row starts a new numbered file."""
    template = F.concat(
        F.date_format("ts", "yyyy/MM/dd/HH"), F.lit("/output%FILENUM.txt")
    )
    return FileSink(name_column="raw_name", unique_names=True).write(
        df.withColumn("raw_name", template), out
    )


def write_round_robin(df: DataFrame, out: Folder, width: int = 3) -> DataFrame:
    """Distribute each sink's rows round-robin across ``width`` channels, writing one file per channel."""
    if width <= 0:
        raise ValueError("the width must be positive")
    numbered_rows = _data_rows(df).running(row_no=count())
    with_channels = numbered_rows.with_columns(
        channel_no=f"int((row_no - 1) % {width})", data=_LINE_BYTES_SQL
    )
    pieces = (
        pack(replace(with_channels, order=("channel_no", "seq")), ["channel_no"])
        .selectExpr("*", f"concat('file', channel_no, 'of{width}.txt') AS file_name")
        .withColumn("path", build_key_path("sink_id", "file_name"))
    )
    return write_files(pieces, out, ["sink_id", "channel_no"], ["seq"])


def write_encoded(df: DataFrame, configs: DataFrame, out: Folder) -> DataFrame:
    """Write each sink's stream to one file in its configured charset; log unwritable charsets in ``unsupported``."""
    charsets = configs.select(
        F.expr("operator_id AS sink_id"),
        canonical_charset("charset_name").alias("charset_used"),
    )
    is_supported = F.col("charset_used").isin(*WRITABLE_CHARSETS)
    unsupported_sinks = charsets.where(~is_supported).join(
        df.select("sink_id").distinct(), "sink_id", "left_semi"
    )
    pieces = (
        pack(_data_rows(df).with_columns(data=_LINE_BYTES_SQL))
        .join(charsets, "sink_id", "left")
        .fillna({"charset_used": "UTF-8"})
        .where(is_supported)
        .withColumn(
            "data", encode_by_row(F.expr("string(data)"), F.col("charset_used"))
        )
        .withColumn("path", build_key_path("sink_id", F.lit("output.txt")))
    )
    manifest, _ = run_concurrently(
        out.spark,
        lambda: write_files(pieces, out, ["sink_id"], ["seq"]),
        lambda: out.save("unsupported", unsupported_sinks),
    )
    return manifest


def configured_file_names(
    configs: DataFrame, df: DataFrame, rows_per_file: int = 100
) -> DataFrame:
    """Return the file names each sink's template would produce when rolling by row count. Nothing is written."""
    first_rows = (
        _data_rows(df)
        .running(row_no=count())
        .where(f"(row_no - 1) % {rows_per_file} = 0")
    )
    files = first_rows.rows.selectExpr(
        "sink_id", f"(row_no - 1) DIV {rows_per_file} AS file_num", "ts"
    )
    files_with_config = files.join(get_named_sinks(configs), "sink_id")
    return files_with_config.select(
        "sink_id", "file_num", build_file_name().alias("file_name")
    )


def run_configured_sinks(configs: DataFrame, df: DataFrame, out: Folder) -> DataFrame:
    """Run all sinks that have a file name template in one pass, each with its own roll limit and marker setting.

    Sinks with an invalid config, or with rows but no config, are logged in ``rejected``. Every file is first
    written under a temporary name: the sink's ``temp_file`` if set, otherwise a hidden name.
    """
    sink = DeployedSinks(configs=configs)
    sink.check(df)
    manifest, _ = run_concurrently(
        out.spark,
        lambda: sink.write(df, out),
        lambda: out.save("rejected", sink.rejected(df)),
    )
    return manifest


def resolve_publish_targets(configs: DataFrame, home: str) -> DataFrame:
    """Return the ``target_path`` of the first file for each sink that has a file name template."""
    path = expand_template(resolve_configured_path("path_param", home), F.lit(0))
    return get_named_sinks(configs).select("sink_id", path.alias("target_path"))


def publish(configs: DataFrame, df: DataFrame, target: Site, out: Folder) -> DataFrame:
    """Write each sink's entire stream to its configured path in ``target``, overwriting any existing file.

    If several sinks share a path, the one with the highest final ``seq`` wins. A sink is logged in ``failed``
    and excluded from the manifest if its path is a directory, is nested under a file, or is an ancestor or
    descendant of the path of a sink that ends earlier.
    """
    pieces = pack(_data_rows(df).with_columns(data=_LINE_BYTES_SQL))
    last_seqs = (
        df.where("NOT is_marker").groupBy("sink_id").agg(F.expr("max(seq) AS last_seq"))
    )
    target_paths = resolve_publish_targets(configs, target.home)
    catalog = target.catalog_with(
        lambda: target_paths.select(F.explode(self_and_ancestors("target_path")))
    )
    target_paths = check_targets(target_paths, catalog).join(last_seqs, "sink_id")
    with workspace(out.spark) as scratch:
        checked_targets = scratch.save(
            "targets", target_paths.withColumnRenamed("target_path", "path")
        )
        resolved_targets = resolve_path_conflicts(
            checked_targets.where("NOT target_blocked").drop("target_blocked"),
            ["last_seq"],
        )
        files = resolved_targets.where("NOT is_displaced")
        conflicts = resolved_targets.where("is_displaced")
        failed_targets = checked_targets.where("target_blocked").unionByName(
            conflicts, allowMissingColumns=True
        )
        manifest, _ = run_concurrently(
            out.spark,
            lambda: save_manifest(
                out,
                write_named_files(pieces, files, target.store, ["sink_id"], ["seq"]),
            ),
            lambda: out.save("failed", failed_targets.select("sink_id", "path")),
        )
    return manifest
