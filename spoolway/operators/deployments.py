"""Queries that resolve operator configs and validate whether each operator can start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.functions import paths
from spoolway.functions.patterns import full_match_regex
from spoolway.functions.templates import is_invalid_template
from spoolway.operators.joins import fan_out_join, lookup_join
from spoolway.operators.ordering import with_row_number

_NUM_LIMITS_SET = "(int(bytes_per_file IS NOT NULL) + int(tuples_per_file IS NOT NULL) + int(time_per_file IS NOT NULL))"
_SINK_RULES = {
    "no_name": "coalesce(path_param, '') = '' AND NOT has_input",
    "two_names": "path_param IS NOT NULL AND has_input",
    "two_limits": f"{_NUM_LIMITS_SET} > 1",
    "limit_with_dynamic_name": f"{_NUM_LIMITS_SET} > 0 AND has_input",
    "negative_limit": "bytes_per_file < 0 OR tuples_per_file < 0 OR time_per_file < 0",
    "temp_in_consistent": "temp_file IS NOT NULL AND is_consistent",
    "empty_time_format": "time_format = ''",
}


def get_scanners(configs: DataFrame, home_dir: str) -> DataFrame:
    """Return the scan operators that have a directory configured, resolved as ``dir_path``."""
    with_directory = configs.where("op_kind = 'scan' AND path_param != ''")
    return with_directory.withColumn(
        "dir_path", paths.resolve_configured_path("path_param", home_dir)
    )


def get_named_sinks(configs: DataFrame) -> DataFrame:
    """Return the sink operators that have a name template, with ``operator_id`` renamed to ``sink_id``."""
    return configs.where("op_kind = 'sink' AND path_param != ''").withColumnRenamed(
        "operator_id", "sink_id"
    )


def get_scanner_listings(scanners: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each scanner's files, numbered oldest first. Directories shared by scanners are sorted only once."""
    files = with_row_number(
        entries.where("NOT is_dir"), ["dir_path"], ["mtime_ms", "file_path"], "list_no"
    )
    return fan_out_join(
        files, scanners.select("operator_id", "dir_path"), ["dir_path"], ["file_path"]
    )


def get_matching_files(scanners: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each scanner's files whose base name fully matches its ``name_pattern``."""
    regexes = scanners.select(
        "operator_id", "dir_path", full_match_regex("name_pattern").alias("regex")
    )
    files = entries.where("NOT is_dir").select("dir_path", "file_path")
    candidates = fan_out_join(files, regexes, ["dir_path"], ["file_path"])
    return candidates.where(F.rlike(paths.base_name("file_path"), "regex")).select(
        "operator_id", "file_path"
    )


def find_invalid_patterns(scanners: DataFrame) -> DataFrame:
    return scanners.where(full_match_regex("name_pattern").isNull()).select(
        "operator_id", "name_pattern"
    )


def split_uris(configs: DataFrame) -> DataFrame:
    """Split each configured URI into file system and path, and validate the file system against ``fs_uri``."""
    path_scheme = paths.uri_scheme("path_param")
    status = (
        F.when(path_scheme.isNull() | F.isnull("fs_uri"), "ok")
        .when(~F.equal_null(path_scheme, paths.uri_scheme("fs_uri")), "scheme_mismatch")
        .when(
            paths.uri_authority("path_param") != paths.uri_authority("fs_uri"),
            "authority_mismatch",
        )
        .otherwise("ok")
    )
    return configs.where("path_param IS NOT NULL").select(
        "operator_id",
        F.coalesce("fs_uri", paths.uri_file_system("path_param")).alias("file_system"),
        paths.uri_path("path_param").alias("plain_path"),
        status.alias("status"),
    )


def _with_catalog_entry(
    operators: DataFrame, catalog: DataFrame, home_dir: str
) -> DataFrame:
    resolved = operators.withColumn(
        "file_path", paths.resolve_configured_path("path_param", home_dir)
    )
    return resolved.join(catalog, "file_path", "left")


def check_scanners(configs: DataFrame, catalog: DataFrame, home_dir: str) -> DataFrame:
    """Validate each scanner, returning a ``finding`` and a startup ``outcome`` of 'ok', 'warn' or 'fail'.

    A scanner with a control input can receive a valid directory later, and a non-strict scanner waits for
    a missing directory to appear.
    """
    finding = """CASE WHEN sleep_time < 0 OR init_delay < 0 OR regex IS NULL THEN 'bad_setting'
                      WHEN path_param IS NULL THEN 'no_directory'
                      WHEN path_param = '' THEN 'empty'
                      WHEN is_dir IS NULL THEN 'missing'
                      WHEN NOT is_dir THEN 'not_directory' ELSE 'ok' END"""
    outcome = """CASE WHEN finding = 'ok' THEN 'ok'
                      WHEN finding = 'bad_setting' THEN 'fail'
                      WHEN strict_mode AND finding != 'no_directory' THEN 'fail'
                      WHEN NOT has_input AND finding != 'missing' THEN 'fail' ELSE 'warn' END"""
    operators = configs.where("op_kind = 'scan'").withColumn(
        "regex", full_match_regex("name_pattern")
    )
    with_findings = _with_catalog_entry(operators, catalog, home_dir).withColumn(
        "finding", F.expr(finding)
    )
    return with_findings.selectExpr("operator_id", "finding", f"{outcome} AS outcome")


def check_sources(configs: DataFrame, catalog: DataFrame, home_dir: str) -> DataFrame:
    """Validate each file source. Any ``finding`` other than 'ok' means the source would fail."""
    finding = """CASE WHEN path_param IS NULL AND NOT has_input THEN 'no_file'
                      WHEN path_param IS NOT NULL AND has_input THEN 'file_and_input'
                      WHEN init_delay < 0 THEN 'bad_delay'
                      WHEN has_input OR is_readable THEN 'ok'
                      WHEN is_dir IS NULL THEN 'missing'
                      WHEN is_dir THEN 'is_directory' ELSE 'unreadable' END"""
    operators = _with_catalog_entry(
        configs.where("op_kind = 'source'"), catalog, home_dir
    )
    return operators.selectExpr("operator_id", "job_id", f"{finding} AS finding")


def get_sink_rule_violations() -> Column:
    """Return an array column with the names of the rules that a sink's config violates."""
    rules = {name: F.expr(condition) for name, condition in _SINK_RULES.items()}
    rules |= {
        "bad_template": is_invalid_template("path_param"),
        "bad_temp_template": is_invalid_template("temp_file"),
    }
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def check_sinks(configs: DataFrame) -> DataFrame:
    """Validate sink configs, returning one row per sink and violated rule."""
    return configs.where("op_kind = 'sink'").select(
        "operator_id", F.explode(get_sink_rule_violations()).alias("broken_rule")
    )


def check_read_requests(
    requests: DataFrame, catalog: DataFrame, home_dir: str
) -> DataFrame:
    """Resolve and deduplicate read requests, adding a failure ``reason`` that is null for readable files."""
    reason = """CASE WHEN file_path IS NULL THEN 'empty_name'
                     WHEN is_dir IS NULL THEN 'missing'
                     WHEN is_dir THEN 'is_directory'
                     WHEN NOT is_readable THEN 'unreadable' END"""
    joined = lookup_join(
        resolve_read_requests(requests, home_dir),
        catalog,
        ["file_path"],
        ["request_id"],
    )
    return joined.selectExpr(
        "request_id", "reader_id", "file_path", f"{reason} AS reason"
    )


def resolve_read_requests(requests: DataFrame, home_dir: str) -> DataFrame:
    """Resolve each read request to an absolute ``file_path`` and drop duplicates."""
    return requests.select(
        "request_id",
        "reader_id",
        paths.to_absolute_path("file_name", home_dir).alias("file_path"),
    ).distinct()
