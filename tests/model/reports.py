"""Reference models for operator config validation and for file store and log summaries."""

import zlib
from collections import Counter, defaultdict
from itertools import groupby
from math import ceil, sqrt

from tests.model.common import (
    COPY_SUCCESS_PATTERN,
    URI_PATTERN,
    resolve_configured_dir,
    read_bytes,
    digest,
    group_rows,
    model,
    list_readable_files,
)
from tests.model.files import get_readable_requests
from tests.model.scans import try_compile_pattern, get_emitted_files, get_scanners
from tests.model.sinks import get_line_size, group_rows_by_sink


def get_first_finding(findings):
    return next((name for name, applies in findings.items() if applies), "ok")


def split_uri(text):
    uri = URI_PATTERN.fullmatch(text)
    return (f"{uri[1]}://{uri[2] or '/'}", uri[3] or "/") if uri else (None, text)


@model
def resolve_uris(t):
    for config in t.operators():
        if config.path_param is not None:
            path_fs_uri, path = split_uri(config.path_param)
            path_match = URI_PATTERN.fullmatch(config.path_param)
            fs_match = URI_PATTERN.fullmatch(config.fs_uri or "")
            status = "ok"
            if path_match and config.fs_uri is not None:
                mismatches = {
                    "scheme_mismatch": not fs_match or fs_match[1] != path_match[1]
                }
                status = get_first_finding(
                    mismatches
                    | {"authority_mismatch": fs_match and fs_match[2] != path_match[2]}
                )
            yield config.operator_id, (
                path_fs_uri if config.fs_uri is None else config.fs_uri
            ), path, status


@model
def scan_startup_check(t):
    for config in t.operators("scan"):
        entry = t.remote.get(resolve_configured_dir(config.path_param))
        finding = get_first_finding(
            {
                "bad_setting": (config.sleep_time or 0) < 0
                or (config.init_delay or 0) < 0
                or not try_compile_pattern(config.name_pattern),
                "no_directory": config.path_param is None,
                "empty": config.path_param == "",
                "missing": entry is None,
                "not_directory": entry and not entry.is_dir,
            }
        )
        fatal_overrides = {
            "bad_setting": True,
            "no_directory": not config.has_input,
            "missing": config.strict_mode,
        }
        is_fatal = fatal_overrides.get(
            finding, config.strict_mode or not config.has_input
        )
        yield config.operator_id, finding, (
            "ok" if finding == "ok" else "fail" if is_fatal else "warn"
        )


@model
def source_startup_check(t):
    for config in t.operators("source"):
        path = resolve_configured_dir(config.path_param)
        findings = {
            "no_file": config.path_param is None and not config.has_input,
            "file_and_input": config.path_param is not None and config.has_input,
            "bad_delay": (config.init_delay or 0) < 0,
            "ok": config.has_input,
            "missing": path not in t.remote,
            "is_directory": path in t.remote and t.remote[path].is_dir,
            "unreadable": read_bytes(t.remote, path) is None,
        }
        yield config.operator_id, config.job_id, get_first_finding(findings)


@model
def sink_config_check(t):
    def is_invalid_template(template):
        return (
            template
            and "%" in template
            and not any(f"%{name}" in template for name in placeholders)
        )

    placeholders = "HOST", "PROCID", "PEID", "PELAUNCHNUM", "TIME", "FILENUM"
    for config in t.operators("sink"):
        limits = [
            limit
            for limit in (
                config.bytes_per_file,
                config.tuples_per_file,
                config.time_per_file,
            )
            if limit is not None
        ]
        rules = {
            "no_name": not config.path_param and not config.has_input,
            "two_names": config.path_param is not None and config.has_input,
            "two_limits": len(limits) > 1,
            "limit_with_dynamic_name": limits and config.has_input,
            "negative_limit": any(limit < 0 for limit in limits),
            "temp_in_consistent": config.temp_file is not None and config.is_consistent,
            "empty_time_format": config.time_format == "",
            "bad_template": is_invalid_template(config.path_param),
            "bad_temp_template": is_invalid_template(config.temp_file),
        }
        yield from (
            (config.operator_id, rule)
            for rule, is_violated in rules.items()
            if is_violated
        )


def get_fixed_path_operators(t, *kinds):
    return [
        config
        for config in t.operators(*kinds)
        if config.path_param and not config.has_input
    ]


@model
def lineage_register(t):
    for config in get_fixed_path_operators(t, "source", "sink"):
        path_fs_uri, path = split_uri(config.path_param)
        fs_uri = path_fs_uri if config.fs_uri is None else config.fs_uri
        if fs_uri is not None:
            yield config.operator_id, config.job_id, (
                "input" if config.op_kind == "source" else "output"
            ), path, fs_uri


@model
def lineage_downstream(t):
    readers_by_path = defaultdict(set)
    downstream_jobs = defaultdict(set)
    for config in get_fixed_path_operators(t, "source"):
        readers_by_path[resolve_configured_dir(config.path_param)].add(config.job_id)
    for config in get_fixed_path_operators(t, "sink"):
        downstream_jobs[config.job_id] |= readers_by_path[
            resolve_configured_dir(config.path_param)
        ]
    for job in list(downstream_jobs):
        visited, frontier, hops = {job}, {job}, 0
        while (
            frontier := {
                consumer
                for producer in frontier
                for consumer in downstream_jobs[producer]
            }
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((job, consumer, hops) for consumer in frontier)


@model
def content_summary(t):
    for path in (path for path, row in t.remote.items() if row.is_dir):
        descendants = [
            row
            for entry_path, row in t.remote.items()
            if entry_path != "/" and entry_path.startswith(path.rstrip("/") + "/")
        ]
        files = [row for row in descendants if not row.is_dir]
        sizes = sum(row.byte_length for row in files), sum(
            row.byte_length * row.replicas for row in files
        )
        yield path, len(files), len(descendants) - len(files) + 1, *sizes


@model
def file_checksums(t):
    for store_name, store in (("remote", t.remote), ("local", t.local)):
        for path, row in store.items():
            if not row.is_dir:
                data = row.file_bytes
                yield store_name, path, *(
                    [None] * 3 if data is None else (*digest(data), zlib.crc32(data))
                )


@model
def compact_small_files(t):
    for dir_path, files in group_rows(
        (f for f in list_readable_files(t.remote) if len(f.file_bytes) < 4096),
        "dir_path",
    ).items():
        compacted_files, index = [b""], []
        for file in files:
            if len(compacted_files[-1] + file.file_bytes) > 16384:
                compacted_files.append(b"")
            index.append(
                (
                    file.file_path,
                    dir_path,
                    len(compacted_files) - 1,
                    len(compacted_files[-1]),
                    len(file.file_bytes),
                )
            )
            compacted_files[-1] += file.file_bytes
        yield from ((*row, digest(compacted_files[row[2]])[1]) for row in index)


@model
def compacted_files_restore(t):
    return (
        (file.file_path, file.file_bytes)
        for file in list_readable_files(t.remote)
        if len(file.file_bytes) < 4096
    )


@model
def generate_numbered_records(t):
    for feed_id, rows in group_rows(
        t.rows("feed_records", "record_id"), "feed_id"
    ).items():
        yield from (
            (feed_id, n, f"This is tuple number {n}", sqrt(n), n * n)
            for n in range(len(rows))
        )


def transfers(t):
    rows = t.rows("transfer_log", "log_id")
    for row in rows:
        match = COPY_SUCCESS_PATTERN.fullmatch(row.message or "")
        fallback_outcome = (
            "error" if (row.message or "").startswith("ERROR :") else "other"
        )
        row.outcome = (
            fallback_outcome
            if not match
            else "upload" if match[2].startswith("/") else "download"
        )
        row.size, row.digits = (int(match[1]), len(match[1])) if match else (None, None)
    return rows


@model
def flow_counters(t):
    for scanner, dir_path in get_scanners(t):
        yield scanner.operator_id, "scanned", len(
            get_emitted_files(t.polls.get(dir_path, {}).values(), by_name=False)
        )
    for reader_id, files in get_readable_requests(t):
        yield reader_id, "opened", len(files)
    for sink_id, rows in group_rows_by_sink(t, with_markers=True).items():
        yield sink_id, "written", ceil(sum(not row.is_marker for row in rows) / 100)
    for copier_id, rows in group_rows(transfers(t), "copier_id").items():
        yield copier_id, "copied", sum(row.size is not None for row in rows)


@model
def sink_replay_audit(t):
    delivery_counts = Counter(row.seq for row in t.with_repeats("sink_tuples"))
    for sink_id, rows in group_rows_by_sink(t).items():
        duplicate_counts = [delivery_counts[row.seq] - 1 for row in rows]
        run_lengths = [
            len(list(run))
            for is_replayed, run in groupby(duplicate_counts, bool)
            if is_replayed
        ]
        duplicate_bytes = sum(
            count * (get_line_size(row) + 1)
            for count, row in zip(duplicate_counts, rows)
        )
        yield sink_id, len(rows), sum(duplicate_counts), duplicate_bytes, len(
            run_lengths
        ), max(run_lengths, default=0)


@model
def copy_log_summary(t):
    for copier_id, log_rows in group_rows(transfers(t), "copier_id").items():
        for outcome, rows in group_rows(log_rows, "outcome").items():
            total_bytes = (
                None if rows[0].size is None else sum(row.size for row in rows)
            )
            durations_ms = [row.elapsed_ms for row in rows]
            throughput = (
                1000.0 * total_bytes / sum(durations_ms)
                if total_bytes is not None and sum(durations_ms)
                else None
            )
            yield copier_id, outcome, len(rows), total_bytes, sum(durations_ms), max(
                durations_ms
            ), throughput


@model
def stream_copy_counters(t):
    hourly_windows = defaultdict(list)
    for row in transfers(t):
        hourly_windows[
            row.copier_id, row.finished_at.replace(minute=0, second=0, microsecond=0)
        ].append(row)
    for key, rows in hourly_windows.items():
        sizes = [row.size for row in rows if row.size is not None]
        yield *key, len(sizes), sum(sizes), sum(row.outcome == "error" for row in rows)
