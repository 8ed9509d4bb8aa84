"""Reference models for rolling file sinks, processing one row at a time."""

import re
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

from tests.model.common import (
    are_nested,
    split_by_bytes,
    split_by_count,
    resolve_configured_dir,
    digest,
    group_rows,
    is_blocked,
    model,
    list_readable_files,
    split_lines,
    compute_text_stats,
)
from tests.model.scans import seconds_between

CHARSETS = ("UTF-8", "UTF-16LE", "UTF-16BE", "ISO-8859-1", "US-ASCII", "WINDOWS-1252")


def group_rows_by_sink(t, with_markers=False):
    return group_rows(
        (
            row
            for row in t.rows("sink_tuples", "seq")
            if with_markers or not row.is_marker
        ),
        "sink_id",
    )


def get_line_size(row):
    return len((row.line_text or "").encode())


def compute_file_stats(rows):
    return rows[0].seq, *compute_text_stats([row.line_text for row in rows])


def format_timestamp(row):
    return row.ts.strftime("%Y%m%d_%H%M%S")


def split_into_files(rows, max_rows=0, max_bytes=0, seconds=0, at_markers=False):
    """Apply a rolling policy to one stream and return (file number, rows, close reason) for each file."""
    files, buffer, buffer_bytes = [], [], 0
    first_file_no = int(bool(at_markers and rows and rows[0].is_marker))

    def close_file(reason):
        nonlocal buffer, buffer_bytes
        if buffer:
            files.append((first_file_no + len(files), buffer, reason))
        buffer, buffer_bytes = [], 0

    for row in rows:
        if row.is_marker:
            if at_markers:
                close_file("marker")
            continue
        if (
            buffer
            and seconds
            and seconds > 0
            and seconds_between(buffer[0].ts, row.ts) >= Decimal(str(seconds))
        ):
            close_file("limit")
        buffer.append(row)
        buffer_bytes += get_line_size(row) + 1
        if len(buffer) == max_rows or (
            max_bytes and max_bytes - buffer_bytes < get_line_size(row)
        ):
            close_file("limit")
    close_file("end")
    return files


def enumerate_output_files(t, **policy):
    for sink_id, rows in group_rows_by_sink(t, with_markers=True).items():
        for file_no, file_rows, close_reason in split_into_files(rows, **policy):
            yield sink_id, file_no, f"output{file_no}.txt", *compute_file_stats(
                file_rows
            ), (file_rows[0].ts if "seconds" in policy else close_reason)


@model
def stream_roll_rows(t):
    return enumerate_output_files(t, max_rows=100)


@model
def stream_roll_bytes(t):
    return enumerate_output_files(t, max_bytes=16384)


@model
def stream_roll_markers(t):
    return enumerate_output_files(t, at_markers=True)


@model
def stream_roll_time(t):
    return enumerate_output_files(t, seconds=3600)


@model
def sink_roll_rows(t):
    return (row[:-1] for row in stream_roll_rows(t))


@model
def sink_roll_bytes(t):
    return (row[:-1] for row in stream_roll_bytes(t))


@model
def sink_roll_markers(t):
    return (row[:-1] for row in stream_roll_markers(t))


@model
def sink_roll_time(t):
    for sink_id, file_no, _, *file_stats, opened_at in stream_roll_time(t):
        yield sink_id, file_no, opened_at, f"output{file_no}_{opened_at:%Y%m%d_%H%M%S}.txt", *file_stats


@model
def sink_roll_encoded(t):
    for sink_id, rows in group_rows_by_sink(t).items():
        file_no, encoded_rows = 0, []
        for row in rows:
            encoded_rows.append(
                (row.seq, ((row.line_text or "") + "\n").encode("utf-16-le"))
            )
            data = b"".join(line for _, line in encoded_rows)
            if 16384 - len(data) < len(encoded_rows[-1][1]) - 2 or row is rows[-1]:
                yield sink_id, file_no, f"output{file_no}.txt", encoded_rows[0][0], len(
                    encoded_rows
                ), *digest(data)
                file_no, encoded_rows = file_no + 1, []


@model
def sink_roll_gzip(t):
    for sink_id, rows in group_rows_by_sink(t).items():
        for file_no, file_rows, _ in split_into_files(rows, max_bytes=16384):
            lines = split_lines(
                "".join((row.line_text or "") + "\n" for row in file_rows)
            )
            yield sink_id, file_no, f"output{file_no}.txt.gz", len(file_rows), len(
                lines
            )


@model
def sink_roll_blocks(t):
    for dir_path, files in group_rows(
        list_readable_files(t.remote), "dir_path"
    ).items():
        blocks = [
            block for file in files for block in split_by_count(file.file_bytes, 4096)
        ]
        for file_no, file_blocks in enumerate(
            filter(None, split_by_bytes(blocks, 16384, len))
        ):
            yield dir_path, file_no, f"output{file_no}.bin", len(file_blocks), *digest(
                b"".join(file_blocks)
            )


@model
def dynamic_name_files(t):
    for sink_id, rows in group_rows_by_sink(t).items():
        file_no = 0
        for run_no, (template, run) in enumerate(
            groupby((row for row in rows if row.raw_name), lambda row: row.raw_name)
        ):
            run = list(run)
            yield sink_id, run_no, template.replace(
                "%TIME", format_timestamp(run[0])
            ).replace("%FILENUM", str(file_no)), *compute_file_stats(run)
            file_no += "%" in template


@model
def stream_dynamic_names(t):
    return dynamic_name_files(t)


@model
def sink_overwrite_last_wins(t):
    writes_by_file = defaultdict(list)
    for sink_id, _, file_name, *file_stats in dynamic_name_files(t):
        writes_by_file[sink_id, file_name].append(file_stats)
    return (
        (*key, len(writes), sum(write[1] for write in writes[:-1]), *writes[-1])
        for key, writes in writes_by_file.items()
    )


@model
def sink_bucket_names(t):
    prefixes = "firstFile", "secondFile", "thirdFile", "fourthFile", "restFile"
    for sink_id, rows in group_rows_by_sink(t).items():
        for file_no, file_rows in enumerate(
            filter(None, [*split_by_count(rows[:120], 30), rows[120:]])
        ):
            yield sink_id, file_no, f"{prefixes[file_no]}{file_no}_{format_timestamp(file_rows[0])}.txt", *compute_file_stats(
                file_rows
            )[
                1:
            ]


@model
def sink_hourly_folders(t):
    for sink_id, rows in group_rows_by_sink(t).items():
        for file_no, (hour_dir, run) in enumerate(
            groupby(rows, lambda row: f"{row.ts:%Y/%m/%d/%H}")
        ):
            yield sink_id, file_no, f"{hour_dir}/output{file_no}.txt", *compute_file_stats(
                list(run)
            )


@model
def parallel_sink_write(t):
    for sink_id, rows in group_rows_by_sink(t).items():
        for channel in range(min(3, len(rows))):
            yield sink_id, channel, f"file{channel}of3.txt", *compute_file_stats(
                rows[channel::3]
            )[1:]


@model
def sink_encoded_files(t):
    charsets = {
        row.operator_id: row.charset_name
        for row in t.operators()
        if row.charset_name is not None
    }
    for sink_id, rows in group_rows_by_sink(t).items():
        charset = charsets.get(sink_id, "UTF-8").upper()
        if charset in CHARSETS:
            text = "".join((row.line_text or "") + "\n" for row in rows)
            yield sink_id, charset, len(rows), *digest(text.encode(charset, "replace"))


def expand_filename_template(config, file_no, timestamp):
    time_fields = dict(
        zip(
            ("yyyy", "MM", "dd", "HH", "mm", "ss"),
            f"{timestamp:%Y %m %d %H %M %S}".split(),
        )
    )
    time_fields["SSS"] = f"{timestamp.microsecond // 1000:03d}"
    formatted_time = re.sub(
        "|".join(time_fields),
        lambda match: time_fields[match[0]],
        config.time_format or "yyyyMMdd_HHmmss",
    )
    values = [
        *(config.runtime.values() if config.runtime else [None] * 4),
        formatted_time,
        file_no,
    ]
    file_name = config.path_param
    for placeholder, value in zip(
        ("%HOST", "%PROCID", "%PEID", "%PELAUNCHNUM", "%TIME", "%FILENUM"), values
    ):
        file_name = file_name.replace(placeholder, "" if value is None else str(value))
    return file_name


@model
def sink_file_names(t):
    rows_by_sink = group_rows_by_sink(t)
    for config in t.operators("sink"):
        for file_no, file_rows in enumerate(
            split_by_count(rows_by_sink[config.operator_id], 100)
            if config.path_param
            else ()
        ):
            yield config.operator_id, file_no, expand_filename_template(
                config, file_no, file_rows[0].ts
            )


@model
def stream_configured_sinks(t):
    rows_by_sink = group_rows_by_sink(t, with_markers=True)
    for config in t.operators("sink"):
        limits = config.tuples_per_file, config.bytes_per_file, config.time_per_file
        configured_limits = [limit for limit in limits if limit is not None]
        if (
            config.path_param
            and not config.has_input
            and len(configured_limits) <= 1
            and not any(limit < 0 for limit in configured_limits)
        ):
            for file_no, file_rows, _ in split_into_files(
                rows_by_sink[config.operator_id], *limits, config.close_on_marker
            ):
                yield config.operator_id, file_no, expand_filename_template(
                    config, file_no, file_rows[0].ts
                ), *compute_file_stats(file_rows)


@model
def configured_sinks_run(t):
    return (
        (sink_id, *file_stats)
        for sink_id, _, _, *file_stats in stream_configured_sinks(t)
    )


@model
def sink_publish(t):
    rows_by_sink = group_rows_by_sink(t)
    candidates = []
    for config in t.operators("sink"):
        if config.path_param and rows_by_sink[config.operator_id]:
            path = resolve_configured_dir(config.path_param).replace("%FILENUM", "0")
            if not is_blocked(t.remote, path):
                candidates.append(
                    (rows_by_sink[config.operator_id][-1].seq, config.operator_id, path)
                )
    last_writer_by_path = {}
    for _, sink_id, path in sorted(candidates):
        if not any(are_nested(path, other_path) for other_path in last_writer_by_path):
            last_writer_by_path[path] = sink_id
    for _, sink_id, path in candidates:
        if path in last_writer_by_path:
            yield sink_id, path, *compute_file_stats(rows_by_sink[sink_id])[
                2:
            ], path in t.remote, last_writer_by_path[path] == sink_id


@model
def sink_checkpoints(t):
    for sink_id, rows in group_rows_by_sink(t, with_markers=True).items():
        closed_file_count = row_count = byte_count = 0
        for row in rows:
            if row.is_marker:
                yield sink_id, row.seq, closed_file_count, row_count, byte_count
                continue
            row_count = row_count + 1
            byte_count = byte_count + get_line_size(row) + 1
            if 16384 - byte_count < get_line_size(row):
                closed_file_count = closed_file_count + 1
                row_count = 0
                byte_count = 0
