"""Invariant checks for plans whose results are approximate or depend on wall-clock time."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from math import isfinite, log1p
from statistics import mean, median

from tests.model.common import group_rows, compute_text_stats
from tests.model.reports import transfers
from tests.model.scans import group_poll_entries_by_file
from tests.model.sinks import group_rows_by_sink, compute_file_stats

LAWS = {}


def law(function):
    LAWS[function.__name__] = function
    return function


def check_quantiles(values, estimates):
    values = sorted(values)
    for quantile, estimate in estimates.items():
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert any(
            abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
            for rank in ranks
        )


@law
def file_size_quantiles(t, rows):
    sizes = defaultdict(list)
    for *_, latest in group_poll_entries_by_file(t):
        sizes[
            latest.entry_name.rpartition(".")[2] if "." in latest.entry_name else ""
        ].append(latest.byte_length)
    assert sorted(row[:3] for row in rows) == sorted(
        (key, len(group), max(group)) for key, group in sizes.items()
    )
    for row in rows:
        check_quantiles(
            sizes[row.extension],
            {0.5: row.p50_bytes, 0.9: row.p90_bytes, 0.99: row.p99_bytes},
        )


@law
def copy_time_quantiles(t, rows):
    durations = defaultdict(list)
    for copy in transfers(t):
        if copy.size is not None:
            durations[copy.outcome == "upload", copy.digits].append(copy.elapsed_ms)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in durations.items()
    )
    for row in rows:
        check_quantiles(
            durations[row[:2]], {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}
        )


@law
def distinct_files_seen(t, rows):
    entries_by_hour = defaultdict(list)
    cumulative_files = set()
    for entry in (
        entry for entries in group_poll_entries_by_file(t) for entry in entries
    ):
        entries_by_hour[
            entry.polled_at.replace(minute=0, second=0, microsecond=0)
        ].append(entry)
    assert sorted(row.hour_start for row in rows) == sorted(entries_by_hour)
    for row in sorted(rows):
        files = {entry.file_path for entry in entries_by_hour[row.hour_start]}
        cumulative_files |= files
        assert row.poll_count == len(
            {
                (entry.dir_path, entry.polled_at)
                for entry in entries_by_hour[row.hour_start]
            }
        )
        for estimate, exact in (
            (row.files_in_hour, len(files)),
            (row.files_so_far, len(cumulative_files)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


@law
def copy_time_model(t, rows):
    copies = [
        copy for copy in transfers(t) if copy.size is not None and copy.elapsed_ms >= 0
    ]
    train_durations = [copy.elapsed_ms for copy in copies if copy.finished_at.day < 6]
    holdout_rows = [
        (copy.log_id, copy.size, copy.elapsed_ms)
        for copy in copies
        if copy.finished_at.day >= 6
    ]
    assert sorted(row[:3] for row in rows) == holdout_rows
    assert all(isfinite(row.predicted_ms) and row.predicted_ms >= 0 for row in rows)
    if len(train_durations) >= 100:
        error = mean(
            abs(log1p(row.predicted_ms) - log1p(row.elapsed_ms)) for row in rows
        )
        assert error <= 0.4 * mean(
            abs(log1p(median(train_durations)) - log1p(row.elapsed_ms)) for row in rows
        )


@law
def stream_roll_wall_clock(t, rows):
    expected = group_rows_by_sink(t)
    files = group_rows(sorted(rows), "sink_id")
    assert files.keys() == expected.keys()
    for sink_id, remaining_rows in expected.items():
        assert [file.file_num for file in files[sink_id]] == list(
            range(len(files[sink_id]))
        )
        for previous, current in zip(files[sink_id], files[sink_id][1:]):
            assert (current.opened_at - previous.opened_at).total_seconds() >= 2
        for file in files[sink_id]:
            assert (file.closed_at - file.opened_at).total_seconds() >= 2
            file_rows = remaining_rows[: file.row_count]
            remaining_rows = remaining_rows[file.row_count :]
            assert (
                file.first_seq,
                file.row_count,
                file.file_size,
                file.content_md5,
            ) == compute_file_stats(file_rows)
        assert not remaining_rows


@law
def stream_paced_generator(t, rows):
    prefixes = ("firstFile", "secondFile", "thirdFile", "fourthFile", "restFile")
    expected = defaultdict(list)
    for feed_id, records in group_rows(
        t.rows("feed_records", "record_id"), "feed_id"
    ).items():
        for record_num in range(len(records)):
            expected[feed_id, min(record_num // 30, 4)].append(record_num)
    assert (
        sorted(row[:2] for row in rows) == sorted(expected)
        and len({row[5:7] for row in rows}) <= 1
    )
    for row in rows:
        record_nums = expected[row[:2]]
        first_due, last_due = (
            row.started_at + timedelta(milliseconds=record_nums[index] * row.period_ms)
            for index in (0, -1)
        )
        assert row[2:5] == compute_text_stats(
            [f"This is tuple number {record_num}" for record_num in record_nums]
        )
        assert (
            row.period_ms > 0
            and first_due <= row.opened_at <= row.closed_at
            and last_due <= row.closed_at
        )
        assert (
            row.file_name
            == f"{prefixes[row.file_num]}{row.file_num}_{row.opened_at:%Y%m%d_%H%M%S}.txt"
        )
