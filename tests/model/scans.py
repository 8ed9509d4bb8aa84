"""Reference models for directory listing and scanning, processing one poll at a time."""

import re
from collections import defaultdict
from decimal import Decimal
from math import isfinite

from tests.model.common import (
    resolve_remote_dir,
    resolve_configured_dir,
    get_parent_dir,
    group_rows,
    model,
)

TEXT_SUFFIXES = (".txt", ".log")


def get_emitted_files(polls, by_name=True, suffixes=""):
    cursor, emitted = (0, "") if by_name else 0, []
    for entries in polls:
        keyed_entries = [
            ((e.mtime_ms, e.entry_name) if by_name else e.mtime_ms, e) for e in entries
        ]
        new_entries = [
            (key, entry)
            for key, entry in keyed_entries
            if key > cursor and entry.entry_name.endswith(suffixes)
        ]
        cursor = max([cursor, *(key for key, _ in new_entries)])
        emitted += [entry for _, entry in new_entries]
    return emitted


def get_scanners(t):
    return [
        (row, resolve_configured_dir(row.path_param))
        for row in t.operators("scan")
        if row.path_param
    ]


def list_folder_files(t, dir_path):
    files = [
        row
        for row in t.remote.values()
        if not row.is_dir and get_parent_dir(row.file_path) == dir_path
    ]
    return sorted(files, key=lambda row: (row.mtime_ms, row.file_path))


def try_compile_pattern(pattern):
    try:
        return re.compile(pattern or "(?s).*")
    except re.error:
        return None


def seconds_between(start, end):
    delta = end - start
    return (
        Decimal(delta.days * 86400 + delta.seconds)
        + Decimal(delta.microseconds) / 1_000_000
    )


def classify_controls(t):
    for scanner_id, controls in group_rows(
        t.rows("scan_controls", "sent_at", "control_id"), "scanner_id"
    ).items():
        current_dir, is_stopped = None, False
        for control in controls:
            path = resolve_remote_dir(control.dir_name)
            if path is None or path not in t.remote or not t.remote[path].is_dir:
                status = (
                    "empty"
                    if path is None
                    else "not_directory" if path in t.remote else "missing"
                )
                is_stopped = True
            else:
                status = "same" if path == current_dir else "switched"
                current_dir = path
            yield control, scanner_id, status, current_dir, is_stopped


def spans(t):
    """Yield (scanner ID, control ID, polls visible until the next switch) for each scanner's directory switches, in order."""
    switches_by_scanner = defaultdict(list)
    for control, scanner_id, status, dir_path, _ in classify_controls(t):
        if status == "switched":
            switches_by_scanner[scanner_id].append((control, dir_path))
    for scanner_id, switches in switches_by_scanner.items():
        for index, (control, dir_path) in enumerate(switches):
            end_time = (
                switches[index + 1][0].sent_at if index + 1 < len(switches) else None
            )
            polls = t.polls.get(dir_path, {})
            poll_times = [
                polled_at for polled_at in polls if polled_at <= control.sent_at
            ][-1:]
            poll_times += [
                polled_at
                for polled_at in polls
                if polled_at > control.sent_at
                and (end_time is None or polled_at < end_time)
            ]
            yield scanner_id, control.control_id, [
                polls[polled_at] for polled_at in poll_times
            ]


@model
def list_directories(t):
    for scanner, dir_path in get_scanners(t):
        for position, row in enumerate(list_folder_files(t, dir_path), 1):
            yield scanner.operator_id, position, row.file_path, row.byte_length, row.mtime_ms


@model
def scan_pattern_filter(t):
    for scanner, dir_path in get_scanners(t):
        pattern = try_compile_pattern(scanner.name_pattern)
        for row in list_folder_files(t, dir_path) if pattern else ():
            if pattern.fullmatch(row.file_path.rpartition("/")[2]):
                yield scanner.operator_id, row.file_path


def enumerate_emitted_files(t, by_name):
    for dir_path, polls in t.polls.items():
        for position, entry in enumerate(get_emitted_files(polls.values(), by_name), 1):
            yield dir_path, position, entry.polled_at, entry.file_path, entry.mtime_ms, entry.byte_length


@model
def scan_by_time(t):
    return (row[:-1] for row in enumerate_emitted_files(t, by_name=False))


@model
def scan_by_time_and_name(t):
    return (row[:-1] for row in enumerate_emitted_files(t, by_name=True))


@model
def stream_scan_restart(t):
    return enumerate_emitted_files(t, by_name=True)


@model
def scan_checkpoints(t):
    for dir_path, polls in t.polls.items():
        emitted = get_emitted_files(polls.values())
        for polled_at in polls:
            cursor = max(
                [
                    (0, ""),
                    *(
                        (e.mtime_ms, e.entry_name)
                        for e in emitted
                        if e.polled_at <= polled_at
                    ),
                ]
            )
            yield dir_path, polled_at, sum(
                e.polled_at == polled_at for e in emitted
            ), *cursor, sum(e.polled_at > polled_at for e in emitted)


@model
def scan_cadence(t):
    for scanner, dir_path in get_scanners(t):
        delay, interval = scanner.init_delay or 0, (
            5 if scanner.sleep_time is None else scanner.sleep_time
        )
        polls = t.polls.get(dir_path)
        if polls and all(isfinite(value) and value >= 0 for value in (delay, interval)):
            delay_start, scan_no = min(polls), 0
            for polled_at, entries in polls.items():
                if seconds_between(delay_start, polled_at) >= Decimal(str(delay)):
                    delay_start, delay, scan_no = polled_at, interval, scan_no + 1
                    yield scanner.operator_id, scan_no, polled_at, len(entries)


@model
def scan_control_report(t):
    return ((control.control_id, *rest) for control, *rest in classify_controls(t))


@model
def stream_scan_switching(t):
    cursors = defaultdict(lambda: (0, ""))
    emitted_counts = defaultdict(int)
    for scanner_id, control_id, polls in spans(t):
        for entry in (entry for entries in polls for entry in entries):
            if (entry.mtime_ms, entry.file_path) > cursors[scanner_id]:
                cursors[scanner_id] = entry.mtime_ms, entry.file_path
                emitted_counts[scanner_id] += 1
                yield scanner_id, emitted_counts[
                    scanner_id
                ], control_id, entry.file_path, entry.mtime_ms


@model
def scan_missed_files(t):
    for dir_path, polls in t.polls.items():
        seen, missed, emitted_names = {(0, "")}, [], set()
        for polled_at, entries in polls.items():
            cursor = max(seen)
            for mtime, name in {(e.mtime_ms, e.entry_name) for e in entries} - seen:
                seen.add((mtime, name))
                if mtime > cursor[0]:
                    emitted_names.add(name)
                else:
                    missed.append(
                        (name, mtime, polled_at, cursor[0], (mtime, name) > cursor)
                    )
        yield from ((dir_path, *row, row[0] not in emitted_names) for row in missed)


@model
def listing_changes(t):
    for dir_path, polls in t.polls.items():
        previous = {}
        for polled_at, entries in polls.items():
            current = {e.entry_name: (e.byte_length, e.mtime_ms) for e in entries}
            for name in previous.keys() | current.keys():
                if previous.get(name) != current.get(name):
                    change_type = (
                        "added"
                        if name not in previous
                        else "removed" if name not in current else "modified"
                    )
                    yield dir_path, polled_at, name, change_type, previous.get(
                        name, [None]
                    )[0], current.get(name, [None])[0]
            previous = current


def group_poll_entries_by_file(t):
    """Yield each file's listing entries in poll order."""
    for polls in t.polls.values():
        yield from group_rows(
            (entry for entries in polls.values() for entry in entries), "entry_name"
        ).values()


@model
def file_catalog_merge(t):
    for entries in group_poll_entries_by_file(t):
        latest = entries[-1]
        versions = {(e.mtime_ms, e.byte_length) for e in entries}
        is_present = latest.polled_at == max(t.polls[latest.dir_path])
        seen_range = entries[0].polled_at, latest.polled_at
        yield latest.dir_path, latest.entry_name, *seen_range, latest.byte_length, latest.mtime_ms, len(
            versions
        ), is_present
