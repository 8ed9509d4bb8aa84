"""Reference models for the live-folder plans, using dictionaries to track directory state over time."""

from collections import defaultdict
from operator import attrgetter
from types import SimpleNamespace

from tests.model.common import (
    resolve_remote_dir,
    split_by_bytes,
    split_by_count,
    digest,
    group_rows,
    decode_lines,
    model,
    compute_text_stats,
)
from tests.model.files import PERSON_SCHEMA, parse_csv_line
from tests.model.sinks import (
    expand_filename_template,
    group_rows_by_sink,
    compute_file_stats,
)


def moments(t):
    """Yield each change timestamp with the resulting snapshot of every directory's files, oldest first."""
    versions = t.rows("file_versions", "version_id")
    files_by_dir = {version.dir_path: {} for version in versions}
    for changed_at, changes in sorted(group_rows(versions, "changed_at").items()):
        for version in changes:
            version.file_path = version.dir_path.rstrip("/") + "/" + version.entry_name
            files_by_dir[version.dir_path][version.entry_name] = version
        yield changed_at, {
            path: get_existing_files(files.values())
            for path, files in files_by_dir.items()
        }


def get_existing_files(versions):
    return sorted(
        (version for version in versions if version.file_bytes is not None),
        key=attrgetter("mtime_ms", "entry_name"),
    )


def emissions(t, *suffixes):
    cursors = defaultdict(lambda: (0, ""))
    for _, snapshot in moments(t):
        for path, files in snapshot.items():
            for file in files:
                if (
                    file.entry_name.endswith(suffixes or "")
                    and (file.mtime_ms, file.entry_name) > cursors[path]
                ):
                    cursors[path] = file.mtime_ms, file.entry_name
                    yield file


@model
def stream_live_folder_roll(t):
    for dir_path, files in group_rows(emissions(t, ".txt", ".log"), "dir_path").items():
        lines = [line for file in files for line in decode_lines(file.file_bytes)]
        yield from (
            (dir_path, file_num, *compute_text_stats(chunk))
            for file_num, chunk in enumerate(filter(None, split_by_bytes(lines, 16384)))
        )


@model
def stream_live_folder_copy(t):
    for path, files in group_rows(emissions(t), "file_path").items():
        for file in files:
            block_count = len(split_by_count(file.file_bytes, 4096))
            yield path, file.mtime_ms, "/edge/data/fetched" + path, block_count, *digest(
                file.file_bytes
            ), file is files[
                -1
            ]


@model
def stream_live_table_load(t):
    for path, (*_, latest) in group_rows(emissions(t, ".csv"), "file_path").items():
        for line_num, line in enumerate(decode_lines(latest.file_bytes), 1):
            if record := parse_csv_line(line, PERSON_SCHEMA.values()):
                yield path, latest.mtime_ms, line_num, *record


@model
def stream_live_folder_switching(t):
    events = [(changed_at, 0, 0, snapshot) for changed_at, snapshot in moments(t)]
    events += [
        (control.sent_at, 1, control.control_id, control)
        for control in t.rows("scan_controls", "control_id")
    ]
    snapshot, scanner_states = {
        version.dir_path: [] for version in t.with_repeats("file_versions")
    }, {}
    for _, is_control, control_id, event in sorted(events, key=lambda event: event[:3]):
        if not is_control:
            snapshot, scanners_to_poll = event, list(scanner_states)
        elif (
            path := resolve_remote_dir(event.dir_name)
        ) in snapshot and path != scanner_states.get(event.scanner_id, [None])[0]:
            scanner_states[event.scanner_id], scanners_to_poll = (
                path,
                control_id,
                0,
            ), [event.scanner_id]
        else:
            continue
        for scanner_id in scanners_to_poll:
            path, active_control_id, watermark = scanner_states[scanner_id]
            for file in (file for file in snapshot[path] if file.mtime_ms > watermark):
                content_stats = digest(file.file_bytes)[1], len(
                    decode_lines(file.file_bytes)
                )
                yield scanner_id, active_control_id, file.file_path, file.mtime_ms, *content_stats
                scanner_states[scanner_id] = path, active_control_id, file.mtime_ms


@model
def stream_publish_handover(t):
    rows_by_sink = group_rows_by_sink(t)
    for config in t.operators("sink"):
        if config.temp_file and not config.is_consistent:
            temp_config = SimpleNamespace(
                **vars(config) | {"path_param": config.temp_file}
            )
            for file_num, file_rows in enumerate(
                split_by_count(rows_by_sink[config.operator_id], 100)
            ):
                file_names = (
                    expand_filename_template(temp_config, file_num, file_rows[0].ts),
                    f"out/output-{file_num}.txt",
                )
                yield config.operator_id, file_num, *file_names, *compute_file_stats(
                    file_rows
                )[2:]
