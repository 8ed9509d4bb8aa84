"""Reference models for file transfers, processing one copy request at a time."""

from types import SimpleNamespace

from tests.model.common import (
    LOCAL_HOME,
    REMOTE_HOME,
    SERVER,
    are_nested,
    split_by_count,
    read_bytes,
    digest,
    group_rows,
    is_blocked,
    is_dir,
    decode_lines,
    model,
    list_readable_files,
    resolve_path,
)
from tests.model.scans import get_emitted_files


def resolve_copy_request(t, request):
    """Return the source and target paths, and the source's original bytes (None if the copy cannot proceed)."""
    endpoints = [
        (t.local, resolve_path(LOCAL_HOME, request.local_file)),
        (t.remote, resolve_path(REMOTE_HOME, request.remote_file)),
    ]
    (source_store, source), (target_store, target) = (
        endpoints if request.is_upload else endpoints[::-1]
    )
    if source is None or target is None:
        return None, None, None
    if target.endswith("/") or is_dir(target_store, target):
        target = target.removesuffix("/") + "/" + source.rpartition("/")[2]
    return (
        source,
        target,
        None if is_blocked(target_store, target) else read_bytes(source_store, source),
    )


def requests(t, is_upload):
    return [
        (request, *resolve_copy_request(t, request))
        for request in t.rows("copy_requests", "request_id")
        if request.is_upload == is_upload
    ]


def outcome(data, source, target):
    if data is None:
        return False, None, None
    return (
        True,
        len(data),
        f"{len(data)} bytes successfully copied from {source} to {target} .",
    )


@model
def upload_files(t):
    written_paths = set()
    for request, source, target, data in requests(t, True):
        if data is not None and any(
            are_nested(target, other_path) for other_path in written_paths
        ):
            data = None
        if data is not None:
            written_paths.add(target)
        yield request.request_id, source, target, *outcome(
            data, source, f"{SERVER}{target}"
        )


@model
def download_files(t):
    for request, source, target, data in requests(t, False):
        yield request.request_id, source, target, *outcome(
            data, f"{SERVER}{source}", target
        )


@model
def upload_conflicts(t):
    existing_paths = set(t.remote)
    for request, source, target, data in requests(t, True):
        status = (
            "created"
            if target not in existing_paths
            else "replaced" if request.allow_overwrite else "conflict"
        )
        if data is not None:
            existing_paths.add(target)
        yield request.request_id, source, target, "failed" if data is None else status


@model
def stream_upload_files(t):
    for *row, status in upload_conflicts(t):
        yield *row, status, (
            len(read_bytes(t.local, row[1]))
            if status in ("created", "replaced")
            else None
        )


@model
def move_files(t):
    deleted_sources = set()
    for request, source, target, data in requests(t, True):
        if data is None or source in deleted_sources:
            yield request.request_id, source, target, (
                "failed" if data is None else "source_gone"
            ), None
            continue
        if request.delete_source:
            deleted_sources.add(source)
        yield request.request_id, source, target, (
            "moved" if request.delete_source else "copied"
        ), len(data)


@model
def scan_and_upload(t):
    last_file_by_name = {
        file.file_path.rpartition("/")[2]: file for file in list_readable_files(t.local)
    }
    for path, file in t.local.items():
        if not file.is_dir:
            name = path.rpartition("/")[2]
            target = f"/user/flow/work/{name}"
            yield path, target, *outcome(
                file.file_bytes, path, SERVER + target
            ), last_file_by_name.get(name) is file


@model
def scan_and_download(t):
    for polls in t.polls.values():
        for entry in get_emitted_files(polls.values(), by_name=False):
            path = entry.file_path
            target = "/edge/data/fetched" + entry.file_path
            yield path, entry.polled_at, target, *outcome(
                read_bytes(t.remote, path), SERVER + path, target
            )


@model
def stream_scan_and_copy(t):
    for polls in t.polls.values():
        for path, copies in group_rows(
            get_emitted_files(polls.values()), "file_path"
        ).items():
            if (data := read_bytes(t.remote, path)) is not None:
                yield "/edge/data/fetched" + path, path, len(copies), copies[
                    -1
                ].polled_at, *digest(data)


@model
def write_scan_read_copy(t):
    for feed_id, records in group_rows(
        t.rows("feed_records", "record_id"), "feed_id"
    ).items():
        for file_no, file_records in enumerate(split_by_count(records, 10)):
            data = "".join(
                (record.message or "") + "\n" for record in file_records
            ).encode()
            yield feed_id, file_no, f"out/output-{file_no}.txt", len(file_records), len(
                decode_lines(data)
            ), *digest(data)


def get_mirror_pairs(t):
    remote, local = (
        {
            path[len(root) :]: row
            for path, row in store.items()
            if path.startswith(root) and not row.is_dir
        }
        for store, root in ((t.remote, "/user/flow/"), (t.local, "/edge/mirror/"))
    )
    return [
        (path, remote.get(path), local.get(path))
        for path in remote.keys() | local.keys()
    ]


@model
def mirror_verify(t):
    for path, remote, local in get_mirror_pairs(t):
        contents = [file and file.file_bytes for file in (remote, local)]
        sizes = [None if data is None else len(data) for data in contents]
        findings = {
            "remote_only": local is None,
            "local_only": remote is None,
            "unreadable": None in sizes,
            "size_differs": sizes[0] != sizes[1],
            "content_differs": contents[0] != contents[1],
            "same": True,
        }
        yield path, *sizes, next(
            status for status, applies in findings.items() if applies
        )


@model
def mirror_sync(t):
    for path, remote, local in get_mirror_pairs(t):
        data = local and local.file_bytes
        if remote is None:
            action = "extra"
        elif remote.file_bytes is None or is_blocked(t.local, f"/edge/mirror/{path}"):
            action = "failed"
        elif (
            data is None
            or len(data) != len(remote.file_bytes)
            or remote.mtime_ms > local.mtime_ms
        ):
            action = "updated" if local else "added"
            data = remote.file_bytes
        else:
            action = "kept"
        yield path, action, *((None, None) if data is None else digest(data))


@model
def copy_sequence_replay(t):
    stores = {"local": t.local, "remote": t.remote}
    lineage = {
        (name, path): (name, path, 0)
        for name in stores
        for path, row in stores[name].items()
        if not row.is_dir
    }
    for request in t.rows("copy_requests", "request_id"):
        store_names = ("local", "remote") if request.is_upload else ("remote", "local")
        source, target = zip(store_names, resolve_copy_request(t, request))
        if source not in lineage or is_blocked(stores[target[0]], target[1]):
            continue
        origin_store, origin_path, hops = lineage[source]
        is_conflict = (
            request.is_upload and target in lineage and not request.allow_overwrite
        )
        if (
            read_bytes(stores[origin_store], origin_path) is not None
            and not is_conflict
        ):
            lineage[target] = origin_store, origin_path, hops + 1
            if request.delete_source:
                del lineage[source]
    return ((*location, *origin) for location, origin in lineage.items())


@model
def stream_move_files(t):
    stores = dict(t.local), dict(t.remote)
    for request in t.rows("copy_requests", "request_id"):
        (source_store, target_store), (source, target, _) = stores[
            :: 1 if request.is_upload else -1
        ], resolve_copy_request(t, request)
        if read_bytes(source_store, source) is None or is_blocked(target_store, target):
            yield request.request_id, source, target, "failed", None, None
        elif (
            request.is_upload and target in target_store and not request.allow_overwrite
        ):
            yield request.request_id, source, target, "conflict", None, None
        else:
            target_store |= {
                target[:index]: SimpleNamespace(is_dir=True)
                for index, char in enumerate(target)
                if char == "/"
            }
            target_store[target] = (
                source_store.pop(source)
                if request.delete_source
                else source_store[source]
            )
            status = "moved" if request.delete_source else "copied"
            yield request.request_id, source, target, status, *digest(
                target_store[target].file_bytes
            )
