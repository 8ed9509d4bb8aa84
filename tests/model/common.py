"""In-memory tables and helpers shared by the reference models."""

import hashlib
import re
from collections import defaultdict
from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq

REMOTE_HOME = "/user/flow"
LOCAL_HOME = "/edge/data"
SERVER = "dfs://nn1.example:8020"
URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)", re.DOTALL)
COPY_SUCCESS_PATTERN = re.compile(
    r"([0-9]{1,15}) bytes successfully copied from (.+) to (.+) \.", re.DOTALL
)

MODELS = {}


def model(function):
    """Register a generator of expected rows as the reference model for the plan of the same name."""
    MODELS[function.__name__] = function
    return function


class Tables:
    def __init__(self, data_dir):
        self.folder = data_dir

    def with_repeats(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def rows(self, name, *key_columns):
        """Return the table's rows, deduplicated and sorted by the key columns."""
        key = attrgetter(*key_columns)
        return sorted(
            {key(row): row for row in self.with_repeats(name)}.values(), key=key
        )

    def operators(self, *kinds):
        return [
            row
            for row in self.with_repeats("operator_configs")
            if not kinds or row.op_kind in kinds
        ]

    @cached_property
    def remote(self):
        return {row.file_path: row for row in self.with_repeats("remote_files")}

    @cached_property
    def local(self):
        return {row.file_path: row for row in self.with_repeats("local_files")}

    @cached_property
    def polls(self):
        """Return the listed files, oldest first, grouped by directory and poll time in ascending order."""
        polls = defaultdict(dict)
        for entry in self.rows(
            "dir_listings", "dir_path", "polled_at", "mtime_ms", "entry_name"
        ):
            entry.file_path = entry.dir_path.rstrip("/") + "/" + entry.entry_name
            polls[entry.dir_path].setdefault(entry.polled_at, []).extend(
                [] if entry.is_dir else [entry]
            )
        return dict(polls)


def group_rows(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, column)].append(row)
    return groups


def read_bytes(store, path):
    """Return the file's bytes, or None if the path is not a readable file."""
    entry = store.get(path)
    return None if entry is None or entry.is_dir else entry.file_bytes


def list_readable_files(store, *suffixes):
    files = [
        row
        for path, row in store.items()
        if read_bytes(store, path) is not None and path.endswith(suffixes or "")
    ]
    for row in files:
        row.dir_path = get_parent_dir(row.file_path)
    return sorted(files, key=attrgetter("mtime_ms", "file_path"))


def get_parent_dir(path):
    return path.rpartition("/")[0] or "/"


def is_dir(store, path):
    return path in store and store[path].is_dir


def is_blocked(store, path):
    ancestors = (path[:index] for index, char in enumerate(path) if char == "/")
    return is_dir(store, path) or any(
        ancestor in store and not store[ancestor].is_dir for ancestor in ancestors
    )


def resolve_path(home_dir, name):
    return None if not name else name if name.startswith("/") else f"{home_dir}/{name}"


def resolve_remote_dir(name):
    return resolve_path(
        REMOTE_HOME, name if name in (None, "/") else name.removesuffix("/")
    )


def resolve_configured_dir(setting):
    uri_match = URI_PATTERN.fullmatch(setting or "")
    return resolve_remote_dir(uri_match[3] or "/" if uri_match else setting)


def split_lines(text):
    lines = re.split(r"\r\n|\r|\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def decode_lines(data):
    return split_lines((data or b"").decode("utf-8", "replace"))


def digest(data):
    return len(data), hashlib.md5(data).hexdigest()


def compute_text_stats(lines):
    """Return the row count, byte size and MD5 of a file containing these lines."""
    return len(lines), *digest("".join((line or "") + "\n" for line in lines).encode())


def split_by_count(items, size):
    return [items[start : start + size] for start in range(0, len(items), size)]


def split_by_bytes(items, byte_limit, get_size=lambda line: len(line.encode())):
    """Split items into files by byte size. The last list is the file that is still open, and may be empty."""
    files, file_size = [[]], 0
    for item in items:
        files[-1].append(item)
        file_size += get_size(item) + 1
        if byte_limit - file_size < get_size(item):
            files.append([])
            file_size = 0
    return files


def are_nested(path, other_path):
    return path.startswith(other_path + "/") or other_path.startswith(path + "/")
