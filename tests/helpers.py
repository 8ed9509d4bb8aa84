"""Test helpers for comparing rows and for creating and inspecting files on disk."""

import os
from collections import Counter
from pathlib import Path

from spoolway.storage import open_store


class Crash(Exception):
    """Simulates a process crash at a point chosen by the test."""


def _normalize_value(value):
    return (
        repr(value)
        if isinstance(value, float)
        else bytes(value) if isinstance(value, bytearray) else value
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match exactly, ignoring order. NaN equals NaN, and -0.0 differs from 0.0."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(str(row)[:400] for row in diff.elements())
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (len(unexpected), len(missing)) == (
        0,
        0,
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def make_store(root, files, mtimes_ms=None):
    """Create a store from a mapping of absolute paths to bytes."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, data in files.items():
        target = Path(f"{root}{path}")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(data)
        if mtimes_ms and path in mtimes_ms:
            os.utime(target, ns=(mtimes_ms[path] * 1_000_000,) * 2)
    return open_store(str(root))


def read_store_files(store):
    """Read all of a store's files from disk, including temporary files, into a mapping of paths to bytes."""
    root = Path(store.root)
    return {
        f"/{path.relative_to(root)}": path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def read_output_files(out):
    return read_store_files(out.files)
