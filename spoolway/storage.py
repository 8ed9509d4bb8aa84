"""File access from inside Spark tasks.

Spark's built-in file sources skip hidden and empty files, and its writers generate their own file names. File
flows need to see every file and control exact names, so tasks open files through a ``Store``.
"""

from __future__ import annotations

import errno
import fcntl
import hashlib
import io
import json
import math
import os
import posixpath
import shutil
import stat
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import urlsplit

from pyarrow import fs as arrow_fs

TEMP_SUFFIX = ".spoolway-tmp"
ATTRIBUTES_DIR = "/.spoolway-attributes"

_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG, errno.ELOOP)
_PATH_CONFLICT_ERRNOS = (errno.EISDIR, errno.ENOTDIR, errno.EEXIST)


class CatalogEntry(NamedTuple):
    """One row of a file catalog. All fields except the path are None if metadata was not fetched."""

    file_path: str
    is_dir: bool | None = None
    byte_length: int | None = None
    mtime_ms: int | None = None
    is_readable: bool | None = None


class FileOpenError(OSError):
    """The path is not a readable file; ``reason`` is 'missing', 'is_directory' or 'unreadable'."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"cannot open {path}: {reason}")
        self.reason = reason


class FileCreateError(OSError):
    """A file cannot be created at this path. The error is not retryable."""


class Store(ABC):
    """A file tree under a single root. Paths are absolute within the store and cannot escape it."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def open(self, path: str) -> BinaryIO:
        """Open a file for reading. Paths must be exact: ``/a//b`` and ``/a/./b`` do not resolve to ``/a/b``."""
        if not _is_normalised(path):
            raise FileOpenError(path, "missing")
        return self._open(path)

    def describe(self, path: str) -> CatalogEntry | None:
        """Return the catalog entry for a path, or None if it does not exist."""
        return self._describe(path) if _is_normalised(path) else None

    def exists(self, path: str) -> bool:
        return self.describe(path) is not None

    def version(self, path: str) -> str:
        """Return a version stamp that changes when the file is replaced, modified or deleted."""
        return self._version(path) if _is_normalised(path) else ""

    def entries(
        self, dir_path: str, stat_limit: float = math.inf
    ) -> Iterator[CatalogEntry]:
        """List a directory, including hidden and empty files. A missing path or a file yields no entries.

        Where metadata requires an extra call per entry, entries after the first ``stat_limit`` have only a path.
        """
        if _is_normalised(dir_path):
            listing = self._entries(dir_path.rstrip("/") + "/", stat_limit)
            yield from (
                entry
                for entry in listing
                if not entry.file_path.endswith((TEMP_SUFFIX, ATTRIBUTES_DIR))
            )

    @contextmanager
    def publish(
        self,
        path: str,
        mtime_ms: int | None = None,
        is_readable: bool = True,
        temp_path: str | None = None,
    ) -> Iterator[BinaryIO]:
        """Write to a temporary file and rename it to ``path`` on close, overwriting any existing file.

        The temporary file is ``temp_path``, or a hidden sibling of ``path`` by default. Attempts of the same task
        may run concurrently; one that finds the temporary path in use falls back to a hidden sibling of it.
        """
        with self._temporary(path, temp_path) as staging_path:
            with self.create(staging_path) as handle:
                yield handle
            if temp_path:
                self.make_dir(posixpath.dirname(path))
            self._finish(staging_path, path, mtime_ms, is_readable)

    @contextmanager
    def supersede(self, path: str) -> Iterator[BinaryIO]:
        """Write a file that a later write to ``path`` supersedes. Like ``publish``, but discards it on completion."""
        with self._temporary(path, None) as staging_path:
            with self.create(staging_path) as handle:
                yield handle
            self._remove_file(staging_path)

    @contextmanager
    def _temporary(self, path: str, temp_path: str | None) -> Iterator[str]:
        for name in (path, temp_path or path):
            if (
                not name.startswith("/")
                or name.endswith(("/", "/."))
                or "\0" in name
                or ".." in name.split("/")
            ):
                raise FileCreateError(f"{name} is not a valid file name")
        try:
            with self._reserve_temporary(path, temp_path) as staging_path:
                try:
                    yield staging_path
                except BaseException:
                    with suppress(OSError):
                        self._remove_file(staging_path)
                    raise
        except OSError as error:
            if error.errno in _PATH_CONFLICT_ERRNOS:
                raise FileCreateError(
                    f"{path} is a directory or lies below a file"
                ) from error
            if error.errno == errno.ENAMETOOLONG:
                raise FileCreateError(f"{path} is too long for a file name") from error
            raise

    @contextmanager
    def _reserve_temporary(self, path: str, temp_path: str | None) -> Iterator[str]:
        yield (
            temp_path
            if temp_path and not self.exists(temp_path)
            else _build_temp_path(temp_path or path, uuid.uuid4().hex)
        )

    def _remove_share(self, path: str, max_entries: int) -> Iterator[str]:
        """Delete a path and up to ``max_entries`` entries under it, yielding the remaining files and subtrees.

        Their parent directories are kept. This is a no-op for stores that delete a whole tree in one call.
        """
        return iter(())

    @abstractmethod
    def create(self, path: str) -> BinaryIO:
        """Open a file for writing in place, creating its parent directories."""

    @abstractmethod
    def make_dir(self, path: str) -> None:
        """Create a directory and any missing parents."""

    @abstractmethod
    def _finish(
        self, staging_path: str, path: str, mtime_ms: int | None, is_readable: bool
    ) -> None: ...

    @abstractmethod
    def _version(self, path: str) -> str: ...

    @abstractmethod
    def _describe(self, path: str) -> CatalogEntry | None: ...

    @abstractmethod
    def _open(self, path: str) -> BinaryIO: ...

    @abstractmethod
    def _entries(self, prefix: str, stat_limit: float) -> Iterator[CatalogEntry]: ...

    @abstractmethod
    def _remove_file(self, path: str) -> None: ...

    @abstractmethod
    def _remove_root(self) -> None: ...


class MountedStore(Store):
    """A directory mounted at the same path on every executor."""

    def create(self, path: str) -> BinaryIO:
        # Truncating an empty file would make some file systems flush it to disk when it is closed.
        handle = self._open_for_writing(path, "ab")
        if handle.tell():
            handle.truncate(0)
        return handle

    def make_dir(self, path: str) -> None:
        os.makedirs(self.root + path, exist_ok=True)

    @contextmanager
    def _reserve_temporary(self, path: str, temp_path: str | None) -> Iterator[str]:
        """Lock the preferred temporary path, falling back to a unique one if an active writer holds the lock.

        A crashed writer holds no lock, so a retry or rerun reuses and publishes its orphaned temporary file.
        """
        preferred_path = temp_path or _build_temp_path(path, "0")
        with self._open_for_writing(preferred_path, "ab") as lock:
            try:
                fcntl.flock(lock, fcntl.LOCK_EX | fcntl.LOCK_NB)
                has_lock = os.path.samestat(
                    os.fstat(lock.fileno()), os.stat(self.root + preferred_path)
                )
            except OSError:
                has_lock = False
            yield (
                preferred_path
                if has_lock
                else _build_temp_path(preferred_path, uuid.uuid4().hex)
            )

    def _open_for_writing(self, path: str, mode: str) -> BinaryIO:
        try:
            return open(self.root + path, mode)
        except FileNotFoundError:
            self.make_dir(posixpath.dirname(path))
            return open(self.root + path, mode)

    def _finish(
        self, staging_path: str, path: str, mtime_ms: int | None, is_readable: bool
    ) -> None:
        if mtime_ms is not None:
            os.utime(self.root + staging_path, ns=(mtime_ms * 1_000_000,) * 2)
        if not is_readable:
            os.chmod(self.root + staging_path, stat.S_IWUSR)
        os.replace(self.root + staging_path, self.root + path)

    def _version(self, path: str) -> str:
        try:
            file_stat = os.stat(self.root + path)
        except OSError:
            return ""
        return f"{file_stat.st_size} {file_stat.st_mtime_ns} {file_stat.st_ctime_ns}"

    def _describe(self, path: str) -> CatalogEntry | None:
        try:
            return self._as_entry(path, os.stat(self.root + path))
        except OSError as error:
            if error.errno in _NOT_FOUND_ERRNOS:
                return None
            raise

    def _open(self, path: str) -> BinaryIO:
        try:
            entry = self._describe(path)
            if entry and entry.is_readable:
                return open(self.root + path, "rb")
        except FileNotFoundError:
            entry = None
        except PermissionError as error:
            raise FileOpenError(path, "unreadable") from error
        raise FileOpenError(
            path,
            (
                "missing"
                if entry is None
                else "is_directory" if entry.is_dir else "unreadable"
            ),
        )

    def _entries(self, prefix: str, stat_limit: float) -> Iterator[CatalogEntry]:
        try:
            listing = os.scandir(self.root + prefix)
        except OSError as error:
            if error.errno in _NOT_FOUND_ERRNOS:
                return
            raise
        with listing:
            for index, item in enumerate(listing):
                path = prefix + item.name
                with suppress(FileNotFoundError):
                    yield (
                        self._as_entry(path, item.stat())
                        if index < stat_limit
                        else CatalogEntry(path)
                    )

    @staticmethod
    def _as_entry(path: str, file_stat: os.stat_result) -> CatalogEntry:
        """Build a catalog entry. A file with no read permission bits counts as unreadable, even for root."""
        is_dir = stat.S_ISDIR(file_stat.st_mode)
        is_readable = stat.S_ISREG(file_stat.st_mode) and bool(
            file_stat.st_mode & 0o444
        )
        return CatalogEntry(
            path,
            is_dir,
            0 if is_dir else file_stat.st_size,
            file_stat.st_mtime_ns // 1_000_000,
            is_readable,
        )

    def _remove_file(self, path: str) -> None:
        os.remove(self.root + path)

    def _remove_share(self, path: str, max_entries: int) -> Iterator[str]:
        entry_counter = count()

        def remove_tree(path: str) -> Iterator[str]:
            with suppress(OSError):
                if not stat.S_ISDIR(os.lstat(self.root + path).st_mode):
                    self._remove_file(path)
                    return
                with os.scandir(self.root + path) as listing:
                    for item in listing:
                        child_path = posixpath.join(path, item.name)
                        yield from (
                            remove_tree(child_path)
                            if next(entry_counter) < max_entries
                            else [child_path]
                        )
                os.rmdir(self.root + path)

        return remove_tree(path)

    def _remove_root(self) -> None:
        shutil.rmtree(self.root)


class ArrowStore(Store):
    """A directory on HDFS, S3, GCS or Azure, accessed through a PyArrow file system.

    PyArrow cannot set modification times or permissions. A file published with either gets a small sidecar file
    in ``ATTRIBUTES_DIR``, which is merged into listings. Any later write to the file invalidates its sidecar.
    """

    def __init__(self, file_system: arrow_fs.FileSystem, root: str):
        super().__init__(root)
        self._fs = file_system

    def create(self, path: str) -> BinaryIO:
        self.make_dir(posixpath.dirname(path))
        return self._fs.open_output_stream(self._locate(path), compression=None)

    def make_dir(self, path: str) -> None:
        self._fs.create_dir(self._locate(path))

    def _finish(
        self, staging_path: str, path: str, mtime_ms: int | None, is_readable: bool
    ) -> None:
        self._fs.move(self._locate(staging_path), self._locate(path))
        if mtime_ms is not None or not is_readable:
            with self.publish(_get_attributes_path(path)) as sidecar:
                sidecar.write(
                    json.dumps([self._version(path), mtime_ms, is_readable]).encode()
                )

    def _version(self, path: str) -> str:
        return _get_version_stamp(self._info(path))

    def _locate(self, path: str) -> str:
        return posixpath.normpath(self.root + path)

    def _info(self, path: str) -> arrow_fs.FileInfo:
        return self._fs.get_file_info(self._locate(path))

    def _list(self, path: str) -> list[arrow_fs.FileInfo]:
        return self._fs.get_file_info(
            arrow_fs.FileSelector(self._locate(path), allow_not_found=True)
        )

    def _describe(self, path: str) -> CatalogEntry | None:
        info = self._info(path)
        if info.type == arrow_fs.FileType.NotFound:
            return None
        return self._as_entry(
            path,
            info,
            has_record=info.is_file and self._info(_get_attributes_path(path)).is_file,
        )

    def _open(self, path: str) -> BinaryIO:
        try:
            if (
                self._info(_get_attributes_path(path)).is_file
                and (entry := self._describe(path))
                and not entry.is_readable
            ):
                raise PermissionError(path)
            return self._fs.open_input_file(self._locate(path))
        except PermissionError as error:
            raise FileOpenError(path, "unreadable") from error
        except OSError as error:
            entry = self._describe(path)
            if entry and not entry.is_dir:
                raise
            raise FileOpenError(path, "is_directory" if entry else "missing") from error

    def _entries(self, prefix: str, stat_limit: float) -> Iterator[CatalogEntry]:
        if self._info(prefix).type != arrow_fs.FileType.Directory:
            return
        sidecar_names = {
            info.base_name for info in self._list(_get_attributes_path(prefix))
        }
        for index, info in enumerate(self._list(prefix)):
            path = prefix + info.base_name
            has_record = info.base_name in sidecar_names
            yield (
                CatalogEntry(path)
                if has_record and index >= stat_limit
                else self._as_entry(path, info, has_record)
            )

    def _as_entry(
        self, path: str, info: arrow_fs.FileInfo, has_record: bool
    ) -> CatalogEntry:
        entry = CatalogEntry(
            path,
            not info.is_file,
            info.size or 0,
            (info.mtime_ns or 0) // 1_000_000,
            info.is_file,
        )
        if has_record:
            with self._fs.open_input_file(
                self._locate(_get_attributes_path(path))
            ) as sidecar:
                version, mtime_ms, is_readable = json.loads(sidecar.read())
            if version == _get_version_stamp(info):
                return CatalogEntry(
                    path,
                    False,
                    info.size,
                    entry.mtime_ms if mtime_ms is None else mtime_ms,
                    is_readable,
                )
        return entry

    def _remove_file(self, path: str) -> None:
        self._fs.delete_file(self._locate(path))

    def _remove_root(self) -> None:
        self._fs.delete_dir(self.root)


class HotFileCache:
    """Opens files for a single task, caching small files on their second access.

    A hot file referenced by many requests is fetched twice per task instead of once per request.
    """

    _MOST_SEEN, _MOST_KEPT, _MOST_BYTES = 10_000, 64, 1 << 20

    def __init__(self, store: Store):
        self._store = store
        self._seen: set[str] = set()
        self._kept: dict[str, bytes] = {}

    def open(self, path: str) -> BinaryIO:
        if path not in self._kept:
            handle = self._store.open(path)
            if len(self._seen) >= self._MOST_SEEN or len(self._kept) >= self._MOST_KEPT:
                self._seen, self._kept = set(), {}
            if path not in self._seen or handle.seek(0, os.SEEK_END) > self._MOST_BYTES:
                self._seen.add(path)
                handle.seek(0)
                return handle
            with handle:
                handle.seek(0)
                self._kept[path] = handle.read()
        return io.BytesIO(self._kept[path])


def open_store(uri: str) -> Store:
    """Return the store for a mounted path or a URI such as ``hdfs://host/data`` or ``s3a://bucket/data``.

    As in Hadoop, the path component of a URI is taken literally: ``%`` is not an escape character.
    """
    if uri.startswith("/"):
        return MountedStore(uri)
    scheme, _, rest = uri.partition(":")
    if not rest.startswith("/"):
        return MountedStore(os.path.abspath(uri))
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    if scheme == "file":
        return MountedStore("/" + path)
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    file_system, base_path = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return ArrowStore(file_system, f"{base_path.rstrip('/')}/{path}")


def resolve_location(location: str, fs_uri: str | None) -> str:
    """Qualify a bare path with the scheme and authority of ``fs_uri``. A full URI must already match both."""
    if fs_uri is None:
        return location
    location_parts = urlsplit(location)
    fs_parts = urlsplit(fs_uri)
    if not location_parts.scheme:
        return f"{fs_parts.scheme}://{fs_parts.netloc}/{location.lstrip('/')}"
    if (location_parts.scheme, location_parts.netloc) != (
        fs_parts.scheme,
        fs_parts.netloc,
    ):
        raise ValueError(f"{location} does not lie on {fs_uri}")
    return location


def _is_normalised(path: str | None) -> bool:
    if not path or not path.startswith("/") or "\0" in path:
        return False
    return path == "/" or not {"", ".", ".."} & set(path.split("/")[1:])


def _build_temp_path(path: str, tag: str) -> str:
    path_hash = hashlib.sha256(path.encode()).hexdigest()[:24]
    return posixpath.join(posixpath.dirname(path), f".{path_hash}.{tag}{TEMP_SUFFIX}")


def _get_attributes_path(path: str) -> str:
    """Return the path of a file's attributes sidecar. Sidecars are grouped by the file's parent directory."""
    parent_dir, name = posixpath.split(path)
    return f"{ATTRIBUTES_DIR}/{hashlib.sha256(posixpath.normpath(parent_dir).encode()).hexdigest()[:32]}/{name}"


def _get_version_stamp(info: arrow_fs.FileInfo) -> str:
    return f"{info.size} {info.mtime_ns}"
