"""What a task does with a single file, through `pyarrow.fs`.

This code is shipped to executors with each task, so it must not refer to the session.
"""

import errno
import hashlib
import os
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

_IN_PROGRESS_SUFFIX = "._COPYING_"
_CHUNK_BYTES = 2**20

_RETRY_DELAYS_SECONDS = (0.05, 0.5)
_NON_RETRYABLE_ERRNOS = {
    errno.EEXIST,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOENT,
    errno.ENOTDIR,
}

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def run_with_retries[T](work: Callable[[], T]) -> T:
    """Do `work`, and again after a pause if storage fails in a way that may pass."""
    for pause in _RETRY_DELAYS_SECONDS:
        try:
            return work()
        except OSError as error:
            if error.errno in _NON_RETRYABLE_ERRNOS:
                raise
            time.sleep(pause)
    return work()


def open_body(body: bytes | str) -> pa.NativeFile:
    """A seekable file over the given bytes, or over those at the given URI."""
    if isinstance(body, bytes):
        return pa.BufferReader(body)
    file_system, path = resolve_filesystem(body)
    return file_system.open_input_file(path)


def measure(source: BinaryIO, copy_to: BinaryIO | None = None) -> tuple[int, str]:
    """Read a stream to its end, and return its size and SHA-256."""
    size, digest = 0, hashlib.sha256()
    while chunk := source.read(_CHUNK_BYTES):
        size += len(chunk)
        digest.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return size, digest.hexdigest()


def compute_digest(body: bytes | str) -> str:
    with open_body(body) as source:
        return measure(source)[1]


def get_file_size(uri: str) -> int | None:
    """The size of the file, or None if there is no file."""
    file_system, path = resolve_filesystem(uri)
    return file_system.get_file_info(path).size


def list_entries(
    folder_uri: str, recursive: bool
) -> Iterator[tuple[str, int | None, int]]:
    """The URI, size and time in microseconds of what a folder holds. Folders have no size."""
    file_system, folder = resolve_filesystem(folder_uri)
    if folder_uri.startswith("file:"):
        found = _list_mounted_entries(folder, recursive)
    else:
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        found = (
            (it.path, it.size, it.mtime_ns)
            for it in file_system.get_file_info(selector)
        )
    for path, size, nanos in found:
        if not path.endswith(_IN_PROGRESS_SUFFIX):
            yield folder_uri + path[len(folder) :], size, (nanos or 0) // 1000


def store(source: BinaryIO, root_uri: str, path: str) -> str:
    """Write a file under the root and return its SHA-256.

    The file appears whole or not at all, so a task that is lost, repeated or run twice at once
    does no harm.
    """
    file_system, final = resolve_filesystem(child_uri(root_uri, path))
    folder = final.rpartition("/")[0]
    in_flight = f"{folder}/{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}"
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(in_flight, compression=None) as sink:
            _, digest = measure(source, copy_to=sink)
        file_system.move(in_flight, final)
    except Exception:
        with suppress(OSError):
            file_system.delete_file(in_flight)
        raise
    return digest


def child_uri(root_uri: str, path: str) -> str:
    """The URI of a relative path that came from data. One that could leave the root is refused."""
    parts = path.split("/")
    if not parts[-1] or {".", ".."} & set(parts):
        raise ValueError(f"{path!r} is not the name of a file inside the lake")
    return "/".join([root_uri, *filter(None, parts)])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path of a Hadoop URI, whose path is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    service = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if service not in _connections:
        _connections[service] = fs.FileSystem.from_uri(service)
    file_system, base = _connections[service]
    return file_system, f"{base.rstrip('/')}/{path}".rstrip("/")


def _list_mounted_entries(
    folder: str, recursive: bool
) -> Iterator[tuple[str, int | None, int]]:
    """Page through a folder of a mounted file system. Arrow would return its listing whole."""
    with suppress(FileNotFoundError), os.scandir(folder) as listing:
        for entry in listing:
            with suppress(FileNotFoundError):
                status = entry.stat()
                yield entry.path, (
                    None if entry.is_dir() else status.st_size
                ), status.st_mtime_ns
            if recursive and entry.is_dir():
                yield from _list_mounted_entries(entry.path, recursive)
