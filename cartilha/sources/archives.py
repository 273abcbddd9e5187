"""List and extract ZIP archive members using DataFrames.

Archives are read twice: once to list and verify their members, and once to extract the selected
ones. Decompressed bytes are always streamed, so they are never shuffled or held in memory in full.
A large archive is split across tasks, each handling the members that start in its byte range.

Archive corruption is reported as an error row. Storage read failures are retried and then fail
the task, so that they never cause a valid archive to be rejected.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.location import Location
from cartilha.operators.keys import keep_latest_per_key
from cartilha.runtime import get_parallelism, stage
from cartilha.sources import file_io, objects

PART_BYTES = 64 * 2**20

_LOCAL_HEADER_SIGNATURE = b"PK\x03\x04"

# Exceptions that `zipfile` raises for a truncated, corrupt, encrypted or non-ZIP file.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_members(archives_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return one row per archived file: `member_index`, `member_name`, `size` and `sha256`.

    A corrupt archive produces a single row instead, with `error` set and null member columns.
    """

    def read_members(body, part, num_parts):
        with _open_guarded(body) as source:
            try:
                with zipfile.ZipFile(source) as archive:
                    _check_not_truncated(source, archive)
                    return [
                        (
                            index,
                            member.filename,
                            *_member_size_and_digest(archive, member),
                            None,
                        )
                        for index, member in enumerate(archive.infolist())
                        if min(
                            max(member.header_offset, 0) // part_bytes, num_parts - 1
                        )
                        == part
                        and not member.filename.endswith("/")
                    ]
            except _CORRUPT_ARCHIVE_ERRORS as error:
                return [(None, None, None, None, repr(error))]

    def read_with_retries(*args):
        return file_io.run_with_retries(lambda: read_members(*args))

    member_schema = (
        "member_index int, member_name string, size bigint, sha256 string, error string"
    )
    body_column = objects.get_body_column(archives_df)
    parts_df = _repartition_archives(
        objects.split_into_parts(archives_df, part_bytes).drop("size")
    )
    members_df = stage(
        objects.expand_rows(
            parts_df,
            read_with_retries,
            [body_column, "part", "parts"],
            member_schema,
            [body_column],
        )
    )
    if body_column == "content":
        return members_df  # Each archive was a single part, so there are no errors to reconcile.
    corrupt_df = keep_latest_per_key(
        members_df.filter("error IS NOT NULL"), ["archive_id"], ["part"]
    )
    return members_df.join(corrupt_df, "archive_id", "left_anti").unionByName(
        corrupt_df
    )


def extract_members(
    archives_df: DataFrame, members_df: DataFrame, root: Location
) -> DataFrame:
    """Extract each member to its `destination` under `root` when the result is evaluated.

    Return the members that could not be written: `archive_id`, `member_index` and `error`.
    """
    root_uri = root.uri

    def write_member(archive, member):
        with archive.open(archive.infolist()[member["member_index"]]) as stream:
            file_io.store(stream, root_uri, member["destination"])

    def extract(body, selected_members):
        with _open_guarded(body) as source, zipfile.ZipFile(source) as archive:
            for member in selected_members:
                try:
                    file_io.run_with_retries(partial(write_member, archive, member))
                except (OSError, ValueError) as error:
                    yield member["member_index"], repr(error)

    def extract_with_retries(*args):
        return file_io.run_with_retries(lambda: list(extract(*args)))

    # Each list is bounded by the archive's central directory, which the task has to read anyway.
    selected_df = members_df.groupBy("archive_id", "part").agg(
        F.collect_list(F.struct("member_index", "destination")).alias("wanted")
    )
    input_columns = [objects.get_body_column(archives_df), "wanted"]
    if "content" in archives_df.columns:
        # The join reuses this partitioning, so the content is shuffled once instead of twice.
        extraction_df = _repartition_archives(archives_df).join(
            selected_df, "archive_id"
        )
    else:
        extraction_df = _repartition_archives(
            archives_df.join(selected_df, "archive_id")
        )
    extraction_df = extraction_df.select("archive_id", *input_columns)
    return objects.expand_rows(
        extraction_df,
        extract_with_retries,
        input_columns,
        "member_index int, error string",
        input_columns,
    )


class _StorageError(Exception):
    """Wraps a storage `OSError` so that `zipfile` does not mistake it for corruption."""


class _GuardedReader(io.RawIOBase):
    """A reader that seeks without accessing storage, so invalid seeks are not storage failures."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("The archive points before its own start")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self._position
        size = remaining if size < 0 else min(size, remaining)
        try:
            data = self._file.read_at(size, self._position) if size > 0 else b""
        except OSError as error:
            raise _StorageError from error
        self._position += len(data)
        return data


@contextmanager
def _open_guarded(body: bytes | str) -> Iterator[_GuardedReader]:
    with file_io.open_body(body) as file:
        try:
            yield _GuardedReader(file)
        except _StorageError as error:
            raise error.__cause__ from None


def _repartition_archives(archives_df: DataFrame) -> DataFrame:
    """Repartition across all cores, since decompression is CPU-heavy even for small inputs."""
    partition_keys = [
        name for name in ("archive_id", "part") if name in archives_df.columns
    ]
    return archives_df.repartition(
        get_parallelism(archives_df.sparkSession), *partition_keys
    )


def _check_not_truncated(source: _GuardedReader, archive: zipfile.ZipFile) -> None:
    """Reject a truncated archive that ends in a nested ZIP, which `zipfile` would read instead."""
    source.seek(0)
    starts_with_member = (
        source.read(len(_LOCAL_HEADER_SIGNATURE)) == _LOCAL_HEADER_SIGNATURE
    )
    if starts_with_member and all(
        member.header_offset for member in archive.infolist()
    ):
        raise zipfile.BadZipFile(
            "The directory does not list the archive's first member"
        )


def _member_size_and_digest(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> tuple[int, str]:
    with archive.open(member) as stream:
        return file_io.measure(stream)
