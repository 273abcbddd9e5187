import io
from types import SimpleNamespace

import pytest

from cartilha.sources import file_io
from tests.awkward import read_files


class FailingStream(io.BytesIO):
    def read(self, size=-1):
        if self.tell():
            raise OSError("connection lost")
        return super().read(2)


def test_failed_copy_preserves_existing_file_and_leaves_no_partial_output(tmp_path):
    root = f"file:{tmp_path}"
    file_io.store(io.BytesIO(b"earlier"), root, "feed/a.csv")
    with pytest.raises(OSError, match="connection lost"):
        file_io.store(FailingStream(b"later"), root, "feed/a.csv")
    assert read_files(tmp_path) == {"feed/a.csv": b"earlier"}


def test_list_entries_is_lazy(tmp_path):
    for i in range(3):
        (tmp_path / str(i)).write_bytes(b"")
    entries = file_io.list_entries(f"file:{tmp_path}", recursive=True)
    assert next(entries)[1] == 0
    for file in tmp_path.iterdir():
        file.write_bytes(b"grown")
    assert [size for _, size, _ in entries] == [5, 5]


@pytest.mark.parametrize("path", ["../a", "a/../../b", "a/.", "a/", ""])
def test_child_uri_rejects_path_traversal_and_non_file_paths(path):
    with pytest.raises(ValueError, match="inside the lake"):
        file_io.child_uri("file:/lake", path)


@pytest.mark.parametrize(
    ("uri", "service", "base", "path"),
    [
        (
            "s3a://bucket/lake/a b#1.csv",
            "s3://bucket/",
            "bucket",
            "bucket/lake/a b#1.csv",
        ),
        ("hdfs://node:8020/lake/50%.csv", "hdfs://node:8020/", "/", "/lake/50%.csv"),
    ],
)
def test_hadoop_uris_map_to_arrow_file_systems(monkeypatch, uri, service, base, path):
    # The hosts do not exist, so stub the file system to avoid connecting to them.
    fs_stub = SimpleNamespace(
        FileSystem=SimpleNamespace(from_uri=lambda requested_uri: (requested_uri, base))
    )
    monkeypatch.setattr(file_io, "fs", fs_stub)
    monkeypatch.setattr(file_io, "_connections", {})
    assert file_io.resolve_filesystem(uri) == (service, path)
