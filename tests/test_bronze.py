import hashlib
import json
import zipfile

import pytest
from pyspark.errors import PythonException

from cartilha import cli
from cartilha.location import Location
from cartilha.plans import bronze
from cartilha.queries.bronze import land_archives
from cartilha.sources import archives, file_io
from cartilha.sources.manifest import get_manifest_table
from cartilha.sources.objects import split_into_parts, list_objects
from tests import awkward, brute_force
from tests.awkward import read_files, write_files, make_zip_bytes
from tests.compare import assert_same_rows


def collect_outcomes(report_df) -> dict[str, str]:
    return {row.path: row.outcome for row in report_df.collect()}


def read_manifest_lines(lake_dir) -> list[str]:
    files = (lake_dir / "manifests/bronze").rglob("*.json")
    return sorted(line for file in files for line in file.read_text().splitlines())


def test_reports_every_archive_member(spark, awkward_dir):
    def build_expected_row(member: dict) -> tuple:
        body = member["content"]
        metadata = (
            [None, None]
            if body is None
            else [len(body), hashlib.sha256(body).hexdigest()]
        )
        identifiers = [member[key] for key in ("archive_id", "fonte", "name", "path")]
        return (*identifiers, *metadata, member["status"])

    members = brute_force.extract_archive_members(
        awkward.read_table(awkward_dir, "source_archives")
    )
    assert_same_rows(
        land_archives(spark, awkward_dir), map(build_expected_row, members)
    )


def test_landing_preserves_bytes_and_prevents_path_traversal(lake, lake_dir, tmp_path):
    # Synthetic member names that attempt path traversal (Zip Slip).
    members = {
        "../../../out.csv": b"a",
        "d/..": b"b",
        "x/y.csv": b"",
        "z/y.csv": b"",
        "e.gz": b"e",
    }
    downloads = write_files(
        tmp_path / "downloads",
        {
            "feed.zip": make_zip_bytes(members),
            "other/1.zip": make_zip_bytes({"ç ã": b""}),
            "other/2.zip": b"no",
        },
    )
    for _ in range(2):
        report_df = bronze.run_landing(lake, str(downloads))
        landed = read_files(lake_dir / "bronze")
        assert landed == {"feed/out.csv": b"a", "feed/e.gz": b"e", "other/ç ã": b""}
    assert list(tmp_path.rglob("out.csv")) == [lake_dir / "bronze/feed/out.csv"]
    assert_same_rows(
        report_df.filter("status <> 'LANDED'").select("member_name", "status"),
        [
            ("d/..", "FAILED"),
            ("x/y.csv", "COLLISION"),
            ("z/y.csv", "COLLISION"),
            (None, "UNREADABLE"),
        ],
    )


def test_truncated_archive_is_not_read_as_its_nested_archive(spark):
    outer = make_zip_bytes(
        {"a.csv": b"a", "inner.zip": make_zip_bytes({"b.csv": b"b"})},
        zipfile.ZIP_STORED,
    )
    downloads = [
        (n, len(body), body)
        for n, body in enumerate([outer, outer[:-40], make_zip_bytes({})])
    ]
    columns = ["archive_id", "size", "content"]
    members_df = archives.list_members(spark.createDataFrame(downloads, columns))
    expected = [(0, "a.csv"), (0, "inner.zip"), (1, None)]
    assert_same_rows(members_df.select("archive_id", "member_name"), expected)


def test_large_archive_is_split_across_tasks_and_fails_atomically(
    lake, lake_dir, tmp_path
):
    members = {f"{n}.csv": f"member {n};".encode() * 9 for n in range(20)}
    valid_zip = make_zip_bytes(members, zipfile.ZIP_STORED)
    # Deliberately corrupt a single member, which only one task reads.
    downloads = write_files(
        tmp_path / "in", {"a": valid_zip, "b": valid_zip.replace(b"r 17;", b"r 71;")}
    )
    archives_df = list_objects(Location.of(lake.spark, downloads)).withColumnRenamed(
        "path", "archive_id"
    )

    members_df = archives.list_members(archives_df, part_bytes=300)
    valid_df = members_df.filter("error IS NULL").selectExpr(
        "*", "member_name AS destination"
    )

    assert [
        row.member_name for row in members_df.filter("archive_id = 'b'").collect()
    ] == [None]
    assert valid_df.select("part").distinct().count() > 5
    assert archives.extract_members(archives_df, valid_df, lake.root).collect() == []
    assert read_files(lake_dir) == members


def test_inline_content_is_not_duplicated_across_parts(spark):
    inline_df = spark.createDataFrame(
        [(1000, b"x" * 1000)], "size long, content binary"
    )
    assert split_into_parts(inline_df, part_bytes=100).count() == 1


def test_storage_error_is_retried_and_not_reported_as_corruption(
    lake, tmp_path, monkeypatch
):
    downloads = write_files(
        tmp_path / "downloads", {"feed.zip": make_zip_bytes({"a.csv": b"a"})}
    )
    open_body = file_io.open_body
    attempt_marker = tmp_path / "tried"

    def fail_once(body):
        if not attempt_marker.exists():
            attempt_marker.touch()
            raise OSError("connection reset")
        return open_body(body)

    monkeypatch.setattr(file_io, "open_body", fail_once)
    assert [
        row.status for row in bronze.run_landing(lake, str(downloads)).collect()
    ] == ["LANDED"]
    assert attempt_marker.exists()

    missing_df = lake.spark.sql(
        f"SELECT 1 AS archive_id, 9 AS size, 'file:{tmp_path}/gone' AS uri"
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        archives.list_members(missing_df)


def test_colliding_files_get_no_manifest_record_even_if_unchanged(
    lake, lake_dir, tmp_path
):
    write_files(lake_dir, {"bronze/feed/a.csv": b"same"})
    drop_dir = write_files(
        tmp_path / "drop", {"1/feed/a.csv": b"same", "2/feed/a.csv": b"same"}
    )
    report_df = bronze.run_ingestion(lake, str(drop_dir))
    assert (
        report_df.select("outcome", "previous_bytes").collect()
        == [("COLLISION", 4)] * 2
    )
    assert get_manifest_table(lake).read().isEmpty()


def test_ingestion_copies_only_new_or_changed_files(lake, lake_dir, tmp_path):
    files = {
        "a/b/c/d/feed/revisão.csv": b"one",
        "feed/_empty.xlsx": b"",
        "feed/notes.txt": b"x",
    }
    drop_dir = write_files(tmp_path / "drop", files)
    objects_df = list_objects(Location.of(lake.spark, drop_dir))
    assert set(
        collect_outcomes(
            bronze.ingest_files(objects_df, lake, awkward.BASE_TIMESTAMP)
        ).values()
    ) == {"NEW"}
    assert read_files(lake_dir / "bronze") == {
        "feed/revisão.csv": b"one",
        "feed/_empty.xlsx": b"",
    }

    initial_records = read_manifest_lines(lake_dir)
    assert '"arquivo":"revisão.csv"' in initial_records[1]
    assert (
        json.loads(initial_records[1]).items()
        >= {
            "fonte": "feed",
            "s3_path": f"{lake.root}/bronze/feed/revisão.csv",
            "ingestao_timestamp": "2024-03-01T00:00:00.000000+00:00",
            "tamanho_bytes": 3,
        }.items()
    )

    initial_mtime = (lake_dir / "bronze/feed/_empty.xlsx").stat().st_mtime_ns
    assert set(
        collect_outcomes(bronze.run_ingestion(lake, str(drop_dir))).values()
    ) == {"UNCHANGED"}
    assert read_manifest_lines(lake_dir) == initial_records

    write_files(drop_dir, {"a/b/c/d/feed/revisão.csv": b"two"})
    assert (
        collect_outcomes(bronze.run_ingestion(lake, str(drop_dir)))[
            "a/b/c/d/feed/revisão.csv"
        ]
        == "REPLACED"
    )
    assert (lake_dir / "bronze/feed/revisão.csv").read_bytes() == b"two"
    assert (lake_dir / "bronze/feed/_empty.xlsx").stat().st_mtime_ns == initial_mtime
    unchanged_record, updated_record = read_manifest_lines(lake_dir)
    assert unchanged_record == initial_records[0]
    assert json.loads(updated_record)["sha256"] == hashlib.sha256(b"two").hexdigest()


def test_failed_copy_does_not_block_other_files(lake, lake_dir, tmp_path):
    sidecar = b'{"tamanho_bytes": 9, "ingestao_timestamp": "20240301T03+03"}'
    write_files(
        lake_dir,
        {"bronze/blocked": b"not a folder", "bronze/_meta_blocked.json": sidecar},
    )
    drop_dir = write_files(
        tmp_path / "drop", {"blocked/a.csv": b"a", "free/b.csv": b"b"}
    )

    assert cli.main([str(lake_dir), "ingest", str(drop_dir)]) == cli.EXIT_COPY_FAILED

    report_df = lake.report("ingestion").read()
    assert collect_outcomes(report_df) == {
        "blocked/a.csv": "FAILED",
        "free/b.csv": "NEW",
    }
    existing, ingested = bronze.run_reconciliation(lake).orderBy("path").collect()
    assert (ingested.path, ingested.status) == ("bronze/free/b.csv", "OK")
    assert_same_rows(
        [existing], [("bronze/blocked", 12, 9, awkward.BASE_TIMESTAMP, "SIZE_DIFFERS")]
    )


def test_ingestion_writes_nothing_without_eligible_files(lake, lake_dir, tmp_path):
    drop_dir = write_files(tmp_path / "drop", {"feed/notes.txt": b"x"})
    assert bronze.run_ingestion(lake, str(drop_dir)).isEmpty()
    assert not lake_dir.exists()
    with pytest.raises(FileNotFoundError):
        bronze.run_ingestion(lake, str(tmp_path / "absent"))
