import random

import pytest

from cartilha.analytics import layouts
from cartilha.location import Location
from cartilha.model import KEY
from cartilha.queries import feed_files, silver
from cartilha.sources.feed_files import (
    FeedScan,
    parse_files,
    column_position,
    validate_files,
)
from cartilha.sources.objects import list_objects, load_content
from tests import awkward, brute_force
from tests.brute_force import number, null_if_missing
from tests.compare import assert_same_rows

KNOWN_COLUMNS = (
    "co_municipio",
    "no_municipio",
    "uf",
    "ano",
    "taxa_alfabetizacao",
    "meta_alfabetizacao",
)


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(data_dir) -> list[brute_force.FeedFile]:
    return brute_force.parse_feed_files(awkward.read_table(data_dir, "lake_objects"))


def expected_headers(files) -> list[tuple]:
    return [
        (file.path, position, header, name, file.names.count(name) > 1)
        for file in files
        for position, (header, name) in enumerate(
            zip(file.headers, file.names, strict=True), 1
        )
    ]


def expected_screening(files) -> list[tuple]:
    return [
        (
            file.path,
            file.feed,
            file.status,
            len(file.records) if file.status == "OK" else None,
        )
        for file in files
    ]


def expected_extras(files) -> list[tuple]:
    return [
        (
            file.path,
            *key,
            name,
            *((None, value) if isinstance(value := row[name], str) else (value, None)),
        )
        for file in files
        for key, row in file.cleaned().items()
        for name in file.extras
    ]


def test_normalize_headers(spark, data_dir, files):
    assert_same_rows(
        feed_files.normalize_headers(spark, data_dir), expected_headers(files)
    )


def test_screen_feed_files(spark, data_dir, files):
    assert_same_rows(
        feed_files.screen_feed_files(spark, data_dir), expected_screening(files)
    )


def test_clean_extra_columns(spark, data_dir, files):
    assert_same_rows(
        feed_files.clean_extra_columns(spark, data_dir), expected_extras(files)
    )


def test_build_silver(spark, data_dir, files):
    assert_same_rows(
        silver.build_silver(spark, data_dir), brute_force.build_silver_rows(files)
    )


def test_build_silver_whole_feed(spark, data_dir, files):
    feeds = [brute_force.merge_feed_files(files, feed) for feed in brute_force.MEASURES]
    silver_df = silver.build_silver_whole_feed(spark, data_dir)
    assert_same_rows(silver_df, brute_force.build_silver_rows(feeds))


def test_scan_feed_files(spark, data_dir, files):
    expected = [
        (
            file.feed,
            file.path,
            position,
            *[null_if_missing(record.get(name)) for name in KNOWN_COLUMNS],
        )
        for file in files
        for position, record in enumerate(file.records, 1)
    ]
    assert_same_rows(feed_files.scan_feed_files(spark, data_dir), expected)


def test_infer_column_types(spark, data_dir, files):
    expected = []
    for file in files:
        for name in file.names if file.status == "OK" else ():
            missing_count = sum(
                null_if_missing(record[name]) is None for record in file.records
            )
            numeric_count = sum(
                number(record[name]) is not None for record in file.records
            )
            text_count = len(file.records) - missing_count - numeric_count
            column_type = "TEXT" if text_count else "NUMERIC"
            expected.append(
                (file.path, name, missing_count, numeric_count, text_count, column_type)
            )
    assert_same_rows(feed_files.infer_column_types(spark, data_dir), expected)


def test_header_layouts(spark, data_dir, files):
    objects_by_path = {
        obj["path"]: obj for obj in awkward.read_table(data_dir, "lake_objects")
    }
    files_with_header = [file for file in files if file.headers]
    files_by_layout = brute_force.group_by(
        files_with_header, lambda file: (file.feed, *file.names)
    )
    expected = []
    for (feed, *names), layout_files in files_by_layout.items():
        mtimes = [objects_by_path[file.path]["modified_at"] for file in layout_files]
        total_bytes = sum(
            len(objects_by_path[file.path]["content"]) for file in layout_files
        )
        has_columns = [
            set(columns) <= set(names)
            for columns in (KEY, ["uf"], [brute_force.MEASURES[feed]])
        ]
        expected.append(
            (
                feed,
                ";".join(names),
                len(layout_files),
                total_bytes,
                min(mtimes),
                max(mtimes),
                *has_columns,
            )
        )
    assert_same_rows(feed_files.header_layouts(spark, data_dir), expected)


@pytest.mark.parametrize("body", ["uri", "content"])
def test_parsing_split_files_matches_parsing_whole_files(spark, tmp_path, body):
    # Generate random quotes and line breaks so that split boundaries hit every parser state.
    rng = random.Random(3)
    tokens = [
        b'"',
        b'""',
        b';"',
        b'"\n',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"0100001;2023",
        b"7",
        b" ",
    ]
    contents = [
        b"co_municipio;ano;a;b;c;d;e;f;g\n" + b"".join(rng.choices(tokens, k=60))
        for _ in range(150)
    ]
    contents += [awkward.generate_feed_file(rng, "Taxa", 25) for _ in range(5)]
    contents += awkward.EDGE_CASE_FILES.values()
    content_by_path = {
        f"bronze/indicador_alfabetizacao/{n}.csv": content
        for n, content in enumerate(contents)
    }
    whole_files = brute_force.parse_feed_files(
        {"path": path, "content": content} for path, content in content_by_path.items()
    )
    assert {"OK", "MALFORMED"} <= {file.status for file in whole_files[:150]}

    objects_df = list_objects(
        Location.of(spark, awkward.write_files(tmp_path, content_by_path))
    )
    objects_df = load_content(objects_df) if body == "content" else objects_df
    scan = FeedScan.of(objects_df, part_bytes=16)

    assert scan.parts.count() > 3 * len(content_by_path)
    assert_same_rows(
        layouts.extract_header_fields(objects_df), expected_headers(whole_files)
    )
    assert_same_rows(
        validate_files(parse_files(objects_df, part_bytes=16)),
        expected_screening(whole_files),
    )
    assert_same_rows(layouts.unpivot_extra_columns(scan), expected_extras(whole_files))
    assert_same_rows(
        scan.numbered().lines(
            {name: column_position(name) for name in ("co_municipio", "ano", "a")}
        ),
        [
            (
                file.feed,
                file.path,
                position,
                record["co_municipio"],
                record["ano"],
                record.get("a"),
            )
            for file in whole_files
            for position, record in enumerate(file.records, 1)
        ],
    )
