"""Check that streaming jobs match batch results despite out-of-order input, restarts and a crash."""

import os
import random
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cartilha.model import TARGET
from cartilha.operators.cleaning import get_latest_measures
from cartilha.queries import streams, streams_sql
from cartilha.queries.tables import target_lines
from cartilha.runtime import SHUFFLE_SETTING
from cartilha.sources.inputs import read_stream
from cartilha.sources.keyed_table import DEFAULT_BUCKETS
from cartilha.streaming import files, lines, watchers
from tests import awkward, brute_force
from tests.awkward import read_files, write_files
from tests.brute_force import MEASURES
from tests.compare import assert_matches_sql, assert_same_rows

NUM_DELIVERIES = 3


@pytest.fixture
def replay(spark, awkward_dir, lake, tmp_path):
    """Replay tables in out-of-order batches, restarting the job for each, and return its output."""

    def run(build_job, *table_names: str):
        rows_by_table = {
            name: awkward.read_table(awkward_dir, name) for name in table_names
        }
        for rows in rows_by_table.values():
            random.Random(1).shuffle(rows)
        for batch_index in range(NUM_DELIVERIES):
            for name, rows in rows_by_table.items():
                batch_rows = [
                    tuple(row.values()) for row in rows[batch_index::NUM_DELIVERIES]
                ]
                awkward.write_table(tmp_path, name, batch_rows, batch_index)
            job = build_job(
                *[read_stream(spark, str(tmp_path), name) for name in table_names],
                lake=lake,
            )
            if batch_index == 1:
                crash_after_writing(job)
            else:
                job.start().awaitTermination()
        return job.table.read()

    return run


def crash_after_writing(job) -> None:
    def write_and_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise InterruptedError("stopped before the commit")

    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        replace(job, write_batch=write_and_fail).catch_up()


@pytest.mark.parametrize(
    ("build", "statement"),
    [
        (lines.latest_indicators, streams_sql.LATEST_INDICATORS),
        (lines.state_trend, streams_sql.LATEST_STATE_TREND),
        (lines.daily_quality, streams_sql.DAILY_QUALITY),
    ],
    ids=["latest_indicators", "state_trend", "daily_quality"],
)
def test_indicator_stream(replay, awkward_dir, build, statement):
    assert_matches_sql(replay(build, "indicator_lines"), statement, awkward_dir)


def test_integrated_feeds(replay, awkward_dir):
    integrated_df = replay(lines.integrated_feeds, "indicator_lines", "target_lines")
    assert_matches_sql(integrated_df, streams_sql.LATEST_INTEGRATED, awkward_dir)


def test_below_target_alerts(spark, replay, awkward_dir):
    targets_df = get_latest_measures(target_lines(spark, awkward_dir), TARGET)
    alerts_df = replay(
        partial(lines.below_target_alerts, targets=targets_df), "indicator_lines"
    )
    assert_matches_sql(alerts_df, streams_sql.BELOW_TARGET_ALERTS, awkward_dir)


def test_bronze_ingestion(replay, awkward_dir, lake_dir):
    manifest_df = replay(files.bronze_ingestion, "landing_files").select(
        "destination",
        "fonte",
        "arquivo",
        "source_path",
        "modified_at",
        "tamanho_bytes",
        "sha256",
    )
    assert_matches_sql(manifest_df, streams_sql.LATEST_FILE_VERSIONS, awkward_dir)
    content_by_path = {
        row["path"]: row["content"]
        for row in awkward.read_table(awkward_dir, "landing_files")
    }
    for record in manifest_df.collect():
        assert (lake_dir / record.destination).read_bytes() == content_by_path[
            record.source_path
        ]


def test_file_cleaning(spark, replay, awkward_dir, lake):
    parsed_files = brute_force.parse_feed_files(
        awkward.read_table(awkward_dir, "lake_objects")
    )
    expected = [
        (
            file.feed,
            file.path,
            *key,
            *map(row.get, ("no_municipio", "uf", MEASURES[file.feed])),
        )
        for file in parsed_files
        for key, row in file.cleaned().items()
    ]
    assert_same_rows(replay(files.file_cleaning, "lake_objects"), expected)
    assert_same_rows(streams.stream_clean_files(spark, awkward_dir), expected)
    expected_rejected = [
        (file.path, file.feed, file.status)
        for file in parsed_files
        if file.status != "OK"
    ]
    assert_same_rows(files.get_rejected_files_table(lake).read(), expected_rejected)


def test_state_trend_drops_state_when_last_municipality_is_reassigned(
    spark, lake, tmp_path
):
    for position, state in enumerate(["SP", "RJ"]):
        line = (
            "f.csv",
            position,
            "0000001",
            None,
            state,
            "2023",
            "50",
            None,
            None,
            awkward.BASE_TIMESTAMP,
        )
        awkward.write_table(tmp_path, "indicator_lines", [line], position)
        trend_df = lines.state_trend(
            read_stream(spark, str(tmp_path), "indicator_lines"), lake
        ).catch_up()
        assert trend_df.collect() == [(state, 2023, 50.0, 50.0, 50.0, 1)]


def test_single_file_table_can_be_streamed(spark, medium_dir):
    counts_df = streams.stream_daily_quality(spark, medium_dir)
    assert_matches_sql(counts_df, streams_sql.DAILY_QUALITY, medium_dir)


def test_batches_are_visible_to_parquet_readers_and_update_rewrites_one_bucket(
    spark, lake, lake_dir, tmp_path
):
    expected_rates = {}
    table_dir = lake_dir / "silver/indicador_atual"
    for batch_index, codes in enumerate([range(100), [7], [7]]):
        common_fields = (
            None,
            "SP",
            "2023",
            str(batch_index),
            None,
            None,
            awkward.BASE_TIMESTAMP,
        )
        batch_rows = [
            (f"{batch_index}.csv", n, f"{n:07}", *common_fields) for n in codes
        ]
        awkward.write_table(tmp_path, "indicator_lines", batch_rows, batch_index)
        expected_rates |= {line[2]: float(batch_index) for line in batch_rows}
        files_before = read_files(table_dir)

        job = lines.latest_indicators(
            read_stream(spark, str(tmp_path), "indicator_lines"), lake
        )
        job.start().awaitTermination()

        stored_df = spark.read.parquet(str(table_dir)).select(
            "co_municipio", "taxa_alfabetizacao"
        )
        assert_same_rows(stored_df, expected_rates.items())
        changed_buckets = {
            os.path.dirname(path)
            for path in read_files(table_dir).keys() ^ files_before.keys()
        }
        assert len(changed_buckets) == 1 if batch_index else len(changed_buckets) > 10


def make_feed_lines(
    file_name: str, codes, measure: str | None, num_null_columns: int
) -> list[tuple]:
    """Build one line per code, two lines with a null key column and a duplicate of the first line."""
    keys = [(f"{n:07}", "2023") for n in codes] + [(None, "2023"), ("0000001", None)]
    rows = [
        (
            file_name,
            position,
            code,
            None,
            "SP",
            year,
            measure,
            *[None] * num_null_columns,
            awkward.BASE_TIMESTAMP,
        )
        for position, (code, year) in enumerate(keys)
    ]
    return rows + rows[:1]


@pytest.mark.parametrize("tasks", [5, 19])
def test_integrated_feeds_bounds_output_file_count(
    spark, lake, lake_dir, tmp_path, settings, tasks
):
    def run_and_check_batch(batch_index: int, codes, rate: str | None) -> None:
        awkward.write_table(
            tmp_path,
            "indicator_lines",
            make_feed_lines(f"{batch_index}", codes, rate, 2),
            batch_index,
        )
        awkward.write_table(
            tmp_path,
            "target_lines",
            make_feed_lines(f"{batch_index}", codes[::2], "5", 1),
            batch_index,
        )
        feeds = [
            read_stream(spark, str(tmp_path), name)
            for name in ("indicator_lines", "target_lines")
        ]
        integrated_df = lines.integrated_feeds(*feeds, lake).catch_up()
        assert_matches_sql(integrated_df, streams_sql.LATEST_INTEGRATED, str(tmp_path))

    settings({SHUFFLE_SETTING: str(tasks)})
    run_and_check_batch(0, range(1_000), "50")
    output_files = list((lake_dir / "silver/integrado_atual").rglob("*.parquet"))
    assert len({file.parent for file in output_files}) == DEFAULT_BUCKETS
    assert len(output_files) < tasks + DEFAULT_BUCKETS

    settings({SHUFFLE_SETTING: "3"})
    run_and_check_batch(1, range(900, 1_100), None)


def test_latest_indicators_writes_one_file_per_bucket(
    spark, lake, lake_dir, tmp_path, settings
):
    def run_and_check_batch(batch_index: int, rows: list[tuple]) -> None:
        awkward.write_table(tmp_path, "indicator_lines", rows, batch_index)
        job = lines.latest_indicators(
            read_stream(spark, str(tmp_path), "indicator_lines"), lake
        )
        assert_matches_sql(job.catch_up(), streams_sql.LATEST_INDICATORS, str(tmp_path))

    settings({SHUFFLE_SETTING: "4"})
    run_and_check_batch(0, make_feed_lines("b.csv", range(1_000), "50", 2))
    output_files = list((lake_dir / "silver/indicador_atual").rglob("*.parquet"))
    assert (
        len(output_files)
        == len({file.parent for file in output_files})
        == DEFAULT_BUCKETS
    )

    older_rows = make_feed_lines("a.csv", range(100), "10", 2)
    newer_rows = make_feed_lines("c.csv", range(950, 1_050), None, 2)
    run_and_check_batch(1, older_rows + newer_rows)


def test_deduplication_stores_one_state_row_per_block(spark, awkward_dir, lake):
    query = lines.daily_quality(
        read_stream(spark, awkward_dir, "indicator_lines"), lake
    ).start()
    query.awaitTermination()
    progress = query.recentProgress[0]
    assert progress.numInputRows > 250
    assert max(operator.numRowsUpdated for operator in progress.stateOperators) == 5


def test_watchers_handle_empty_hidden_and_modified_files_and_retry_copies(
    lake, lake_dir, tmp_path
):
    feed = "metas_compromisso"
    content = b"co_municipio;ano\n0000001;2023"
    landing_files = {
        f"{feed}/empty.csv": b"",
        f"{feed}/_hidden.csv": content,
        "blocked/a.csv": b"a",
    }
    landing_dir = write_files(
        tmp_path / "drop", {**landing_files, "other/b.csv": b"old"}
    )
    conflicting_file = (
        write_files(lake_dir / "bronze", {"blocked": b"not a folder"}) / "blocked"
    )
    watcher = watchers.drop_folder(lake, str(landing_dir))

    watcher.catch_up()
    assert [
        row.path for row in files.get_failed_copies_table(lake).read().collect()
    ] == ["blocked/a.csv"]
    conflicting_file.unlink()
    write_files(landing_dir, {"other/b.csv": b"new"})
    assert watcher.catch_up().count() == 4

    assert read_files(lake_dir / "bronze") == read_files(landing_dir)
    assert files.get_failed_copies_table(lake).read().isEmpty()
    cleaned_df = watchers.bronze(lake).catch_up()
    assert [row.path for row in cleaned_df.collect()] == [f"bronze/{feed}/_hidden.csv"]
    assert (
        files.get_rejected_files_table(lake).read().first().path
        == f"bronze/{feed}/empty.csv"
    )


def test_running_watcher_detects_new_files(lake, lake_dir, tmp_path):
    landing_dir = write_files(tmp_path / "drop", {"notes.txt": b""})
    queries = watchers.drop_folder(lake, str(landing_dir)).start("1 second")
    try:
        write_files(landing_dir, {"feed/late.csv": b"late"})
        deadline = time.monotonic() + 120
        while not (lake_dir / "bronze/feed/late.csv").exists():
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
