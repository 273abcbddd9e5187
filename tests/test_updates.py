"""After every incremental update, Silver and Gold must match a full rebuild from Bronze."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cartilha import cli
from cartilha.model import KEY, MET, RATE, SILVER_COLUMNS, SRC_FILE, YEAR
from cartilha.plans import gold, updates
from cartilha.queries.silver import apply_new_deliveries
from cartilha.sources.feed_files import FeedScan
from cartilha.sources.keyed_table import BUCKET
from tests import awkward, brute_force
from tests.awkward import read_files, write_files
from tests.compare import assert_same_rows

RATES = "indicador_alfabetizacao"
TARGETS = "metas_compromisso"


def make_rates_csv(*records: str) -> bytes:
    return "\n".join(["co_municipio;ano;uf;taxa_alfabetizacao", *records]).encode()


def make_targets_csv(*records: str) -> bytes:
    return "\n".join(["co_municipio;ano;meta_alfabetizacao", *records]).encode()


def rebuild_expected_silver(stored_files: dict[str, bytes]) -> list[tuple]:
    objects = (
        {"path": path, "content": content} for path, content in stored_files.items()
    )
    return brute_force.build_silver_rows(brute_force.parse_feed_files(objects))


def assert_current(lake, lake_dir) -> None:
    expected = rebuild_expected_silver(read_files(lake_dir))
    assert_same_rows(lake.silver.read().select(*SILVER_COLUMNS), expected)
    assert_same_rows(gold.read_state_trend(lake), brute_force.state_trend(expected))


def test_revised_files_replace_their_rows_after_interrupted_update(
    lake, lake_dir, tmp_path, monkeypatch
):
    first_batch = {
        f"{RATES}/steady.csv": make_rates_csv(
            "0000001;2020;SP;10", "0000002;2023;SP;20"
        ),
        f"{RATES}/revised.csv": make_rates_csv("0000003;2023;AC;30"),
        f"{RATES}/breaks.csv": make_rates_csv("0000004;2023;SP;40"),
        f"{TARGETS}/revised.csv": make_targets_csv("0000002;2023;25", "0000003;2023;5"),
    }
    landing_dir = write_files(tmp_path / "drop", first_batch)
    assert cli.main([str(lake_dir), "update", str(landing_dir)]) == 0
    assert_current(lake, lake_dir)
    silver_dir = lake_dir / "silver/alfabetizacao_integrado"
    unaffected_partition_files = read_files(silver_dir / "ano=2020")

    second_batch = {
        f"{RATES}/revised.csv": make_rates_csv("0000003;2023;RJ;35"),
        f"{RATES}/breaks.csv": b"deliberately;broken",
        f"{TARGETS}/revised.csv": make_targets_csv("0000002;2023;15"),
        f"{TARGETS}/new.csv": make_targets_csv("0000002;2023;99"),
    }
    write_files(landing_dir, second_batch)
    parsed_paths, original_scan = [], FeedScan.of

    def scan_spy(files_df):
        parsed_paths.extend(row.path for row in files_df.collect())
        return original_scan(files_df)

    def simulate_interruption(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeedScan, "of", scan_spy)
        patch.setattr(gold, "run", simulate_interruption)
        updates.run(lake, str(landing_dir))
    assert sorted(parsed_paths) == sorted(f"bronze/{path}" for path in second_batch)

    assert updates.catch_up(lake) == 4
    assert_current(lake, lake_dir)
    assert read_files(silver_dir / "ano=2020") == unaffected_partition_files
    assert not (silver_dir / "ano=2023/uf=AC").exists()
    assert (
        lake.report("broken_files").read().first().path == f"bronze/{RATES}/breaks.csv"
    )

    files_before = read_files(lake_dir)
    assert updates.catch_up(lake) == 0
    assert read_files(lake_dir) == files_before


def test_silver_is_empty_unless_each_feed_has_a_valid_file(lake, lake_dir, monkeypatch):
    monkeypatch.setattr(gold, "run", lambda _: None)
    steps = [
        (RATES, make_rates_csv("0000001;2020;SP;10"), 0),
        (TARGETS, make_targets_csv(), 1),
        (TARGETS, b"", 0),
    ]
    for feed, content, expected_count in steps:
        write_files(lake_dir, {f"bronze/{feed}/a.csv": content})
        updates.catch_up(lake)
        assert lake.silver.read_or_empty().count() == expected_count


def test_update_does_not_stage_existing_rows(lake, lake_dir, monkeypatch):
    recorded_writes = []

    def make_write_spy(original_write):
        def write_spy(writer, *args, **options):
            if RATE in (df := writer._df).columns:
                recorded_writes.append("lines" if SRC_FILE in df.columns else "silver")
            original_write(writer, *args, **options)

        return write_spy

    monkeypatch.setattr(gold, "run", lambda _: None)
    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_write_spy(getattr(DataFrameWriter, method))
        )
    first_batch = {
        f"bronze/{RATES}/a.csv": make_rates_csv(
            "0000001;2023;SP;10", "0000002;2023;SP;20"
        ),
        f"bronze/{TARGETS}/a.csv": make_targets_csv("0000001;2023;5"),
    }
    second_batch = {f"bronze/{TARGETS}/a.csv": make_targets_csv("0000002;2023;25")}
    # Only the incoming lines of an incremental run are written twice.
    for batch, expected_writes in (
        (first_batch, ["lines", "silver"]),
        (second_batch, ["lines", "lines", "silver"]),
    ):
        recorded_writes.clear()
        write_files(lake_dir, batch)
        updates.catch_up(lake)
        assert recorded_writes == expected_writes
    assert_same_rows(
        lake.silver.read().select(*SILVER_COLUMNS),
        rebuild_expected_silver(first_batch | second_batch),
    )


def test_update_prunes_feed_partitions_and_finds_affected_keys_in_one_silver_scan(
    lake, lake_dir, settings, monkeypatch, capsys
):
    plans = {}

    def make_write_spy(original_write):
        def write_spy(writer, *args, **options):
            if MET in (df := writer._df).columns or df.columns == list(KEY):
                df.explain()
                plans["silver" if MET in df.columns else "keys"] = (
                    capsys.readouterr().out
                )
            original_write(writer, *args, **options)

        return write_spy

    settings({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(gold, "run", lambda _: None)
    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_write_spy(getattr(DataFrameWriter, method))
        )
    first_batch = {
        f"bronze/{RATES}/a.csv": make_rates_csv(
            "0000001;2023;;10", "0000002;2023;SP;", ";2023;SP;30"
        ),
        f"bronze/{RATES}/b.csv": make_rates_csv(
            "0000001;2023;SP;40", *["0000003;2023;SP;50"] * 2
        ),
        f"bronze/{TARGETS}/a.csv": make_targets_csv("0000001;2023;5"),
    }
    second_batch = {
        f"bronze/{RATES}/b.csv": make_rates_csv(),
        f"bronze/{TARGETS}/a.csv": make_targets_csv("0000009;9;1"),
    }
    for batch in (first_batch, second_batch):
        write_files(lake_dir, batch)
        updates.catch_up(lake)

    assert_same_rows(
        lake.silver.read().select(*SILVER_COLUMNS),
        rebuild_expected_silver(first_batch | second_batch),
    )
    assert plans["keys"].count("silver/alfabetizacao_integrado]") == 1
    partition_filters = re.findall(
        r"cleaned/lines\], PartitionFilters: \[([^\]]*)", plans["silver"]
    )
    feeds_read = {
        tuple(re.findall(r"feed#\d+ = (\w+)", filters)) for filters in partition_filters
    }
    assert feeds_read == {(RATES,), (TARGETS,)}


def test_migration_to_feed_partitions_preserves_existing_lines(
    lake, lake_dir, monkeypatch
):
    first_batch = {
        f"bronze/{RATES}/a.csv": b"co_municipio;ano;uf;alunos\n0000001;2023;SP;7",
        f"bronze/{TARGETS}/a.csv": make_targets_csv("0000001;2023;5"),
    }
    second_batch = {f"bronze/{TARGETS}/b.csv": make_targets_csv("0000001;2023;25")}
    legacy_table = lake.table("cleaned/lines", {YEAR: "int", BUCKET: "int"})
    monkeypatch.setattr(gold, "run", lambda _: None)
    with monkeypatch.context() as patch:
        patch.setattr(updates, "_lines_by_feed", lambda _: legacy_table)
        write_files(lake_dir, first_batch)
        updates.catch_up(lake)

    write_files(lake_dir, second_batch)
    assert updates.catch_up(lake) == 1

    expected = [
        (*row, 7.0) for row in rebuild_expected_silver(first_batch | second_batch)
    ]
    assert_same_rows(lake.silver.read().select(*SILVER_COLUMNS, "alunos"), expected)
    assert {path.name for path in legacy_table.location.glob("*=*")} == {
        f"feed={RATES}",
        f"feed={TARGETS}",
    }


def test_apply_new_deliveries_matches_full_rebuild(spark, medium_dir):
    stored_files = {
        obj["path"]: obj["content"]
        for obj in awkward.read_table(medium_dir, "lake_objects")
    }
    landing_files_by_destination = brute_force.group_by(
        (
            file
            for file in awkward.read_table(medium_dir, "landing_files")
            if file["path"][-4:] == ".csv"
        ),
        lambda file: "/".join(["bronze", *file["path"].split("/")[-2:]]),
    )
    copied_files = {
        path: files[0]["content"]
        for path, files in landing_files_by_destination.items()
        if len(files) == 1 and files[0]["content"] != stored_files.get(path)
    }

    rows = apply_new_deliveries(spark, medium_dir).collect()

    assert_same_rows(
        [row[:8] for row in rows], rebuild_expected_silver(stored_files | copied_files)
    )
    assert {row.redelivered for row in rows} == {True, False}
    for row in rows:
        assert row.redelivered == (
            row.indicator_file in copied_files or row.target_file in copied_files
        )
