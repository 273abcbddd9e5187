"""End-to-end tests from ZIP archives to SQL, using small synthetic feeds and hand-computed results."""

import shutil

import pytest

from cartilha import cli
from cartilha.lake import Lake
from cartilha.plans import bronze, end_to_end, gold, serving
from cartilha.queries.gold import archives_to_gold
from tests import awkward, brute_force
from tests.awkward import read_files, write_files, make_zip_bytes
from tests.compare import assert_same_rows, stored_rows

RATES_CSV = """CO_MUNICIPIO;No Município;UF;Ano;Taxa Alfabetização
3550308;São Paulo;SP;2022;70.0
3550308;São Paulo;SP;2023;10.0
3550308;São Paulo;SP;2023;80.0
3509502;Campinas;SP;2023;90.0
3548500;Santos;SP;2023;
12345;Inválido;SP;2023;20.0
3304557;Rio de Janeiro;RJ;2023;90.0
3303302;;RJ;2023;70.25
1200401;Rio Branco;AC;2023;
"""

TARGETS_CSV = """CO_MUNICIPIO;Ano;Meta Alfabetização
3550308;2022;72.0
3550308;2023;80.0
3509502;2023;85.0
3548500;2023;
3304557;2023;92.0
3303302;2023;60.0
5300108;2023;88.0
"""

EXPECTED_TREND = [
    ("AC", 2023, 75.0, 75.0, 75.0, 1, 0),
    ("RJ", 2023, 80.12, 70.25, 90.0, 2, 1),
    ("SP", 2022, 70.0, 70.0, 70.0, 1, 0),
    ("SP", 2023, 81.67, 75.0, 90.0, 3, 2),
]


@pytest.fixture(scope="module")
def downloads(tmp_path_factory) -> str:
    archives = {
        "indicador_alfabetizacao.zip": make_zip_bytes(
            {"dados/ind.csv": RATES_CSV.encode("latin-1")}
        ),
        "metas_compromisso.zip": make_zip_bytes(
            {"metas.csv": TARGETS_CSV.encode("latin-1")}
        ),
    }
    return str(write_files(tmp_path_factory.mktemp("downloads"), archives))


@pytest.fixture(scope="module")
def built(spark, downloads, tmp_path_factory):
    """Build all layers through the CLI and return the lake's root directory."""
    root = tmp_path_factory.mktemp("built")
    assert (
        cli.main([str(root), "run", "--downloads", downloads, "--database", "built"])
        == 0
    )
    return root


def test_municipality_year(built):
    # Santos is imputed with the SP median, which includes the invalid row's 20. Rio Branco has no
    # state median and falls back to the file median, which includes the imputed Santos value.
    assert_same_rows(
        stored_rows(built / "gold/indicador_municipio_ano"),
        [
            ("1200401", "Rio Branco", "AC", 2023, 75.0, None, None, False),
            ("3303302", "NAO_INFORMADO", "RJ", 2023, 70.25, 60.0, 10.25, True),
            ("3304557", "Rio de Janeiro", "RJ", 2023, 90.0, 92.0, -2.0, False),
            ("3509502", "Campinas", "SP", 2023, 90.0, 85.0, 5.0, True),
            ("3548500", "Santos", "SP", 2023, 75.0, 82.5, -7.5, False),
            ("3550308", "São Paulo", "SP", 2022, 70.0, 72.0, -2.0, False),
            ("3550308", "São Paulo", "SP", 2023, 80.0, 80.0, 0.0, True),
        ],
    )


def test_trend_is_sorted_by_state_and_year(built):
    assert stored_rows(built / "gold/evolucao_temporal_uf") == EXPECTED_TREND


def test_comparison_is_sorted_by_gap_ascending_with_nulls_last(built):
    assert stored_rows(
        built / "gold/comparacao_meta_resultado", ["co_municipio", "status"]
    ) == [
        ("3548500", "ABAIXO_DA_META"),
        ("3304557", "ABAIXO_DA_META"),
        ("3550308", "META_ATINGIDA"),
        ("3509502", "META_ATINGIDA"),
        ("3303302", "META_ATINGIDA"),
        ("1200401", "ABAIXO_DA_META"),
    ]


def test_ranking_is_sorted_by_national_rank(built):
    columns = ["co_municipio", "ranking_nacional", "ranking_estadual"]
    assert stored_rows(built / "gold/ranking_municipios", columns) == [
        ("3304557", 1, 1),
        ("3509502", 1, 1),
        ("3550308", 3, 2),
        ("1200401", 4, 1),
        ("3548500", 4, 3),
        ("3303302", 6, 2),
    ]


def test_all_quality_checks_pass(built):
    results = stored_rows(built / "reports/quality", ["layer", "status"])
    counts = {"bronze": 3, "silver": 8, "gold": 6, "all": 1}
    assert_same_rows(
        results, [(layer, "PASS") for layer, n in counts.items() for _ in range(n)]
    )


def test_each_sql_export_writes_to_a_separate_directory(spark, built):
    statement = "SELECT uf, UF, NULL, count(*) FROM alfabetizacao_integrado GROUP BY 1 ORDER BY 1"
    first, second = (
        serving.export_sql(Lake(spark, built), statement, "built") for _ in range(2)
    )
    expected = [("AC", "AC", None, 1), ("RJ", "RJ", None, 2), ("SP", "SP", None, 4)]
    assert first.location != second.location
    assert stored_rows(built / "results" / first.location.name) == expected
    assert spark.catalog.currentDatabase() == "default"


def test_interrupted_run_resumes_without_repeating_completed_steps(
    lake, downloads, monkeypatch
):
    landing_results = []

    def land_files(target_lake: Lake) -> None:
        landing_results.append(bronze.run_landing(target_lake, downloads))

    def interrupt(_: Lake) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "run", interrupt)
        end_to_end.run(lake, land_files, run_id="nightly")
    end_to_end.run(lake, land_files, ["bronze", "silver", "gold"], run_id="nightly")

    assert len(landing_results) == 1
    assert_same_rows(gold.read_state_trend(lake), EXPECTED_TREND)
    end_to_end.run(lake, layers=["silver"])
    assert lake.silver.read().count() == 7


def test_watched_directories_are_ingested_and_cleaned_once(spark, lake_dir, tmp_path):
    drop_dir = tmp_path / "drop folder"
    source_files = {
        "indicador_alfabetizacao/ação 1.csv": RATES_CSV,
        "metas_compromisso/m.csv": TARGETS_CSV,
    }
    for path, text in source_files.items():
        write_files(drop_dir, {path: text.encode("latin-1")})
        assert cli.main([str(lake_dir), "watch-drop", str(drop_dir)]) == 0
        assert cli.main([str(lake_dir), "watch-bronze"]) == 0

    assert read_files(lake_dir / "bronze") == read_files(drop_dir)
    cleaned_df = spark.read.parquet(str(lake_dir / "silver/arquivos_limpos"))
    assert_same_rows(
        cleaned_df.groupBy("path").count(),
        [(f"bronze/{file_path}", 7) for file_path in source_files],
    )


def test_cli_commands_on_feed_tables(spark, built, lake_dir, tmp_path, capsys):
    shutil.copytree(built / "silver", lake_dir / "silver")
    shared_fields = ("f.csv", 1, "3550308", None, None, "2022")
    awkward.write_table(
        tmp_path,
        "indicator_lines",
        [(*shared_fields, "12.5", None, None, awkward.BASE_TIMESTAMP)],
    )
    awkward.write_table(
        tmp_path, "target_lines", [(*shared_fields, "50", None, awkward.BASE_TIMESTAMP)]
    )
    min_gap_sql = "SELECT min(diferenca_meta) FROM alfabetizacao_integrado"

    for command in (
        ["upsert", str(tmp_path)],
        ["harmonize"],
        ["sql", min_gap_sql, "--database", "corrected"],
        ["stream", "below-target-alerts", str(tmp_path)],
    ):
        assert cli.main([str(lake_dir), *command]) == 0

    assert "-59.5" in capsys.readouterr().out
    alerts_dir = lake_dir / "gold/alertas_abaixo_da_meta/batch_id=0"
    assert stored_rows(alerts_dir, ["diferenca_meta"]) == [(-37.5,)]


def test_exit_code_indicates_failure_type(spark, lake_dir):
    assert cli.main([str(lake_dir), "gold"]) == cli.EXIT_INPUT_MISSING
    assert not lake_dir.exists()
    assert cli.main([str(lake_dir), "quality"]) == cli.EXIT_GATE_FAILED
    statuses = [
        status for (status,) in stored_rows(lake_dir / "reports/quality", ["status"])
    ]
    assert sorted(statuses) == ["FAIL"] * 7 + ["SKIP"] * 9


def test_trend_from_edge_case_archives_matches_brute_force(spark, awkward_dir):
    members = brute_force.extract_archive_members(
        awkward.read_table(awkward_dir, "source_archives")
    )
    files = brute_force.parse_feed_files(
        member for member in members if member["status"] == "LANDED"
    )
    expected = brute_force.state_trend(brute_force.build_silver_rows(files))
    assert expected
    assert_same_rows(archives_to_gold(spark, awkward_dir), expected)
