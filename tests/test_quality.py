from cartilha.plans import quality
from tests.compare import assert_same_rows


def test_silver_checks_report_violation_counts(spark):
    rows = [
        ("0000001", 2023, -0.01, 0.0),
        ("0000001", 2023, 0.0, 100.01),
        ("0000001", 2023, 100.0, None),
        (None, None, 100.01, 100.0),
        (None, None, None, None),
        ("0000002 ", 2023, 50.0, 50.0),
    ]
    schema = "co_municipio string, ano int, taxa_alfabetizacao double, meta_alfabetizacao double"
    failures = {
        "duplicate_keys": 3,
        "invalid_codes": 3,
        "null_code": 2,
        "null_year": 2,
        "null_rate": 1,
        "rate_range": 2,
        "target_range": 1,
    }
    assert_same_rows(
        quality.check_silver(spark.createDataFrame(rows, schema)),
        [
            ("has_rows", "PASS", 6),
            *[(name, "FAIL", count) for name, count in failures.items()],
        ],
    )


def test_checks_on_missing_columns_are_skipped(spark):
    report = quality.check_silver(spark.sql("SELECT 2023 AS ano")).collect()
    assert {row.check_name for row in report if row.status != "SKIP"} == {
        "has_rows",
        "null_year",
    }
    assert [row.observed for row in report if row.status == "SKIP"] == [None] * 6


def test_bronze_checks_sample_files_in_path_order(spark):
    sizes = {
        "bronze/d": 0,
        "bronze/B": 0,
        "bronze/a": 1,
        "bronze/c": 2,
        "bronze/A.json": 0,
        "a": 0,
    }
    assert_same_rows(
        quality.check_bronze(
            spark.createDataFrame(sizes.items(), "path string, size long")
        ),
        [
            ("has_files", "PASS", 4),
            ("has_bytes:bronze/B", "FAIL", 0),
            ("has_bytes:bronze/a", "PASS", 1),
            ("has_bytes:bronze/c", "PASS", 2),
        ],
    )


def test_gold_checks_validate_stored_tables(spark, lake):
    lake.gold("evolucao_temporal_uf").write(
        spark.sql("SELECT explode(array(2023, 2023)) AS ano")
    )
    lake.gold("ranking_municipios").write(
        spark.sql("SELECT int(NULL) AS ranking_nacional")
    )
    assert_same_rows(
        quality.check_gold(lake),
        [
            ("has_rows:indicador_municipio_ano", "FAIL", 0),
            ("has_rows:evolucao_temporal_uf", "PASS", 2),
            ("has_rows:comparacao_meta_resultado", "FAIL", 0),
            ("has_rows:ranking_municipios", "PASS", 1),
            ("trend_years", "FAIL", 1),
            ("unranked", "FAIL", 1),
        ],
    )
