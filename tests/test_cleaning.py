import pytest
from pyspark.sql import functions as F

from cartilha.model import INDICATORS, KEY, LINE, NAME, PUPILS, RATE, REMARK, STATE
from cartilha.operators import cleaning
from cartilha.operators.cleaning import CleaningRules
from cartilha.operators.integrate import join_feeds, with_target_gap
from cartilha.plans import recovery
from cartilha.plans.custom_feed import clean_table
from cartilha.plans.silver import clean_feed
from cartilha.queries.tables import indicator_lines
from tests.awkward import BASE_TIMESTAMP
from tests.compare import assert_same_rows


def make_lines_df(spark, *records: tuple):
    rows = [("f.csv", position, *record) for position, record in enumerate(records, 1)]
    return spark.createDataFrame(rows, [*LINE, *KEY, STATE, RATE])


@pytest.mark.parametrize("task_lines", [0, 50])
def test_cleaning_split_files_matches_cleaning_whole_files(
    spark, awkward_dir, task_lines
):
    lines_df = indicator_lines(spark, awkward_dir)
    columns = ([RATE, PUPILS], [NAME, STATE, REMARK])
    split_df = cleaning.clean_with_audit_columns(
        lines_df, CleaningRules(*columns, task_lines=task_lines)
    )
    assert_same_rows(
        split_df,
        cleaning.clean_with_audit_columns(lines_df, CleaningRules(*columns)).select(
            split_df.columns
        ),
    )


def test_only_missing_values_are_imputed(spark, lake):
    lines_df = make_lines_df(
        spark,
        ("0000001", "2023", "SP", "99"),
        (" 0000001", "2023.0", "SP", "10"),
        ("0000002", "2023", "SP", "N/A"),
        ("0000003", "2023", "SP", "85,5"),
        ("0000004", "2023", None, "40"),
        ("0000005", "2023", None, None),
        ("0000006", "", "RJ", "70"),
    )

    cleaned = clean_feed(
        lines_df, CleaningRules([RATE], [STATE]), INDICATORS, lake, BASE_TIMESTAMP
    )

    assert (cleaned.duplicates_removed, cleaned.invalid_removed) == (1, 1)
    assert_same_rows(
        cleaned.rows.select("src_pos", STATE, RATE, "processado_em"),
        [
            (2, "SP", 10.0, BASE_TIMESTAMP),
            (3, "SP", 10.0, BASE_TIMESTAMP),
            (4, "SP", None, BASE_TIMESTAMP),
            (5, "NAO_INFORMADO", 40.0, BASE_TIMESTAMP),
            (6, "NAO_INFORMADO", 25.0, BASE_TIMESTAMP),
        ],
    )


def test_join_suffixes_shared_columns_without_collisions(spark):
    shared_columns = "'1' AS co_municipio, 2023 AS ano, 'SP' AS uf, 1 AS rede"
    rates_df = spark.sql(f"SELECT {shared_columns}, 2 AS rede_meta")
    targets_df = spark.sql(f"SELECT {shared_columns}")
    joined_df = join_feeds(rates_df, targets_df)
    assert joined_df.columns[2:] == [
        "uf",
        "rede_indicador",
        "rede_meta",
        "rede_meta_meta",
    ]


def test_target_met_flag_is_optionally_null_for_missing_target(spark):
    df = spark.sql(f"SELECT 50D AS {RATE}")
    assert with_target_gap(df).columns == [RATE]
    df = df.withColumn("meta_alfabetizacao", F.lit(None).cast("double"))
    assert with_target_gap(df).first().atingiu_meta is False
    assert with_target_gap(df, unknown_is_miss=False).first().atingiu_meta is None


def test_custom_feed_is_cleaned_using_configured_columns(spark, caplog):
    rows = [
        (1, "a", "N", "0000001", "1", "x"),
        (2, " a ", "N", "0000001 ", "10", "NA"),
        (3, "b", "N", "0000002", "", None),
        (4, "c", "S", "bad", "40", "y"),
        (5, None, "S", "0000003", "--", "z"),
    ]
    df = spark.createDataFrame(rows, ["Nº", "Escola", "Zona", "Código", "Nota", "Obs"])
    columns = {"keys": ["escola"], "order": ["n_"], "numbers": ["nota"]}

    cleaned = clean_table(df, **columns, group="zona", code="codigo")
    assert (cleaned.duplicates_removed, cleaned.invalid_removed) == (1, 1)
    assert_same_rows(
        cleaned.rows,
        [
            (2, "a", "N", "0000001", 10.0, "NAO_INFORMADO"),
            (3, "b", "N", "0000002", 10.0, "NAO_INFORMADO"),
            (5, None, "S", "0000003", None, "z"),
        ],
    )

    unvalidated = clean_table(
        df.drop("Zona", "Código"), **columns, group="zona", code="codigo"
    )
    assert not unvalidated.is_validated and "Validation was skipped" in caplog.text
    assert_same_rows(
        unvalidated.rows["n_", "nota"], [(2, 10.0), (3, 25.0), (4, 40.0), (5, None)]
    )


def test_recovered_lines_are_stored_with_original_values_and_matched_code(spark, lake):
    def make_feed_df(*records: tuple):
        rows = [
            ("f.csv", position, *record, f"cell {position}")
            for position, record in enumerate(records)
        ]
        return spark.createDataFrame(rows, [*LINE, "co_municipio", NAME, STATE, REMARK])

    rates_df = make_feed_df(
        ("12", " SÃO JOÃO", "sp"), ("", "Twin", "RJ"), (None, "Twin", "NA")
    )
    targets_df = make_feed_df(
        *[(f"000000{n}", "Twin", "RJ") for n in (1, 2)], ("0000003", "Sao Joao", "SP")
    )
    report_df = recovery.run(rates_df.union(rates_df), targets_df, lake)
    expected = [(0, 1, "RECOVERED"), (1, 2, "AMBIGUOUS"), (2, 0, "UNKNOWN")]
    assert_same_rows(report_df["src_pos", "candidate_count", "status"], expected)
    stored_df = recovery.recovered_lines_table(lake, INDICATORS).read()
    assert stored_df.collect() == [("f.csv", 0, "0000003", " SÃO JOÃO", "sp", "cell 0")]
