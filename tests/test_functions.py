import pytest
from pyspark.sql import functions as F

from cartilha.functions import cells, measures, paths
from cartilha.functions.names import column_name, normalize_column_name
from cartilha.operators.columns import normalize_columns, select_existing, union_all
from tests.brute_force import MISSING_TOKENS

HEADERS = {
    "Taxa (%)": "taxa____",
    "Año": "a_o",
    "Nº": "n_",
    " TAXA ALFABETIZAÇÃO\xa0": "taxa_alfabetizacao",
    "co_municipio": "co_municipio",
    "": "",
}


def assert_column_mapping(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
    assert dict(df.select("x", column_fn("x")).collect()) == cases


def test_number_parses_only_finite_decimals(spark):
    valid = {
        "70.25": 70.25,
        "\t7.\xa0": 7.0,
        "-.5": -0.5,
        "+1E2": 100.0,
        "1" + "0" * 120: 1e120,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "85,5",
        "1d",
        "NaN",
        "inf",
        "0x1A",
        "1e999",
        "9" * 400,
    ]
    assert_column_mapping(spark, cells.number, valid | dict.fromkeys(invalid))


def test_number_parses_decimal_comma_when_enabled(spark):
    cases = {"85,5": 85.5, "85.5": 85.5, "1.234,5": None}
    assert_column_mapping(
        spark, lambda name: cells.number(name, decimal_comma=True), cases
    )


def test_years_are_truncated_toward_zero(spark):
    cases = {"2023": 2023, " 2023.9": 2023, "-1.9": -1, "2147483647.5": 2**31 - 1}
    assert_column_mapping(
        spark, cells.year, cases | dict.fromkeys(["2147483648", "2O23", "NA", None])
    )


def test_missing_tokens_match_exactly(spark):
    assert set(cells.MISSING_TOKENS) == set(MISSING_TOKENS)
    cases = dict.fromkeys([None, *MISSING_TOKENS], True)
    assert_column_mapping(
        spark, cells.is_missing, cases | dict.fromkeys([" ", " NA", "na", "NAN"], False)
    )


def test_codes_are_trimmed_of_surrounding_whitespace(spark):
    cases = {
        f"{cells.WHITE_SPACE}0550308\t": "0550308",
        "1 2": "1 2",
        " ": "",
        "NA": None,
    }
    assert_column_mapping(spark, cells.code, cases)


def test_valid_codes_have_seven_ascii_digits(spark):
    invalid = ["123456", "12345678", "12A4567", "1234567\n", "١٢٣٤٥٦٧", None]
    assert_column_mapping(
        spark, cells.is_valid_code, {"0123456": True} | dict.fromkeys(invalid, False)
    )


def test_round_two_decimals_rounds_half_to_even(spark):
    cases = {80.125: 80.12, 80.375: 80.38, 1.015: 1.01, None: None}
    assert_column_mapping(
        spark, lambda name: measures.round_two_decimals(F.col(name)), cases, "double"
    )


def test_parent_name_is_empty_for_top_level_files(spark):
    assert_column_mapping(
        spark, paths.parent_name, {"a/b/c.csv": "b", "b/c.csv": "b", "c.csv": ""}
    )


def test_header_normalization_matches_in_python_and_spark(spark):
    assert {header: normalize_column_name(header) for header in HEADERS} == HEADERS
    assert_column_mapping(spark, lambda name: column_name(F.col(name)), HEADERS)


def test_column_collision_error_names_both_headers(spark):
    df = spark.sql("SELECT 1, 2")
    assert normalize_columns(df.toDF("No.Município", "UF")).columns == [
        "no_municipio",
        "uf",
    ]
    with pytest.raises(ValueError, match="'UF' and 'uf '"):
        normalize_columns(df.toDF("UF", "uf "))


def test_union_all_aligns_columns_by_name(spark):
    union_df = union_all(
        [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS a")]
    )
    assert select_existing(union_df, ["c", "x", "a"]).collect() == [(None, 1), (3, 4)]
