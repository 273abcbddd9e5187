import pytest

from cartilha.model import KEY, RATE
from cartilha.operators.integrate import SKEW_LINE_THRESHOLD, with_target_gap
from cartilha.plans import silver
from cartilha.plans.silver import SilverLoadResult, SilverOptions
from tests.awkward import BASE_TIMESTAMP, read_files
from tests.compare import assert_same_rows

RATES = "bronze/indicador_alfabetizacao"
TARGETS = "bronze/metas_compromisso"
EMPTY_TARGET_FILES = {f"{TARGETS}/a.csv": "co_municipio;ano"}


@pytest.fixture
def objects(spark):
    def make_objects_df(files: dict[str, str]):
        rows = [(path, len(text), text.encode()) for path, text in files.items()]
        return spark.createDataFrame(rows, "path string, size long, content binary")

    return make_objects_df


def test_load_preserves_extra_columns(lake, objects):
    files = {
        f"{RATES}/a.csv": (
            "co_municipio;ano;uf;alunos;rede;diferenca_meta\n"
            "0000001;2023;SP;99;1;x\n0000001;2023;SP;10;1;x\n0000002;2023;SP;;;\nbad;2023;SP;20;1"
        ),
        f"{RATES}/b.csv": "co_municipio;ano;rede\n0000003;2023;Municipal\n0000004;2023;",
        f"{RATES}/broken.csv": "",
        f"{TARGETS}/a.csv": "co_municipio;ano;rede\n0000001;2023;Estadual",
    }

    result = silver.load_files(objects(files), lake, processed_at=BASE_TIMESTAMP)

    assert result == SilverLoadResult(
        rows_written=4, duplicates_removed=1, invalid_removed=1
    )
    extra_columns = [
        "alunos",
        "rede_indicador",
        "rede_meta",
        "diferenca_meta_indicador",
    ]
    assert_same_rows(
        lake.silver.read().select(
            "uf", *extra_columns, "processado_em_indicador", "processado_em_meta"
        ),
        [
            ("SP", 10.0, "1.0", "Estadual", "x", BASE_TIMESTAMP, BASE_TIMESTAMP),
            ("SP", 15.0, "1.0", None, "NAO_INFORMADO", BASE_TIMESTAMP, None),
            (None, None, "Municipal", None, None, BASE_TIMESTAMP, None),
            (None, None, "NAO_INFORMADO", None, None, BASE_TIMESTAMP, None),
        ],
    )
    (rejected_file,) = lake.report("broken_files").read().collect()
    assert (rejected_file.path, rejected_file.status) == (
        f"{RATES}/broken.csv",
        "NO_HEADER",
    )


def test_options_enable_cross_file_dedup_and_decimal_comma_parsing(lake, objects):
    files = {
        f"{RATES}/1.csv": f"co_municipio;ano;{RATE}\n0000001;2023;10",
        f"{RATES}/2.csv": f"co_municipio;ano;{RATE}\n0000001;2023;85,5",
        f"{TARGETS}/1.csv": "co_municipio;ano",
    }
    options = SilverOptions(whole_feed=True, decimal_comma=True, unknown_is_miss=False)
    assert silver.load_files(objects(files), lake, options) == SilverLoadResult(1, 1, 0)
    stored_df = lake.silver.read().select("uf", RATE, "atingiu_meta")
    assert stored_df.collect() == [("NAO_INFORMADO", 85.5, None)]


def test_whole_feed_load_keeps_one_row_per_key_when_state_changes(lake, objects):
    initial_records = "0000001;2023;SP\n0000002;2023;SP\n0000003;2023;AC"
    for records in (initial_records, "0000001;2023;RJ\n0000003;2023;RJ"):
        files = {
            f"{RATES}/a.csv": f"co_municipio;ano;uf\n{records}",
            **EMPTY_TARGET_FILES,
        }
        silver.load_files(objects(files), lake, SilverOptions(whole_feed=True))
    stored_df = lake.silver.read().select("co_municipio", "uf")
    assert_same_rows(
        stored_df, [("0000001", "RJ"), ("0000002", "SP"), ("0000003", "RJ")]
    )
    checks = dict(
        lake.report("silver_checks").read().select("check_name", "status").collect()
    )
    assert (checks["duplicate_keys"], checks["null_rate"]) == ("PASS", "FAIL")


def test_loads_with_missing_state_or_type_drift_preserve_existing_rows(
    spark, lake, objects
):
    csv_batches = [
        "co_municipio;ano;rede\n0000001;2020;1\n0000001;2021;2",
        "co_municipio;ano;rede;uf\n0000001;2023;Municipal;SP",
        f"co_municipio;ano;rede;uf\n0000001;2024;3;{'x' * 300}",
    ]
    for text in csv_batches:
        silver.load_files(objects({f"{RATES}/a.csv": text, **EMPTY_TARGET_FILES}), lake)
    parquet_df = spark.read.parquet(lake.silver.location.uri).select("ano", "rede")
    assert_same_rows(
        parquet_df, [(2020, "1.0"), (2021, "2.0"), (2023, "Municipal"), (2024, "3.0")]
    )
    assert_same_rows(
        lake.silver.read().select("uf"), [(None,), (None,), ("SP",), ("x" * 300,)]
    )


def test_load_handles_thousands_of_columns(lake, objects):
    header = "co_municipio;ano;" + ";".join(f"c{n}" for n in range(2_500))
    records = [
        "0000001;2023" + ";1" * 2_499 + ";a",
        "0000002;2023" + ";4" * 2_499,
        "0000003;2023",
    ]
    files = {f"{RATES}/wide.csv": "\n".join([header, *records]), **EMPTY_TARGET_FILES}
    assert silver.load_files(objects(files), lake).rows_written == 3
    assert_same_rows(
        lake.silver.read().select("c0", "c2498", "c2499"),
        [(1.0, 1.0, "a"), (4.0, 4.0, "NAO_INFORMADO"), (2.5, 2.5, "NAO_INFORMADO")],
    )


def test_skewed_join_key_matches_each_target_file_once(lake, objects):
    header = "co_municipio;ano;meta_alfabetizacao\n"
    target_values = range(3 * SKEW_LINE_THRESHOLD)
    files = {f"{TARGETS}/{n}.csv": f"{header}0000001;2023;{n}" for n in target_values}
    files[f"{RATES}/a.csv"] = "co_municipio;ano\n0000001;2023\n0000002;2023"
    silver.load_files(objects(files), lake)
    stored_df = lake.silver.read()
    assert not [name for name in stored_df.columns if ":" in name or "src_" in name]
    assert_same_rows(
        stored_df.select("co_municipio", "meta_alfabetizacao"),
        [("0000001", float(n)) for n in target_values] + [("0000002", None)],
    )


def test_load_writes_nothing_unless_both_feeds_have_a_valid_file(lake, objects):
    files = {
        f"{RATES}/a.csv": "co_municipio;ano\n0000001;2023",
        f"{TARGETS}/a.csv": "ano\n2023",
    }
    assert silver.load_files(objects(files), lake) == SilverLoadResult()
    assert not lake.silver.has_files()


def test_upsert_is_idempotent_and_preserves_other_partitions(spark, lake, lake_dir):
    schema = f"co_municipio string, ano int, uf string, {RATE} double"
    existing_rows = [
        ("1", 2022, "SP", 10.0),
        ("1", 2023, None, 20.0),
        ("2", 2023, None, 30.0),
    ]
    existing_df = spark.createDataFrame(existing_rows, schema).selectExpr(
        "*", "50D AS meta_alfabetizacao"
    )
    lake.silver.write(with_target_gap(existing_df))
    other_partition_dir = lake_dir / "silver/alfabetizacao_integrado/ano=2022"
    files_before = read_files(other_partition_dir)
    updates_df = spark.createDataFrame(
        [("1", 2023, "RJ", 60.0), ("3", 2024, "RJ", 5.0)], schema
    )

    for new_key_outcome in ("INSERTED", "UPDATED"):
        outcomes_df = silver.upsert_rates(updates_df, lake)
        assert_same_rows(
            outcomes_df, [("1", 2023, "UPDATED"), ("3", 2024, new_key_outcome)]
        )
        assert_same_rows(
            lake.silver.read().select(*KEY, "uf", RATE, "diferenca_meta"),
            [
                ("1", 2022, "SP", 10.0, -40.0),
                ("1", 2023, None, 60.0, 10.0),
                ("2", 2023, None, 30.0, -20.0),
                ("3", 2024, "RJ", 5.0, None),
            ],
        )
    assert read_files(other_partition_dir) == files_before
