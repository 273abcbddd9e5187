from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha.model import GAP, MET, RATE, STATE, TARGET, YEAR
from cartilha.operators import years
from cartilha.operators.integrate import with_target_gap
from cartilha.plans import gold
from cartilha.queries.gold import gold_municipality_ranking, gold_target_comparison
from cartilha.queries.tables import load_history
from tests.awkward import read_files
from tests.compare import assert_same_rows


def test_empty_dataset_does_not_overwrite_published_data(
    spark, awkward_dir, lake, lake_dir, caplog
):
    silver_df = load_history(spark, awkward_dir)
    datasets = [gold.MUNICIPALITY_YEAR, gold.TARGET_COMPARISON]
    gold.publish(silver_df, lake, datasets)
    files_before = read_files(lake_dir / "gold/comparacao_meta_resultado")

    row_counts = gold.publish(silver_df.drop(TARGET, GAP, MET), lake, datasets)

    assert row_counts == {
        "indicador_municipio_ano": silver_df.count(),
        "comparacao_meta_resultado": 0,
    }
    assert "Skipped comparacao_meta_resultado" in caplog.text
    assert read_files(lake_dir / "gold/comparacao_meta_resultado") == files_before
    assert lake.gold("indicador_municipio_ano").read().columns == silver_df.columns[:5]


def test_failed_publish_leaves_all_datasets_unchanged(
    spark, awkward_dir, lake, lake_dir
):
    silver_df = load_history(spark, awkward_dir)
    datasets = [gold.STATE_TREND, gold.MUNICIPALITY_YEAR]
    gold.publish(silver_df.filter("ano < 2022"), lake, datasets)
    files_before = read_files(lake_dir)

    def build_with_error(df):
        return df.withColumn(
            RATE, F.expr(f"IF(ano = 2022, raise_error('lost'), {RATE})")
        )

    with pytest.raises(PySparkException, match="lost"):
        gold.publish(
            silver_df, lake, [datasets[0], replace(datasets[1], build=build_with_error)]
        )
    assert read_files(lake_dir) == files_before


def test_datasets_handle_missing_columns(spark, awkward_dir):
    silver_df = load_history(spark, awkward_dir)
    assert gold.state_trend(silver_df.drop(YEAR)).isEmpty()
    assert (
        gold.state_trend(silver_df.drop(STATE)).dtypes
        == gold.state_trend(silver_df).dtypes
    )
    assert gold.municipality_ranking(silver_df.drop(RATE)).isEmpty()
    assert (
        gold.municipality_ranking(silver_df.drop(STATE)).columns[-1]
        == gold.NATIONAL_RANK
    )


def test_target_met_flag_is_derived_for_legacy_partitions(spark, lake):
    select_list = f"'1' AS co_municipio, 'SP' AS uf, 60D AS {RATE}, 50D AS {TARGET}"
    lake.silver.write(spark.sql(f"SELECT {select_list}, 2006 AS ano"))
    lake.silver.write(with_target_gap(spark.sql(f"SELECT {select_list}, 2023 AS ano")))
    gold.run(lake)
    on_target_df = gold.read_state_trend(lake).select(YEAR, "municipios_na_meta")
    assert_same_rows(on_target_df, [(2006, 1), (2023, 1)])


def test_latest_year_is_looked_up_once_using_latest_partition(spark, lake, monkeypatch):
    select_list = f"'1' AS co_municipio, 'SP' AS uf, 60D AS {RATE}, 50D AS {TARGET}"
    lake.silver.write(
        spark.sql(
            f"SELECT {select_list}, explode(array(NULL, -5, 999, 2023, 2023)) AS ano"
        )
    )
    calls = []
    original_latest_year = years.latest_year

    def latest_year_spy(df, *args):
        calls.append(args)
        return original_latest_year(df, *args)

    for module in (years, gold):
        monkeypatch.setattr(module, "latest_year", latest_year_spy, raising=False)
    gold.run(lake)

    assert calls == [(2023,)]
    for dataset in (gold.TARGET_COMPARISON, gold.RANKING):
        assert lake.gold(dataset.name).read().select(YEAR).collect() == [(2023,)] * 2


@pytest.mark.parametrize("likely", [None, 2000, 2023, 2030])
def test_latest_year_is_correct_regardless_of_hint(spark, likely):
    years_df = spark.sql("SELECT explode(array(NULL, 2006, 2023)) AS ano")
    latest_year_cols = [
        years.latest_year(df, likely)
        for df in (years_df, years_df.filter("ano IS NULL"))
    ]
    assert years_df.select(*latest_year_cols).first() == (2023, None)


def test_incremental_trend_refresh_matches_full_rebuild(spark, awkward_dir, lake):
    silver_df = load_history(spark, awkward_dir)
    gold.publish(silver_df, lake, [gold.STATE_TREND])
    reloaded_df = silver_df.filter("ano = 2022").withColumn(RATE, F.col(RATE) + 1)
    for _ in range(2):
        gold.refresh_state_trend(reloaded_df, lake)
    rebuilt_df = gold.state_trend(silver_df.filter("ano <> 2022").union(reloaded_df))
    assert_same_rows(gold.read_state_trend(lake), rebuilt_df)


def test_sort_order_is_preserved_across_multiple_files(spark, awkward_dir, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "7"})
    sort_keys = {
        gold_target_comparison: GAP,
        gold_municipality_ranking: gold.NATIONAL_RANK,
    }
    for query, key in sort_keys.items():
        values = [row[key] for row in query(spark, awkward_dir).collect()]
        sorted_non_null = sorted(value for value in values if value is not None)
        assert None in values
        assert values == sorted_non_null + [None] * values.count(None)
