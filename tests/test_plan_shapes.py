"""Test the physical plan properties that jobs rely on to handle large and skewed data."""

import re
from collections import Counter

import pytest

from cartilha.model import RATE
from cartilha.operators.cleaning import CleaningRules, clean
from cartilha.operators.integrate import SKEW_LINE_THRESHOLD, find_skewed_keys
from cartilha.operators.keys import flag_duplicate_keys, keep_latest_per_key
from cartilha.operators.ordering import descending_rank, with_rank
from cartilha.plans import gold
from cartilha.queries.silver import integrate_feeds
from cartilha.queries.silver_sql import INTEGRATED_FEEDS
from cartilha.queries.tables import load_history, indicator_lines
from tests.awkward import BASE_TIMESTAMP, write_table
from tests.compare import assert_matches_sql

# Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows count as skewed.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4kb",
}


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where all but one row share a group and a third share a value."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id",
        "id > 0 AS g",
        "double(IF(id % 3 = 0, 50, id % 5000)) AS value",
    )


def test_cleaning_shuffles_once_and_prunes_unused_columns(
    spark, awkward_dir, executed_plan
):
    plan = executed_plan(
        clean(indicator_lines(spark, awkward_dir), CleaningRules([RATE]))
    )
    assert plan.count("Exchange") == 1
    assert "observacao" not in plan and "Python" not in plan


def test_cleaning_uses_hash_as_leading_sort_key(spark, awkward_dir, executed_plan):
    plan = executed_plan(
        clean(indicator_lines(spark, awkward_dir), CleaningRules([RATE]))
    )
    assert set(re.findall(r"Sort \[([^#]+)#", plan)) == {"line:scope"}


def test_hot_key_is_partially_deduplicated_before_shuffle(skewed, executed_plan):
    pre_shuffle_plan = executed_plan(
        keep_latest_per_key(skewed, ["value"], ["id"])
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_flagging_duplicates_uses_skew_join_for_hot_key(
    skewed, settings, executed_plan
):
    settings(LARGE_DATA_SETTINGS)
    assert "skew=true" in executed_plan(
        flag_duplicate_keys(skewed, ["value"], "repeated")
    )


def test_ranking_uses_skew_join_for_hot_value(skewed, settings, executed_plan):
    settings(LARGE_DATA_SETTINGS)
    plan = executed_plan(
        with_rank(skewed, ["g"], "value", descending_rank().alias("rank"))
    )
    assert "skew=true" in plan and "SinglePartition" not in plan


def test_skewed_join_output_is_complete_and_spread_across_partitions(
    spark, tmp_path, settings
):
    def make_lines(num_files: int, num_codes: int, num_nulls: int) -> list[tuple]:
        return [
            (
                f"{file_id}.csv",
                position,
                code,
                None,
                "SP",
                "2023",
                str(file_id),
                *[None] * num_nulls,
                BASE_TIMESTAMP,
            )
            for file_id in range(num_files)
            for position, code in enumerate(
                ["7777777", " 7777777", f"{file_id % num_codes:07}", "bad"]
            )
        ]

    write_table(
        tmp_path, "indicator_lines", make_lines(num_files=12, num_codes=12, num_nulls=2)
    )
    write_table(
        tmp_path,
        "target_lines",
        make_lines(num_files=SKEW_LINE_THRESHOLD, num_codes=10, num_nulls=1),
    )
    settings(
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )

    joined_df = integrate_feeds(spark, str(tmp_path))

    assert_matches_sql(joined_df, INTEGRATED_FEEDS, str(tmp_path))
    rows_per_partition = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_skew_detection_considers_join_output_size_not_only_target_count(spark):
    def make_lines_df(num_files: int):
        key_exprs = "7777777 AS co_municipio", "2023 AS ano"
        return spark.range(num_files).selectExpr("id AS src_file", *key_exprs)

    assert find_skewed_keys(make_lines_df(10), make_lines_df(600)) is None
    assert find_skewed_keys(make_lines_df(50_000), make_lines_df(600)).count() > 100


def test_partition_filters_are_pushed_down_to_scan(
    spark, awkward_dir, lake, executed_plan
):
    lake.silver.write(load_history(spark, awkward_dir))
    silver_df = lake.silver.read()
    latest_year_plan = executed_plan(gold.target_comparison(silver_df))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2022", latest_year_plan)
    pruned_df = lake.silver.in_partitions_of(
        silver_df, spark.sql("SELECT 2021 AS ano, 'SP' AS uf")
    )
    dynamic_pruning_pattern = r"PartitionFilters: \[dynamicpruningexpression\((?!true)"
    assert re.search(dynamic_pruning_pattern, executed_plan(pruned_df))
