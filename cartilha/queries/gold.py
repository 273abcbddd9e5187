"""Queries that build and publish the Gold datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.lake import Lake
from cartilha.model import RATE, STATE, YEAR
from cartilha.operators.columns import union_all
from cartilha.operators.keys import lookup
from cartilha.operators.ordering import sort_balanced
from cartilha.plans import bronze, end_to_end, gold, silver
from cartilha.queries.serving import scratch_database_name
from cartilha.queries.tables import load_both_feeds, load_history
from cartilha.sources.inputs import load


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four Gold datasets and return summary statistics for each stored table."""
    lake = Lake.scratch(spark)
    row_counts = gold.publish(load_history(spark, data_dir), lake)

    def summarize_dataset(dataset: gold.Dataset) -> DataFrame:
        rate_col = gold.MEAN_RATE if dataset is gold.STATE_TREND else RATE
        stored_df = lake.gold(dataset.name).read_or_empty(
            f"{YEAR} int, {rate_col} double"
        )
        return stored_df.agg(
            F.lit(dataset.name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.count_distinct(YEAR).alias("year_count"),
            F.sum(rate_col).alias("rate_sum"),
            F.lit(row_counts[dataset.name] > 0).alias("published"),
        )

    return union_all(map(summarize_dataset, gold.DATASETS))


def gold_municipality_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each municipality's yearly rate, target, gap and target-met flag."""
    return _publish_and_read(gold.MUNICIPALITY_YEAR, load_history(spark, data_dir))


def gold_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the yearly aggregates for each state."""
    return _publish_and_read(gold.STATE_TREND, load_history(spark, data_dir))


def gold_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest year's rates versus targets, largest shortfall first."""
    return _publish_and_read(gold.TARGET_COMPARISON, load_history(spark, data_dir))


def gold_municipality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest year's national and state ranks, highest rate first."""
    return _publish_and_read(gold.RANKING, load_history(spark, data_dir))


def feeds_to_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state trend from the raw feeds in one query plan, without writing tables."""
    return gold.state_trend(silver.build_silver_rows(*load_both_feeds(spark, data_dir)))


def refresh_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state trend, update it from the reloaded feeds and flag the refreshed rows."""
    lake = Lake.scratch(spark)
    gold.publish(load_history(spark, data_dir), lake, [gold.STATE_TREND])
    refreshed = gold.refresh_state_trend(
        silver.build_silver_rows(*load_both_feeds(spark, data_dir)), lake
    )
    flags = refreshed.withColumn("refreshed", F.lit(True))
    return lookup(gold.read_state_trend(lake), flags, [STATE, YEAR]).fillna(
        {"refreshed": False}
    )


def archives_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the downloaded ZIPs and return the published state trend."""
    lake = Lake.scratch(spark)
    archives = load(spark, data_dir, "source_archives")
    end_to_end.run(
        lake,
        lambda dest_lake: bronze.land_archives(archives, dest_lake),
        database=scratch_database_name(lake),
    )
    return gold.read_state_trend(lake)


def _publish_and_read(dataset: gold.Dataset, silver_df: DataFrame) -> DataFrame:
    gold_df = dataset.build(silver_df)
    table = Lake.scratch(gold_df.sparkSession).gold(dataset.name)
    sort_keys = dataset.sort_keys(gold_df)
    table.publish(gold_df, sort_keys)
    # Spark reads a directory's files in size order, so the sort must be reapplied after reading.
    stored_df = table.read_or_empty(gold_df.schema)
    return sort_balanced(stored_df, sort_keys) if sort_keys else stored_df
