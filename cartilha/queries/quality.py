"""Data quality queries for the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.lake import Lake
from cartilha.model import CODE, RATE, STATE, TARGET, YEAR
from cartilha.plans import gold, quality, silver
from cartilha.queries.tables import load_both_feeds, load_history, lake_objects


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, validate all three layers and return the report even if checks fail."""
    lake = Lake.scratch(spark)
    silver_df = load_history(spark, data_dir)
    gold.publish(silver_df, lake)
    return quality.check_layers(lake_objects(spark, data_dir), silver_df, lake).report


def check_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each Bronze folder for empty files."""
    return quality.summarize_bronze_folders(lake_objects(spark, data_dir))


def check_new_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver checks on rows built from the raw feeds, without writing them."""
    return quality.check_silver(
        silver.build_silver_rows(*load_both_feeds(spark, data_dir))
    )


def silver_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows that fail each check."""
    silver_df = load_history(spark, data_dir).select(CODE, STATE, YEAR, RATE, TARGET)
    return quality.find_silver_violations(silver_df)


def quality_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver checks on each (year, state) partition."""
    return quality.check_silver_partitions(load_history(spark, data_dir))
