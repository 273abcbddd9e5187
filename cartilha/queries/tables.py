"""Loaders for the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.integrate import with_target_gap
from cartilha.sources.inputs import load


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical Silver rows and add the target gap and target-met flag."""
    return with_target_gap(load(spark, data_dir, "literacy_history"))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "municipality_profiles")


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "state_regions")


def indicator_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "indicator_lines")


def target_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "target_lines")


def load_both_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return indicator_lines(spark, data_dir), target_lines(spark, data_dir)


def lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lake_objects")
