"""Approximate queries for cases where exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics import approximate
from cartilha.model import CODE, SPENDING, STATE
from cartilha.queries.tables import load_history, indicator_lines, load_profiles


def approx_investment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of spending per pupil, by state and nationally."""
    return approximate.compute_area_quantiles(load_profiles(spark, data_dir), SPENDING)


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing spending per pupil with approximate medians."""
    spending = load_profiles(spark, data_dir).select(CODE, STATE, SPENDING)
    return approximate.fill_with_medians(spending, SPENDING)


def approx_distinct_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct municipality count in the indicator feed at four aggregation levels."""
    return approximate.estimate_distinct_municipalities(
        indicator_lines(spark, data_dir)
    )


def approx_national_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each municipality's national rank for each year."""
    return approximate.estimate_national_ranks(load_history(spark, data_dir))
