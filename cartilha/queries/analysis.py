"""Exact analytical queries over the Silver history."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics import associations, inequality, targets, trends
from cartilha.queries.tables import load_history, load_profiles, load_regions


def rate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly median and quartiles of the rate, by state and nationally."""
    return inequality.compute_quartiles(load_history(spark, data_dir))


def gap_to_state_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each row's rate and its state median."""
    return inequality.compare_to_state_median(load_history(spark, data_dir))


def inequality_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Gini coefficient of the rate, by state and nationally."""
    return inequality.compute_gini(load_history(spark, data_dir))


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly variance into between-region, between-state and within-state components."""
    return inequality.decompose_variance(
        load_history(spark, data_dir), load_regions(spark, data_dir)
    )


def target_status_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows on target, below target and without a target, per year and state."""
    return targets.compute_status_shares(load_history(spark, data_dir))


def worst_gaps_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten municipalities furthest below target in each state and year."""
    return targets.find_largest_shortfalls(load_history(spark, data_dir))


def below_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's streaks of consecutive years below target."""
    return targets.find_streaks_below_target(load_history(spark, data_dir))


def weighted_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's yearly mean rate, weighted by the number of pupils tested."""
    return trends.compute_weighted_trend(load_history(spark, data_dir))


def regional_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly metrics at the state, regional and national levels."""
    return trends.build_dashboard(
        load_history(spark, data_dir), load_regions(spark, data_dir)
    )


def yearly_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly national ranks and their year-over-year changes."""
    return trends.compute_rank_changes(load_history(spark, data_dir))


def rate_band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between ten-point literacy rate bands."""
    return trends.count_band_transitions(load_history(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's ranges of consecutive years with no reported rate."""
    return trends.find_reporting_gaps(load_history(spark, data_dir))


def socioeconomic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the rate and each profile feature, by region and year."""
    return associations.compute_correlations(
        load_history(spark, data_dir),
        load_profiles(spark, data_dir),
        load_regions(spark, data_dir),
    )
