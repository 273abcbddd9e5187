"""Regression, forecasting and clustering queries for municipalities."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics import (
    associations,
    forecast,
    like_for_like,
    prediction,
    segments,
)
from cartilha.lake import Lake
from cartilha.model import TARGET
from cartilha.operators.cleaning import get_latest_measures
from cartilha.queries.tables import load_history, load_profiles, target_lines


def rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the literacy rate on development, infrastructure and spending for each year."""
    return associations.fit_yearly_regressions(
        load_history(spark, data_dir), load_profiles(spark, data_dir)
    )


def like_for_like_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly national mean, adjusted for changes in the reporting municipalities."""
    return like_for_like.compute_adjusted_trend(load_history(spark, data_dir))


def project_future_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each municipality's trend and check whether it meets its future targets."""
    targets = get_latest_measures(target_lines(spark, data_dir), TARGET)
    return forecast.project_to_targets(load_history(spark, data_dir), targets)


def forecast_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-year forecasts with 80% prediction intervals and backtest results."""
    return forecast.forecast(load_history(spark, data_dir))


def predict_literacy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest year's rates from profiles, using a model trained on earlier years."""
    inputs = load_history(spark, data_dir), load_profiles(spark, data_dir)
    return prediction.predict_rates(*inputs, Lake.scratch(spark))


def predict_target_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each municipality's risk of missing its latest target, training on earlier years."""
    inputs = load_history(spark, data_dir), load_profiles(spark, data_dir)
    return prediction.predict_misses(*inputs, Lake.scratch(spark))


def cluster_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters, ranked from most to least vulnerable."""
    inputs = load_history(spark, data_dir), load_profiles(spark, data_dir)
    return segments.vulnerability_clusters(*inputs, Lake.scratch(spark))


def peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's rate with its five most similar peers in the same state."""
    return segments.compute_peer_gaps(
        load_history(spark, data_dir), load_profiles(spark, data_dir)
    )
