"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.lake import Lake
from cartilha.model import TARGET
from cartilha.operators.cleaning import get_latest_measures
from cartilha.queries.tables import target_lines
from cartilha.sources.inputs import read_stream
from cartilha.streaming import files, lines


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into Bronze and report which version of each file is stored."""
    job = files.bronze_ingestion(
        read_stream(spark, data_dir, "landing_files"), Lake.scratch(spark)
    )
    return job.catch_up().select(
        "destination",
        "fonte",
        "arquivo",
        "source_path",
        "modified_at",
        "tamanho_bytes",
        "sha256",
    )


def stream_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feed files as they arrive and return the cleaned rows."""
    stream = read_stream(spark, data_dir, "lake_objects")
    return files.file_cleaning(stream, Lake.scratch(spark)).catch_up()


def stream_latest_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate by event time for each municipality and year."""
    stream = read_stream(spark, data_dir, "indicator_lines")
    return lines.latest_indicators(stream, Lake.scratch(spark)).catch_up()


def stream_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest rates by state and year."""
    stream = read_stream(spark, data_dir, "indicator_lines")
    return lines.state_trend(stream, Lake.scratch(spark)).catch_up()


def stream_below_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each indicator line whose rate is below its target."""
    stream = read_stream(spark, data_dir, "indicator_lines")
    targets = get_latest_measures(target_lines(spark, data_dir), TARGET)
    return lines.below_target_alerts(stream, targets, Lake.scratch(spark)).catch_up()


def stream_integrate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both streams and return the latest rate and latest target for each key."""
    streams = [
        read_stream(spark, data_dir, name)
        for name in ("indicator_lines", "target_lines")
    ]
    return lines.integrated_feeds(*streams, Lake.scratch(spark)).catch_up()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indicator lines and their data quality issues per day."""
    stream = read_stream(spark, data_dir, "indicator_lines")
    return lines.daily_quality(stream, Lake.scratch(spark)).catch_up()
