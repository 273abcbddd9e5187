"""Queries that inspect and validate the CSV files in Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analytics import layouts
from cartilha.functions import cells, paths
from cartilha.lake import Lake
from cartilha.model import CODE, NAME, RATE, STATE, TARGET, YEAR
from cartilha.plans import silver
from cartilha.queries.tables import lake_objects
from cartilha.runtime import checkpoint
from cartilha.sources import feed_files


def route_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each Bronze CSV file with the feed it is routed to, if any."""
    return feed_files.route_files(lake_objects(spark, data_dir)).select(
        "path",
        "feed",
        paths.parent_name("path").alias("fonte"),
        paths.base_name("path").alias("arquivo"),
        F.col("size").alias("tamanho_bytes"),
        "modified_at",
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed file's header fields with their normalized column names."""
    return layouts.extract_header_fields(lake_objects(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the column layouts each feed has used, and when."""
    return layouts.detect_schema_drift(lake_objects(spark, data_dir))


def screen_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed file's validation status and record invalid files in a rejects table."""
    files = checkpoint(
        feed_files.validate_files(feed_files.parse_files(lake_objects(spark, data_dir)))
    )
    silver.report_broken_files(
        files.filter(F.col("status") != feed_files.OK), Lake.scratch(spark)
    )
    return files


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known columns from valid feed files, converting missing values to null."""
    columns = (CODE, NAME, STATE, YEAR, RATE, TARGET)
    scan = silver.scan_and_report(lake_objects(spark, data_dir), Lake.scratch(spark))
    lines = scan.numbered().lines(
        {name: feed_files.column_position(name) for name in columns}
    )
    return lines.withColumns({name: cells.present(name) for name in columns})


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each column of each valid feed file is numeric or text."""
    return layouts.column_types(lake_objects(spark, data_dir))


def clean_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned values of columns not declared in any schema."""
    return layouts.unpivot_extra_columns(
        feed_files.FeedScan.of(lake_objects(spark, data_dir))
    )
