"""Queries that build, update and read the Silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.lake import BRONZE, SILVER, Lake
from cartilha.model import (
    CODE,
    INDICATORS,
    KEY,
    LINE,
    NAME,
    PUPILS,
    RATE,
    REMARK,
    SILVER_COLUMNS,
    SRC_FILE,
    STATE,
    TARGET,
    TARGETS,
    YEAR,
    Feed,
)
from cartilha.operators.columns import union_all
from cartilha.operators.integrate import join_feeds, with_target_gap
from cartilha.operators.keys import lookup
from cartilha.plans import bronze, silver, updates
from cartilha.queries.tables import (
    load_both_feeds,
    load_history,
    indicator_lines,
    lake_objects,
)
from cartilha.runtime import stage
from cartilha.sources.inputs import load
from cartilha.sources.mixed_parquet import read_parquet_objects
from cartilha.sources.objects import filter_by_path

_BASE_SCHEMA = f"{CODE} string, {NAME} string, {STATE} string, {YEAR} int, {RATE} double, {TARGET} double"
_SILVER_SCHEMA = f"{_BASE_SCHEMA}, diferenca_meta double, atingiu_meta boolean"
_LEGACY_SCHEMA = f"{_BASE_SCHEMA}, {PUPILS} bigint"


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on the Bronze CSV files and return the stored table."""
    lake = Lake.scratch(spark)
    silver.load_files(lake_objects(spark, data_dir), lake)
    return lake.silver.read_or_empty(_SILVER_SCHEMA).select(*SILVER_COLUMNS)


def build_silver_whole_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job, cleaning each feed across all its files and accepting decimal commas.

    Rows are deduplicated by municipality and year, keeping the last file's values for each key.
    """
    lake = Lake.scratch(spark)
    options = silver.SilverOptions(whole_feed=True, decimal_comma=True)
    silver.load_files(lake_objects(spark, data_dir), lake, options)
    return lake.silver.read_or_empty(_SILVER_SCHEMA).select(*SILVER_COLUMNS)


def apply_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from Bronze, ingest the landing files and return the updated Silver table.

    Each row lists its two source files and flags whether the update added or replaced either.
    """
    lake = Lake.scratch(spark)
    source_cols = list(silver.SOURCE_FILE_COLUMNS.values())
    bronze.restore_objects(filter_by_path(lake_objects(spark, data_dir), BRONZE), lake)
    updates.catch_up(lake)
    report = updates.apply_files(load(spark, data_dir, "landing_files"), lake)

    copied_files = report.filter(F.col("outcome").isin(bronze.NEW, bronze.REPLACED))
    df = lake.silver.read_or_empty(
        _SILVER_SCHEMA + "".join(f", {name} string" for name in source_cols)
    )
    for source_col in source_cols:
        path = F.replace("destination", F.lit("//"), F.lit("/")).alias(source_col)
        df = lookup(
            df,
            copied_files.select(path, F.lit(True).alias(f"new_{source_col}")),
            [source_col],
        )
    redelivered = F.coalesce(
        *[f"new_{source_col}" for source_col in source_cols], F.lit(False)
    )
    return df.select(*SILVER_COLUMNS, *source_cols, redelivered.alias("redelivered"))


def integrate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned rates to cleaned targets, including the source file of each."""
    joined_df = with_target_gap(
        join_feeds(*silver.clean_both_feeds(*load_both_feeds(spark, data_dir)))
    )
    return joined_df.select(
        *SILVER_COLUMNS,
        F.col(SRC_FILE + INDICATORS.suffix).alias("indicator_file"),
        F.col(SRC_FILE + TARGETS.suffix).alias("target_file"),
    )


def join_feeds_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feeds, keeping each side's name, state and remark as suffixed columns."""

    def get_feed_columns(feed: Feed) -> list[str]:
        return [
            NAME + feed.suffix,
            STATE + feed.suffix,
            feed.measure,
            REMARK + feed.suffix,
        ]

    cleaned_feeds = silver.clean_both_feeds(
        *load_both_feeds(spark, data_dir), texts=(NAME, STATE, REMARK)
    )
    joined_df = join_feeds(*[df.drop(*LINE) for df in cleaned_feeds], shared=())
    return joined_df.select(
        *KEY, *get_feed_columns(INDICATORS), *get_feed_columns(TARGETS)
    )


def refresh_silver_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite Silver partitions from the feeds and report which were replaced, added or kept."""
    table = Lake.scratch(spark).silver
    partition_cols = [YEAR, STATE]
    existing_df = load_history(spark, data_dir)
    incoming_df = stage(silver.build_silver_rows(*load_both_feeds(spark, data_dir)))
    table.write(existing_df)
    table.write(incoming_df)

    stored_df = table.read_or_empty(_SILVER_SCHEMA)
    partition_stats = stored_df.groupBy(partition_cols).agg(
        F.count("*").alias("row_count"),
        F.sum(RATE).alias("rate_sum"),
        F.sum(TARGET).alias("target_sum"),
    )
    for flag_col, df in {"existed": existing_df, "loaded": incoming_df}.items():
        flags = df.select(*partition_cols, F.lit(True).alias(flag_col)).distinct()
        partition_stats = lookup(partition_stats, flags, partition_cols)
    outcome = (
        F.when(F.col("loaded") & F.col("existed"), "REPLACED")
        .when(F.col("loaded"), "ADDED")
        .otherwise("KEPT")
    )
    return partition_stats.select(
        *partition_cols, outcome.alias("outcome"), "row_count", "rate_sum", "target_sum"
    )


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rates into Silver and return every row with its merge outcome."""
    lake = Lake.scratch(spark)
    existing_df = load_history(spark, data_dir)
    lake.silver.write(existing_df)
    rate_updates = silver.get_latest_rate_updates(indicator_lines(spark, data_dir))
    outcomes = silver.upsert_rates(rate_updates, lake, existing_df.schema)
    merged_df = lake.silver.read_or_empty(_SILVER_SCHEMA).select(*SILVER_COLUMNS)
    return lookup(merged_df, outcomes, KEY).fillna({"outcome": "KEPT"})


def read_mixed_silver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy Silver files with differing schemas into a single DataFrame."""
    return read_parquet_objects(lake_objects(spark, data_dir), SILVER, _LEGACY_SCHEMA)


def harmonize_silver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite legacy Silver files with a unified schema so they can be queried with SQL."""
    lake = Lake.scratch(spark)
    bronze.restore_objects(filter_by_path(lake_objects(spark, data_dir), SILVER), lake)
    lake.silver.harmonize()
    silver_df = union_all(
        [spark.createDataFrame([], _LEGACY_SCHEMA).limit(0), lake.silver.read()]
    )
    return silver_df.select(*SILVER_COLUMNS[:6], PUPILS)
