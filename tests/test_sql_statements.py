"""Check that each query with a SQL equivalent matches DuckDB's rows, column names and types."""

import pytest

from cartilha.queries import (
    analysis,
    analysis_sql,
    bronze,
    bronze_sql,
    feed_files,
    feed_files_sql,
    feeds,
    feeds_sql,
    gold,
    gold_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    serving,
    serving_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

STATEMENTS = {
    bronze.ingest_bronze: bronze_sql.INGESTED_FILES,
    bronze.resume_bronze_ingest: bronze_sql.INGESTION_OUTCOMES,
    bronze.reconcile_manifests: bronze_sql.RECONCILED_RECORDS,
    bronze.lake_storage_tiers: bronze_sql.STORAGE_TIERS,
    feed_files.route_feed_files: feed_files_sql.ROUTED_FILES,
    feeds.clean_indicators: feeds_sql.CLEANED_INDICATORS,
    feeds.clean_targets: feeds_sql.CLEANED_TARGETS,
    feeds.clean_whole_feed: feeds_sql.CLEANED_WHOLE_FEED,
    feeds.cleaning_audit: feeds_sql.ROW_COUNT_AUDIT,
    feeds.superseded_lines: feeds_sql.SUPERSEDED_LINES,
    feeds.imputation_trace: feeds_sql.FILL_TRACE,
    feeds.imputation_impact: feeds_sql.FILL_IMPACT,
    feeds.quarantine_bad_keys: feeds_sql.INVALID_KEYS,
    feeds.recover_municipality_codes: feeds_sql.RECOVERED_CODES,
    feeds.parse_decimal_comma: feeds_sql.DECIMAL_COMMA_RATES,
    feeds.profile_feed_columns: feeds_sql.COLUMN_PROFILES,
    feeds.cross_file_duplicates: feeds_sql.KEYS_IN_SEVERAL_FILES,
    feeds.unmatched_feed_keys: feeds_sql.UNMATCHED_KEYS,
    feeds.municipality_register: feeds_sql.CANONICAL_NAMES,
    feeds.silver_load_changes: feeds_sql.CHANGES_TO_SILVER,
    silver.integrate_feeds: silver_sql.INTEGRATED_FEEDS,
    silver.join_feeds_suffixed: silver_sql.SUFFIXED_FEEDS,
    silver.refresh_silver_partitions: silver_sql.RELOADED_PARTITIONS,
    silver.upsert_silver: silver_sql.MERGED_SILVER,
    gold.build_gold: gold_sql.DATASET_SUMMARY,
    gold.gold_municipality_year: gold_sql.MUNICIPALITY_YEAR,
    gold.gold_state_trend: gold_sql.STATE_TREND,
    gold.gold_target_comparison: gold_sql.TARGET_COMPARISON,
    gold.gold_municipality_ranking: gold_sql.MUNICIPALITY_RANKING,
    gold.feeds_to_state_trend: gold_sql.STATE_TREND_OF_FEEDS,
    gold.refresh_state_trend: gold_sql.REFRESHED_STATE_TREND,
    quality.quality_gate: quality_sql.GATE_REPORT,
    quality.check_bronze_files: quality_sql.BRONZE_FOLDERS,
    quality.check_new_silver: quality_sql.NEW_SILVER_REPORT,
    quality.silver_violations: quality_sql.SILVER_VIOLATIONS,
    quality.quality_by_partition: quality_sql.SILVER_PARTITIONS,
    serving.register_lake_tables: serving_sql.TABLE_ROW_COUNTS,
    serving.lake_sql_export: serving_sql.STATE_SHORTFALL,
    streams.stream_bronze_ingest: streams_sql.LATEST_FILE_VERSIONS,
    streams.stream_latest_indicator: streams_sql.LATEST_INDICATORS,
    streams.stream_state_trend: streams_sql.LATEST_STATE_TREND,
    streams.stream_below_target_alerts: streams_sql.BELOW_TARGET_ALERTS,
    streams.stream_integrate_feeds: streams_sql.LATEST_INTEGRATED,
    streams.stream_daily_quality: streams_sql.DAILY_QUALITY,
    analysis.rate_medians: analysis_sql.RATE_QUARTILES,
    analysis.gap_to_state_median: analysis_sql.DISTANCE_TO_STATE_MEDIAN,
    analysis.inequality_gini: analysis_sql.GINI,
    analysis.inequality_decomposition: analysis_sql.VARIANCE_DECOMPOSITION,
    analysis.target_status_three_way: analysis_sql.STATUS_SHARES,
    analysis.worst_gaps_by_state: analysis_sql.WORST_GAPS,
    analysis.below_target_streaks: analysis_sql.STREAKS_BELOW_TARGET,
    analysis.weighted_state_trend: analysis_sql.WEIGHTED_TREND,
    analysis.regional_dashboard: analysis_sql.DASHBOARD,
    analysis.yearly_rank_moves: analysis_sql.RANK_CHANGES,
    analysis.rate_band_moves: analysis_sql.BAND_TRANSITIONS,
    analysis.reporting_gaps: analysis_sql.REPORTING_GAPS,
    analysis.socioeconomic_correlation: analysis_sql.CORRELATIONS,
    models.project_future_targets: models_sql.PROJECTED_TARGETS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), STATEMENTS[query], awkward_dir)


def test_state_trend_matches_sql_on_realistic_feeds(spark, medium_dir):
    trend_df = gold.feeds_to_state_trend(spark, medium_dir)
    assert_matches_sql(trend_df, gold_sql.STATE_TREND_OF_FEEDS, medium_dir)


def test_cleaning_does_not_depend_on_ansi_mode_or_partitioning(
    spark, awkward_dir, settings
):
    settings({"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "13"})
    cleaned_df = feeds.clean_indicators(spark, awkward_dir)
    assert_matches_sql(cleaned_df, feeds_sql.CLEANED_INDICATORS, awkward_dir)
