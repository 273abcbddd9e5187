"""Queries that clean and profile the indicator and target feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analytics import cleaning_effects, deliveries
from cartilha.lake import Lake
from cartilha.model import (
    CODE,
    FEEDS,
    INDICATORS,
    KEY,
    LINE,
    NAME,
    PUPILS,
    RATE,
    REMARK,
    SENT_AT,
    STATE,
    TARGETS,
    YEAR,
    Feed,
)
from cartilha.operators.cleaning import CleaningRules, clean
from cartilha.operators.columns import union_all
from cartilha.plans import recovery
from cartilha.plans.reports import write_report
from cartilha.plans.silver import clean_feed
from cartilha.queries.tables import (
    load_both_feeds,
    load_history,
    indicator_lines,
    target_lines,
)


def clean_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each file of the indicator feed independently."""
    return _clean_feed_lines(indicator_lines(spark, data_dir), INDICATORS, PUPILS)


def clean_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each file of the target feed independently."""
    return _clean_feed_lines(target_lines(spark, data_dir), TARGETS)


def clean_whole_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the indicator feed, deduplicating across files to keep the latest row per key."""
    cleaned_df = clean(
        indicator_lines(spark, data_dir), CleaningRules([RATE], [NAME, STATE], scope=())
    )
    return cleaned_df.select(*KEY, NAME, STATE, RATE, *LINE)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, removed and kept during cleaning for each file of both feeds."""
    return _union_per_feed(
        spark,
        data_dir,
        lambda lines, feed: cleaning_effects.audit_row_counts(lines, feed.measure),
    )


def superseded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicator lines superseded by a later line with the same key in the same file."""
    return cleaning_effects.find_superseded_lines(indicator_lines(spark, data_dir))


def imputation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value imputed for each missing rate."""
    return cleaning_effects.trace_imputations(indicator_lines(spark, data_dir))


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of imputed rates on each state's yearly mean."""
    return cleaning_effects.compute_imputation_impact(indicator_lines(spark, data_dir))


def quarantine_bad_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines with invalid keys to a quarantine table and return them with the reason."""
    rejected = _union_per_feed(
        spark, data_dir, lambda lines, _: cleaning_effects.find_invalid_keys(lines)
    )
    quarantined = write_report(
        rejected, Lake.scratch(spark), "quarantined_lines", "reason"
    )
    raw_key = [F.col(CODE).alias("raw_code"), F.col(YEAR).alias("raw_year")]
    return quarantined.select("feed", *LINE, *raw_key, "reason")


def recover_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a unique municipality code by name and state for each line without a valid one."""
    results = recovery.run(*load_both_feeds(spark, data_dir), Lake.scratch(spark))
    return results.select("feed", *LINE, "raw_code", "candidate_count", "status", CODE)


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's rate, accepting a comma as the decimal separator."""
    return cleaning_effects.parse_decimal_comma_rates(indicator_lines(spark, data_dir))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of both feeds."""
    return _union_per_feed(
        spark, data_dir, lambda lines, _: deliveries.profile_columns(lines)
    )


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that appear in more than one file of the same feed."""
    return deliveries.find_cross_file_duplicates(*load_both_feeds(spark, data_dir))


def unmatched_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return join keys that appear in only one of the two feeds."""
    return deliveries.find_unmatched_keys(*load_both_feeds(spark, data_dir))


def municipality_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's most frequent name and state across both feeds."""
    return deliveries.resolve_canonical_names(*load_both_feeds(spark, data_dir))


def silver_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the incoming indicator rates against the stored Silver rates."""
    return deliveries.diff_against_silver(
        load_history(spark, data_dir), indicator_lines(spark, data_dir)
    )


def _clean_feed_lines(
    lines: DataFrame, feed: Feed, *extra_numeric_cols: str
) -> DataFrame:
    rules = CleaningRules([feed.measure, *extra_numeric_cols], [NAME, STATE, REMARK])
    cleaned = clean_feed(lines, rules, feed, Lake.scratch(lines.sparkSession))
    return cleaned.rows.select(lines.drop(SENT_AT).columns)


def _union_per_feed(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    return union_all(
        transform(lines, feed).select(F.lit(feed.name).alias("feed"), "*")
        for lines, feed in zip(load_both_feeds(spark, data_dir), FEEDS, strict=True)
    )
