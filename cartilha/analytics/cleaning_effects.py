"""Audits of feed cleaning: dropped rows, imputed values and values lost in parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.model import CODE, KEY, LINE, RATE, SRC_FILE, SRC_POS, STATE, YEAR
from cartilha.operators import cleaning
from cartilha.operators.cleaning import CleaningRules
from cartilha.operators.impute import (
    donor_count_name,
    missing_flag_name,
    fill_source_name,
)
from cartilha.operators.keys import lookup


def audit_row_counts(lines: DataFrame, measure_col: str) -> DataFrame:
    """Compute the per-file cleaning audit without the cost of running imputation."""
    deduplicated = cleaning.deduplicate(lines, CleaningRules([measure_col]))
    return cleaning.audit(deduplicated, lines.groupBy(SRC_FILE).count(), measure_col)


def find_superseded_lines(indicator_lines: DataFrame) -> DataFrame:
    """Return lines superseded by a later one with the same file and key, plus the retained rate."""
    dedup_keys = [SRC_FILE, *KEY]
    lines = cleaning.parse_keys(indicator_lines).select(*LINE, *KEY, RATE)
    duplicates = (
        lines.groupBy(*dedup_keys)
        .agg(
            F.min(SRC_POS).alias("first_pos"),
            F.max(SRC_POS).alias("kept_pos"),
            F.max_by(cells.number(RATE), SRC_POS).alias("kept_rate"),
        )
        .filter("first_pos < kept_pos")
    )
    return (
        lookup(lines, duplicates, dedup_keys, "inner")
        .filter(F.col(SRC_POS) < F.col("kept_pos"))
        .select(
            *LINE, *KEY, "kept_pos", cells.number(RATE).alias("old_rate"), "kept_rate"
        )
        .distinct()
        .withColumn("rate_changed", F.expr("old_rate IS DISTINCT FROM kept_rate"))
    )


def find_invalid_keys(lines: DataFrame) -> DataFrame:
    """Return distinct lines with an invalid code or year, with all their columns and a `reason`."""
    reason = (
        F.when(cells.is_missing(CODE), "MISSING_CODE")
        .when(~cells.is_valid_code("code"), "BAD_CODE")
        .when(cells.is_missing(YEAR), "MISSING_YEAR")
        .when(cells.year().isNull(), "BAD_YEAR")
    )
    flagged = (
        lines.withColumn("code", cells.code()).withColumn("reason", reason).drop("code")
    )
    return flagged.dropna(subset=["reason"]).distinct()


def parse_decimal_comma_rates(indicator_lines: DataFrame) -> DataFrame:
    """Parse each line's rate, accepting decimal commas, and classify the raw value."""
    cell_kind = (
        F.when(cells.is_missing("raw_rate"), "MISSING")
        .when(F.col(RATE).isNull(), "BAD")
        .when(F.col("raw_rate").contains(","), "COMMA")
        .otherwise("NUMBER")
    )
    return (
        indicator_lines.select(*LINE, F.col(RATE).alias("raw_rate"))
        .distinct()
        .withColumn(RATE, cells.number("raw_rate", decimal_comma=True))
        .withColumn("cell_kind", cell_kind)
    )


def trace_imputations(indicator_lines: DataFrame) -> DataFrame:
    """Return the imputed value, source and donor count for each missing rate with a valid key."""
    audited = cleaning.clean_with_audit_columns(indicator_lines, CleaningRules([RATE]))
    return audited.filter(
        F.col(cleaning.VALID) & F.col(missing_flag_name(RATE))
    ).select(
        SRC_FILE,
        *KEY,
        F.col(RATE).alias("filled_rate"),
        F.col(fill_source_name(RATE)).alias("fill_source"),
        F.col(donor_count_name(RATE)).alias("donor_count"),
    )


def compute_imputation_impact(indicator_lines: DataFrame) -> DataFrame:
    """Compare the mean rate before and after imputation, by state and year."""
    audited = cleaning.clean_with_audit_columns(
        indicator_lines, CleaningRules([RATE], [STATE])
    )
    observed = F.when(~F.col(missing_flag_name(RATE)), F.col(RATE))
    return (
        audited.filter(F.col(cleaning.VALID))
        .groupBy(STATE, YEAR)
        .agg(
            F.count(observed).alias("observed_rows"),
            (F.count(RATE) - F.count(observed)).alias("filled_rows"),
            (F.count("*") - F.count(RATE)).alias("null_rows"),
            F.avg(observed).alias("observed_mean"),
            F.avg(RATE).alias("cleaned_mean"),
        )
    )
