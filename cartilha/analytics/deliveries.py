"""Profiling of the raw feeds, and reconciliation between feeds and against the Silver table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.model import (
    CODE,
    KEY,
    LINE,
    NAME,
    NOT_REPORTED,
    PROCESSED_AT,
    RATE,
    SENT_AT,
    SRC_FILE,
    SRC_POS,
    STATE,
    TARGET,
)
from cartilha.operators.cleaning import get_latest_measures, filter_valid_keys


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each raw column: counts by value type, distinct count, numeric range and max length.

    Cells are grouped by value first, so each distinct value is parsed only once.
    """
    columns = [name for name in lines.columns if name not in (*LINE, SENT_AT)]
    counts = (
        lines.unpivot([], columns, "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    counts = counts.withColumns(
        {"cell": cells.present("cell"), "number": cells.number("cell")}
    )

    def count_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    return counts.groupBy("column_name").agg(
        count_where("cell IS NULL").alias("missing_cells"),
        count_where("number IS NOT NULL").alias("number_cells"),
        count_where("cell IS NOT NULL AND number IS NULL").alias("text_cells"),
        F.count("cell").alias("distinct_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max(F.length("cell")).alias("max_length"),
    )


def find_cross_file_duplicates(
    indicator_lines: DataFrame, target_lines: DataFrame
) -> DataFrame:
    """Find keys duplicated across a feed's files and count the Silver rows they produce."""
    deduplicated = (
        filter_valid_keys(_union_feeds(indicator_lines, target_lines))
        .groupBy("is_indicator", SRC_FILE, *KEY)
        .agg(F.max_by(cells.number("measure"), SRC_POS).alias("measure"))
    )
    is_indicator = F.col("is_indicator")
    indicator_files = F.count_if(is_indicator)
    target_files = F.count_if(~is_indicator)

    def measure_range(feed_filter: Column) -> Column:
        value = F.when(feed_filter, F.col("measure"))
        return F.max(value) - F.min(value)

    return (
        deduplicated.groupBy(*KEY)
        .agg(
            indicator_files.alias("indicator_files"),
            target_files.alias("target_files"),
            (indicator_files * F.greatest(target_files, F.lit(1))).alias("silver_rows"),
            measure_range(is_indicator).alias("rate_spread"),
            measure_range(~is_indicator).alias("target_spread"),
        )
        .filter("indicator_files > 1 OR target_files > 1")
    )


def find_unmatched_keys(
    indicator_lines: DataFrame, target_lines: DataFrame
) -> DataFrame:
    """Find keys in only one feed, flagging whether the other has the municipality in any year."""
    keys = (
        filter_valid_keys(_union_feeds(indicator_lines, target_lines))
        .groupBy(*KEY)
        .agg(
            F.bool_or("is_indicator").alias("has_rate"),
            F.bool_or(~F.col("is_indicator")).alias("has_target"),
            F.max(SRC_FILE).alias("last_file"),
        )
    )
    has_rate = F.col("has_rate")
    window = Window.partitionBy(CODE)
    in_both_feeds = F.bool_or("has_rate").over(window) & F.bool_or("has_target").over(
        window
    )
    missing_side = (
        F.when(has_rate, "TARGET").otherwise("INDICATOR").alias("missing_side")
    )
    return (
        keys.withColumn("code_known", in_both_feeds)
        .filter("has_rate <> has_target")
        .select(*KEY, missing_side, "code_known", "last_file")
    )


def resolve_canonical_names(
    indicator_lines: DataFrame, target_lines: DataFrame
) -> DataFrame:
    """Return each municipality's most frequent name and state, with the number of variants."""
    # Adjacent lines usually share these values, so packing their positions into a 64-bit bitmap
    # shuffles them as one row. It also deduplicates: a redelivered line sets the same bit.
    line_counts = (
        _union_feeds(indicator_lines, target_lines)
        .groupBy("is_indicator", SRC_FILE, F.shiftright(SRC_POS, 6), CODE, NAME, STATE)
        .agg(F.expr(f"bit_count(bit_or(shiftleft(1L, int({SRC_POS} & 63)))) AS count"))
        .withColumn(CODE, cells.code())
        .filter(cells.is_valid_code())
    )
    value_counts = (
        line_counts.unpivot([CODE, "count"], [NAME, STATE], "field", "cell")
        .groupBy(CODE, "field", cells.present("cell").alias("cell"))
        .agg(F.sum("count").alias("count"))
    )

    def candidate(field: str) -> Column:
        sort_key = F.struct((-F.col("count")).alias("fewer"), "cell")
        return F.when((F.col("field") == field) & F.col("cell").isNotNull(), sort_key)

    def most_frequent(field: str) -> Column:
        return F.coalesce(F.min(candidate(field))["cell"], F.lit(NOT_REPORTED)).alias(
            field
        )

    return value_counts.groupBy(CODE).agg(
        most_frequent(NAME),
        most_frequent(STATE),
        F.count(candidate(NAME)).alias("name_variants"),
        F.count(candidate(STATE)).alias("uf_variants"),
        F.sum(F.when(F.col("field") == NAME, F.col("count"))).alias("line_count"),
    )


def diff_against_silver(silver: DataFrame, indicator_lines: DataFrame) -> DataFrame:
    """Return a delivery's added, absent and revised rates versus the latest Silver rate per key."""
    existing = (
        silver.dropna(subset=list(KEY))
        .groupBy(*KEY)
        .agg(F.max(F.struct(PROCESSED_AT, RATE))[RATE].alias("old_rate"))
        .withColumn("stored", F.lit(True))
    )
    incoming = get_latest_measures(indicator_lines, RATE).select(
        *KEY, F.col(RATE).alias("new_rate"), F.lit(True).alias("delivered")
    )
    change_kind = (
        F.when(F.col("stored").isNull(), "ADDED")
        .when(F.col("delivered").isNull(), "ABSENT")
        .when(F.expr("old_rate IS DISTINCT FROM new_rate"), "REVISED")
    )
    return (
        existing.join(incoming, list(KEY), "full")
        .select(*KEY, change_kind.alias("change_kind"), "old_rate", "new_rate")
        .dropna(subset=["change_kind"])
    )


def _union_feeds(indicator_lines: DataFrame, target_lines: DataFrame) -> DataFrame:
    def align_schema(df: DataFrame, measure_col: str) -> DataFrame:
        is_indicator = F.lit(measure_col == RATE).alias("is_indicator")
        return df.select(
            is_indicator, *LINE, *KEY, NAME, STATE, F.col(measure_col).alias("measure")
        )

    return align_schema(indicator_lines, RATE).unionByName(
        align_schema(target_lines, TARGET)
    )
