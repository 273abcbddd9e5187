"""Recover rows that would fail validation by looking up their code by name and state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.functions.names import column_name
from cartilha.lake import Lake
from cartilha.model import CODE, FEEDS, NAME, STATE, Feed
from cartilha.operators.columns import union_all
from cartilha.operators.keys import lookup
from cartilha.plans.reports import write_report
from cartilha.runtime import stage
from cartilha.sources.table import Table

RECOVERED = "RECOVERED"
AMBIGUOUS = "AMBIGUOUS"
UNKNOWN = "UNKNOWN"

_PLACE_COLUMNS = {"place_name": NAME, "place_state": STATE}


def run(indicator_df: DataFrame, target_df: DataFrame, lake: Lake) -> DataFrame:
    """Report on every row without a valid code and write the recovered rows for cleaning."""
    feed_dfs = dict(zip(FEEDS, (indicator_df, target_df), strict=True))
    combined_df = union_all(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in feed_dfs.items()
    )
    report = write_report(find_candidate_codes(combined_df), lake, "code_recovery")
    for feed, df in feed_dfs.items():
        recovered_df = report.filter(
            (F.col("feed") == feed.name) & (F.col("status") == RECOVERED)
        )
        recovered_lines_table(lake, feed).write(recovered_df.select(df.columns))
    return report


def recovered_lines_table(lake: Lake, feed: Feed) -> Table:
    """Return the table of a feed's recovered rows, with their raw values and resolved codes."""
    return lake.table(f"cleaned/recovered_{feed.name}")


def find_candidate_codes(df: DataFrame) -> DataFrame:
    """Return distinct rows with invalid codes, adding `raw_code`, `candidate_count` and `status`.

    Candidates are the valid codes of other rows with the same name and state, ignoring case,
    accents and surrounding whitespace. The code is set to the candidate if there is exactly one,
    and to null otherwise.
    """
    join_keys = {
        name: column_name(cells.present(source_col))
        for name, source_col in _PLACE_COLUMNS.items()
    }
    df = df.withColumnRenamed(CODE, "raw_code").withColumn(CODE, cells.code("raw_code"))
    candidates = (
        df.filter(cells.is_valid_code())
        .select(CODE, NAME, STATE)
        .distinct()
        .withColumns(join_keys)
        .dropna(subset=list(join_keys))
        .groupBy(*join_keys)
        .agg(
            F.count_distinct(CODE).alias("candidate_count"),
            F.min(CODE).alias("candidate"),
        )
    )
    invalid_df = df.filter(~cells.is_valid_code()).distinct().withColumns(join_keys)
    count = F.coalesce("candidate_count", F.lit(0))
    result_cols = {
        "candidate_count": count,
        "status": F.when(count == 1, RECOVERED)
        .when(count > 1, AMBIGUOUS)
        .otherwise(UNKNOWN),
        CODE: F.when(count == 1, F.col("candidate")),
    }
    return (
        lookup(invalid_df, stage(candidates), [*join_keys])
        .withColumns(result_cols)
        .drop("candidate", *join_keys)
    )
