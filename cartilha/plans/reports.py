"""Write job reports to the lake and log their summaries."""

import logging

from pyspark.sql import DataFrame

from cartilha.lake import Lake

log = logging.getLogger(__name__)


def write_report(
    df: DataFrame, lake: Lake, name: str, status_col: str = "status"
) -> DataFrame:
    """Write the report, log row counts by `status_col` and return the stored DataFrame."""
    table = lake.report(name)
    stored_df = table.store(df)
    if log.isEnabledFor(logging.INFO):
        counts = sorted(stored_df.groupBy(status_col).count().collect())
        summary = ", ".join(f"{count} {value}" for value, count in counts) or "none"
        log.info("%s: %s (see %s)", name, summary, table.location)
    return stored_df
