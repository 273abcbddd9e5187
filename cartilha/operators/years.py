"""Time-series operators for data at yearly granularity."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartilha.model import CODE, KEY, RATE, YEAR


def latest_year(rows: DataFrame, likely: int | None = None) -> Column:
    """Eagerly compute the latest year and return it as a literal to allow predicate pushdown.

    Years before the `likely` hint are scanned only if there are no rows from that year onward.
    """
    recent_df = rows if likely is None else rows.filter(F.col(YEAR) >= likely)
    year = recent_df.agg(F.max(YEAR)).first()[0]
    if year is None and likely is not None:
        return latest_year(rows)
    return F.lit(year).cast("int")


def filter_latest_year(rows: DataFrame, year: Column | None = None) -> DataFrame:
    """Filter to the latest year. Pass `year` to skip the `latest_year` lookup."""
    return rows.filter(F.col(YEAR) == (latest_year(rows) if year is None else year))


def compute_yearly_rates(silver: DataFrame) -> DataFrame:
    """Average the rate per municipality and year, since Silver may contain duplicate keys."""
    return silver.dropna(subset=[*KEY, RATE]).groupBy(*KEY).agg(F.avg(RATE).alias(RATE))


def year_window(*partition_cols: str) -> WindowSpec:
    """Return a window ordered by year, partitioned by municipality by default.

    Assumes one row per year in each partition.
    """
    return Window.partitionBy(*(partition_cols or [CODE])).orderBy(YEAR)


def previous_year_value(value: Column | str, window: WindowSpec) -> Column:
    """Return `value` from exactly one year earlier, or null if that year is missing."""
    is_consecutive = F.lag(YEAR).over(window) == F.col(YEAR).cast("long") - 1
    return F.when(is_consecutive, F.lag(value).over(window))
