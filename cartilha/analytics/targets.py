"""Target attainment analytics: status shares, largest shortfalls and below-target streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.measures import target_status
from cartilha.model import CODE, GAP, KEY, MET, NOT_REPORTED, STATE, YEAR
from cartilha.operators.integrate import with_target_gap
from cartilha.operators.keys import top_n_per_key
from cartilha.operators.years import latest_year, year_window


def compute_status_shares(silver_df: DataFrame) -> DataFrame:
    """Compute the row count, row share and mean gap of each target status per year and state."""
    gaps_df = with_target_gap(silver_df.dropna(subset=[YEAR]), unknown_is_miss=False)
    total_rows = F.sum("row_count").over(Window.partitionBy(YEAR, STATE))
    return (
        gaps_df.fillna({STATE: NOT_REPORTED})
        .groupBy(YEAR, STATE, target_status(F.col(MET)).alias("status"))
        .agg(F.count("*").alias("row_count"), F.avg(GAP).alias("mean_gap"))
        .withColumn("row_share", F.col("row_count") / total_rows)
        .select(YEAR, STATE, "status", "row_count", "row_share", "mean_gap")
    )


def find_largest_shortfalls(silver_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` municipalities furthest below their target per state and year."""
    shortfalls_df = (
        with_target_gap(silver_df.dropna(subset=[*KEY, STATE]))
        .filter(F.col(GAP) < 0)
        .groupBy(STATE, YEAR, CODE)
        .agg(F.min(GAP).alias(GAP))
    )
    ranked_df = top_n_per_key(
        shortfalls_df, [STATE, YEAR], [GAP, CODE], top_n, "priority"
    )
    return ranked_df.select(STATE, YEAR, "priority", CODE, GAP)


def find_streaks_below_target(silver_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive years in which a municipality's mean gap is negative."""
    below_target_df = (
        with_target_gap(silver_df)
        .dropna(subset=[*KEY, GAP])
        .groupBy(*KEY)
        .agg(F.avg(GAP).alias(GAP))
        .filter(F.col(GAP) < 0)
    )
    # Gaps and islands: year minus row number is constant within a streak, so it identifies it.
    streak_id = F.col(YEAR).cast("long") - F.row_number().over(year_window())
    return (
        below_target_df.withColumn("run", streak_id)
        .groupBy(CODE, "run")
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.count("*").alias("streak_years"),
            F.avg(GAP).alias("mean_gap"),
            F.min(GAP).alias("worst_gap"),
        )
        .drop("run")
        .withColumn("ongoing", F.col("last_year") == latest_year(silver_df))
    )
