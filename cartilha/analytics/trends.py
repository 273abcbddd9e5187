"""Year-over-year literacy trends at municipality, state, region and national level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.measures import is_percentage
from cartilha.model import (
    CODE,
    KEY,
    NOT_REPORTED,
    PUPILS,
    RATE,
    REGION,
    STATE,
    TARGET,
    YEAR,
)
from cartilha.operators.areas import AREA, explode_area_levels
from cartilha.operators.ordering import descending_rank, with_rank
from cartilha.operators.years import (
    latest_year,
    year_window,
    previous_year_value,
    compute_yearly_rates,
)
from cartilha.runtime import checkpoint

BAND_WIDTH = 10


def compute_weighted_trend(silver_df: DataFrame) -> DataFrame:
    """Compute the mean rate per state and year, both unweighted and weighted by pupils tested."""
    weight = F.when(F.col(RATE).isNotNull() & (F.col(PUPILS) > 0), F.col(PUPILS))
    return (
        silver_df.dropna(subset=[STATE, YEAR])
        .groupBy(STATE, YEAR)
        .agg(
            F.avg(RATE).alias("plain_mean"),
            (F.sum(F.col(RATE) * weight) / F.sum(weight)).alias("weighted_mean"),
            F.count(weight).alias("weighted_rows"),
            F.coalesce(F.sum(weight), F.lit(0)).alias("pupil_count"),
        )
    )


def build_dashboard(silver_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Aggregate yearly metrics at state, region and national level.

    Rows with an unknown state or region are grouped under the not-reported marker.
    """
    unknown = F.lit(NOT_REPORTED)
    df = silver_df.dropna(subset=[YEAR]).join(
        regions_df.select(STATE, REGION), STATE, "left"
    )
    return (
        explode_area_levels(
            df, STATE=F.coalesce(STATE, unknown), REGION=F.coalesce(REGION, unknown)
        )
        .groupBy(*AREA, YEAR)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(CODE).alias("qtd_municipios"),
            F.avg(RATE).alias("mean_rate"),
            F.count_if(F.col(RATE) >= F.col(TARGET)).alias("rows_on_target"),
        )
        .withColumn(
            "rate_change",
            F.col("mean_rate") - previous_year_value("mean_rate", year_window(*AREA)),
        )
    )


def compute_rank_changes(silver_df: DataFrame) -> DataFrame:
    """Compute each municipality's national rank per year and its year-over-year change."""
    # The mean is a join key for the ranks, so checkpoint it to give both sides identical doubles.
    rates_df = checkpoint(compute_yearly_rates(silver_df))
    rank_col = "ranking_nacional"
    ranked_df = with_rank(
        rates_df, [YEAR], RATE, descending_rank().cast("int").alias(rank_col)
    )
    return ranked_df.withColumns(
        {
            "rate_change": F.col(RATE) - previous_year_value(RATE, year_window()),
            "places_gained": previous_year_value(rank_col, year_window())
            - F.col(rank_col),
        }
    )


def count_band_transitions(silver_df: DataFrame) -> DataFrame:
    """Count municipalities per transition between ten-point rate bands in consecutive years."""
    band = F.least(
        F.floor(F.col(RATE) / BAND_WIDTH) * BAND_WIDTH, F.lit(100 - BAND_WIDTH)
    )
    from_band_total = F.sum("qtd_municipios").over(
        Window.partitionBy(YEAR, "from_band")
    )
    return (
        compute_yearly_rates(silver_df)
        .filter(is_percentage(RATE))
        .withColumn("to_band", band.cast("int"))
        .withColumn("from_band", previous_year_value("to_band", year_window()))
        .dropna(subset=["from_band"])
        .groupBy(YEAR, "from_band", "to_band")
        .agg(F.count("*").alias("qtd_municipios"))
        .withColumn("move_share", F.col("qtd_municipios") / from_band_total)
    )


def find_reporting_gaps(silver_df: DataFrame) -> DataFrame:
    """Return year ranges with no rate, from a municipality's first report to the latest year."""
    reported_df = silver_df.dropna(subset=[*KEY, RATE]).select(*KEY).distinct()
    gap_start = F.col(YEAR).cast("long") + 1
    gap_end = F.coalesce(F.lead(YEAR).over(year_window()) - 1, "latest")
    return (
        reported_df.withColumn("latest", latest_year(silver_df))
        .withColumn("gap_end", gap_end)
        .filter(gap_start <= F.col("gap_end"))
        .select(
            CODE,
            gap_start.cast("int").alias("gap_start"),
            "gap_end",
            (F.col("gap_end") - gap_start + 1).alias("gap_years"),
            F.expr("gap_end = latest").alias("ongoing"),
        )
    )
