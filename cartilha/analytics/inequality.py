"""Distribution and inequality of literacy rates across municipalities. All statistics are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.measures import is_percentage
from cartilha.model import CODE, RATE, REGION, STATE, YEAR
from cartilha.operators.areas import AREA, explode_area_levels
from cartilha.operators.keys import lookup
from cartilha.operators.ordering import (
    compute_medians,
    compute_quantiles,
    compute_value_positions,
)
from cartilha.runtime import stage

QUARTILES = {"lower_quartile": 0.25, "median_rate": 0.5, "upper_quartile": 0.75}


def compute_quartiles(silver: DataFrame) -> DataFrame:
    """Compute the yearly median and quartiles of the rate at the state and national levels."""
    rates = explode_area_levels(silver.dropna(subset=[YEAR, RATE]))
    return compute_quantiles(rates, [*AREA, YEAR], RATE, QUARTILES).withColumnRenamed(
        "total", "rate_count"
    )


def compare_to_state_median(silver: DataFrame) -> DataFrame:
    """Compare each row's rate with its state's median across all years."""
    state_medians = stage(compute_medians(silver.dropna(subset=[STATE]), [STATE], RATE))
    median = F.col("median")
    return lookup(silver, state_medians, [STATE]).select(
        CODE,
        STATE,
        YEAR,
        RATE,
        median.alias("state_median"),
        (F.col(RATE) - median).alias("median_gap"),
    )


def compute_gini(silver: DataFrame) -> DataFrame:
    """Compute the yearly Gini coefficient of the rate at the state and national levels.

    In the sum of pairwise differences, a rate is added once per lower rate and subtracted once
    per higher one. Its rank therefore determines its contribution, which avoids a self-join.
    """
    group_cols = [*AREA, YEAR]
    rates = explode_area_levels(
        silver.dropna(subset=[YEAR]).filter(is_percentage(RATE))
    )
    weighted_rate = F.col(RATE) * F.col("ties")
    pairwise_diff_sum = F.sum(weighted_rate * F.expr("below - (total - below - ties)"))
    return (
        compute_value_positions(rates, group_cols, RATE)
        .groupBy(*group_cols)
        .agg(
            F.sum("ties").alias("rate_count"),
            (F.sum(weighted_rate) / F.sum("ties")).alias("mean_rate"),
            F.try_divide(pairwise_diff_sum, F.sum("ties") * F.sum(weighted_rate)).alias(
                "gini"
            ),
        )
    )


def decompose_variance(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """Split yearly rate variance into between-region, between-state and within-state components."""
    state_stats = (
        silver.dropna(subset=[YEAR])
        .filter(is_percentage(RATE))
        .groupBy(YEAR, STATE)
        .agg(
            F.count("*").alias("n"),
            F.avg(RATE).alias("mean"),
            F.var_pop(RATE).alias("variance"),
        )
        .join(regions.select(STATE, REGION), STATE)
    )
    n, mean = F.col("n"), F.col("mean")

    def pooled_mean(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return F.sum(n * mean).over(window) / F.sum(n).over(window)

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    means = state_stats.withColumns(
        {"nation": pooled_mean(YEAR), "region": pooled_mean(YEAR, REGION)}
    )
    return means.groupBy(YEAR).agg(
        F.sum(n).alias("rate_count"),
        weighted_mean(F.col("variance") + (mean - F.col("nation")) ** 2).alias(
            "total_variance"
        ),
        weighted_mean((F.col("region") - F.col("nation")) ** 2).alias(
            "between_regions"
        ),
        weighted_mean((mean - F.col("region")) ** 2).alias("between_states"),
        weighted_mean(F.col("variance")).alias("within_states"),
    )
