"""Approximate aggregations that use fixed-size, mergeable sketches to avoid sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.model import CODE, KEY, RATE, STATE, YEAR
from cartilha.operators.areas import AREA, explode_area_levels
from cartilha.operators.cleaning import filter_valid_keys
from cartilha.operators.keys import lookup
from cartilha.operators.years import compute_yearly_rates
from cartilha.runtime import checkpoint, stage

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000

# Counts are exact up to 2**14 distinct values, with a 0.8% relative standard error beyond that.
DISTINCT_SKETCH_BITS = 14

# Each year is split into 2**9 quantile buckets, for a rank resolution of 0.2% of its row count.
RANK_BITS = 9


def compute_area_quantiles(
    df: DataFrame, value_col: str, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate percentiles of a column at the state and national levels."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        explode_area_levels(df.dropna(subset=[value_col]))
        .groupBy(*AREA)
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percentiles)).alias("pct"),
            F.percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias(
                "quantile_value"
            ),
        )
        .select(*AREA, "value_count", F.inline(F.arrays_zip("pct", "quantile_value")))
        .select(*AREA, "pct", "value_count", "quantile_value")
    )


def fill_with_medians(df: DataFrame, value_col: str) -> DataFrame:
    """Impute nulls with the state median, then with the median of the partially imputed column."""
    median = F.percentile_approx(value_col, 0.5, QUANTILE_ACCURACY)
    # Sketch results depend on merge order, so both consumers must share one evaluation.
    state_medians = stage(
        df.dropna(subset=[STATE]).groupBy(STATE).agg(median.alias("median"))
    )
    source = F.when(F.col(value_col).isNotNull(), "OBSERVED").when(
        F.col("median").isNotNull(), "STATE"
    )
    state_imputed = (
        lookup(df, state_medians, [STATE])
        .withColumns(
            {value_col: F.coalesce(value_col, "median"), "fill_source": source}
        )
        .drop("median")
    )
    global_median = state_imputed.agg(median).first()[0]
    if global_median is None:
        return state_imputed.fillna({"fill_source": "NONE"})
    return state_imputed.fillna({value_col: global_median, "fill_source": "TABLE"})


def estimate_distinct_municipalities(lines: DataFrame) -> DataFrame:
    """Estimate distinct municipalities with a valid key by state and year, by each, and overall.

    Sketches are built once at the finest grain and merged for the coarser grains. Theta sketches
    retain the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    sketches = (
        filter_valid_keys(lines)
        .groupBy(cells.fill_not_reported(STATE).alias(STATE), YEAR)
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg(CODE, DISTINCT_SKETCH_BITS).alias("codes"),
        )
    )
    grain = F.get(
        F.lit(["STATE_YEAR", "STATE", "YEAR", "TOTAL"]), F.grouping_id().cast("int")
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("codes", DISTINCT_SKETCH_BITS))
    return (
        sketches.cube(STATE, YEAR)
        .agg(
            grain.alias("grain"),
            F.sum("n").alias("row_count"),
            estimate.alias("qtd_municipios"),
        )
        .select("grain", STATE, YEAR, "row_count", "qtd_municipios")
    )


def estimate_national_ranks(silver: DataFrame) -> DataFrame:
    """Estimate each rate's rank within its year from that year's quantiles, avoiding a sort."""
    num_buckets = 2**RANK_BITS
    rates = checkpoint(compute_yearly_rates(silver))
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    quantiles = rates.groupBy(YEAR).agg(
        F.count("*").alias("ranked_count"),
        F.percentile_approx(RATE, probabilities, QUANTILE_ACCURACY).alias("cuts"),
    )
    bucketed = lookup(rates, stage(quantiles), [YEAR]).withColumn("passed", F.lit(0))
    for step in (2**bit for bit in reversed(range(RANK_BITS))):
        # One step of a binary search for the number of bucket boundaries at or below the rate.
        next_index = f"IF(cuts[passed + {step - 1}] <= {RATE}, passed + {step}, passed)"
        bucketed = bucketed.withColumn("passed", F.expr(next_index))
    num_higher = F.round(
        (num_buckets - 1 - F.col("passed")) * F.col("ranked_count") / num_buckets
    )
    rank = F.least(num_higher.cast("long") + 1, "ranked_count")
    return bucketed.select(*KEY, RATE, "ranked_count", rank.alias("approx_rank"))
