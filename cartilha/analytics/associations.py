"""How literacy goes together with development, school infrastructure and spending."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import is_percentage, varies
from cartilha.model import CODE, FEATURES, RATE, REGION, STATE, YEAR
from cartilha.operators.keys import lookup
from cartilha.operators.ordering import average_rank, compute_value_positions
from cartilha.operators.years import compute_yearly_rates
from cartilha.runtime import checkpoint, stage

FIT_COLUMNS = (
    "intercept",
    "coef_idh",
    "coef_infraestrutura",
    "coef_investimento",
    "r_squared",
)

# Features whose correlation matrix has an eigenvalue below this count as linearly dependent.
_SINGULARITY_TOLERANCE = 1e-11


def compute_correlations(
    silver: DataFrame, profiles: DataFrame, regions: DataFrame
) -> DataFrame:
    """Pearson and Spearman correlation of the rate with each feature, by region and year."""
    located = profiles.join(regions.select(STATE, REGION), STATE).select(
        CODE, REGION, *FEATURES
    )
    examples = checkpoint(compute_yearly_rates(silver).join(located, CODE).drop(CODE))
    pairs = examples.unpivot(
        [REGION, YEAR, RATE], list(FEATURES), "feature", "value"
    ).dropna()

    groups = [REGION, YEAR, "feature"]
    both = pairs.unpivot(groups, [RATE, "value"], "variable", "number")
    positions = compute_value_positions(both, [*groups, "variable"], "number")
    ranks = stage(
        positions.select("variable", *groups, "number", average_rank().alias("rank"))
    )
    ranked = pairs
    for variable, rank in {RATE: "rate_rank", "value": "value_rank"}.items():
        own = ranks.where(F.col("variable") == variable).drop("variable")
        ranked = lookup(ranked, own.toDF(*groups, variable, rank), [variable, *groups])
    return ranked.groupBy(*groups).agg(
        F.count("*").alias("pair_count"),
        _correlation(RATE, "value").alias("pearson"),
        _correlation("rate_rank", "value_rank").alias("spearman"),
    )


def fit_yearly_regressions(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per year, the least-squares fit of the rate on the three features.

    Spark reduces each year to its means and covariances, from which the fit follows directly.
    """
    examples = (
        compute_yearly_rates(silver)
        .where(is_percentage(RATE))
        .join(profiles.select(CODE, *FEATURES).dropna(), CODE)
    )
    variables = (*FEATURES, RATE)
    covariances = [
        F.covar_pop(*sorted((one, other))) for one in variables for other in variables
    ]
    moments = examples.groupBy(YEAR).agg(
        F.count("*").alias("example_count"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(*covariances).alias("covariances"),
        F.array(*map(varies, variables)).alias("varying"),
    )

    def fit_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for years in batches:
            fits = map(
                _solve_least_squares,
                years["means"],
                years["covariances"],
                years["varying"],
            )
            yield years[[YEAR, "example_count"]].join(
                pd.DataFrame(fits, columns=FIT_COLUMNS)
            )

    fitted = ", ".join(f"{name} double" for name in FIT_COLUMNS)
    return moments.mapInPandas(fit_each, f"{YEAR} int, example_count bigint, {fitted}")


def _correlation(one: str, other: str) -> Column:
    scale = F.stddev_pop(one) * F.stddev_pop(other)
    return F.when(
        varies(one) & varies(other), F.try_divide(F.covar_pop(one, other), scale)
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray, varying: np.ndarray
) -> list:
    """Intercept, slopes and R squared of the last variable on the others; None if not unique."""
    no_fit = [None] * len(FIT_COLUMNS)
    if not varying[:-1].all():
        return no_fit
    matrix = covariances.reshape(len(means), -1)
    scale = np.sqrt(np.diag(matrix)[:-1])
    correlation = matrix[:-1, :-1] / np.outer(scale, scale)
    with_rate = matrix[:-1, -1]
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    ):
        return no_fit
    slopes = np.linalg.solve(correlation, with_rate / scale) / scale
    r_squared = slopes @ with_rate / matrix[-1, -1] if varying[-1] else None
    return [means[-1] - slopes @ means[:-1], *slopes, r_squared]
