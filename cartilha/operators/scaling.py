"""Standardize features measured in different units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import varies


def compute_z_scores(df: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    """Return each column's z-score using the population standard deviation, or 0 if constant."""
    stats = df.agg(
        *[
            F.array(F.avg(name), F.when(varies(name), F.stddev_pop(name)))
            for name in feature_cols
        ]
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, stats, strict=True)
    ]
