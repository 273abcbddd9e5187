"""Helpers for aggregating at state and national level in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.model import STATE

AREA = ("area_level", "area")


def explode_area_levels(df: DataFrame, **levels: Column) -> DataFrame:
    """Explode each row into one national row plus one row per level with a non-null area.

    `levels` defaults to the row's state. National rows have level `NATION` and area `ALL`.
    """
    levels = {**(levels or {"STATE": F.col(STATE)}), "NATION": F.lit("ALL")}
    areas = [
        F.struct(F.lit(level).alias("area_level"), area.alias("area"))
        for level, area in levels.items()
    ]
    return df.select("*", F.inline(F.array(*areas))).dropna(subset=["area"])
