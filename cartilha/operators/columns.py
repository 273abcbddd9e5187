"""Column operations for DataFrames without a fixed schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.names import normalize_column_name
from cartilha.functions.sql import quoted


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raises `ValueError` if two normalized names collide."""
    headers: dict[str, str] = {}
    for header in df.columns:
        name = normalize_column_name(header)
        if name in headers:
            raise ValueError(
                f"Headers {headers[name]!r} and {header!r} both become {name!r}"
            )
        headers[name] = header
    return df.toDF(*headers)


def has_columns(df: DataFrame, names: Iterable[str]) -> bool:
    return set(names) <= set(df.columns)


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns that exist in `df`, in the order given."""
    existing = set(df.columns)
    return df.select([name for name in names if name in existing])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types."""
    return df.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for name, dtype in types.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
