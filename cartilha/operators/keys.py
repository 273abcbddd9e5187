"""Ranking, deduplication and lookup joins by key. All treat null as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.sql import quoted_list, quoted


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
    descending: bool = False,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle (`WindowGroupLimit`), so each map task
    emits at most `n` rows per key, even for hot keys.
    """
    ordering = ", ".join(
        quoted(name) + (" DESC" if descending else "") for name in order_by
    )
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {quoted_list(keys)} ORDER BY {ordering})"
    )
    return df.withColumn(rank_column, row_number).filter(
        f"{quoted(rank_column)} <= {n}"
    )


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, sorted by `order_by`. Tied rows must be exact duplicates."""
    return top_n_per_key(df, keys, order_by, 1, "key:place", descending=True).drop(
        "key:place"
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key.

    Neither side has a broadcast hint. The null-safe condition gives each side its own shuffle,
    which lets adaptive query execution broadcast the lookup table if it turns out to be small, or
    otherwise split a hot key in `df` across tasks.
    """
    renames = {key: f"{key}:lookup" for key in keys}
    condition = F.expr(
        " AND ".join(f"{quoted(a)} <=> {quoted(b)}" for a, b in renames.items())
    )
    lookup_df = lookup_df.toDF(*[renames.get(name, name) for name in lookup_df.columns])
    return df.join(lookup_df, condition, how).drop(*renames.values())


def flag_duplicate_keys(
    df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is true when another row has the same key."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg((F.count("*") > 1).alias(flag_column))
        .filter(F.col(flag_column))
    )
    return lookup(df, duplicate_keys, keys).fillna({flag_column: False})
