"""Prefix sums and bounded sampling that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm.columns import temp_column_name

_BUCKET_BITS = 12


def hash_range_bucket(hash_col: Column) -> Column:
    """Map a 64-bit hash to one of 4,096 equal-width buckets, preserving hash order."""
    return F.shiftright(hash_col, 64 - _BUCKET_BITS)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Column,
    stretch: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in each row's group.

    Rows are ordered by the bucket expression `stretch`, then by `order`. Each bucket is sorted
    separately and offset by the totals of the preceding buckets, which avoids sorting a whole
    group in one task.
    """
    key_col = temp_column_name(df, "cell")
    offset_col = temp_column_name(df, "base")
    df = df.withColumn(
        key_col, F.struct(group.alias("group"), stretch.alias("stretch"))
    )
    totals = df.groupBy(key_col).agg(F.sum(value).alias("total"))
    group_window = Window.partitionBy(f"{key_col}.group").orderBy(f"{key_col}.stretch")
    offsets = totals.select(
        key_col, _exclusive_prefix_sum(F.col("total"), group_window).alias(offset_col)
    )
    local_sum = _exclusive_prefix_sum(
        value, Window.partitionBy(key_col).orderBy(*order)
    )
    return (
        df.join(offsets, key_col)
        .withColumn(output_col, F.col(offset_col) + local_sum)
        .drop(key_col, offset_col)
    )


def bounded_sample(df: DataFrame, key: Column, n_rows: int, limit: int) -> DataFrame:
    """Deterministically sample at most `limit` of the `n_rows` rows, by lowest hash of `key`."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(max(n_rows, 1)))
    # Prefilter so that tasks do not each send `limit` rows to the final merge.
    return df.filter(key_hash < 2 * limit).orderBy(key_hash, key).limit(limit)


def _exclusive_prefix_sum(value: Column, window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
