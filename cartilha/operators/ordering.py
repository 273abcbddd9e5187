"""Exact ranks, quantiles and sorts for groups of any size.

`rank()` sorts a whole group in one task and `median()` holds its distinct values in one task's
memory. This module instead counts rows per distinct value and range-partitions the counts into
slices of similar size, regardless of skew. A histogram of the slices gives each one's row
offset, so a task only ever sorts one slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.sql import quoted_list, quoted
from cartilha.operators.keys import lookup
from cartilha.runtime import stage


def compute_value_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the sorted position of each distinct non-null value within its group.

    Returns the group columns, the value and three row counts: `ties` with that value, `below` it,
    and the group's `total`. Counts are weighted by `weight_col` if given.
    """
    counts = count_values_by_slice(df, group_cols, value_col, weight_col)
    return _compute_positions(
        _join_histogram(counts, _build_histogram(counts, group_cols), group_cols),
        group_cols,
        value_col,
    )


def count_values_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Count rows per group and non-null value as `ties`, adding the range partition ID as `slice`.

    Range boundaries are sampled, so the result is staged to keep them fixed.
    """
    keys = [*map(quoted, group_cols), quoted(value_col)]
    counts = (
        df.filter(f"{quoted(value_col)} IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr(f"sum({quoted(weight_col) if weight_col else 1}) AS ties"))
    )
    return stage(
        counts.repartitionByRange(*keys).withColumn("slice", F.spark_partition_id())
    )


def descending_rank() -> Column:
    """Rank `compute_value_positions` rows, highest as 1; ties share a rank and leave gaps."""
    return F.expr("total - below - ties + 1")


def average_rank() -> Column:
    """Rank `compute_value_positions` rows, lowest as 1; ties get their average rank."""
    return F.expr("below + (ties + 1) / 2")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank: Column
) -> DataFrame:
    """Add the aliased `rank` expression for each row's value; null values get a null rank.

    `df` is read twice, so it must be deterministic.
    """
    positions = compute_value_positions(df, group_cols, value_col)
    return lookup(
        df, positions.select(*group_cols, value_col, rank), [value_col, *group_cols]
    )


def compute_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group with its `total` value count and a column per named quantile.

    The quantile for p is the value at position p * (total - 1), interpolated linearly, with
    `weight_col` as a frequency weight. Only slices containing such a position are sorted.
    """
    positions = {
        name: f"(total - 1) * {probability}D"
        for name, probability in probabilities.items()
    }
    contains_quantile = " OR ".join(
        f"(before <= ceil({pos}) AND floor({pos}) < before + size)"
        for pos in positions.values()
    )
    counts = count_values_by_slice(df, group_cols, value_col, weight_col)
    counts = _join_histogram(
        counts,
        _build_histogram(counts, group_cols).filter(contains_quantile),
        group_cols,
    )

    def value_at_sql(pos: str) -> str:
        return f"max({quoted(value_col)}) FILTER (WHERE {pos} >= below AND {pos} < below + ties)"

    def interpolate_quantile(pos: str) -> Column:
        lower = value_at_sql(f"floor({pos})")
        upper = value_at_sql(f"ceil({pos})")
        fraction = f"({pos} - floor({pos}))"
        interpolated = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
        return F.expr(f"IF({lower} = {upper}, {lower}, {interpolated})")

    return (
        _compute_positions(counts, group_cols, value_col)
        .groupBy(*group_cols, "total")
        .agg(
            *[interpolate_quantile(pos).alias(name) for name, pos in positions.items()]
        )
    )


def compute_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return the `total` count and exact `median` for each group with non-null values."""
    return compute_quantiles(df, group_cols, value_col, {"median": 0.5}, weight_col)


def sort_balanced(stored_df: DataFrame, sort_cols: Sequence[Column | str]) -> DataFrame:
    """Sort rows read from storage, using a row ID tiebreaker to avoid skew from repeated keys."""
    indexed_df = stored_df.withColumn("row:id", F.monotonically_increasing_id())
    return indexed_df.orderBy(*sort_cols, "row:id").drop("row:id")


def _build_histogram(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count (`size`), offset (`before`) and group `total` per group and slice."""
    group_window = f"PARTITION BY {quoted_list(group_cols)}"
    slice_counts = counts.groupBy(*map(quoted, group_cols), "slice").agg(
        F.expr("sum(ties) AS ties")
    )
    return slice_counts.selectExpr(
        *map(quoted, group_cols),
        "slice",
        "ties AS size",
        f"sum(ties) OVER ({group_window} ORDER BY slice ROWS UNBOUNDED PRECEDING) - ties AS before",
        f"sum(ties) OVER ({group_window}) AS total",
    )


def _join_histogram(
    counts: DataFrame, histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return lookup(counts, histogram, ["slice", *group_cols], "inner")


def _compute_positions(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    slice_window = (
        f"PARTITION BY slice, {quoted_list(group_cols)} ORDER BY {quoted(value_col)}"
    )
    below = f"before + sum(ties) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) - ties AS below"
    return counts.selectExpr(
        *map(quoted, group_cols), quoted(value_col), "ties", below, "total"
    )
