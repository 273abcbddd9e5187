"""Impute missing values in numeric columns with exact medians.

Rows are partitioned into scopes (files) and, within those, groups (states). A missing value gets
its group's median. If the group is null or has no values, it falls back to the scope's median,
computed after group-level imputation. Only nulls flagged in `missing_flag_name(column)` are
imputed; other nulls are preserved.

Two implementations return the same rows: one for scopes that fit in a task and one for scopes of
any size. Both add the audit columns `fill_source_name(column)` and `donor_count_name(column)`,
which cost nothing unless they are selected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.sql import quoted_list, literal, quoted
from cartilha.operators.keys import lookup
from cartilha.operators.ordering import compute_medians
from cartilha.runtime import checkpoint, stage

FILL_SOURCE_GROUP = "STATE"
FILL_SOURCE_SCOPE = "FILE"
FILL_SOURCE_NONE = "NONE"


def missing_flag_name(column: str) -> str:
    """Return the name of the input flag that marks the column's missing values."""
    return f"{column}:gap"


def fill_source_name(column: str) -> str:
    """Return the name of the column recording which median was used (null if not missing)."""
    return f"{column}:source"


def donor_count_name(column: str) -> str:
    """Return the name of the column counting the values used to compute the imputed median."""
    return f"{column}:donors"


def fill_small_scopes(
    rows: DataFrame, columns: Sequence[str], scope: Sequence[str], group: str
) -> DataFrame:
    """Impute with window functions. Needs no shuffle if `rows` is already partitioned by scope."""
    group_window = f"OVER (PARTITION BY {quoted_list([*scope, group])})"
    scope_window = f"OVER (PARTITION BY {quoted_list(scope)})"
    group_exprs, scope_exprs = [], []
    for column in columns:
        value = quoted(column)
        is_missing = quoted(missing_flag_name(column))
        group_median, group_total, scope_median, scope_total = map(
            quoted, _statistic_names(column)
        )
        group_imputed = f"IF({is_missing}, {group_median}, {value})"
        group_exprs += [
            f"IF({quoted(group)} IS NULL, NULL, median({value}) {group_window}) AS {group_median}",
            f"count({value}) {group_window} AS {group_total}",
        ]
        scope_exprs += [
            f"median({group_imputed}) {scope_window} AS {scope_median}",
            f"count({group_imputed}) {scope_window} AS {scope_total}",
        ]
    return _apply_imputation(
        rows.selectExpr("*", *group_exprs).selectExpr("*", *scope_exprs), columns
    )


def fill_large_scopes(
    rows: DataFrame, columns: Sequence[str], scope: Sequence[str], group: str
) -> DataFrame:
    """Impute from a table of value counts, so that no task holds an entire scope or group."""
    scope_keys = [*scope, "column"]
    group_keys = [*scope, "column", group]
    cell_structs = ", ".join(
        f"named_struct('column', {literal(name)}, 'value', {quoted(name)}, 'gap', {quoted(missing_flag_name(name))})"
        for name in columns
    )
    counts = checkpoint(
        rows.select(*scope, group, F.expr(f"inline(array({cell_structs}))"))
        .filter("gap OR value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .count()
    )
    observed = counts.filter("value IS NOT NULL")
    group_medians = compute_medians(
        observed.dropna(subset=[group]), group_keys, "value", "count"
    )
    missing_counts = checkpoint(
        lookup(counts.filter("value IS NULL"), group_medians, group_keys)
    )

    group_fills = missing_counts.select(
        *group_keys, F.col("median").alias("value"), "count"
    )
    scope_medians = compute_medians(
        observed.unionByName(group_fills), scope_keys, "value", "count"
    )
    scope_medians = scope_medians.withColumnsRenamed(
        {"median": "scope_median", "total": "scope_total"}
    )

    statistics = ("median", "total", "scope_median", "scope_total")
    pivot_exprs = [
        F.max(F.when(F.col("column") == column, F.col(statistic))).alias(name)
        for column in columns
        for statistic, name in zip(statistics, _statistic_names(column), strict=True)
    ]
    fills = (
        lookup(missing_counts, scope_medians, scope_keys)
        .groupBy(*scope, group)
        .agg(*pivot_exprs)
    )
    return _apply_imputation(lookup(rows, stage(fills), [*scope, group]), columns)


def impute_map_values(
    rows: DataFrame,
    map_column: str,
    keys: Sequence[str],
    scope: Sequence[str],
    group: str,
    fill_fn: Callable,
) -> DataFrame:
    """Impute the null values of a numeric map, treating each map key as a column.

    `fill_fn` is `fill_small_scopes` or `fill_large_scopes`. It receives one row per map entry, so
    the query plan is the same for any number of map keys. `keys` must uniquely identify a row; if
    it includes the scope, rows already partitioned by scope are not shuffled.
    """
    value_column = "entry:value"
    other_columns = [name for name in rows.columns if name not in (*keys, map_column)]
    entries = rows.selectExpr(
        "*",
        f"posexplode_outer({quoted(map_column)}) AS (`entry:place`, `entry:name`, `entry:value`)",
    ).selectExpr(
        *map(quoted, [*keys, group, "entry:name", value_column]),
        f"`entry:value` IS NULL AS {quoted(missing_flag_name(value_column))}",
        f"IF(`entry:place` > 0, NULL, struct({quoted_list(other_columns)})) AS `entry:others`",
    )
    entry_expr = "IF(`entry:name` IS NULL, NULL, struct(`entry:name`, `entry:value`))"
    return (
        fill_fn(entries, [value_column], [*scope, "entry:name"], group)
        .groupBy(*map(quoted, keys))
        .agg(
            F.expr("first(`entry:others`, true) AS `entry:others`"),
            F.expr(
                f"map_from_entries(collect_list({entry_expr})) AS {quoted(map_column)}"
            ),
        )
        .select(*map(quoted, [*keys, map_column]), "`entry:others`.*")
    )


def _statistic_names(column: str) -> list[str]:
    suffixes = ("group_median", "group_total", "scope_median", "scope_total")
    return [f"{column}:{suffix}" for suffix in suffixes]


def _apply_imputation(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_exprs, temp_columns = {}, []
    for column in columns:
        value = quoted(column)
        is_missing = quoted(missing_flag_name(column))
        group_median, group_total, scope_median, scope_total = map(
            quoted, _statistic_names(column)
        )
        # Output values per case: not missing, imputed by group, imputed by scope, and not imputed.
        outputs = {
            column: (value, group_median, scope_median, "NULL"),
            fill_source_name(column): (
                "NULL",
                *map(literal, (FILL_SOURCE_GROUP, FILL_SOURCE_SCOPE, FILL_SOURCE_NONE)),
            ),
            donor_count_name(column): ("NULL", group_total, scope_total, "0"),
        }
        for name, (not_missing, by_group, by_scope, not_imputed) in outputs.items():
            column_exprs[name] = F.expr(f"""CASE
                WHEN NOT {is_missing} THEN {not_missing}
                WHEN {group_median} IS NOT NULL THEN {by_group}
                WHEN {scope_median} IS NOT NULL THEN {by_scope}
                ELSE {not_imputed}
            END""")
        temp_columns += _statistic_names(column)
    return rows.withColumns(column_exprs).drop(*temp_columns)
