"""Turn raw feed lines into typed rows: deduplicate, impute missing values, validate keys.

The order matters. Lines with an invalid key are dropped last, so they contribute to the medians.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.functions.sql import quoted
from cartilha.model import CODE, KEY, LINE, SRC_FILE, STATE, YEAR
from cartilha.operators import impute
from cartilha.operators.keys import keep_latest_per_key, lookup
from cartilha.runtime import get_parallelism, stage

# A file is cleaned in a single task unless it has more than twice the average lines per task,
# which would make it a straggler. Files below MIN_TASK_LINES are never worth splitting. Files
# above MAX_TASK_LINES are always split, which bounds the memory a task needs for its medians.
MIN_TASK_LINES = 200_000
MAX_TASK_LINES = 2_000_000

VALID = "line:valid"
_GROUP = "line:state"
_SCOPE_HASH = "line:scope"


@dataclass(frozen=True)
class CleaningRules:
    """Which raw string columns to keep besides the key, and how to clean them.

    numbers: parsed as doubles; missing values get medians and unparseable values become null.
    texts: missing values get the not-reported marker.
    scope: columns that partition the lines for deduplication and imputation. With no scope the
        feed is cleaned as a whole, and the file name that sorts last takes precedence.
    decimal_comma: also accept `85,5` as a number.
    null_is_missing: disable when null means the file lacks the column, so that it stays null.
    task_lines: maximum number of lines from one scope that a single task may process.
    number_map: a map column of extra numbers keyed by column name; all its nulls count as missing.
    carried: columns passed through unchanged.

    The remaining fields have defaults for the literacy feeds.

    keys: deduplication key columns, compared after trimming. Keys are never imputed.
    order: among duplicates, the line that sorts last by these columns is kept.
    group: imputation tries this group's median first, if the column is present.
    code: must be a valid municipality code, if the column is present.
    year: the key column that is parsed as an integer year instead of a string.
    required: key columns that must not be null.
    """

    numbers: Sequence[str]
    texts: Sequence[str] = ()
    scope: Sequence[str] = (SRC_FILE,)
    decimal_comma: bool = False
    null_is_missing: bool = True
    task_lines: int = MAX_TASK_LINES
    number_map: str | None = None
    carried: Sequence[str] = ()
    keys: Sequence[str] = KEY
    order: Sequence[str] = LINE
    group: str | None = STATE
    code: str | None = CODE
    year: str | None = YEAR
    required: Sequence[str] = (YEAR,)

    @property
    def columns(self) -> list[str]:
        names = [
            *self.scope,
            *self.order,
            *self.keys,
            *self.texts,
            *self.numbers,
            *self.carried,
        ]
        return list(dict.fromkeys(filter(None, [*names, self.number_map])))

    def parsed_key(self, name: str) -> Column:
        return cells.year(name) if name == self.year else cells.code(name)


@dataclass(frozen=True)
class LineCounts:
    """The total line count across all scopes and the line count of the largest scope."""

    total: int
    longest: int

    @classmethod
    def of(cls, scope_sizes: DataFrame) -> Self:
        """Build from a DataFrame with a `count` for each scope."""
        return cls(
            *scope_sizes.selectExpr("sum(count)", "max(count)").fillna(0).first()
        )


def parse_keys(lines: DataFrame) -> DataFrame:
    """Replace the raw code and year values with the trimmed code and the integer year."""
    return lines.withColumns({CODE: cells.code(), YEAR: cells.year()})


def filter_valid_keys(lines: DataFrame) -> DataFrame:
    """Parse the key columns and keep only the lines with a valid key."""
    return parse_keys(lines).filter(cells.has_valid_key())


def get_latest_measures(lines: DataFrame, measure: str) -> DataFrame:
    """Return the latest measure per valid key across the whole feed, or null if not numeric."""
    latest_df = keep_latest_per_key(
        filter_valid_keys(lines).select(*KEY, *LINE, measure), KEY, LINE
    )
    return latest_df.select(*KEY, cells.number(measure).alias(measure))


def clean(
    lines: DataFrame, rules: CleaningRules, scope_sizes: DataFrame | None = None
) -> DataFrame:
    """Clean the lines and return the valid rows, projected to `rules.columns`."""
    return select_valid_rows(clean_with_audit_columns(lines, rules, scope_sizes), rules)


def select_valid_rows(cleaned_df: DataFrame, rules: CleaningRules) -> DataFrame:
    return cleaned_df.filter(F.col(VALID)).select(rules.columns)


def clean_with_audit_columns(
    lines: DataFrame,
    rules: CleaningRules,
    scope_sizes: DataFrame | None = None,
    extent: LineCounts | None = None,
) -> DataFrame:
    """Return one cleaned row per scope and key, valid or not, with audit columns.

    The output has `rules.columns`, `VALID` and the columns documented in `impute`.

    Lines are first counted per scope, unless `scope_sizes` supplies that `count` and `extent`
    summarizes it. Scopes that fit in one task need a single shuffle for all steps. Larger scopes
    are shuffled by key and imputed from value counts.
    """
    scope = list(rules.scope)
    num_tasks = get_parallelism(lines.sparkSession)
    if rules.group not in lines.columns:
        group = F.lit(None).cast("string")
    else:
        group = (rules.parsed_key if rules.group in rules.keys else cells.present)(
            rules.group
        )
    lines = lines.select(*map(quoted, rules.columns), group.alias(_GROUP))

    def impute_missing(df: DataFrame, fill_fn: Callable, scope: list[str]) -> DataFrame:
        if rules.number_map:
            keys = list(dict.fromkeys([*scope, *rules.keys]))
            df = impute.impute_map_values(
                df, rules.number_map, keys, scope, _GROUP, fill_fn
            )
        return fill_fn(df, rules.numbers, scope, _GROUP) if rules.numbers else df

    def clean_small_scopes(df: DataFrame) -> DataFrame:
        # Sorting is fast when the first sort column differs in its leading bytes, but file paths
        # share a prefix. So each step sorts by a hash of the scope first, then by the scope itself.
        hashed_scope = [_SCOPE_HASH, *scope]
        df = df.repartition(num_tasks, *scope).withColumn(
            _SCOPE_HASH, F.xxhash64(*scope)
        )
        deduplicated_df = deduplicate(df, replace(rules, scope=hashed_scope))
        return impute_missing(
            deduplicated_df, impute.fill_small_scopes, hashed_scope
        ).drop(_SCOPE_HASH)

    def clean_large_scopes(df: DataFrame) -> DataFrame:
        return impute_missing(
            stage(deduplicate(df, rules)), impute.fill_large_scopes, scope
        )

    if not scope:
        return clean_large_scopes(lines)
    scope_sizes = lines.groupBy(scope).count() if scope_sizes is None else scope_sizes
    extent = extent or LineCounts.of(scope_sizes)
    limit = min(max(2 * extent.total // num_tasks, MIN_TASK_LINES), rules.task_lines)
    if extent.longest <= limit:
        return clean_small_scopes(lines)
    large_scopes = stage(scope_sizes.filter(f"count > {limit}").select(scope))
    return clean_small_scopes(
        lookup(lines, large_scopes, scope, "left_anti")
    ).unionByName(clean_large_scopes(lookup(lines, large_scopes, scope, "left_semi")))


def deduplicate(lines: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the latest line per scope and key, parsed and flagged, with numbers not yet imputed."""
    code_columns = [rules.code] if rules.code in lines.columns else []
    parsed_df = lines.withColumns(
        {name: rules.parsed_key(name) for name in (*rules.keys, *code_columns)}
    )
    order_by = [name for name in rules.order if name not in rules.scope]
    latest_df = keep_latest_per_key(parsed_df, [*rules.scope, *rules.keys], order_by)

    is_valid = cells.is_valid_code(rules.code) if code_columns else F.lit(True)
    for name in rules.required:
        is_valid &= F.isnotnull(quoted(name))
    column_exprs = {VALID: is_valid}
    for name in rules.texts:
        column_exprs[name] = cells.fill_not_reported(name, rules.null_is_missing)
    for name in rules.numbers:
        column_exprs[name] = cells.number(name, rules.decimal_comma)
        column_exprs[impute.missing_flag_name(name)] = cells.is_missing(
            name, rules.null_is_missing
        )
    return latest_df.withColumns(column_exprs)


def audit(cleaned_df: DataFrame, file_sizes: DataFrame, measure: str) -> DataFrame:
    """Count rows read, removed and kept per file, and kept rows with a missing or bad measure."""
    is_valid = quoted(VALID)
    is_missing = quoted(impute.missing_flag_name(measure))
    outcome_counts = cleaned_df.groupBy(SRC_FILE).agg(
        F.expr(f"count_if(NOT {is_valid}) AS invalid_removed"),
        F.expr(f"count_if({is_valid}) AS rows_kept"),
        F.expr(f"count_if({is_valid} AND {is_missing}) AS missing_measures"),
        F.expr(
            f"count_if({is_valid} AND NOT {is_missing} AND {quoted(measure)} IS NULL) AS bad_measures"
        ),
    )
    return (
        file_sizes.join(outcome_counts, SRC_FILE, "left")
        .fillna(0)
        .selectExpr(
            SRC_FILE,
            "count AS rows_read",
            "count - invalid_removed - rows_kept AS duplicates_removed",
            *outcome_counts.columns[1:],
        )
    )
