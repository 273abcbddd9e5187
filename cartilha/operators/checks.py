"""Declarative data-quality checks. All checks on a table run in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.columns import has_columns

PASS = "PASS"
FAIL = "FAIL"
SKIP = "SKIP"


@dataclass(frozen=True)
class Check:
    """A check that a count is zero, or reaches `at_least` if that is set.

    `observed` is an aggregate over the required columns in `needs`. Row-level checks also define
    the predicate `broken`, which is used to list the violating rows.
    """

    name: str
    observed: Column
    needs: Sequence[str] = ()
    at_least: int | None = None
    broken: Column | None = None


def expect_no_violations(
    name: str, is_violation: Column, required_columns: Sequence[str]
) -> Check:
    """Check that no row satisfies `is_violation`. Rows where it evaluates to null pass."""
    return Check(name, F.count_if(is_violation), required_columns, broken=is_violation)


def expect_not_null(name: str, column: str) -> Check:
    return expect_no_violations(name, F.col(column).isNull(), [column])


def expect_between(name: str, column: str, low: float, high: float) -> Check:
    return expect_no_violations(name, ~F.col(column).between(low, high), [column])


def expect_unique(name: str, keys: Sequence[str]) -> Check:
    """Check uniqueness by counting rows beyond the first for each key. Nulls compare equal."""
    return Check(name, F.count("*") - F.count_distinct(F.struct(*keys)), keys)


def check_status(passed: Column) -> Column:
    return F.when(passed, PASS).when(~passed, FAIL).otherwise(SKIP)


def run_checks(
    df: DataFrame, checks: Sequence[Check], non_empty_check_name: str = "has_rows"
) -> DataFrame:
    """Run a non-empty check, then `checks`, returning `check_name`, `status` and `observed` for each.

    A check is skipped, with a null `observed`, if the table is empty or lacks a required column.
    """
    row_count = F.count("*")
    results = [_result_struct(non_empty_check_name, row_count, at_least=1)]
    for check in checks:
        observed = (
            F.when(row_count > 0, check.observed)
            if has_columns(df, check.needs)
            else None
        )
        results.append(
            _result_struct(check.name, F.lit(observed).cast("long"), check.at_least)
        )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def list_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per row-level check it fails, identified by `check_name`."""
    failed_check_names = [
        F.when(check.broken, check.name)
        for check in checks
        if check.broken is not None and has_columns(df, check.needs)
    ]
    exploded_df = df.select(
        F.explode(F.array(*failed_check_names)).alias("check_name"), "*"
    )
    return exploded_df.dropna(subset=["check_name"])


def _result_struct(name: str, observed: Column, at_least: int | None) -> Column:
    passed = observed == 0 if at_least is None else observed >= at_least
    return F.struct(
        F.lit(name).alias("check_name"),
        check_status(passed).alias("status"),
        observed.alias("observed"),
    )
