"""Column expressions for typed rates, targets and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET_MET = "META_ATINGIDA"
BELOW_TARGET = "ABAIXO_DA_META"
NO_TARGET = "SEM_META"


def is_percentage(name: str) -> Column:
    """Check whether the value is in [0, 100]. Return null for null input."""
    return F.col(name).between(0, 100)


def clip_percentage(value: Column) -> Column:
    """Clip the value to [0, 100], preserving nulls."""
    return F.when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value)


def round_two_decimals(value: Column) -> Column:
    """Scale by 100, round half to even and scale back.

    Published figures depend on this exact form: `round` differs at 80.125 and `bround` at 1.015.
    """
    return F.rint(value * 100) / 100


def target_status(target_met: Column) -> Column:
    """Map a nullable target-met flag to its status label."""
    return (
        F.when(target_met, TARGET_MET)
        .when(~target_met, BELOW_TARGET)
        .otherwise(NO_TARGET)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def varies(name: str) -> Column:
    """Return an aggregate that checks whether the column has at least two distinct values.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.min(name) < F.max(name)
