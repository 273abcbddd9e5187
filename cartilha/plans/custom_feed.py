"""Apply the Silver cleaning steps to any table, with user-defined key, group and code columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators import cleaning
from cartilha.operators.cleaning import CleaningRules
from cartilha.operators.columns import normalize_columns, cast_columns
from cartilha.plans.silver import CleanedFeed
from cartilha.runtime import stage

log = logging.getLogger(__name__)


def clean_table(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    numbers: Sequence[str] = (),
    group: str | None = None,
    code: str | None = None,
    year: str | None = None,
) -> CleanedFeed:
    """Deduplicate by key, impute missing values and drop rows with an invalid code.

    Column names are normalized first, and the arguments refer to the normalized names. The highest
    row by `order` is kept for each key. Keys are trimmed and never imputed; the `year` key is cast
    to an integer. `numbers` are imputed with their `group` median, falling back to the overall
    median if the group column is absent or the group has no values. Other string columns are
    filled with the not-reported marker. Validation is skipped if the `code` column is absent.
    """
    df = normalize_columns(df)
    cols_to_parse = {*keys, *numbers, code}.intersection(df.columns)
    other_dtypes = {
        name: dtype for name, dtype in df.dtypes if name not in {*cols_to_parse, *order}
    }
    text_cols = [name for name, dtype in other_dtypes.items() if dtype == "string"]
    rules = CleaningRules(
        numbers,
        text_cols,
        scope=(),
        carried=df.columns,
        keys=keys,
        order=order,
        group=group,
        code=code,
        year=year,
        required=(),
    )
    audited_df = cleaning.clean_with_audit_columns(
        cast_columns(df, dict.fromkeys(cols_to_parse, "string")), rules
    )
    audited_df = stage(audited_df.select(*df.columns, cleaning.VALID))
    deduped_count, valid_count = audited_df.agg(
        F.count("*"), F.count_if(cleaning.VALID)
    ).first()

    valid_df = cleaning.select_valid_rows(audited_df, rules).select(df.columns)
    result = CleanedFeed(
        valid_df,
        df.count() - deduped_count,
        deduped_count - valid_count,
        code in df.columns,
    )
    log.info(
        "Removed %d duplicates and %d invalid codes",
        result.duplicates_removed,
        deduped_count - valid_count,
    )
    if not result.is_validated:
        log.warning("Validation was skipped, as there is no code column %s", code or "")
    return result
