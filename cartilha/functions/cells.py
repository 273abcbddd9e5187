"""Parse and validate raw text cells: missing values, numbers, municipality codes and years.

Functions take the name of a string column. Those ending in `_sql` take and return SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.sql import literal, quoted
from cartilha.model import CODE, NOT_REPORTED, YEAR

# Tokens treated as missing values. They must match exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# Spark's cast also accepts `1d`, `NaN` and hexadecimal, so validate the format before casting.
_NUMBER_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_CODE_PATTERN = literal(r"\A[0-9]{7}\z")

# Fast path: nearly all numbers and years match these, need no trimming and cannot overflow.
_PLAIN_NUMBER_PATTERN = literal(r"\A[0-9]{1,99}+\.?+[0-9]{0,99}+\z")
_PLAIN_YEAR_PATTERN = literal(r"\A[0-9]{4}\z")


def trim_sql(expr: str) -> str:
    """Build SQL that trims whitespace from both ends, including tabs and non-breaking spaces."""
    return f"btrim({expr}, {literal(WHITE_SPACE)})"


def missing_token_sql(expr: str) -> str:
    return f"{expr} IN ({', '.join(map(literal, MISSING_TOKENS))})"


def parse_number_sql(expr: str) -> str:
    value = f"try_cast({trim_sql(expr)} AS DOUBLE)"
    return f"""CASE
        WHEN {expr} RLIKE {_PLAIN_NUMBER_PATTERN} THEN try_cast({expr} AS DOUBLE)
        WHEN {trim_sql(expr)} RLIKE {_NUMBER_PATTERN} AND abs({value}) < double('inf') THEN {value}
    END"""


def malformed_number_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND NOT {missing_token_sql(expr)} AND {parse_number_sql(expr)} IS NULL)"


def fill_not_reported_sql(expr: str, fill_null: bool = True) -> str:
    return f"IF(coalesce({missing_token_sql(expr)}, {fill_null}), {literal(NOT_REPORTED)}, {expr})"


def is_missing(name: str, if_null: bool = True) -> Column:
    """Check whether the value is a missing-value token. Never returns null."""
    return F.expr(f"coalesce({missing_token_sql(quoted(name))}, {if_null})")


def present(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    expr = quoted(name)
    return F.expr(f"IF({missing_token_sql(f'string({expr})')}, NULL, {expr})")


def fill_not_reported(name: str, fill_null: bool = True) -> Column:
    """Replace missing values with the not-reported marker, leaving other values unchanged."""
    return F.expr(fill_not_reported_sql(quoted(name), fill_null))


def number(name: str, decimal_comma: bool = False) -> Column:
    """Parse the value as a finite double, returning null if it is missing or malformed."""
    expr = quoted(name)
    return F.expr(
        parse_number_sql(f"replace({expr}, ',', '.')" if decimal_comma else expr)
    )


def is_malformed_number(name: str) -> Column:
    """Check whether the value is neither missing nor a valid number. Never returns null."""
    return F.expr(malformed_number_sql(quoted(name)))


def code(name: str = CODE) -> Column:
    """Return the trimmed municipality code, kept as a string to preserve leading zeros."""
    expr = quoted(name)
    return F.expr(f"""CASE
        WHEN {expr} RLIKE {_CODE_PATTERN} THEN {expr}
        WHEN NOT {missing_token_sql(expr)} THEN {trim_sql(expr)}
    END""")


def year(name: str = YEAR) -> Column:
    """Parse the value as a 32-bit integer, truncating toward zero. Return null on failure."""
    expr = quoted(name)
    return F.expr(f"""CASE
        WHEN {expr} RLIKE {_PLAIN_YEAR_PATTERN} THEN try_cast({expr} AS INT)
        ELSE try_cast({parse_number_sql(expr)} AS INT)
    END""")


def is_valid_code(name: str = CODE) -> Column:
    """Check whether the untrimmed value is exactly seven ASCII digits. Never returns null."""
    return F.expr(f"coalesce({quoted(name)} RLIKE {_CODE_PATTERN}, false)")


def has_valid_key() -> Column:
    """Check whether a parsed row has a valid code and a non-null year. Never returns null."""
    return F.expr(
        f"coalesce({CODE} RLIKE {_CODE_PATTERN}, false) AND {YEAR} IS NOT NULL"
    )
