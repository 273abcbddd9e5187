"""Normalize raw headers into consistent column names."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.cells import WHITE_SPACE

# Accented letters and their ASCII equivalents. Any other symbol becomes an underscore.
ACCENTED = "àáâãäèéêëìíîïòóôõöùúûüç"
UNACCENTED = "aaaaaeeeeiiiiooooouuuuc"

_FOLD_FROM = string.ascii_uppercase + ACCENTED + ACCENTED.upper()
_FOLD_TO = string.ascii_lowercase + UNACCENTED * 2
_SYMBOL = "[^a-z0-9_]"


def column_name(header: Column) -> Column:
    """Normalize a header stored as a column value, such as when each file has its own header."""
    folded = F.translate(F.btrim(header, F.lit(WHITE_SPACE)), _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(folded, _SYMBOL, "_")


def normalize_column_name(header: str) -> str:
    """Normalize a header from a DataFrame schema, using the same rules as `column_name`."""
    folded = header.strip(WHITE_SPACE).translate(str.maketrans(_FOLD_FROM, _FOLD_TO))
    return re.sub(_SYMBOL, "_", folded)


def make_unique_name(name: str, suffix: str, existing_names: set[str]) -> str:
    """Append `suffix` to `name` until it no longer collides with `existing_names`."""
    while name in existing_names:
        name += suffix
    return name
