"""Split the text of feed files into records and fields.

Spark's CSV reader aligns columns across files by position, cannot distinguish too few fields from
too many and does not report unclosed quotes. Feed files need all three cases handled, so they are
parsed with regular expressions instead.

The delimiter is `;`, and LF, CRLF or CR ends a record. A field is quoted only if it starts with a
quote; it may then contain delimiters, line breaks and doubled quotes. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"

_IN_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"[^;\r\n]*+"
_FIELD = rf'(?:"{_IN_QUOTES}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_IN_QUOTES}"|(?!")){_UNQUOTED}'

# On an unclosed quote, RECORD matches to the end of the text, whereas CLOSED_RECORD rejects it.
RECORD = rf"{_FIELD}(?:;{_FIELD})*+"
CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:;{_CLOSED_FIELD})*+"
CLOSED_TEXT = rf"{_CLOSED_FIELD}(?:[;\r\n]{_CLOSED_FIELD})*+"
BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"

_NEXT_RECORD = rf"\G{BLANK_LINES}(?![ \t]*+\z)({RECORD})"
_QUOTED_PARTS = rf'(?s)\A"({_IN_QUOTES})"?+(.*)'


def decode(content: Column | str) -> Column:
    return F.decode(content, ENCODING)


def extract_header_record(text: Column | str) -> Column:
    """Return the header record, or an empty string if there are only blank lines."""
    return F.regexp_extract(text, _NEXT_RECORD, 1)


def records(text: Column | str) -> Column:
    """Split the text into records, including the header and skipping blank lines."""
    lines = F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n")
    non_blank_lines = F.filter(lines, lambda line: F.btrim(line, F.lit(" \t")) != "")
    quote_aware_records = F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)
    return F.when(F.contains(text, F.lit('"')), quote_aware_records).otherwise(
        non_blank_lines
    )


def split_record_chunks(text: Column | str, max_records: int) -> Column:
    """Split the text into chunks of at most `max_records` whole records, counting blank lines."""
    chunk_pattern = rf"(?!\z)(?:{RECORD}(?:\r\n?+|\n|\z)){{1,{max_records}}}+"
    return F.regexp_extract_all(text, F.lit(chunk_pattern), 0)


def fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({_FIELD})"), 1)
    return F.when(record.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(record, ";")
    )


def has_unclosed_quote(record: Column) -> Column:
    return ~record.rlike(rf"\A{CLOSED_RECORD}\z")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_PARTS, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
