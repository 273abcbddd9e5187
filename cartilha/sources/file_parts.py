"""Split CSV files into parts that can be parsed independently.

A small file is a single part. A large file is split at record boundaries, and each part starts
with a copy of the header. Quoted fields may contain line breaks, so record boundaries cannot be
determined from a mid-file block alone. Each block is therefore scanned for both starting states,
inside and outside quotes, and a window function over the resulting flags resolves the actual state.
Based on Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions import csv_text
from cartilha.runtime import get_parallelism
from cartilha.sources import file_io, objects

PART_BYTES = 2**20

_TYPICAL_LINE_BYTES = 64
_LOOKAHEAD_BYTES = 4096

_HEADER = re.compile(f"{csv_text.BLANK_LINES}{csv_text.RECORD}".encode())
_COMPLETE_RECORD = re.compile(rf"{csv_text.CLOSED_RECORD}(?![^\r\n])".encode())
_CLOSED_TEXT = re.compile(csv_text.CLOSED_TEXT.encode())
_LINE_BREAK = re.compile(rb"[\r\n]")


def read_file_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Replace each file's body with one or more rows of `text`, with a zero-based `part` index."""
    body_column = objects.get_body_column(files)
    passthrough_columns = [name for name in files.columns if name != body_column]
    split_files = _split_content if body_column == "content" else _read_ranges
    return split_files(files, part_bytes).select(*passthrough_columns, "part", "text")


def read_file_heads(files: DataFrame) -> DataFrame:
    """Replace each file's body with a `text` column containing at least its full header."""
    if objects.get_body_column(files) == "uri":
        files = objects.read_bodies(
            files, lambda uri: [(_read_header(uri),)], "content binary"
        )
    return files.withColumn("text", csv_text.decode("content")).drop("content")


def _split_content(files: DataFrame, part_bytes: int) -> DataFrame:
    """Split inline `content` in a single pass, since each row already holds the whole file."""
    text = csv_text.decode("content")
    is_large = F.col("size") > part_bytes
    trimmed_text = F.regexp_replace(text, rf"\A{csv_text.BLANK_LINES}", "")
    chunks = csv_text.split_record_chunks(
        trimmed_text, max(part_bytes // _TYPICAL_LINE_BYTES, 1)
    )
    chunks = F.when(is_large, chunks).otherwise(F.array(text))
    return (
        files.withColumn(
            "header", F.when(is_large, csv_text.extract_header_record(text))
        )
        .select("*", F.posexplode_outer(chunks).alias("part", "run"))
        .withColumn("text", F.expr(r"concat_ws('\n', IF(part > 0, header, NULL), run)"))
        .fillna({"part": 0})
        .repartition(get_parallelism(files.sparkSession), "path", "part")
    )


def _read_ranges(files: DataFrame, part_bytes: int) -> DataFrame:
    is_large = F.col("size") > part_bytes
    ranges_df = files.filter(~is_large).withColumns(
        {
            "part": F.lit(0),
            "header_end": F.lit(0),
            "start": F.lit(0),
            "end": F.col("size"),
        }
    )
    if not files.filter(is_large).isEmpty():
        split_ranges_df = _record_ranges(files.filter(is_large), part_bytes)
        ranges_df = ranges_df.unionByName(split_ranges_df.select(ranges_df.columns))

    def read_part(uri, header_end, start, end):
        with file_io.open_body(uri) as source:
            yield (source.read_at(header_end, 0) + source.read_at(end - start, start),)

    input_columns = ["uri", "header_end", "start", "end"]
    parts_df = objects.expand_rows(
        objects.repartition_objects(ranges_df),
        read_part,
        input_columns,
        "content binary",
    )
    return parts_df.withColumn("text", csv_text.decode("content"))


def _record_ranges(files: DataFrame, part_bytes: int) -> DataFrame:
    """Compute byte ranges (`start`, `end`) that cover each record after the header exactly once."""
    files = objects.expand_rows(
        objects.repartition_objects(files),
        lambda uri: [(len(_read_header(uri)),)],
        ["uri"],
        "header_end long",
    )
    blocks_df = objects.expand_rows(
        objects.repartition_objects(objects.split_into_parts(files, part_bytes)),
        lambda uri, header_end, part: _scan_block(
            uri, header_end + part * part_bytes, part_bytes
        ),
        ["uri", "header_end", "part"],
        "start long, end long, opens boolean, stays_open boolean, resume long",
    )

    # Each block either resets the quote state to a fixed value, preserves it or flips it.
    file_window = Window.partitionBy("uri").orderBy("part")
    flip_count = F.count_if(F.col("opens") & ~F.col("stays_open")).over(file_window)
    reset_state = F.when(
        F.col("opens") == F.col("stays_open"), F.col("opens").cast("int")
    )
    base_state = F.last(reset_state - F.col("flips"), ignorenulls=True).over(
        file_window
    )
    ends_in_quotes = (F.coalesce(base_state, F.lit(0)) + F.col("flips")) % 2 == 1
    starts_in_quotes = F.lag("ends_open", default=False).over(file_window)
    return (
        blocks_df.withColumn("flips", flip_count)
        .withColumn("ends_open", ends_in_quotes)
        .withColumn(
            "start", F.when(starts_in_quotes, F.col("resume")).otherwise(F.col("start"))
        )
        .dropna(subset=["start"])
        .withColumn("end", F.coalesce(F.lead("start").over(file_window), "end"))
    )


def _read_header(uri: str) -> bytes:
    with file_io.open_body(uri) as source:
        head = source.read(_LOOKAHEAD_BYTES)
        while (end := _HEADER.match(head).end()) == len(head) < source.size():
            head += source.read(len(head))
    return head[:end]


def _scan_block(uri: str, offset: int, length: int):
    """Align a block to line boundaries and compute its final quote state for both starting states.

    If the block starts inside quotes, `resume` is the end offset of the record in progress.
    """
    with file_io.open_body(uri) as source:
        start = _find_line_end(source, offset)
        end = _find_line_end(source, offset + length)
        block = source.read_at(end - start, start)
    if b'"' not in block:
        yield start, end, False, True, None
        return
    quoted_block = b'"' + block
    record_match = _COMPLETE_RECORD.match(quoted_block)
    opens_quote, stays_in_quotes = (
        not _CLOSED_TEXT.fullmatch(text) for text in (block, quoted_block)
    )
    yield start, end, opens_quote, stays_in_quotes, (
        start + record_match.end() - 1 if record_match else None
    )


def _find_line_end(source: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line break at or after `offset`, or the file size."""
    size = source.size()
    for position in range(offset, size, _LOOKAHEAD_BYTES):
        if match := _LINE_BREAK.search(source.read_at(_LOOKAHEAD_BYTES, position)):
            return position + match.start()
    return size
