"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest span starting at a given line that meets the run threshold. Its minimum
line hash is a fingerprint, so all copies of a run have a fingerprint at the same offset. Positions
are joined on fingerprint, and those with a match are extended in both directions. Identical spans
are grouped and matched to their earliest occurrence, so even a very common run costs one row per
copy and needs no pairwise comparison. Overlapping matches are then merged into runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartilha.llm.columns import (
    WORD_PATTERN,
    identity,
    let,
    map_values,
    temp_column_name,
    text_bytes,
)
from cartilha.runtime import stage, stage_result

_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: binary, place: int, "
    "hashes: array<binary>, words: array<int>, lines: array<int>>>"
)


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size of a run of consecutive lines: either `lines` lines or `words` words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("A run has at least one line and one word")


def remove_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove runs from `text` that occur earlier in the same document or in an earlier one.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines
    are ignored when matching and removed only inside a removed run. The first occurrence of a
    line is always kept, and no rows are dropped. Null text and text without repeated runs are
    unchanged; fully duplicated text becomes empty. Duplicate rows count as one document and get
    the same result.

    Adds `removed_runs`: each run's first_line and last_line (zero-based, in the original text),
    and the source_id and source_line where the start of the run first occurred.
    """
    return _strip_repeated_runs(docs, threshold, "removed_runs")


def drop_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Like `remove_repeated_runs`, but act as a filter that preserves the input columns.

    Documents that lose all their words are dropped. `n_chars`, if present, is recomputed for the
    other modified documents.
    """
    runs_col = temp_column_name(docs, "removed")
    is_unchanged = F.size(runs_col) == 0
    deduped = _strip_repeated_runs(docs, threshold, runs_col).filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return deduped.drop(runs_col)


def winnow(
    hashes: list[bytes], word_counts: list[int], threshold: RunThreshold
) -> list[int]:
    """Return the indices of the window minima, breaking ties with the rightmost hash."""
    min_indices, end, window_words = set(), 0, 0
    for start in range(len(hashes)):
        while end - start < threshold.lines and window_words < threshold.words:
            if end == len(hashes):
                return sorted(min_indices)
            window_words += word_counts[end]
            end += 1
        min_indices.add(min(reversed(range(start, end)), key=hashes.__getitem__))
        window_words -= word_counts[start]
    return sorted(min_indices)


def _strip_repeated_runs(
    docs: DataFrame, threshold: RunThreshold, output_col: str
) -> DataFrame:
    key_col = temp_column_name(docs, "key")
    runs_col = temp_column_name(docs, "found")
    runs = stage_result(
        docs.sparkSession,
        lambda: _merge_matches_into_runs(_find_matches(docs, threshold)),
    )
    # Force a sort-merge join: the runs table grows with the corpus, so it is never broadcast.
    docs = docs.withColumn(key_col, identity()).join(
        runs.toDF(key_col, runs_col).hint("merge"), key_col, "left"
    )
    text = F.when(F.isnull(runs_col), F.col("text")).otherwise(
        _text_without_runs(F.col(runs_col))
    )
    new_columns = {"text": text, output_col: F.coalesce(runs_col, F.array())}
    return docs.withColumns(new_columns).drop(key_col, runs_col)


def _compute_fingerprints(text: bytes, threshold: RunThreshold) -> list[tuple]:
    """Return each fingerprint with the lines within one window of it and its offset among them."""
    lines = [line.strip() for line in text.split(b"\n")]
    line_numbers = [i for i, line in enumerate(lines) if line]
    hashes = [xxh3_128_digest(lines[i]) for i in line_numbers]
    word_counts = [len(lines[i].split(maxsplit=threshold.words)) for i in line_numbers]
    fingerprints = []
    for index in winnow(hashes, word_counts, threshold):
        span = slice(max(index - threshold.lines + 1, 0), index + threshold.lines)
        fingerprints.append(
            (
                hashes[index],
                index - span.start,
                hashes[span],
                word_counts[span],
                line_numbers[span],
            )
        )
    return fingerprints


def _find_matches(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return duplicate line spans, each with the position of its first occurrence."""
    fingerprints = map_values(
        lambda text: _compute_fingerprints(text, threshold),
        _FINGERPRINTS_SCHEMA,
        text_bytes(),
    )
    positions = docs.select(identity().alias("key"), fingerprints.alias("selected"))
    positions = stage(
        positions.select("key", F.inline_outer("selected")).dropna(subset="place")
    )
    duplicates = stage(positions.groupBy("fingerprint").count().filter("count > 1"))
    spans = stage(
        _extend_fingerprints(
            positions.join(duplicates, "fingerprint", "left_semi"), threshold
        )
    )

    position = F.struct("key", "first_line")
    first_occurrences = spans.groupBy("content").agg(
        F.min(position).alias("origin"), F.count("key").alias("count")
    )
    first_occurrences = stage(first_occurrences.filter("count > 1").drop("count"))
    return (
        spans.join(first_occurrences, "content")
        .filter(position > F.col("origin"))
        .drop("content")
    )


def _extend_fingerprints(positions: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Enumerate all runs of at most `threshold.lines` lines that contain each fingerprint."""
    first, last = F.col("first"), F.col("last")
    max_last = F.least(first + threshold.lines, F.size("lines")) - 1
    line_count = last - first + 1
    word_count = F.aggregate(
        F.slice("words", first + 1, line_count), F.lit(0), lambda acc, x: acc + x
    )
    return (
        positions.withColumn("first", F.explode(F.sequence(F.lit(0), "place")))
        .withColumn("last", F.explode(F.sequence("place", max_last)))
        .filter((line_count == threshold.lines) | (word_count >= threshold.words))
        .select(
            "key",
            F.slice("hashes", first + 1, line_count).alias("content"),
            F.col("lines")[first].alias("first_line"),
            F.col("lines")[last].alias("last_line"),
        )
    )


def _merge_matches_into_runs(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into maximal runs."""
    doc_window = Window.partitionBy("key").orderBy("first_line", "last_line", "origin")
    prev_end = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("first_line") > prev_end + 1, F.lit(True))
    run = F.struct(
        "head.first_line",
        "last_line",
        F.col("head.origin.key.doc_id").alias("source_id"),
        F.col("head.origin.first_line").alias("source_line"),
    )
    return (
        matches.withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("key", "run")
        .agg(
            F.min(F.struct("first_line", "origin")).alias("head"),
            F.max("last_line").alias("last_line"),
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )


def _text_without_runs(runs: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(runs, lambda run: F.sequence(run.first_line, run.last_line))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split("text", "\n"), join_remaining_lines)
