"""Token counts per field or section, attributed from one encoding of the whole document.

Encoding sections separately would count tokens that no model ever sees, since a token may span
a boundary. Instead, each token's character span is matched against the section spans, so the
section counts sum exactly to the document's token count.
"""

from enum import StrEnum

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.byte_pairs import ID_TYPE, Codec, Vocabulary
from cartilha.llm.columns import map_values, cache_per_worker, text_or_empty

# tiktoken stalls or overflows on longer pre-tokens, so fall back to the codec. The ids are the same.
_TIKTOKEN_CHARACTERS = 50_000
_COUNTS_SCHEMA = "array<struct<start: long, end: long, n_tokens: long, n_crossing: long, doc_tokens: long>>"


class AttributionRule(StrEnum):
    """How to attribute a token that spans multiple sections."""

    FIRST = "first"  # The section containing its first character.
    LAST = "last"  # The section containing its last character.
    MOST = "most"  # The section with the largest overlap; ties go to the earliest.


def lines() -> Column:
    """Split `text` into one section per line, keeping the trailing newlines."""
    return F.regexp_extract_all(text_or_empty(), F.lit(r"[^\n]++\n?|\n"), 0)


def fields(*columns: Column | str, separator: str = "\n") -> Column:
    """Build one section per column, appending the separator to all but the last."""
    terminated = [F.concat(column, F.lit(separator)) for column in columns[:-1]]
    return F.array(*terminated, columns[-1])


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: AttributionRule = AttributionRule.MOST,
) -> DataFrame:
    """Count tokens per section. `sections` holds the strings that make up the document, in order.

    Returns one row per section with doc_id, section (0-based), start and end (in code points),
    n_tokens, n_crossing (its tokens that overlap another section) and doc_tokens. A null section
    is treated as empty, and a document without sections gets one empty section. Rows are processed
    independently, without a shuffle, so null ids and duplicate rows need no special handling.
    """
    rule = AttributionRule(rule)
    get_mapper = cache_per_worker(docs.sparkSession, lambda: _OffsetMapper(vocabulary))

    def count_section_tokens(parts: list[bytes | None] | None) -> list[tuple]:
        texts = [(part or b"").decode(errors="replace") for part in parts or [None]]
        bounds = np.cumsum([0, *map(len, texts)])
        section_ids, crossing = assign_tokens_to_sections(
            *get_mapper().spans("".join(texts)), bounds, rule
        )
        counts = (
            np.bincount(ids, minlength=len(texts))
            for ids in (section_ids, section_ids[crossing])
        )
        columns = (column.tolist() for column in (bounds[:-1], bounds[1:], *counts))
        return [(*row, len(section_ids)) for row in zip(*columns, strict=True)]

    exploded = F.posexplode(
        map_values(count_section_tokens, _COUNTS_SCHEMA, sections.cast("array<binary>"))
    )
    counts_df = docs.select("doc_id", exploded.alias("section", "counts"))
    return counts_df.select("doc_id", "section", "counts.*")


def assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of the tokens that cross `bounds`."""
    first = bounds.searchsorted(starts, side="right") - 1
    last = bounds.searchsorted(ends, side="left") - 1
    crossing = np.flatnonzero(first != last)
    section_ids = last if rule == AttributionRule.LAST else first
    if rule == AttributionRule.MOST:
        for token in crossing:
            section_bounds = bounds[first[token] : last[token] + 2]
            section_ids[token] += np.diff(
                section_bounds.clip(starts[token], ends[token])
            ).argmax()
    return section_ids, crossing


class _OffsetMapper:
    def __init__(self, vocabulary: Vocabulary):
        self._codec = Codec(vocabulary)
        self._lengths = np.array([len(token or b"") for token in self._codec.tokens])
        self._tiktoken = tiktoken.Encoding(
            "corpus",
            pat_str=vocabulary.pattern,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets, widened to whole characters."""
        pieces = (
            [text]
            if len(text) <= _TIKTOKEN_CHARACTERS
            else self._codec.pre_tokens(text)
        )
        if max(map(len, pieces), default=0) <= _TIKTOKEN_CHARACTERS:
            ids = np.array(self._tiktoken.encode_ordinary(text), np.int64)
        else:
            ids = np.frombuffer(self._codec.encode(text), ID_TYPE)
        lengths = self._lengths[ids]
        ends = lengths.cumsum()
        char_counts = ((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80).cumsum()
        return char_counts[ends - lengths] - 1, char_counts[ends - 1]
