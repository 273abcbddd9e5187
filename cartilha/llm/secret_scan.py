"""Secret detection using known patterns and randomness tests on long strings.

Long words and identifiers can pass the tests by chance, and shorter ones do so more often. To
estimate false positives, each candidate gets a decoy of equal length, built by concatenating nearby
words (the target-decoy method of Elias and Gygi, 2007). Each length band then uses the most
permissive threshold at which the corpus-wide decoy pass rate meets the target false discovery rate.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm import randomness
from cartilha.llm.columns import map_values, text_bytes
from cartilha.runtime import stage

# Known patterns in reporting order, each with the minimum length of the captured secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)"
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

_CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_-]{20,}")
_DECOY_WORD_PATTERN = re.compile(
    "(?<=[^A-Za-z0-9+/_=-])[A-Za-z0-9_-]{1,15}(?=[^A-Za-z0-9+/_-])"
)

# The orderliness score (`order`) is ceil(-4 * log10(p)) for the combined p-value. Strings with
# p < 0.001 are never treated as random, regardless of the decoys.
_MAX_ORDER = 12

_SPAN_FIELDS = "kind: string, start: int, end: int"
_FINDINGS_SCHEMA = f"known array<struct<{_SPAN_FIELDS}>>, tested array<struct<{_SPAN_FIELDS}, order: int, decoy_order: int>>"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, with_names: bool = False
) -> DataFrame:
    """Return doc_id, `known_spans` and `spans` (known plus random strings) for each input row.

    Each span has a kind, a start and an exclusive end, in code points. It covers only the secret
    or, if `with_names` is set, the whole assignment including the key name. Spans are sorted by
    start, then by kind in `PATTERNS` order; spans of different kinds may overlap. Random strings
    not fully covered by known spans have the kind `random_<encoding>`. Null or empty text has no
    spans. Rows with null ids and duplicate rows are scanned and counted like any other.
    """
    findings = map_values(
        lambda text: _scan(text, with_names), _FINDINGS_SCHEMA, text_bytes()
    )
    scanned = stage(
        docs.select("doc_id", findings.alias("found")).select("doc_id", "found.*")
    )

    # Safe to collect: at most 64 bands, 14 scores and 15 decoy scores, regardless of corpus size.
    candidates = scanned.select(F.explode("tested").alias("span"))
    counts = candidates.groupBy(
        _length_band(F.col("span")), "span.order", "span.decoy_order"
    ).count()
    thresholds = compute_fdr_thresholds(counts.collect(), false_discovery_rate)
    threshold_by_band = F.lit([thresholds.get(band, -1) for band in range(64)])

    passed = F.filter(
        "tested", lambda span: span["order"] <= threshold_by_band[_length_band(span)]
    )
    random_spans = F.transform(
        passed, lambda span: span.dropFields("order", "decoy_order")
    )
    return scanned.select(
        "doc_id",
        _sort_by_start(F.col("known")).alias("known_spans"),
        _sort_by_start(F.concat("known", random_spans)).alias("spans"),
    )


def compute_fdr_thresholds(
    counts: Iterable[tuple[int, int, int | None, int]], false_discovery_rate: float
) -> dict[int, int]:
    """Return the highest orderliness score that meets the false discovery rate in each band.

    `counts` contains (band, score, decoy score or None, count) tuples. Bands with no qualifying
    score are omitted.
    """
    targets = defaultdict(Counter)
    decoys = defaultdict(Counter)
    for band, score, decoy_score, count in counts:
        targets[band][score] += count
        if decoy_score is not None:
            decoys[band][decoy_score] += count

    thresholds = {}
    for band, score_counts in targets.items():
        targets_per_decoy = score_counts.total() / max(decoys[band].total(), 1)
        discoveries = false_discoveries = 0
        for score in range(_MAX_ORDER + 1):
            discoveries += score_counts[score]
            false_discoveries += targets_per_decoy * decoys[band][score]
            if discoveries and false_discoveries <= false_discovery_rate * discoveries:
                thresholds[band] = score
    return thresholds


def _scan(raw: bytes, with_names: bool) -> tuple[list[tuple], list[tuple]]:
    text = raw.decode(errors="replace")
    known_spans = [
        (kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end in known_spans:
        covered[start:end] = b"\1" * (end - start)

    candidates = []
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if not all(covered[start:end]):
            encoding, p_values = randomness.run_randomness_tests(match[0])
            decoy = _build_decoy(text, start, end)
            decoy_score = (
                _orderliness_score(randomness.run_randomness_tests(decoy)[1])
                if decoy
                else None
            )
            candidates.append(
                (
                    f"random_{encoding}",
                    start,
                    end,
                    _orderliness_score(p_values),
                    decoy_score,
                )
            )
    return known_spans, candidates


def _build_decoy(text: str, start: int, end: int) -> str | None:
    """Concatenate nearby short words to the candidate's length, or return None if too few exist."""
    length = end - start
    joined = "".join(
        _DECOY_WORD_PATTERN.findall(text, max(start - 3 * length, 0), end + 3 * length)
    )
    return joined[:length] if len(joined) >= length else None


def _orderliness_score(p_values: randomness.RandomnessPValues) -> int:
    return min(
        math.ceil(-4 * math.log10(max(p_values.combined, 1e-300))), _MAX_ORDER + 1
    )


def _length_band(span: Column) -> Column:
    """Bucket the span length on a log scale, with two bands per doubling."""
    return F.floor(2 * F.log2(span["end"] - span["start"])).cast("int")


def _sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable, so ties stay in detection order."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])
