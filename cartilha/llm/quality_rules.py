"""Quality rules for documents and for the hosts they come from, in built-in functions only.

A host whose documents mostly break the rules is rejected whole, since its other documents are
likely junk that the rules missed. Failure rates are first shrunk towards a beta prior that is
estimated from all hosts, so that a few bad documents do not condemn a small host.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import (
    WORD_PATTERN,
    identity,
    let,
    temp_column_name,
    text_or_empty,
    expand_struct,
    words,
)
from cartilha.runtime import stage

WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"

# Each rule is a SQL condition on the measures, true for a document that fails it.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbol_heavy": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}

# The prior counts for at least and at most this many documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class BetaPrior:
    """The failure rate expected of an unseen host, and how many documents that belief is worth."""

    mean: float
    strength: float


def extract_host(url: Column | str) -> Column:
    """The host of a URL in lower case and without `www.`; null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add these counts over each whole text. All are 0 for a null or empty one.

    n_words, word_chars   words, and the code points in them
    n_symbols             characters among `SYMBOLS`
    n_lines, n_dup_lines  lines that hold a word, and those of them that equal an earlier line
    n_repeat_words        words within any five-word window that occurs more than once
    """
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def measures(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts["words"]),
            "word_chars": F.length(F.concat_ws("", parts["words"])),
            "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOLS)),
            "n_lines": F.size(parts["lines"]),
            "n_dup_lines": _count_duplicates(parts["lines"]),
            "n_repeat_words": _count_repeated_words(parts["words"]),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return expand_struct(
        docs, let(F.struct(words().alias("words"), lines.alias("lines")), measures)
    )


def apply_quality_rules(
    measured: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Add `failed_rules`, `host_failure_rate` after shrinking, `host_rejected` and `kept`.

    A host is rejected if its shrunk rate exceeds `max_failure_rate` and also lies two posterior
    standard deviations above the corpus's rate. A row is kept if it fails no rule and its host is
    not rejected. Rows without a host are judged by the rules alone, and repeated rows count each
    time. All of `measured` is staged, so drop the texts first if they are not needed.
    """
    name = temp_column_name(measured, "host")
    verdict = temp_column_name(measured, "verdict")
    failures = F.array(*(F.when(F.expr(rule), label) for label, rule in rules.items()))
    added = {
        name: _as_text(host),
        "failed_rules": F.array_compact(failures.cast("array<string>")),
    }
    rows = stage(measured.withColumns(added))
    fails = F.size("failed_rules") > 0
    hosts = stage(
        rows.filter(F.isnotnull(name))
        .groupBy(name)
        .agg(F.count(name).alias("documents"), F.count_if(fails).alias("failures"))
    )

    prior = fit_prior(hosts)
    evidence = F.col("documents") + prior.strength
    rate = (F.col("failures") + prior.mean * prior.strength) / evidence
    doubt = 2 * F.sqrt(rate * (1 - rate) / (evidence + 1))
    bad = (rate > max_failure_rate) & (rate - doubt > prior.mean)
    verdicts = hosts.select(
        name, F.struct(rate.alias("rate"), bad.alias("bad")).alias(verdict)
    )

    rejected = F.coalesce(F.col(verdict)["bad"], F.lit(False))
    outcome = {
        "host_failure_rate": F.col(verdict)["rate"],
        "host_rejected": rejected,
        "kept": ~fails & ~rejected,
    }
    return rows.join(verdicts, name, "left").withColumns(outcome).drop(name, verdict)


def drop_rejected(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """The rows that `judge` keeps, unchanged."""
    name = temp_column_name(docs, "key")
    key = identity(_as_text(host))
    measured = with_text_metrics(
        docs.select(key.alias(name), _as_text(host).alias("host"), "text")
    )
    rejected = apply_quality_rules(
        measured.drop("text"), "host", rules, max_failure_rate
    ).filter("NOT kept")
    # Rejected ids grow with the corpus, so they are not broadcast at any size.
    rejected = rejected.select(name).hint("merge")
    return docs.withColumn(name, key).join(rejected, name, "left_anti").drop(name)


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Match the moments of a beta-binomial to `documents` and `failures` (Kleinman, 1973).

    The less the hosts differ beyond what chance explains, the stronger the prior.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    count, total, failed, squares, weighted = hosts.agg(
        F.count(size),
        F.sum(size),
        F.sum(failures),
        F.sum(size**2),
        F.sum(failures**2 / size),
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    if not count:
        return BetaPrior(0.0, strongest)
    mean = failed / total
    variance = mean * (1 - mean)
    excess = weighted - total * mean**2 - variance * (count - 1)
    capacity = variance * (total - squares / total - (count - 1))
    if excess <= 0 or capacity <= 0:
        return BetaPrior(mean, strongest)
    return BetaPrior(
        mean, min(max(round(capacity / excess - 1, 6), weakest), strongest)
    )


def _count_repeated_words(all_words: Column) -> Column:
    def window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(all_words[start + step] for step in range(WINDOW_WORDS))
        )

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda text, at: F.struct(text.alias("text"), at.alias("at"))
        )
        # Most texts repeat no window, and are spared the sort.
        starts = let(F.sort_array(placed), _repeated_ngram_starts)
        return F.when(
            _count_duplicates(windows) > 0, let(starts, _count_covered_words)
        ).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - WINDOW_WORDS), window
    )
    return F.when(F.size(all_words) > WINDOW_WORDS, let(windows, count)).otherwise(0)


def _repeated_ngram_starts(ordered: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        before, after = (F.get(ordered, place + step)["text"] for step in (-1, 1))
        return (window["text"] == before) | (window["text"] == after)

    return F.sort_array(F.filter(ordered, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    def newly_covered(start: Column, place: Column) -> Column:
        return F.least(start - F.get(starts, place - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(F.transform(starts, newly_covered), F.lit(0), lambda a, b: a + b)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _as_text(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("string")
