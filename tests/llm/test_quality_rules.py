from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cartilha.llm import queries
from cartilha.llm.quality_rules import (
    extract_host,
    drop_rejected,
    fit_prior,
    apply_quality_rules,
    with_text_metrics,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns, words

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    covered = {
        n + i for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for i in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_brute_force_and_high_quality_documents_pass(
    spark, medium_dir, texts
):
    result_df = queries.host_quality_rules(spark, medium_dir)
    expected = [
        (doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        for doc_id, counts in zip(texts, map(brute_force, texts.values()), strict=True)
    ]
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )
    pdf = result_df.toPandas()
    assert not (pdf.base_failed & pdf.kept).any()
    kept_by_label = (
        pdf.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
        .groupby("quality")
        .kept
    )
    assert kept_by_label.mean()[1] > 0.9 and kept_by_label.mean()[0] < 0.15


def test_text_metrics_handle_edge_cases_without_python_udfs(spark, docs, prose, capsys):
    texts = [
        None,
        "",
        " \n\n \n",
        "a a a a a",
        "a a a a a a",
        "😀\xa0é\x0bb\x1cc d",
        "a\r\na\na",
    ]
    texts += [
        " ".join(prose.chance.choices(["a", "b", "#\n", "ab"], k=n)) for n in range(80)
    ]
    texts += [" ".join([prose.line(40_000)] * 2)]
    metrics_df = with_text_metrics(with_clashing_columns(docs(enumerate(texts))))
    expected = [(n, *brute_force(text)) for n, text in enumerate(texts)]
    assert_same_rows(metrics_df.select("doc_id", *METRIC_COLUMNS), expected)
    metrics_df.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_rejects_host_with_high_failure_rate_unless_sample_is_small(docs, prose):
    host_stats = {f"good{n}": (n % 8, 40) for n in range(30)}
    host_stats |= {"farm": (36, 40), "small": (2, 3), None: (39, 40)}
    rows = [
        (n, "junk" if n < failures else prose.line(20), host)
        for host, (failures, size) in host_stats.items()
        for n in range(size)
    ]
    result_df = apply_quality_rules(with_text_metrics(docs(rows)))
    valid_pdf = result_df.where("size(failed_rules) = 0").toPandas()
    assert set(valid_pdf.source[~valid_pdf.kept]) == {"farm"}
    assert "farm" not in set(valid_pdf.source[valid_pdf.kept])
    rates = valid_pdf.groupby("source").host_failure_rate.first()
    assert 0.5 < rates["farm"] < 0.9 and rates["small"] < 0.5 and rates["good0"] > 0


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    hosts = pd.DataFrame(
        {"documents": sizes, "failures": rng.binomial(sizes, rng.beta(4, 16, 4000))}
    )
    prior = fit_prior(spark.createDataFrame(hosts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_extracts_normalized_host(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://blog.example.org./",
        "no url",
        None,
    ]
    hosts_df = spark.createDataFrame(urls, "string").select(extract_host("value"))
    assert [row[0] for row in hosts_df.collect()] == [
        "example.org",
        "blog.example.org",
        None,
        None,
    ]


def test_edge_case_rows(docs, prose):
    good = [
        (1, prose.line(12), None),
        (None, prose.line(12)),
        *[(2, prose.line(12))] * 2,
    ]
    bad = [
        (2, "short"),
        (None, None),
        (3, ""),
        (4, "buy it now " * 9),
        (5, " | ".join("abcdefgh")),
    ]
    filtered_df = drop_rejected(with_clashing_columns(docs(good + bad)))
    assert_same_rows(filtered_df, with_clashing_columns(docs(good)))


def test_empty_table(docs):
    assert apply_quality_rules(with_text_metrics(docs([]))).collect() == []
