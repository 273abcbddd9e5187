import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartilha.llm import queries
from cartilha.llm.token_counts import AttributionRule, count_tokens, fields, lines
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns


def brute_force_token_counts(
    encoding, doc_id: int | None, sections: list[str], rule: AttributionRule
) -> list[tuple]:
    """Count tokens per section by mapping each token's bytes to their section and character."""
    labels = [
        (section, char_index)
        for section, text in enumerate(sections)
        for char_index, character in enumerate(text)
        for _ in character.encode()
    ]
    tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary("".join(sections)))
    counts, crossings, offset = Counter(), Counter(), 0
    for token in tokens:
        spanned = [
            section for section, _ in sorted(set(labels[offset : offset + len(token)]))
        ]
        most_common = max(spanned, key=spanned.count)
        section_by_rule = {
            "first": spanned[0],
            "last": spanned[-1],
            "most": most_common,
        }
        counts[section_by_rule[rule]] += 1
        crossings[section_by_rule[rule]] += spanned[0] != spanned[-1]
        offset += len(token)
    rows, start = [], 0
    for n, text in enumerate(sections):
        rows.append(
            (doc_id, n, start, start + len(text), counts[n], crossings[n], len(tokens))
        )
        start += len(text)
    return rows


def brute_force_line_token_counts(encoding, rows) -> list[tuple]:
    return [
        row
        for doc_id, text in rows
        for row in brute_force_token_counts(
            encoding, doc_id, re.findall(".*\n|.+", text or "") or [""], "most"
        )
    ]


def test_documents_match_brute_force(spark, medium_dir, texts, library_encoding):
    result_df = queries.line_token_counts(spark, medium_dir)
    assert_same_rows(
        result_df, brute_force_line_token_counts(library_encoding, texts.items())
    )


@pytest.mark.parametrize("rule", AttributionRule)
def test_random_splits_match_brute_force(
    spark, prose, vocabulary, library_encoding, rule
):
    text = "The international 😀 organization\n\n\nmet in 東京 yesterday."
    rows = []
    for doc_id in range(40):
        splits = sorted(prose.chance.choices(range(len(text)), k=doc_id))
        rows.append(
            (
                doc_id,
                [text[a:b] for a, b in zip([0, *splits], [*splits, None], strict=True)],
            )
        )
    docs_df = spark.createDataFrame(rows, "doc_id long, parts array<string>")
    expected = [
        row
        for n, parts in rows
        for row in brute_force_token_counts(library_encoding, n, parts, rule)
    ]
    assert sum(row[5] for row in expected) > 100
    assert_same_rows(count_tokens(docs_df, F.col("parts"), vocabulary, rule), expected)


def test_token_spanning_two_fields_follows_attribution_rule(spark, vocabulary):
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, 'Hello' AS title, string(NULL) AS lead, 'world' AS body"
    )
    sections = fields("title", "lead", "body", separator=" ")
    for rule, counts in {
        AttributionRule.FIRST: [2, 0, 0],
        AttributionRule.MOST: [1, 0, 1],
    }.items():
        result_df = count_tokens(docs_df, sections, vocabulary, rule)
        assert [row.n_tokens for row in result_df.collect()] == counts


def test_edge_case_rows(docs, prose, vocabulary, library_encoding):
    rows = [(1, None), (2, ""), (None, "\n\n"), (3, "a\r\nb\n"), (3, "a\r\nb\n")]
    rows += [(4, "\n".join(prose.line(100) for _ in range(200)))]
    result_df = count_tokens(with_clashing_columns(docs(rows)), lines(), vocabulary)
    assert_same_rows(result_df, brute_force_line_token_counts(library_encoding, rows))


def test_empty_table(docs, vocabulary):
    assert count_tokens(docs([]), lines(), vocabulary).collect() == []
