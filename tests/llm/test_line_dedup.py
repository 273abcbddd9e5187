import random

import pytest

from cartilha.llm import queries
from cartilha.llm.line_dedup import (
    RunThreshold,
    drop_repeated_runs,
    remove_repeated_runs,
    winnow,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns, words


def brute_force_line_dedup(
    texts: dict[int, str], threshold: RunThreshold
) -> list[tuple]:
    """Remove repeated runs of lines that meet the threshold, using a trie of all runs seen."""
    trie, cleaned = {}, []
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        non_blank = [
            (n, len(words(line))) for n, line in enumerate(lines) if words(line)
        ]
        removed = set()
        for start, (first, _) in enumerate(non_blank):
            node, n_words, last = trie, 0, -1
            for length, (line_index, size) in enumerate(non_blank[start:], 1):
                line, n_words = lines[line_index].strip(" \t\r"), n_words + size
                if line in node and (
                    length >= threshold.lines or n_words >= threshold.words
                ):
                    last = line_index
                node = node.setdefault(line, {})
            removed.update(range(first, last + 1))
        cleaned.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
            )
        )
    return cleaned


def test_winnow_covers_every_window_at_expected_density():
    rng = random.Random(0)
    hashes = [rng.randbytes(8) for _ in range(5000)]
    selected = set(winnow(hashes, [1] * 5000, RunThreshold(lines=9)))
    assert all(
        selected.intersection(range(start, start + 9)) for start in range(5000 - 8)
    )
    assert len(selected) / 5000 == pytest.approx(2 / (9 + 1), abs=0.02)


def test_documents_match_brute_force(spark, medium_dir, texts):
    expected = brute_force_line_dedup(texts, RunThreshold())
    assert 50 < sum(text != texts[doc_id] for doc_id, text in expected) < len(texts) / 2
    assert_same_rows(
        queries.deduplicated_lines(spark, medium_dir)["doc_id", "text"], expected
    )


@pytest.mark.parametrize("shortest", [RunThreshold(3, 50), RunThreshold(5, 60)])
def test_runs_of_frequent_lines_match_brute_force(docs, prose, shortest):
    pool = [prose.line(size) for size in (1, 2, 3, 4, 5, 8, 20, 30, 49, 70)]
    pool += ["", "  ", f" {pool[0]}\r"]
    texts = {n: "\n".join(prose.chance.choices(pool, k=n % 17)) for n in range(200)}
    cleaned_df = remove_repeated_runs(docs(reversed(texts.items())), shortest)
    assert_same_rows(
        cleaned_df["doc_id", "text"], brute_force_line_dedup(texts, shortest)
    )


def test_run_extends_in_both_directions_and_records_its_source(docs):
    rows = [(1, "a\nb\nc\nd\ne\nf\ng"), (2, "x\ny\nb\nc\n\nd\ne\nf\nz\na\nb")]
    first, second = remove_repeated_runs(docs(rows)).orderBy("doc_id").collect()
    assert (first.text, first.removed_runs) == (rows[0][1], [])
    assert (second.text, second.removed_runs) == ("x\ny\nz\na\nb", [(2, 7, 1, 1)])


def test_edge_case_rows(docs, prose):
    passage = prose.line(50)
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (4, passage),
        (None, f"own\n{passage}"),
    ]
    rows += [(5, "again\n" * 30_000 + "end")]
    expected = [*rows[:4], (None, "own"), (5, "again\nend")]
    deduped_df = drop_repeated_runs(with_clashing_columns(docs(rows)))
    assert_same_rows(deduped_df, with_clashing_columns(docs(expected)))


def test_empty_table(docs):
    assert remove_repeated_runs(docs([])).collect() == []
