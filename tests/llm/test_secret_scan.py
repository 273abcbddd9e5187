"""All keys and passwords in this file are fake test data."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from cartilha.llm import queries
from cartilha.llm.randomness import run_randomness_tests
from cartilha.llm.secret_scan import find_secrets, compute_fdr_thresholds
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns

BASE62 = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def brute_force(text: str | None, with_names: bool = True) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_documents_match_brute_force_and_prose_is_not_flagged(spark, medium_dir, texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = brute_force(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert sum(map(len, map(brute_force, texts.values()))) > 10
    assert_same_rows(
        queries.secret_spans(spark, medium_dir),
        map(build_expected_row, texts, texts.values()),
    )


@pytest.mark.parametrize(
    ("encoding", "alphabet"),
    [
        ("hex", "0123456789ABCDEF"),
        ("base32", string.ascii_uppercase + "234567"),
        ("base62", BASE62),
        ("base64", BASE62 + "-_"),
    ],
)
def test_random_strings_pass_randomness_tests(encoding, alphabet):
    rng = random.Random(0)
    assert run_randomness_tests("".join(rng.choices(alphabet, k=400)))[0] == encoding
    for size in (32, 200):
        results = [
            run_randomness_tests("".join(rng.choices(alphabet, k=size)))[1]
            for _ in range(500)
        ]
        assert np.mean([p_values.combined > 0.001 for p_values in results]) > 0.98


def test_each_randomness_test_detects_its_target_pattern():
    assert run_randomness_tests("a1Z" * 12)[1].symbols < 1e-6
    assert run_randomness_tests("thequickbrownfxjmpsvlazydg")[1].classes < 1e-6
    alternating = run_randomness_tests("0f1e2d3c4b5a6978" * 2)[1]
    ascending = run_randomness_tests(BASE62)[1]
    assert alternating.symbols > 0.9 and alternating.runs < 1e-6
    assert ascending.symbols > 0.9 and ascending.serial < 1e-6


def test_fdr_thresholds_are_calibrated_on_decoys_per_length():
    short = [(8, 2, 13, 100), (8, 9, 9, 50), (8, 13, 13, 1000)]
    long = [(12, 9, 13, 50), (12, 11, None, 1)]
    indistinguishable = [(9, 3, 3, 40)]
    assert compute_fdr_thresholds(short + long + indistinguishable, 0.05) == {
        8: 8,
        12: 12,
    }


def test_detects_unlabelled_keys_among_long_words(docs, prose):
    keys = ["".join(prose.chance.choices(BASE62, k=24 + n % 30)) for n in range(100)]
    long_words = [
        "".join(prose.words(4 + n % 5)).replace("é", "e").capitalize()
        for n in range(300)
    ]
    rows = [
        (n, f"😀 {token} {prose.line(40)}") for n, token in enumerate(keys + long_words)
    ]
    detected = {
        row.doc_id: row.spans for row in find_secrets(docs(rows)).collect() if row.spans
    }
    assert len(detected) >= 97 and max(detected) < len(keys)
    assert all(
        spans == [("random_base62", 2, 2 + len(keys[n]))]
        for n, spans in detected.items()
    )


@pytest.mark.parametrize("with_names", [False, True])
def test_edge_case_rows(docs, prose, with_names):
    digest = hashlib.sha1(b"made up").hexdigest()
    texts = [
        None,
        "",
        f"😀 \"ToKen\" : '{digest}'",
        "secret: token = abcdefg",
        "toKen=abcdefg",
    ]
    texts += [
        "AKIA" + "X" * 15,
        "AKIA" + "X" * 16,
        "passwd=12345 apikey:123456",
        digest[:23],
    ]
    texts += [f"{prose.line(100_000)} password=not-a-real-one", "ab" * 200_000]
    rows = [*enumerate(texts), (None, digest), (2, texts[2])]
    results = find_secrets(
        with_clashing_columns(docs(rows)), with_names=with_names
    ).collect()
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.known_spans))) for row in results],
        [(doc_id, brute_force(text, with_names)) for doc_id, text in rows],
    )
    assert all(set(row.known_spans) <= set(row.spans) for row in results)


def test_empty_table(docs):
    assert find_secrets(docs([])).collect() == []
