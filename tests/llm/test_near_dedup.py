import random
import string
from itertools import combinations, pairwise

import numpy as np
import pytest

from cartilha.llm import components, minhash, near_dedup, queries
from cartilha.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns, words

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, width: int) -> set[str]:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {" ".join(tokens[start : start + width]) for start in starts}


def brute_force_near_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(shingles, 2):
        sizes = sorted([len(shingles[left]), len(shingles[right])])
        if sizes[0] and 100 * sizes[0] >= 80 * sizes[1]:
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= 80 * (sum(sizes) - overlap):
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in texts
    ]


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_minhash_estimates_jaccard_similarity(prose, size):
    hasher = minhash.MinHasher(1, bands=32, band_bins=5)
    estimates = []
    for _ in range(60):
        union = prose.words(size)
        texts = (
            " ".join(subset).encode()
            for subset in (union[size // 5 :], union[: -size // 5])
        )
        left, right = (
            hasher.signature(minhash.shingle_hashes(text, 1)) for text in texts
        )
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.02)
    assert np.std(estimates) < 0.06


def test_star_edges_use_member_with_most_collisions_as_hub(spark):
    members = [(1, node, 9) for node in range(500)] + [
        (2, 7, 9),
        (2, 600, 9),
        (3, 601, 9),
    ]
    edges_df = near_dedup.star_edges(
        spark.createDataFrame(members, ["bucket", "node", "size"])
    )
    expected = [(node, 7) for node in [*range(500), 600] if node != 7]
    assert_same_rows(edges_df.select("node", "hub"), expected)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 400)), (5000, 5000)]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    edges = spark.createDataFrame(edges, ["node", "root"])
    assert_same_rows(components.merge_components(edges.limit(0), edges), expected)


def test_documents_match_brute_force(spark, medium_dir, texts):
    expected = brute_force_near_dedup(texts, 2)
    assert sum(not is_canonical for *_, is_canonical in expected) > 50
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(docs, prose):
    original = prose.line(100)
    passage = prose.line(80)
    borderline = prose.words(101)
    chain = [prose.line(100)]
    for _ in range(8):
        chain.append(prose.edited(chain[-1], 4))
    # Pairs more similar to each other than to anything else in the shared passage's LSH buckets.
    pair_bases = [f"{passage} {prose.line(25)}" for _ in range(10)]
    texts = [
        *[original] * 100,
        *(prose.edited(original, 1 + n % 9) for n in range(120)),
        *(f"{passage} {prose.line(3 + n % 40)}" for n in range(80)),
        *pair_bases,
        *(prose.edited(base, 5) for base in pair_bases),
        *chain,
        *(
            " ".join(subset)
            for subset in (borderline, borderline[:81], borderline[-80:])
        ),
    ]
    prose.chance.shuffle(texts)
    components_df = find_near_duplicate_components(
        docs(enumerate(texts)), BIGRAM_SIMILARITY
    )
    assert_same_rows(components_df, brute_force_near_dedup(dict(enumerate(texts)), 2))


def test_finds_edges_between_non_hub_nodes(docs, prose, monkeypatch):
    star_edges = near_dedup.star_edges

    def build_single_star(members_df):
        return star_edges(
            members_df.selectExpr("node", "size", "0L AS bucket").distinct()
        )

    monkeypatch.setattr(near_dedup, "star_edges", build_single_star)
    originals = [prose.line(60) for _ in range(12)]
    # A pair exactly at the similarity threshold, with bitmaps of different lengths.
    borderline = prose.words(151)
    texts = [
        "the hub",
        *originals,
        *(prose.edited(t, n % 6) for n, t in enumerate(originals)),
    ]
    texts += [" ".join(borderline), " ".join(borderline[:121])]
    components_df = find_near_duplicate_components(
        docs(enumerate(texts)), BIGRAM_SIMILARITY
    )
    assert_same_rows(components_df, brute_force_near_dedup(dict(enumerate(texts)), 2))


def test_edge_case_rows(docs, prose):
    long_text = prose.line(150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "one\t"),
        (6, "É a"),
        (7, "é a"),
    ]
    rows += [(8, "a\xa0b"), (9, "a b"), (9, "a b"), (None, "A B"), (None, "alone")]
    rows += [(11, long_text), (10, long_text + " more")]
    assert_same_rows(
        find_near_duplicate_components(with_clashing_columns(docs(rows))),
        [(n, 0, n, True) for n in (1, 2, 3)]
        + [(n, 1, n, True) for n in (4, 6, 7, 8, 9, 9, None)]
        + [(5, 1, 4, False), (None, 1, 9, False)]
        + [(10, 149_997, 10, True), (11, 149_996, 10, False)],
    )


def test_keeps_one_row_per_component_with_all_columns(docs):
    rows = [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (5, "c")]
    deduped_df = drop_near_duplicates(with_clashing_columns(docs(rows)))
    assert_same_rows(deduped_df, with_clashing_columns(docs(rows[2:])))


def test_empty_table(docs):
    assert find_near_duplicate_components(docs([])).collect() == []
