import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartilha.llm import mixing, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns, words


def brute_force_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2.0 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        for name, target in (capped or shares).items():
            targets[name], budget = target, budget - target
            del weights[name]
    return targets


def assert_meets_targets(usage: list) -> None:
    sizes, sampled = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    targets = brute_force_targets(sizes)
    for row in usage:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled[row.source] - row.target) <= 0.5


def test_documents_meet_source_targets(spark, medium_dir, texts):
    usage = queries.source_mix(spark, medium_dir).collect()
    assert_same_rows(
        [row[:2] for row in usage], [(n, len(words(t))) for n, t in texts.items()]
    )
    assert_meets_targets(usage)


def test_golden_ratio_step_is_coprime_and_has_low_discrepancy():
    for total in (1, 2, 30, 1000, 4096, 30_030, 123_456):
        step = mixing.find_golden_ratio_step(total)
        assert math.gcd(step, total) == 1
        in_range = np.arange(total) * step % total < total // 3
        assert (
            abs(in_range.cumsum() - np.arange(1, total + 1) * in_range.mean()).max() < 5
        )


def test_blocks_are_full_evenly_interleaved_and_independent_of_partitioning(
    spark, docs
):
    docs_df = docs((n, "word " * (1 + n % 90), "aabc"[n % 4]) for n in range(400))
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 3.0)], "source string, weight double"
    )
    mix = mixing.plan_mix(docs_df, weights_df, volume=0.5, block_words=16)
    pieces = mix.pieces.selectExpr(
        "*", "origin.source", "end - start AS words"
    ).toPandas()

    blocks = pieces.groupby("slot").agg(
        words=("words", "sum"), source=("source", "first")
    )
    assert blocks.index.tolist() == list(range(len(blocks)))
    assert (blocks.words != 16).sum() <= 2 and set(blocks.source) == {"a", "b"}
    assert abs((blocks.source == "b").cumsum() - 0.75 * (blocks.index + 1)).max() < 4
    ordered = pieces.sort_values(["slot", "offset"])
    assert (
        ordered.groupby("slot").words.cumsum() - ordered.words == ordered.offset
    ).all()
    b_pieces = ordered[ordered.source == "b"]
    assert b_pieces.epoch.is_monotonic_increasing and set(b_pieces.epoch) == {0, 1}

    repartitioned = mixing.plan_mix(
        docs_df.repartition(5), weights_df, volume=0.5, block_words=16
    )
    assert_same_rows(repartitioned.pieces, mix.pieces)


def test_mix_texts_fill_blocks_and_reconstruct_documents(spark, docs, prose):
    rows = [
        (n, f" {prose.line(n)}\n\t{prose.line(3)} ", "ab"[n % 2]) for n in range(1, 40)
    ]
    rows += [(None, prose.line(5_000), None)]
    docs_df = with_clashing_columns(
        docs([*rows, rows[0], (50, None, "a"), (51, " ", "b")])
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1), (None, 1)], "source string, weight int"
    )
    mix = mixing.plan_mix(docs_df, weights_df, volume=2, block_words=16)

    rebuilt, sizes = defaultdict(str), Counter()
    for piece in mix.texts(docs_df).orderBy("slot", "offset").collect():
        rebuilt[piece.doc_id, piece.source, piece.epoch] += piece.text
        assert piece.offset == sizes[piece.slot]
        sizes[piece.slot] += len(words(piece.text))
    assert rebuilt == {
        (n, source, epoch): text for n, text, source in rows for epoch in (0, 1)
    }
    assert [*sizes] == [*range(len(sizes))] and sum(
        size != 16 for size in sizes.values()
    ) <= 3


def test_edge_case_rows(docs, prose):
    rows = [
        (1, None, "Z"),
        (2, "", "Z"),
        (3, "a b", "a"),
        (3, "a b", "a"),
        (None, "c d e", "é"),
    ]
    rows += [(4, prose.line(100_000), None), (5, "f", "B")]
    docs_df = with_clashing_columns(docs(rows))
    mix = queries.plan_standard_mix(docs_df)
    usage = mix.usage().collect()
    assert len(usage) == 6
    assert_meets_targets(usage)
    # The second epoch covers just under half of the long document.
    expected = [rows[2], rows[4], rows[6]] * 2 + [rows[5]]
    assert_same_rows(mix.resample(docs_df), with_clashing_columns(docs(expected)))


def test_empty_table(docs):
    mix = queries.plan_standard_mix(docs([]))
    assert mix.usage().collect() == mix.texts(docs([])).collect() == []
