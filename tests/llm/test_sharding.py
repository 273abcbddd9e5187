import zlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartilha.llm import queries
from cartilha.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.compare import assert_same_rows, stored_rows
from tests.llm.corpus import with_clashing_columns

NUM_KEYS = 40_000


@pytest.fixture
def placed(spark):
    def map_keys_to_shards(**layouts: list[Shard]):
        columns = (
            shard_for_key(F.col("id"), layout).alias(name)
            for name, layout in layouts.items()
        )
        return spark.range(NUM_KEYS).select(*columns).toPandas()

    return map_keys_to_shards


def assert_contiguous_slots(pdf) -> None:
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_documents_satisfy_sharding_invariants(spark, medium_dir, texts):
    sharded_df = queries.document_shards(spark, medium_dir)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "key")
        for doc_id, raw in encoded.items()
    ]
    assert_same_rows(sharded_df["doc_id", "size", "text_crc32", "law"], expected)
    pdf = sharded_df.toPandas()
    assert set(pdf.shard) == set(range(16))
    assert set(pdf.grown_shard[pdf.grown_shard != pdf.shard]) == {16}
    assert_contiguous_slots(pdf)


def test_shard_sizes_are_proportional_to_weights_in_unbalanced_tree(placed):
    layout = [Shard(7, "n", "a", 1), Shard(3, "n", "a", 4), Shard(5, "n", "b", 2)]
    layout += [Shard(0, "s", "a", 3), Shard(9, "w", "a", 0)]
    pdf = placed(shard=layout, reordered=layout[::-1])
    shares = (pdf.shard.value_counts() / NUM_KEYS).to_dict()
    assert shares == pytest.approx({7: 0.1, 3: 0.4, 5: 0.2, 0: 0.3}, abs=0.01)
    assert (pdf.shard == pdf.reordered).all()


def test_rows_move_only_to_subtrees_with_increased_weight(placed):
    layout = build_uniform_layout(24)
    pdf = placed(before=layout, after=[replace(layout[0], weight=3), *layout[1:]])
    moves = set(pdf[pdf.before != pdf.after].itertuples(index=False))
    for before, after in moves:
        # Find the highest level where the paths diverge (8 shards per region, 4 per rack).
        width = next(width for width in (8, 4, 1) if before // width != after // width)
        assert after // width == 0
    assert moves and (pdf.after == 0).mean() == pytest.approx(3 / 26, abs=0.01)


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "n", "a", -1)], [Shard(0, "n", "a")] * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)


def test_edge_case_rows_are_sharded_and_written(docs, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (3, "c"),
        (3, "c"),
        (4, "x " * 500_000),
    ]
    sharded_df = assign_shards(
        with_clashing_columns(docs(rows)), build_uniform_layout(2), tie_break=["text"]
    )
    pdf = sharded_df.toPandas()
    assert_contiguous_slots(pdf)
    assert set(pdf["_cell"]) == {"mine"}
    assert (pdf.groupby("doc_id", dropna=False).shard.nunique() == 1).all()

    write_shards(sharded_df, str(tmp_path / "out"))
    stored = [
        stored_rows(path, ["doc_id", "text", "slot"])
        for path in tmp_path.glob("out/shard=*")
    ]
    assert all([row[2] for row in shard] == list(range(len(shard))) for shard in stored)
    assert_same_rows([row[:2] for shard in stored for row in shard], rows)


def test_null_ids_are_evenly_distributed_across_shard_slots(docs):
    docs_df = docs((n if n % 3 else None, f"text {n}") for n in range(3_000))
    pdf = assign_shards(docs_df, build_uniform_layout(1), tie_break=["text"]).toPandas()
    assert_contiguous_slots(pdf)
    assert pdf.doc_id.isna().groupby(pdf.slot // 500).mean().between(0.25, 0.42).all()


def test_empty_table(docs):
    assert assign_shards(docs([]), build_uniform_layout(4)).collect() == []
