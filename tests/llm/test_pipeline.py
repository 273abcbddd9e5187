import hashlib
from collections import Counter

import corpus_pipeline
from cartilha.runtime import stage
from tests.llm.corpus import CLASHING_COLUMNS, with_clashing_columns


def test_each_stage_transforms_edge_case_rows(spark, docs, prose):
    passage = prose.line(60)
    original = prose.line(200)
    long_text = prose.line(30_000)
    clean = [(n, prose.line(30), f"source{n % 3}") for n in range(10, 40)]
    clean += [(None, prose.line(30), None), (1, f"{prose.line(20)}\n{passage}")]
    clean += [(4, original), (9, long_text)]
    low_quality = [(6, None), (7, ""), (8, "buy it now " * 20)]
    duplicates = [
        (2, f"{passage}\nown words"),
        (3, passage),
        (5, prose.edited(original, 1)),
        clean[0],
    ]
    df = with_clashing_columns(docs(clean + low_quality + duplicates))
    outputs = {}

    for name, transform in corpus_pipeline.STAGES:
        assert df.columns == [*docs([]).columns, *CLASHING_COLUMNS]
        df = stage(transform(spark, df, ""))
        outputs[name] = df.collect()

    filtered, line_deduped, near_deduped, mixed, encoded = (
        Counter(r.doc_id for r in rows) for rows in outputs.values()
    )
    assert filtered == Counter(row[0] for row in clean + duplicates)
    assert filtered - line_deduped == {3: 1}
    assert [(r.text, r.n_chars) for r in outputs["line_dedup"] if r.doc_id == 2] == [
        ("own words", 9)
    ]
    assert line_deduped - near_deduped == {5: 1, 10: 1}
    assert set(mixed) == set(near_deduped) and mixed[10] == max(mixed.values()) == 2
    assert all(set(row[5:]) == {"mine"} for row in outputs["source_mix"])
    assert encoded == mixed
    digests = Counter(
        hashlib.sha256(row.text.encode()).hexdigest() for row in outputs["source_mix"]
    )
    assert (
        Counter(row.decoded_sha256 for row in outputs["byte_pair_encoding"]) == digests
    )


def test_empty_corpus_produces_empty_output(spark, docs, tmp_path):
    docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded_df.columns[:2] == ["doc_id", "n_tokens"] and encoded_df.collect() == []
    )
