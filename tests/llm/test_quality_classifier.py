import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from cartilha.llm import additive_model, queries
from cartilha.llm.additive_model import BoostingParams
from cartilha.llm.quality_classifier import measure, train, with_features, with_scores
from tests.llm.corpus import with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, medium_dir) -> pd.DataFrame:
    return queries.quality_scores(spark, medium_dir).orderBy("doc_id").toPandas()


def test_held_out_accuracy(scores, medium_dir, texts):
    assert scores.doc_id.tolist() == sorted(texts)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    recall_by_label = (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    )
    assert recall_by_label[1] >= 0.95 and recall_by_label[0] >= 0.85


def test_held_out_labels_do_not_affect_scores(spark, scores, medium_dir, tmp_path):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    labels.loc[labels.doc_id.isin(scores.doc_id[scores.held_out]), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    rescored = queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert rescored.score.tolist() == scores.score.tolist()


def test_feature_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).standard_normal((6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(pairs: int) -> tuple[float, tuple]:
        model = additive_model.fit(
            features[:4000], labels[:4000], BoostingParams(pairs=pairs)
        )
        accuracy = np.mean((model.probability(features[4000:]) >= 0.5) == labels[4000:])
        return accuracy, model.terms[-1].features

    accuracy, pair = fit_and_evaluate(pairs=1)
    assert accuracy > 0.95 and pair == (1, 3)
    assert fit_and_evaluate(pairs=0)[0] < 0.6


def test_model_fits_non_monotonic_shape_function():
    features = np.linspace(0, 1, 3000)[:, None]
    model = additive_model.fit(
        features, (abs(features[:, 0] - 0.5) < 0.2).astype(float)
    )
    low, middle, high = model.probability(np.array([[-5.0], [0.5], [5.0]]))
    assert max(low, high) < 0.1 and middle > 0.9


def test_extracts_features_from_short_text():
    features = measure(b"Go go go now.\nGo go go now.\n#1")
    assert (features.words, features.distinct_word_share) == (9, 4 / 9)
    assert (features.stutter_share, features.finished_line_share) == (2 / 9, 2 / 3)
    assert (features.capital_share, features.symbol_share) == (2 / 30, 1 / 30)


def test_training_sample_size_is_capped(spark, docs, monkeypatch):
    monkeypatch.setattr(additive_model, "fit", lambda rows, *_: len(rows))
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(300)], LABELS_SCHEMA)
    assert (
        train(
            with_features(docs((n, "a") for n in range(300))), labels_df, sample_rows=40
        )
        == 40
    )


def test_edge_case_rows(spark, docs, prose):
    rows = [(n, prose.line(40) if n % 2 else "$$$ " * 40) for n in range(40)]
    rows += [(50, None), (51, ""), (None, "a"), rows[1], (52, prose.line(200_000))]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (50, None),
        (51, 7),
        (None, 0),
        (99, 0),
    ]
    features_df = with_features(with_clashing_columns(docs(rows)))
    scored = with_scores(
        features_df, train(features_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    ).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    assert [by_id[n].predicted for n in range(40)] == [0, 1] * 20
    assert by_id[50].score == by_id[51].score


def test_empty_table_and_labels(spark, docs):
    model = train(with_features(docs([])), spark.createDataFrame([], LABELS_SCHEMA))
    assert with_scores(with_features(docs([])), model).collect() == []
    assert with_scores(with_features(docs([(1, "a")])), model).first()[-2:] == (0.5, 1)
