"""Text quality classification using an additive model over surface-level features."""

import string
import zlib
from collections import Counter
from itertools import pairwise
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm import additive_model
from cartilha.llm.additive_model import AdditiveModel, BoostingParams
from cartilha.llm.columns import map_values, text_bytes
from cartilha.llm.numbering import bounded_sample
from cartilha.runtime import scratch_scope, stage

_SYMBOLS = "#*$%&|<>=+~^_@/\\{}[]"
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (string.ascii_uppercase, string.digits, ".", ",;:", "!?", _SYMBOLS)
    ],
    np.float64,
)


class Features(NamedTuple):
    """The model's input features for one text, in feature index order."""

    words: float
    word_length: float
    words_per_line: float
    distinct_word_share: float
    distinct_pair_share: float
    top_word_share: float
    stutter_share: float
    distinct_line_share: float
    finished_line_share: float
    compressed_share: float
    byte_entropy: float
    non_ascii_share: float
    capital_share: float
    digit_share: float
    stop_share: float
    pause_share: float
    exclamation_share: float
    symbol_share: float


def measure(text: bytes) -> Features:
    """Extract features from the full text. All values are finite, even for empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    word_counts = Counter(words)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return Features(
        len(words),
        sum(map(len, words)) / n_words,
        len(words) / n_lines,
        len(word_counts) / n_words,
        len(set(pairwise(words))) / max(n_words - 1, 1),
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
        len(zlib.compress(text, 1)) / n_bytes,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        byte_freqs[128:].sum(),
        *(_BYTE_CLASSES @ byte_freqs).tolist(),
    )


def with_features(docs: DataFrame) -> DataFrame:
    """Add a `features` column. Stage the result if it is used for both training and scoring."""
    return docs.withColumn(
        "features", map_values(measure, "array<double>", text_bytes())
    )


def train(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit the model on `features_df` (doc_id, features) joined to `labels` (doc_id, quality).

    At most `sample_rows` labelled rows are sampled by hash and collected. Null ids and labels
    other than 0 and 1 are ignored, and rows are deduplicated. With no labels, the model scores
    every row 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    with scratch_scope(features_df.sparkSession):
        labelled = stage(
            features_df.select("doc_id", "features")
            .join(valid_labels, "doc_id")
            .distinct()
        )
        sample = bounded_sample(
            labelled, F.struct(*labelled.columns), labelled.count(), sample_rows
        ).toArrow()
    features = _to_feature_matrix(sample["features"].combine_chunks())
    return additive_model.fit(
        features, sample["quality"].to_numpy().astype(float), boosting
    )


def with_scores(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if score >= 0.5, else 0)."""

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(features)))

    scored = features_df.withColumn(
        "score", F.arrow_udf(score_batch, "double")("features")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(Features._fields))
