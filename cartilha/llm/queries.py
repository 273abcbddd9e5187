"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import (
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    token_counts,
    tokenizing,
)
from cartilha.llm.byte_pairs import Vocabulary
from cartilha.llm.columns import text_bytes
from cartilha.runtime import stage

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 16


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking texts that share 80% of their two-word shingles."""
    similarity = near_dedup.SimilarityConfig(shingle_words=2, percent=80)
    return near_dedup.find_near_duplicate_components(load(spark, data_dir), similarity)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three lines or fifty words that duplicate an earlier occurrence."""
    docs = line_dedup.remove_repeated_runs(
        load(spark, data_dir).select("doc_id", "text")
    )
    n_removed_lines = F.aggregate(
        "removed_runs",
        F.lit(0),
        lambda acc, run: acc + run.last_line - run.first_line + 1,
    )
    return docs.withColumn("n_removed_lines", n_removed_lines.cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = load(spark, data_dir)
    features_df = stage(
        quality_classifier.with_features(docs).select("doc_id", "features")
    )
    model = quality_classifier.train(
        features_df, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality_classifier.with_scores(features_df, model).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        "predicted",
    )


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(load(spark, data_dir)).drop("token_ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's packed token ids, token count and digests for round-trip verification."""
    return tokenizing.round_trip(docs, Vocabulary.load(VOCABULARY)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a mix of 150% of the corpus, capped at two epochs."""
    return plan_standard_mix(load(spark, data_dir)).usage()


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, volume=1.5, max_epochs=2)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line. A token spanning lines is assigned to the line it overlaps most."""
    docs = load(spark, data_dir)
    vocabulary = Vocabulary.load(VOCABULARY)
    return token_counts.count_tokens(docs, token_counts.lines(), vocabulary)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards by id, and report each one's shard after scaling to 17.

    The 16 shards fill two regions, so the 17th starts a new region and rows move only to it.
    """
    docs = load(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        docs, sharding.build_uniform_layout(SHARDS), tie_break=["text_crc32"]
    )
    rebalanced_shard = sharding.shard_for_key(
        F.col("doc_id").cast("long"), sharding.build_uniform_layout(SHARDS + 1)
    )
    return sharded.withColumn("grown_shard", rebalanced_shard)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, using `source` as the host."""
    docs = load(spark, data_dir).select("doc_id", "source", "text")
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(list(quality_rules.BASE_RULES))
    )
    return quality_rules.apply_quality_rules(
        quality_rules.with_text_metrics(docs).drop("text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failed_rules", "source", "host_failure_rate", "host_rejected"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the known-pattern matches.

    Spans cover the full pattern match, so an assignment's span starts at the key name.
    """

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("known_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(load(spark, data_dir), with_names=True).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans("known_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
