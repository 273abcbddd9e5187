"""Convert raw documents to token ids: filter, deduplicate, mix sources and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All but the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.llm import line_dedup, near_dedup, quality_rules, queries
from cartilha.runtime import stage, stage_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule or come from a rejected source.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return quality_rules.drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that lose all their words.

    Rows with nothing to remove, including null and empty texts, pass through unchanged.
    """
    return line_dedup.drop_repeated_runs(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each cluster of texts that share 80% of their five-word shingles.

    Texts without words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each document zero to two times with its original id.

    A null source is treated as its own source. Texts without words are never sampled.
    """
    return queries.plan_standard_mix(docs).resample(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per input row, with digests of the ids and the decoded text.

    Null and empty texts have no tokens.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each output as Parquet for the next stage."""

    def apply_stages() -> DataFrame:
        docs = queries.load(spark, sf_dir)
        *upstream_stages, (_, final_transform) = STAGES
        for _, transform in upstream_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return final_transform(spark, docs, sf_dir)

    return stage_result(spark, apply_stages)
