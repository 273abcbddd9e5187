"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires and
split into fixed-size blocks. The mix has one slot per block. Slots are assigned to sources by a
golden-ratio sequence over their cumulative block counts, so any range of slots approximates the
overall proportions. A source's n-th slot is assigned its n-th block. Sizes are in words.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import (
    WORD_PATTERN,
    identity,
    let,
    temp_column_name,
    text_or_empty,
    words,
)
from cartilha.llm.numbering import hash_range_bucket, with_exclusive_prefix_sum
from cartilha.runtime import get_parallelism, stage

# Join and rank slots in buckets of this size so a large source is not skewed onto a single task.
_SLOTS_PER_BUCKET = 8_192

_SPACED_WORD_PATTERN = rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixPlan:
    """The tables that define a mix. `origin` wraps the source in a struct for null-safe joins.

    documents   key, origin, size
    sources     origin, source_size, target
    pieces      slot, offset in its block, key, origin, epoch, start and end in the document
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken, source and first_slot per document."""
        doc_usage = self.pieces.groupBy("key").agg(
            _sum_sampled_words(), F.min("slot").alias("first_slot")
        )
        joined = self.documents.join(doc_usage, "key", "left").join(
            self.sources, "origin"
        )
        return joined.fillna({"taken": 0}).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "first_slot",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the mix as doc_id, source, epoch and text, to be read in (slot, offset) order.

        Each row is the part of a document that falls in one block. Whitespace is preserved, so
        concatenating a fully sampled document's pieces from one epoch reproduces its text.
        """
        bounds = (F.col(name).cast("int").alias(name) for name in ("start", "end"))
        piece_struct = F.struct("slot", "offset", "epoch", *bounds)
        # Group pieces by document first so that a long text is shuffled and split only once.
        pieces = self.pieces.groupBy("key").agg(
            F.collect_list(piece_struct).alias("pieces")
        )
        texts = docs.select(
            _key().alias("key"), "source", text_or_empty().alias("text")
        )

        def extract_pieces(tokens: Column) -> Column:
            def with_text(piece: Column) -> Column:
                piece_tokens = F.slice(
                    tokens, piece["start"] + 1, piece["end"] - piece["start"]
                )
                return piece.withField("text", F.array_join(piece_tokens, ""))

            return F.transform("pieces", with_text)

        text_pieces = let(
            F.regexp_extract_all("text", F.lit(_SPACED_WORD_PATTERN), 0), extract_pieces
        )
        return (
            texts.dropDuplicates(["key"])
            .join(pieces, "key")
            .select("key.doc_id", "source", F.inline(text_pieces))
            .select("slot", "offset", "doc_id", "source", "epoch", "text")
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each planned document unchanged, once per epoch that uses at least half of it."""
        key_col = temp_column_name(docs, "key")
        repeats_col = temp_column_name(docs, "times")
        epoch_usage = (
            self.pieces.groupBy("key", "epoch")
            .agg(_sum_sampled_words())
            .join(self.documents, "key")
        )
        counts = stage(
            epoch_usage.filter("2 * taken >= size").groupBy("key").count()
        ).toDF(key_col, repeats_col)
        sampled = (
            docs.withColumn(key_col, _key())
            .dropDuplicates([key_col])
            .join(counts, key_col)
        )
        return sampled.withColumn(
            repeats_col, F.explode(F.sequence(F.lit(1), repeats_col))
        ).drop(key_col, repeats_col)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    block_words: int = 2_048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the corpus size, given a table of `source` and `weight`.

    The volume is allocated to sources by weight. Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed. Targets are rounded to the nearest word, so only
    a source's last block may be partial. Null is treated as a regular source. Sources without a
    positive weight and documents without words contribute nothing. Duplicate rows count as one
    document. The plan is deterministic for the same rows and seed.
    """
    if min(volume, max_epochs, block_words) <= 0:
        raise ValueError("The volume, the epochs and the block size must be positive")
    word_count = F.size(words()).cast("long")
    documents = stage(
        docs.select(
            _key().alias("key"), _source_key(), word_count.alias("size")
        ).distinct()
    )
    source_sizes = documents.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stage(
        source_sizes.join(weights.filter("weight > 0"), "origin", "left").fillna(
            0, "weight"
        )
    )

    max_words = F.col("source_size") * max_epochs
    sources = sources.withColumn(
        "target", _capped_target_words(sources, volume, max_words)
    )
    quotas = sources.withColumn(
        "quota", F.least(F.round("target").cast("long"), F.floor(max_words))
    )
    quotas = quotas.filter("quota > 0")
    num_blocks = _int_div(F.col("quota") + block_words - 1, block_words)
    slots = build_golden_ratio_schedule(
        quotas.select("origin", num_blocks.alias("blocks"))
    )
    pieces = _blocks(documents, quotas, block_words, seed).join(
        slots, ["origin", "block"]
    )
    pieces = pieces.select("slot", "offset", "key", "origin", "epoch", "start", "end")
    return MixPlan(documents, sources.drop("weight"), pieces)


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sort_order = F.asc_nulls_last("source")
    sources = stage(docs.select("source").distinct()).repartitionByRange(sort_order)
    sources = stage(sources.withColumn("range", F.spark_partition_id()))
    ranked = with_exclusive_prefix_sum(
        sources,
        "rank",
        F.lit(1),
        group=F.lit(0),
        stretch=F.col("range"),
        order=[sort_order],
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def build_golden_ratio_schedule(sources: DataFrame) -> DataFrame:
    """Assign an origin and a block to each slot, given each `origin` and its number of `blocks`.

    The step is an integer coprime to the total block count, so the sequence visits every position
    once and each source gets exactly one slot per block.
    """
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    sort_key = F.xxhash64("origin")
    source_ranges = with_exclusive_prefix_sum(
        sources,
        "low",
        F.col("blocks"),
        group=F.lit(0),
        stretch=hash_range_bucket(sort_key),
        order=[sort_key, "origin"],
    ).withColumn("high", F.col("low") + F.col("blocks") - 1)
    join_buckets = F.sequence(
        _int_div(F.col("low"), _SLOTS_PER_BUCKET),
        _int_div(F.col("high"), _SLOTS_PER_BUCKET),
    )
    source_ranges = stage(source_ranges.withColumn("cell", F.explode(join_buckets)))

    spark = sources.sparkSession
    point = (
        F.col("slot").cast("decimal(19)")
        * find_golden_ratio_step(total_blocks)
        % max(total_blocks, 1)
    )
    num_partitions = min(get_parallelism(spark), total_blocks // _SLOTS_PER_BUCKET + 1)
    slots = (
        spark.range(0, total_blocks, numPartitions=num_partitions)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
        .withColumn("cell", _int_div(F.col("point"), _SLOTS_PER_BUCKET))
        .join(source_ranges, "cell")
        .filter("point BETWEEN low AND high")
        .select("slot", "origin")
    )
    slot_bucket = _int_div(
        F.col("slot"), max(_SLOTS_PER_BUCKET, math.isqrt(total_blocks))
    )
    return with_exclusive_prefix_sum(
        slots,
        "block",
        F.lit(1),
        group=F.col("origin"),
        stretch=slot_bucket,
        order=["slot"],
    )


def find_golden_ratio_step(num_slots: int) -> int:
    """Find a low-discrepancy step coprime to `num_slots` and near `num_slots` / golden ratio.

    Smaller terms in the continued fraction of step / num_slots spread the points more evenly.
    """
    ideal_step = round(num_slots * (math.sqrt(5) - 1) / 2)

    def score_step(step: int) -> tuple[int, int]:
        term_sum, dividend, divisor = 0, num_slots, step
        while divisor:
            term_sum, dividend, divisor = (
                term_sum + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return term_sum, abs(step - ideal_step)

    search_radius = num_slots.bit_length()
    while True:
        candidates = range(
            max(ideal_step - search_radius, 1), ideal_step + search_radius + 1
        )
        if coprime_steps := [
            step for step in candidates if math.gcd(step, num_slots) == 1
        ]:
            return min(coprime_steps, key=score_step)
        search_radius += 1


def _capped_target_words(
    sources: DataFrame, volume: float, max_words: Column
) -> Column:
    """Allocate by water-filling: raise the words per unit weight until no more sources cap out."""
    weight, words_per_weight = F.col("weight"), 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return F.when(weight > 0, max_words).otherwise(0.0)
        next_words_per_weight = (
            volume * total_words - (capped_words or 0)
        ) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            return F.least(max_words, weight * words_per_weight)
        words_per_weight = next_words_per_weight


def _blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the pieces that fill each source's blocks, reshuffling every epoch."""
    epochs = F.sequence(F.lit(0), _int_div(F.col("quota") - 1, F.col("source_size")))
    sort_key = F.xxhash64(F.lit(seed), "epoch", "key")
    positioned_docs = with_exclusive_prefix_sum(
        documents.filter("size > 0")
        .join(quotas, "origin")
        .withColumn("epoch", F.explode(epochs)),
        "position",
        F.col("size"),
        group=F.struct("origin", "epoch"),
        stretch=hash_range_bucket(sort_key),
        order=[sort_key, "key"],
    )
    doc_start = F.col("epoch") * F.col("source_size") + F.col("position")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    block_ids = F.sequence(
        _int_div(doc_start, block_words), _int_div(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    pieces = positioned_docs.filter(doc_start < F.col("quota")).withColumn(
        "block", F.explode(block_ids)
    )
    return pieces.withColumns(
        {
            "offset": F.greatest(doc_start, block_start) - block_start,
            "start": F.greatest(doc_start, block_start) - doc_start,
            "end": F.least(doc_end, block_start + block_words) - doc_start,
        }
    )


def _key() -> Column:
    return identity(F.col("source"))


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sum_sampled_words() -> Column:
    return F.sum(F.col("end") - F.col("start")).alias("taken")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
