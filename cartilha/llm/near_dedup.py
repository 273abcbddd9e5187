"""Cluster near-duplicates using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into a single node.
2. Each bucket generates candidate edges from its hub to every other member. The hub is the member
   with the most collisions across all bands, which among edited copies is the one closest to the
   original. Each node therefore has at most one outgoing edge per band.
3. Each node's strongest edge is verified on the full shingle sets, and the verified edges form
   connected components. The remaining edges only need verifying if they cross components.
4. Two members of a bucket may be similar to each other but not to its hub. For buckets that still
   span several components, two filters prune the candidate pairs without false negatives: a prefix
   filter on rare shingles selects component pairs, and a bitmap filter selects member pairs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.llm import components, minhash
from cartilha.llm.columns import identity, map_values, temp_column_name, text_bytes
from cartilha.llm.components import with_root
from cartilha.operators.keys import lookup
from cartilha.runtime import get_parallelism, stage, stage_result

_SKETCH_SCHEMA = "size long, digest binary, buckets array<long>"

# Large components are compared in blocks of about _BLOCK_MEMBERS members, with each block salted
# across up to _BLOCK_SHARES tasks.
_BLOCK_MEMBERS = 512
_BLOCK_SHARES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their word shingles have at least `percent`% Jaccard similarity.

    Two texts with similarity s share no bucket with probability (1 - s ** band_bins) ** bands.
    With the defaults, that is three in a million at the threshold and drops quickly above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_bins) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Not a usable similarity: {self}")


def find_near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    `component_id` is the id of the first document in the connected component, and `kept` marks
    that document. Text without words has no shingles and matches nothing. Duplicate rows get the
    same result. `component_id` is null only if every id in the component is null.
    """
    return _assign_representatives(docs, config).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first document of each component unchanged, keeping one of any duplicate rows."""
    key_col = temp_column_name(docs, "key")
    duplicate_keys = (
        _assign_representatives(docs, config)
        .filter("key != keeper")
        .select(F.col("key").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, identity()).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def star_edges(members: DataFrame) -> DataFrame:
    """Pair each non-hub member with its bucket's hub, given rows of bucket, node and size."""
    shared_buckets = stage(members.groupBy("bucket").count().filter("count > 1"))
    collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = stage(
        members.join(shared_buckets, "bucket").withColumn("collisions", collisions)
    )
    hub_priority = F.struct("collisions", (-F.col("size")).alias("brevity"), "node")
    hubs = members.groupBy("bucket").agg(F.max(hub_priority).alias("best"))
    hubs = stage(
        hubs.selectExpr("bucket", "best.node AS hub", "-best.brevity AS hub_size")
    )
    return (
        members.join(hubs, "bucket").filter("node != hub").drop("count", "collisions")
    )


def _assign_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, its shingle count and the key of its component's representative."""
    texts = docs.select(identity().alias("key"), text_bytes().alias("text"))
    hasher = minhash.MinHasher(config.shingle_words, config.bands, config.band_bins)

    def cluster_documents() -> DataFrame:
        sketch = map_values(hasher.sketch, _SKETCH_SCHEMA, F.col("text"))
        sketches = stage(
            texts.select("key", sketch.alias("sketch")).select("key", "sketch.*")
        )
        nodes = stage(
            sketches.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = stage(
            with_root(nodes.drop("buckets"), _build_components(nodes, texts, config))
        )
        representatives = stage(
            members.groupBy("root").agg(F.min("key").alias("keeper"))
        )
        representative_by_digest = members.join(representatives, "root").select(
            "digest", "keeper"
        )
        return sketches.join(representative_by_digest, "digest", "left").select(
            "key", "size", F.coalesce("keeper", "key").alias("keeper")
        )

    return stage_result(docs.sparkSession, cluster_documents)


def _build_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    hub_edges = star_edges(
        nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    )
    size_filter = (
        f"100 * least(size, hub_size) >= {config.percent} * greatest(size, hub_size)"
    )
    hub_edges = hub_edges.withColumn("comparable", F.expr(size_filter))
    hub_edges = stage(
        hub_edges.selectExpr("bucket", "node", "hub AS other", "comparable")
    )

    # Stage text only for nodes that share a bucket, along with each node's strongest edge.
    endpoints = hub_edges.selectExpr(
        "stack(2, node, IF(comparable, other, NULL), other, NULL)"
    )
    edge_strength = F.struct(F.isnotnull("other"), "count", "other")
    edge_counts = endpoints.toDF("node", "other").groupBy("node", "other").count()
    best_neighbours = edge_counts.groupBy("node").agg(
        F.max_by("other", edge_strength).alias("strongest")
    )
    candidate_nodes = nodes.join(best_neighbours, "node").select(
        "key", "node", "size", "strongest"
    )
    texts = stage(
        texts.dropDuplicates(["key"]).join(candidate_nodes, "key").drop("key")
    )
    strongest_edges = texts.withColumnRenamed("strongest", "other")
    node_roots = components.resolve_roots(_verify_edges(strongest_edges, texts, config))

    hub_edges = stage(
        with_root(with_root(hub_edges, node_roots), node_roots, "other", "far")
    )
    cross_edges = hub_edges.filter("comparable AND root != far").select("node", "other")
    mixed_buckets = stage(
        hub_edges.groupBy("bucket").agg(_has_multiple_components()).filter("mixed")
    )
    unresolved_nodes = (
        hub_edges.join(mixed_buckets, "bucket", "left_semi")
        .select("node", "root")
        .distinct()
    )
    pairs = stage(
        cross_edges.union(
            _find_cross_component_candidates(stage(unresolved_nodes), texts, config)
        ).distinct()
    )
    remaining_edges = pairs.join(texts, "node").filter(
        "other IS DISTINCT FROM strongest"
    )
    other_texts = texts.join(pairs.selectExpr("other AS node"), "node", "left_semi")
    return components.merge_components(
        node_roots, _verify_edges(remaining_edges, other_texts, config)
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter edges (`node`, its `text`, `other`) by the exact Jaccard similarity of their texts."""

    def is_near_duplicate(pair: list[bytes]) -> bool:
        left, right = (minhash.shingles(text, config.shingle_words) for text in pair)
        overlap = len(left & right)
        return 100 * overlap >= config.percent * (len(left) + len(right) - overlap)

    # Join hubs last so that each hub's text is shuffled once rather than once per edge.
    pairs = edges.join(texts.selectExpr("node AS other", "text AS other_text"), "other")
    is_match = map_values(is_near_duplicate, "boolean", F.array("text", "other_text"))
    return pairs.filter(is_match).select("node", "other")


def _find_cross_component_candidates(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of `nodes` from different components, with no false negatives."""

    def hash_shingles(text: bytes) -> np.ndarray:
        return minhash.shingle_hashes(text, config.shingle_words)

    # Block keys sort by component size, so the smaller component in a pair can be listed first.
    block_index = F.pmod(F.hash("node"), F.ceil(F.col("count") / _BLOCK_MEMBERS)).alias(
        "number"
    )
    bitmap = map_values(
        lambda text: minhash.parity_bitmap(hash_shingles(text)),
        "array<long>",
        F.col("text"),
    )
    members = stage(
        lookup(nodes, nodes.groupBy("root").count(), ["root"])
        .join(texts, "node")
        .withColumns(
            {"block": F.struct("count", "root", block_index), "bitmap": bitmap}
        )
    )
    shingles = map_values(
        lambda text: hash_shingles(text).view(np.int64), "array<long>", F.col("text")
    )
    postings = members.select(
        "node", "root", "block", "size", F.explode(shingles).alias("shingle")
    )

    block_pairs = _find_candidate_block_pairs(postings, config.percent)
    return _find_candidate_member_pairs(
        block_pairs, members["block", "node", "size", "bitmap"], config.percent
    )


def _find_candidate_block_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return the pairs of blocks from different components that pass the prefix filter.

    Shingles are ordered rarest first. The overlap of two sets is bounded by the length of either
    suffix from their first common shingle, so each shingle implies a maximum size (`room`) for a
    matching set. Boilerplate shared by many dissimilar texts sorts late and generates no pairs.
    """
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("node").alias("count"), _has_multiple_components()
    )
    # Shingles unique to one component are treated as the rarest and do not need to be ranked.
    shared_postings = postings.join(
        stage(shingle_counts.filter("mixed").drop("mixed")), "shingle"
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    prefixes = stage(
        shared_postings.withColumn(
            "room", F.floor(suffix_length * (100.0 + percent) / percent) - F.col("size")
        )
        .filter(100 * F.col("room") >= percent * F.col("size"))
        .groupBy("shingle", "block")
        .agg(F.min("size").alias("size"), F.max("room").alias("room"))
    )
    index_prefixes = prefixes.filter("size <= room").toDF(
        "shingle", "far", "far_size", "far_room"
    )
    return (
        prefixes.join(index_prefixes, "shingle")
        .filter("block.root != far.root AND far_size <= room AND size <= far_room")
        .selectExpr("least(block, far) AS block", "greatest(block, far) AS other_block")
        .distinct()
    )


def _find_candidate_member_pairs(
    block_pairs: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return the member pairs in each block pair that pass the size and bitmap filters."""
    fill_ratio = F.least(F.col("other_block.count") / _BLOCK_MEMBERS, F.lit(1))
    num_salts = F.ceil(fill_ratio * _BLOCK_SHARES)
    left = block_pairs.join(members, "block").withColumn(
        "share", F.pmod(F.xxhash64("node"), num_salts)
    )
    right = members.toDF("other_block", "other", "other_size", "other_bitmap")
    right = right.withColumn("share", F.explode(F.sequence(F.lit(0), num_salts - 1)))

    # The join is small but CPU-bound, so set the partition count explicitly, not by data size.
    join_keys = ["other_block", "share"]
    num_partitions = get_parallelism(block_pairs.sparkSession)
    size = F.col("size")
    other_size = F.col("other_size")
    max_difference = F.floor((100 - percent) * (size + other_size) / (100 + percent))
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .filter(F.abs(size - other_size) <= max_difference)
        .filter(
            _symmetric_difference_lower_bound("bitmap", "other_bitmap")
            <= max_difference
        )
        .select("node", "other")
    )


def _symmetric_difference_lower_bound(bitmap: str, other: str) -> Column:
    """Return a lower bound on two shingle sets' symmetric difference from their parity bitmaps."""
    min_length = F.least(F.size(bitmap), F.size(other))

    def add_differing_bits(acc: Column, i: Column) -> Column:
        upper_word = F.coalesce(
            F.get(bitmap, i + min_length), F.get(other, i + min_length), F.lit(0)
        )
        differing_bits = (
            F.get(bitmap, i).bitwiseXOR(F.get(other, i)).bitwiseXOR(upper_word)
        )
        return acc + F.bit_count(differing_bits)

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), min_length - 1), F.lit(0).cast("long"), add_differing_bits
    )
    return F.when(
        F.size(bitmap) + F.size(other) <= 3 * min_length, hamming_distance
    ).otherwise(0)


def _has_multiple_components() -> Column:
    return (F.min("root") != F.max("root")).alias("mixed")
