"""Sharding by weighted rendezvous hashing over regions, racks and shards (after Weil et al., 2006).

At each level, every child is scored as log(u) / weight, where u is a hash of the row id and the
child's name, and the row goes to the highest-scoring child. Children are selected in proportion to
their weight, and a child's score is independent of its siblings. When weights change, rows
therefore move only into or out of a reweighted subtree, and adding a shard in a new region moves
rows only to that shard.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.numbering import hash_range_bucket, with_exclusive_prefix_sum

_CHILDREN_SCHEMA = "array<array<struct<name: string, weight: double, node: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the hierarchy. Racks and regions sum their shards' weights; 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of `n_shards` equally weighted shards, filling racks and regions in order."""
    return [
        Shard(
            n,
            f"region-{n // (shards_per_rack * racks_per_region)}",
            f"rack-{n // shards_per_rack}",
        )
        for n in range(n_shards)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number that `key` hashes to."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ")
    weights = [shard.weight for shard in layout]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    def score_child(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, child["name"]), 11)
        return F.struct(
            (F.log((bits + 1) / 2**53) / child["weight"]).alias("draw"), child["node"]
        )

    node = F.lit(0)
    for children in _build_hierarchy(layout):
        children_by_node = F.from_json(F.lit(json.dumps(children)), _CHILDREN_SCHEMA)
        node = F.array_max(F.transform(children_by_node[node], score_child))["node"]
    return node


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    seed: int = 0,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `shard` and `slot` columns. The shard depends only on `doc_id`, the layout and the seed.

    Slots are contiguous 0-based row numbers within a shard, in a deterministic pseudorandom order.
    Rows with the same id, including null, go to the same shard. The `tie_break` columns spread
    them among the shard's other rows, so that no single task numbers them all. The text does not
    otherwise affect the assignment.
    """
    key = F.col("doc_id").cast("long")
    sort_hash = F.xxhash64(key, F.lit(seed), *tie_break)
    return with_exclusive_prefix_sum(
        docs.withColumn("shard", shard_for_key(key, layout, seed)),
        "slot",
        F.lit(1),
        group=F.col("shard"),
        stretch=hash_range_bucket(sort_hash),
        order=[sort_hash, key, *tie_break],
    )


def write_shards(sharded: DataFrame, output_dir: str, file_rows: int = 100_000) -> None:
    """Write rows to a new directory as Parquet, partitioned by `shard` and sorted by `slot`.

    Each shard is written by multiple tasks, in ranges of `file_rows` consecutive slots.
    """
    partitioned = sharded.repartition("shard", F.floor(F.col("slot") / file_rows))
    writer = partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", file_rows).parquet(output_dir)


def _build_hierarchy(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's child lists, indexed by parent. A leaf's `node` is its shard number."""
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in sorted(layout, key=lambda shard: shard.path):
            weights[shard.path[:depth]] += shard.weight
        nodes = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(+weights)
        }
        children = [[] for _ in parents]
        for path, node in nodes.items():
            child = {"name": json.dumps(path), "weight": weights[path], "node": node}
            children[parents[path[:-1]]].append(child)
        levels.append(children)
        parents = nodes
    return levels
