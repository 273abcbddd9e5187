"""Approximate maximum inner product search (MIPS) using stable random projections and a kd-tree.

Implements SRS (Sun, Wang, Qin, Zhang and Lin, 2014). Vectors are augmented with one coordinate so
they lie on a sphere, which reduces MIPS to nearest neighbour search. A Gaussian projection to m
dimensions multiplies each squared distance by a chi-square variable with m degrees of freedom.
Candidates are scanned in order of projected distance and scored on their original vectors. The scan
stops once any row beating the k-th best score would have been seen with the given confidence.

The top levels of the kd-tree are fitted on a bounded sample and partition the rows into shards;
each task builds the subtree for its shard. A query first searches its primary shard, chosen by a
vote of its nearest sampled rows, and then only the shards that the stopping criterion cannot prune.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.llm import chi_square, kd_tree
from cartilha.llm.columns import map_values
from cartilha.llm.numbering import bounded_sample
from cartilha.runtime import get_parallelism, stage, stage_result

# Each cell contains at least half this many sampled rows, so the sample size bounds the cell count.
_MIN_CELL_SAMPLE = 16
_NUM_LANDMARKS = 4_096

# Added to the search radius so that rounding in projected distances can only widen a search.
_ROUNDING_TOLERANCE = 1e-3
_SEARCH_RESULT_SCHEMA = (
    "id long, shard long, reach double, n_verified long, "
    "found array<struct<vec_id: long, score: double>>"
)


@dataclass(frozen=True)
class Projection:
    """Maps vectors with norm at most `longest` onto the unit sphere and randomly projects them."""

    matrix: np.ndarray
    longest: float

    def dense(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a float64 matrix, truncated or zero-padded to the indexed width."""
        width = len(self.matrix) - 1
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros((len(vectors), lengths.max(initial=width)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return padded[:, :width]

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, extra_coord]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
        return vectors / np.where(norms > 0, norms, 1) @ self.matrix[:-1]


@dataclass(frozen=True)
class Index:
    """A sharded vector index. `rows` has the columns id, vector and shard.

    Cell c owns the shards from `starts[c]` up to, but excluding, `starts[c + 1]`. `landmarks` are
    projected sample rows used to route queries.
    """

    rows: DataFrame
    projection: Projection
    cells: kd_tree.Cells
    starts: np.ndarray
    landmarks: np.ndarray


def build_index(
    vectors: DataFrame,
    *,
    dimensions: int = 16,
    shard_rows: int = 16_384,
    sample_rows: int = 32_768,
    seed: int = 0,
) -> Index:
    """Build an index over the valid rows of a DataFrame with `vec_id` and `embedding` columns.

    Rows are dropped if the id is null or the vector is null, empty, zero or has a null or
    non-finite component. Duplicate ids keep the lexicographically largest vector. Short vectors are
    zero-padded. At most `sample_rows` projected rows are collected to choose the kd-tree splits.
    Cells with more than `shard_rows` rows (e.g. from duplicate vectors) are split by id hash.
    """
    rows = stage(_filter_valid_vectors(vectors))
    n_rows, width, max_squared_norm = rows.agg(
        F.count("id"), F.max(F.size("vector")), F.max(_squared_norm())
    ).first()
    matrix = np.random.default_rng(seed).standard_normal(((width or 1) + 1, dimensions))
    projection = Projection(matrix, math.sqrt(max_squared_norm or 1))

    sample = bounded_sample(rows, F.col("id"), n_rows, sample_rows)
    points = sample.select(_project_vectors(projection, Projection.of_rows)).toArrow()[
        0
    ]
    points = _to_matrix(points.combine_chunks(), dimensions)
    leaf_size = max(len(points) * shard_rows // max(n_rows, 1), _MIN_CELL_SAMPLE)
    cells, _ = kd_tree.split(points, leaf_size)

    rows = stage(
        rows.withColumn(
            "cell", _cell(cells, _project_vectors(projection, Projection.of_rows))
        )
    )
    sizes = dict(rows.groupBy("cell").count().collect())
    offsets = np.cumsum(
        [0, *(math.ceil(sizes.get(c, 1) / shard_rows) for c in range(len(cells)))]
    )
    rows = rows.select("id", "vector", _assign_shard(offsets))
    return Index(rows, projection, cells, offsets, points[:_NUM_LANDMARKS])


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 0.97,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product, excluding its own id.

    Queries are validated and deduplicated like indexed rows. Each true neighbour is found with
    probability at least `confidence`. The result has query_id, a 1-based rank, vec_id, the exact
    score, and n_verified (the number of rows scored for the query). Ties go to the smaller id. If
    there are fewer than `k` candidates, all are returned. Each task holds one shard and about
    `block_rows` of its queries in memory at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    projection = index.projection
    cells = index.cells
    offsets = index.starts
    critical_value = chi_square.quantile(confidence, projection.matrix.shape[1])

    # Route by nearest landmarks: a query may be far from all rows, so the cell that contains it
    # may have no good candidates.
    landmarks = index.landmarks
    landmark_cells = cells.locate(landmarks)
    squared_norms = (landmarks**2).sum(axis=1)

    def find_primary_cell(point: list[float]) -> int:
        nearest = (squared_norms - 2 * (landmarks @ point)).argsort()[:k]
        return np.bincount(landmark_cells[nearest], minlength=1).argmax()

    def find_secondary_shards(probe: dict) -> np.ndarray:
        within_radius = cells.distances(np.array(probe["point"])) <= probe["reach"]
        shards = np.flatnonzero(within_radius.repeat(np.diff(offsets)))
        return shards[shards != probe["shard"]]

    def run_search() -> DataFrame:
        projected = _filter_valid_vectors(queries).withColumn(
            "point", _project_vectors(projection, Projection.of_queries)
        )
        projected = stage(projected)
        primary_probes = projected.withColumn(
            "cell", map_values(find_primary_cell, "long", F.col("point"))
        ).select(
            *projected.columns,
            _assign_shard(offsets),
            F.lit(math.inf).alias("reach"),
            F.lit(-math.inf).alias("floor"),
        )
        primary_results = stage(
            _search_shards(index, primary_probes, k, critical_value, block_rows)
        )
        secondary_shards = map_values(
            find_secondary_shards, "array<long>", F.struct("point", "reach", "shard")
        )
        secondary_probes = projected.join(primary_results, "id").select(
            *projected.columns,
            F.explode(secondary_shards).alias("shard"),
            "reach",
            F.coalesce(F.get("found", k - 1)["score"], F.lit(-math.inf)).alias("floor"),
        )
        return primary_results.unionByName(
            _search_shards(index, secondary_probes, k, critical_value, block_rows)
        )

    results = stage_result(queries.sparkSession, run_search).withColumnRenamed(
        "id", "query_id"
    )
    verified_counts = results.groupBy("query_id").agg(
        F.sum("n_verified").alias("n_verified")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        results.select("query_id", F.inline("found"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
        .join(verified_counts, "query_id")
        .orderBy("query_id", "rank")
    )


class _ShardIndex:
    """An in-memory kd-tree index over the projected vectors of one shard."""

    def __init__(
        self, rows: pa.Table, projection: Projection, k: int, critical_value: float
    ):
        rows = rows.sort_by("id")
        self._ids = rows["id"].to_numpy()
        self._vectors = projection.dense(rows["vector"].combine_chunks())
        self._rough = (self._vectors / projection.longest).astype(np.float32)
        self._tree = kd_tree.KdTree(projection.of_rows(self._vectors))
        self._longest = projection.longest
        self._k = k
        self._critical = critical_value

    def answer(self, vector: np.ndarray, point: np.ndarray, probe: dict) -> dict:
        """Return the top-k matches and updated radius, pruning by the probe's minimum score."""
        radius, min_score, n_verified = probe["reach"], probe["floor"], 0
        norm = np.linalg.norm(vector) or 1
        scale = self._longest * norm
        unit_vector = (vector / norm).astype(np.float32)
        error_bound = (len(vector) + 4) * float(np.finfo(np.float32).eps)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        distances = np.empty(0)
        for indices, projected_distances in self._tree.nearest_first(
            point, lambda: radius
        ):
            n_verified += len(indices)
            # Prefilter in float32 to halve memory traffic. The error bound ensures that only rows
            # certain to score below the minimum are dropped.
            approx_scores = self._rough.take(indices, axis=0) @ unit_vector
            candidates = np.flatnonzero(
                approx_scores >= min_score / scale - error_bound
            )
            candidates = candidates[self._ids[indices[candidates]] != probe["id"]]
            if not len(candidates):
                continue
            # Unlike a matrix product, einsum gives duplicate vectors exactly the same score.
            exact_scores = np.einsum(
                "ij,j->i", self._vectors[indices[candidates]], vector
            )
            ids = np.concatenate([ids, self._ids[indices[candidates]]])
            scores = np.concatenate([scores, exact_scores])
            distances = np.concatenate([distances, projected_distances[candidates]])
            top_k = np.lexsort((ids, -scores))[: self._k]
            ids = ids[top_k]
            scores = scores[top_k]
            distances = distances[top_k]
            if len(top_k) == self._k:
                min_score = scores[-1]
                stop_radius = self._critical * (2 - 2 * min_score / scale)
                # Keep duplicates of the current top k in range, since ties go to the smaller id.
                radius = min(
                    radius, max(stop_radius, distances.max()) + _ROUNDING_TOLERANCE
                )
        matches = list(zip(ids.tolist(), scores.tolist(), strict=True))
        return {**probe, "reach": radius, "n_verified": n_verified, "found": matches}


def _search_shards(
    index: Index, probes: DataFrame, k: int, critical_value: float, block_rows: int
) -> DataFrame:
    """Return one result per (query, shard) probe, replicating each shard per block of queries."""
    projection = index.projection
    schema = to_arrow_schema(StructType.fromDDL(_SEARCH_RESULT_SCHEMA))

    def search_block(rows: pa.Table, block: pa.Table) -> pa.Table:
        shard = _ShardIndex(rows, projection, k, critical_value)
        vectors = projection.dense(block["vector"].combine_chunks())
        points = _to_matrix(block["point"].combine_chunks(), projection.matrix.shape[1])
        block_probes = block.select(["id", "shard", "reach", "floor"]).to_pylist()
        return pa.Table.from_pylist(
            list(map(shard.answer, vectors, points, block_probes)), schema
        )

    probes = stage(probes)
    block_counts = stage(
        probes.groupBy("shard").agg(F.ceil(F.count("id") / block_rows).alias("blocks"))
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped_rows, grouped_probes = (
        df.join(block_counts, "shard")
        .select(*(F.col(name).alias(name) for name in df.columns), block.alias("block"))
        .repartition(get_parallelism(probes.sparkSession), "shard", "block")
        .groupBy("shard", "block")
        for df, block in (
            (index.rows, all_blocks),
            (probes, F.pmod(F.hash("id"), "blocks")),
        )
    )
    return grouped_rows.cogroup(grouped_probes).applyInArrow(
        search_block, _SEARCH_RESULT_SCHEMA
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and any null component makes the norm null.
    has_valid_norm = _squared_norm().between(math.ulp(0), math.nextafter(math.inf, 0))
    rows = rows.where(F.isnotnull("id") & has_valid_norm)
    return rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)


def _project_vectors(projection: Projection, project_fn) -> Column:
    def project_batch(vectors: pa.Array) -> pa.Array:
        matrix = project_fn(projection, projection.dense(vectors))
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return F.arrow_udf(project_batch, "array<double>")("vector")


def _cell(cells: kd_tree.Cells, point: Column) -> Column:
    def locate_batch(points: pa.Array) -> pa.Array:
        return pa.array(cells.locate(_to_matrix(points, cells.low.shape[1])))

    return F.arrow_udf(locate_batch, "long")(point)


def _assign_shard(offsets: np.ndarray) -> Column:
    start, end = (F.lit(offsets)[F.col("cell").cast("int") + step] for step in (0, 1))
    return (start + F.pmod(F.xxhash64("id"), end - start)).alias("shard")


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, dimensions)
