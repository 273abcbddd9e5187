"""The national trend, adjusted for changes in the set of reporting municipalities.

Rates are fitted with a two-way fixed effects model (municipality and year). Demeaning rates by
municipality eliminates the municipality effects exactly. What remains is the Laplacian system of a
graph that connects the years in which a municipality reports. Spark aggregates the edge weights,
and the conjugate gradient method solves the system directly from the edge list.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.model import CODE, RATE, YEAR
from cartilha.operators.years import compute_yearly_rates
from cartilha.runtime import checkpoint, stage

# Sets of more years than this are connected through a hub node (a star) instead of pairwise (a
# clique). Both forms have the same solution, but the star needs only one edge per year.
_PAIRED_YEARS = 64
_FIRST_HUB_ID = 2**31

_SOLVER_TOLERANCE = 1e-14


def compute_adjusted_trend(silver: DataFrame) -> DataFrame:
    """Compute each year's raw mean and its mean adjusted to the latest year's municipalities.

    The adjusted mean is null for years not connected to the latest through shared municipalities.
    """
    histories = checkpoint(
        compute_yearly_rates(silver)
        .groupBy(CODE)
        .agg(
            F.avg(RATE).alias("own_mean"),
            F.collect_list(F.struct(YEAR, RATE)).alias("reports"),
        )
    )
    yearly_stats = checkpoint(
        histories.select("own_mean", F.inline("reports"))
        .groupBy(YEAR)
        .agg(
            F.count("*").alias("qtd_municipios"),
            F.avg(RATE).alias("plain_mean"),
            F.sum(F.col(RATE) - F.col("own_mean")).alias("excess"),
        )
    )
    years, means, demeaned_sums = _collect_as_numpy(
        yearly_stats.select(YEAR, "plain_mean", "excess")
    )
    if len(years):
        src, dst, weights = _collect_as_numpy(_build_year_edges(histories))
        nodes = np.unique(np.concatenate([years, dst]))
        src, dst, year_idx = (nodes.searchsorted(ids) for ids in (src, dst, years))
        base_idx = year_idx[years.argmax()]
        is_reachable = _find_reachable_nodes(src, dst, base_idx, len(nodes))
        is_free = is_reachable & (np.arange(len(nodes)) != base_idx)
        effects = _solve_fixed_effects(
            src, dst, weights, np.bincount(year_idx, demeaned_sums, len(nodes)), is_free
        )
        is_estimable = is_reachable[year_idx]
        years, means = (
            years[is_estimable],
            means[years.argmax()] + effects[year_idx[is_estimable]],
        )
    adjusted = silver.sparkSession.createDataFrame(
        pa.table({YEAR: years, "adjusted_mean": means})
    )
    return yearly_stats.drop("excess").join(adjusted, YEAR, "left")


def _build_year_edges(histories: DataFrame) -> DataFrame:
    """Build weighted edges between years; each shared municipality adds 1 / its report count."""
    patterns = histories.groupBy(
        F.sort_array(F.col(f"reports.{YEAR}")).alias("years")
    ).count()
    patterns = stage(
        patterns.withColumn("hub", F.monotonically_increasing_id() + _FIRST_HUB_ID)
    )
    is_pairwise = F.size("years") <= _PAIRED_YEARS
    year = F.explode("years").alias("one")
    pairwise_edges = (
        patterns.filter(is_pairwise)
        .select("years", year, (F.col("count") / F.size("years")).alias("weight"))
        .select("one", F.explode("years").alias("other"), "weight")
        .filter("one < other")
        .groupBy("one", "other")
        .sum("weight")
    )
    return pairwise_edges.union(
        patterns.filter(~is_pairwise).select(year, "hub", "count")
    )


def _find_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, start: int, num_nodes: int
) -> np.ndarray:
    neighbours = defaultdict(list)
    for a, b in zip(src.tolist(), dst.tolist(), strict=True):
        neighbours[a].append(b)
        neighbours[b].append(a)
    visited = np.zeros(num_nodes, bool)
    stack = [start]
    while stack:
        node = stack.pop()
        visited[node] = True
        stack += neighbours.pop(node, [])
    return visited


def _solve_fixed_effects(
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    rhs: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    """Solve for the effects using conjugate gradients with a Jacobi (node degree) preconditioner.

    Nodes where `is_free` is false are fixed at 0.
    """
    num_nodes = len(rhs)

    def apply_laplacian(values: np.ndarray) -> np.ndarray:
        flow = weights * (values[src] - values[dst])
        return is_free * (
            np.bincount(src, flow, num_nodes) - np.bincount(dst, flow, num_nodes)
        )

    degree = np.bincount(src, weights, num_nodes) + np.bincount(dst, weights, num_nodes)
    degree = np.where(is_free, degree, 1)
    effects = np.zeros(num_nodes)
    residual = is_free * rhs
    direction = residual / degree
    sq_norm = residual @ direction
    threshold = sq_norm * _SOLVER_TOLERANCE**2
    while sq_norm > threshold:
        matvec = apply_laplacian(direction)
        step = sq_norm / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / degree)
        direction = residual / degree + sq_norm / prev_sq_norm * direction
    return effects


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]
