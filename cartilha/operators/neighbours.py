"""Exact k-nearest-neighbour search within groups, without an all-pairs comparison.

1. Deduplicate points with identical coordinates into one *site*, so duplicates add no work.
2. Recursively partition each group's space at quantiles until no cell exceeds the site limit.
3. Compute an upper bound on each site's search radius from its own cell.
4. Search only the cells within that radius and merge the nearest candidates from each.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.keys import top_n_per_key, lookup
from cartilha.runtime import checkpoint, get_parallelism, stage

MAX_SITES_PER_CELL = 256

_FAN_OUT = 8
_CELL_KEYS = ("group", "cell")
_QUERY_BLOCK_SIZE = 4096

# Pad each radius so floating-point rounding cannot exclude a neighbour on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    points: DataFrame,
    key_col: str,
    group_col: str,
    coordinates: Sequence[Column | str],
    count: int,
    cell_sites: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Return up to `count` nearest neighbours of each point within its group.

    Adds `neighbour` (its string key), the Euclidean `distance` and `place`, a 1-based rank by
    distance and then key. Coordinates must not be null.
    """
    k = count + 1  # A site's nearest points include the query point itself.
    points = points.withColumns(
        {"group": F.col(group_col), "point": F.array(*coordinates)}
    )
    sites = (
        top_n_per_key(
            points.select("group", "point", key_col),
            ["group", "point"],
            [key_col],
            k,
            "n",
        )
        .groupBy("group", "point")
        .agg(F.collect_list(key_col).alias("keys"))
    )
    sites, splits_by_level = _assign_cells(sites, len(coordinates), max(cell_sites, k))
    queries = _find_candidate_cells(_compute_search_radii(sites, k), splits_by_level)

    candidates = _find_nearest_in_cells(queries, sites, k).withColumn(
        "neighbour", F.explode("keys")
    )
    nearest = (
        top_n_per_key(candidates, ["group", "point"], ["distance", "neighbour"], k, "n")
        .groupBy("group", "point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x.neighbour != F.col(key_col)), 1, count
    )
    return (
        lookup(points, nearest, ["group", "point"])
        .select("*", F.posexplode(neighbours).alias("place", "other"))
        .select("*", "other.*")
        .withColumn("place", F.col("place") + 1)
        .drop("group", "point", "nearest", "other")
    )


def _assign_cells(
    sites: DataFrame, num_dims: int, max_sites: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sites with their leaf `cell`, and the splits made at each tree level.

    A site's `reach` is the bounding-box diagonal of its last oversized cell. That cell contains
    enough neighbours, so its diagonal bounds the search radius.
    """
    sites = checkpoint(sites.withColumns({"cell": F.lit(""), "reach": F.lit(np.inf)}))
    splits_by_level = []
    while not (
        splits := checkpoint(_split_oversized_cells(sites, num_dims, max_sites))
    ).isEmpty():
        splits_by_level.append(splits)
        updates = {
            "cell": F.concat_ws("", "cell", _slab_index(F.get("point", "axis"))),
            "reach": F.least("reach", "diagonal"),
        }
        sites = checkpoint(
            lookup(sites, splits, _CELL_KEYS).withColumns(updates).select(sites.columns)
        )
    return sites, splits_by_level


def _split_oversized_cells(
    sites: DataFrame, num_dims: int, max_sites: int
) -> DataFrame:
    """Split oversized cells into 2, 4 or 8 slabs along their widest `axis`.

    Every split separates at least two sites.
    """
    probabilities = [step / _FAN_OUT for step in range(1, _FAN_OUT)]

    def summarize_axis(axis: int) -> Column:
        value = F.get("point", axis)
        return F.struct(
            (F.max(value) - F.min(value)).alias("width"),
            F.lit(axis).alias("axis"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.percentile_approx(value, probabilities, 100).alias("quantiles"),
        )

    size = F.col("size")
    oversized_cells = (
        sites.groupBy(*_CELL_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.array(*map(summarize_axis, range(num_dims))).alias("axes"),
        )
        .where(size > max_sites)
        .select("*", F.inline(F.array(F.array_max("axes"))))
    )
    stride = (
        F.when(size <= 2 * max_sites, 4).when(size <= 4 * max_sites, 2).otherwise(1)
    )
    splits = F.filter(
        "quantiles", lambda split, i: ((i + 1) % stride == 0) & (split > F.col("low"))
    )
    squared_diagonal = F.aggregate(
        "axes", F.lit(0.0), lambda acc, x: acc + x.width * x.width
    )
    return oversized_cells.select(
        *_CELL_KEYS,
        "axis",
        F.when(F.size(splits) > 0, F.array_distinct(splits))
        .otherwise(F.array("high"))
        .alias("cuts"),
        F.sqrt(squared_diagonal).alias("diagonal"),
    )


def _slab_index(value: Column) -> Column:
    """Return the index of the slab containing `value`, or null if the cell is not split."""
    return F.array_size(F.filter("cuts", lambda split: split <= value))


def _compute_search_radii(sites: DataFrame, k: int) -> DataFrame:
    def compute_cell_radii(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        coordinates = np.stack(cell_pdf["point"])
        radius = np.minimum(
            _nth_smallest(_pairwise_distances(coordinates, coordinates), k),
            cell_pdf["reach"],
        )
        return cell_pdf[["group", "point"]].assign(radius=radius * _TOLERANCE_FACTOR)

    schema = sites.select("group", "point", F.lit(0.0).alias("radius")).schema
    return _group_by_cell(sites.drop("keys")).applyInPandas(compute_cell_radii, schema)


def _find_candidate_cells(
    sites: DataFrame, splits_by_level: list[DataFrame]
) -> DataFrame:
    """Return one row per site and leaf cell that its search radius may overlap."""
    queries = sites.withColumn("cell", F.lit(""))
    centre = F.get("point", "axis")
    radius = F.col("radius")
    slabs = F.explode_outer(
        F.sequence(_slab_index(centre - radius), _slab_index(centre + radius))
    )
    for splits in splits_by_level:
        queries = (
            lookup(queries, splits, _CELL_KEYS)
            .withColumn("slab", slabs)
            .select(
                "group",
                "point",
                "radius",
                F.concat_ws("", "cell", "slab").alias("cell"),
            )
        )
    return queries


def _find_nearest_in_cells(queries: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Return `keys` and `distance` of the nearest sites within the radius, per query and cell.

    The number of queries per cell is unbounded, so they are salted into blocks and the cell's
    sites are replicated to each block.
    """

    def search_block(query_pdf: pd.DataFrame, site_pdf: pd.DataFrame) -> pd.DataFrame:
        if query_pdf.empty or site_pdf.empty:
            return pd.DataFrame()
        distances = _pairwise_distances(
            np.stack(query_pdf["point"]), np.stack(site_pdf["point"])
        )
        max_distance = np.minimum(
            _nth_smallest(distances, k), query_pdf["radius"].to_numpy()
        )
        query_idx, site_idx = np.nonzero(distances <= max_distance[:, None])
        keys = site_pdf["keys"].to_numpy()[site_idx]
        distance = distances[query_idx, site_idx]
        return query_pdf.iloc[query_idx][["group", "point"]].assign(
            keys=keys, distance=distance
        )

    queries = stage(queries)
    num_blocks = F.ceil(F.count("*") / _QUERY_BLOCK_SIZE).alias("blocks")
    block_counts = stage(queries.groupBy(*_CELL_KEYS).agg(num_blocks))
    query_blocks = lookup(queries, block_counts, _CELL_KEYS).withColumn(
        "block", F.expr("pmod(hash(point), blocks)")
    )
    block_ids = F.expr("explode(sequence(0, blocks - 1))")
    site_blocks = lookup(sites, block_counts, _CELL_KEYS, "inner").withColumn(
        "block", block_ids
    )
    schema = sites.select("group", "point", "keys", F.lit(0.0).alias("distance")).schema
    query_blocks, site_blocks = (
        _group_by_cell(df.drop("blocks"), "block") for df in (query_blocks, site_blocks)
    )
    return query_blocks.cogroup(site_blocks).applyInPandas(search_block, schema)


def _group_by_cell(df: DataFrame, *extra_keys: str):
    """Group by cell with an explicit partition count, since cells are small but CPU-intensive."""
    keys = (*_CELL_KEYS, *extra_keys)
    return df.repartition(get_parallelism(df.sparkSession), *keys).groupBy(*keys)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = sum(
        (left[:, [axis]] - right[:, axis]) ** 2 for axis in range(left.shape[1])
    )
    return np.sqrt(squared_distances)


def _nth_smallest(distances: np.ndarray, n: int) -> np.ndarray:
    if distances.shape[1] < n:
        return np.full(len(distances), np.inf)
    return np.partition(distances, n - 1, axis=1)[:, n - 1]
