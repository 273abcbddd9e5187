"""Municipality segmentation: vulnerability clusters and nearest-neighbour peer groups."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import is_percentage
from cartilha.lake import Lake
from cartilha.model import CODE, FEATURES, RATE, STATE
from cartilha.operators.clusters import refine_clusters
from cartilha.operators.keys import lookup
from cartilha.operators.neighbours import find_nearest_neighbours
from cartilha.operators.ordering import compute_value_positions
from cartilha.operators.scaling import compute_z_scores
from cartilha.operators.years import filter_latest_year
from cartilha.runtime import checkpoint

log = logging.getLogger(__name__)

NUM_CLUSTERS = 5
NUM_PEERS = 5

_CLUSTER_FEATURES = ("mean_rate", *FEATURES)


def vulnerability_clusters(
    silver: DataFrame, profiles: DataFrame, lake: Lake, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster municipalities by literacy and profile; cluster 1 has the lowest literacy.

    Clusters are initialized from equal-sized literacy buckets, and refinement never increases
    within-cluster variance. Each cluster's size and feature means are written to a report.
    """
    complete_profiles = profiles.select(CODE, *FEATURES).dropna()
    df = _compute_mean_rates(silver.filter(is_percentage(RATE))).join(
        complete_profiles, CODE
    )
    df = df.select(
        F.lit(0).alias("all"), F.struct("mean_rate", CODE, *FEATURES).alias("row")
    )
    points = checkpoint(
        compute_value_positions(df, ["all"], "row").select("row.*", "below", "total")
    )
    if points.isEmpty():
        return points.select(CODE, "mean_rate", F.lit(1).alias("cluster_id"))

    # Two initializations: spread the remainder rows across buckets, or put them in the first ones.
    size = f"(total DIV {num_clusters})"
    remainder = f"(total % {num_clusters})"
    initial_labels = (
        F.expr(f"int(below * {num_clusters} DIV total)"),
        F.expr(
            f"int(greatest(below DIV ({size} + 1), (below - {remainder}) DIV nullif({size}, 0)))"
        ),
    )
    label = refine_clusters(
        points,
        compute_z_scores(points, _CLUSTER_FEATURES),
        initial_labels,
        num_clusters,
    )
    assigned = points.withColumn("prediction", label)
    summary = checkpoint(
        assigned.groupBy("prediction").agg(
            F.count("*").alias("municipalities"),
            *[F.avg(c).alias(c) for c in _CLUSTER_FEATURES],
        )
    )
    clusters = sorted(
        summary.collect(), key=lambda row: (row.mean_rate, row.prediction)
    )

    label_order = F.lit([row.prediction for row in clusters])
    cluster_id = (
        F.array_position(label_order, F.col("prediction"))
        .cast("int")
        .alias("cluster_id")
    )
    lake.report("vulnerability_clusters").write(
        summary.select(cluster_id, "*").drop("prediction")
    )
    log.info(
        "Cluster sizes, most vulnerable first: %s",
        [row.municipalities for row in clusters],
    )
    return assigned.select(CODE, "mean_rate", cluster_id)


def compute_peer_gaps(
    silver: DataFrame, profiles: DataFrame, num_peers: int = NUM_PEERS
) -> DataFrame:
    """Compare each municipality's latest-year rate with its nearest in-state peers by profile."""
    candidates = checkpoint(
        _compute_mean_rates(filter_latest_year(silver)).join(
            profiles.select(CODE, STATE, *FEATURES).dropna(), CODE
        )
    )
    scaled_features = compute_z_scores(candidates, FEATURES)
    neighbours = find_nearest_neighbours(
        candidates, CODE, STATE, scaled_features, num_peers
    )
    peer_rates = candidates.selectExpr(f"{CODE} AS neighbour", "mean_rate AS peer_rate")
    return lookup(neighbours, peer_rates, ["neighbour"]).selectExpr(
        CODE,
        "place AS peer_rank",
        "neighbour AS peer_code",
        "distance AS peer_distance",
        "mean_rate - peer_rate AS rate_gap",
    )


def _compute_mean_rates(silver: DataFrame) -> DataFrame:
    return (
        silver.dropna(subset=[RATE]).groupBy(CODE).agg(F.avg(RATE).alias("mean_rate"))
    )
