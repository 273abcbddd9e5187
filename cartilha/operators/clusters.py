"""K-means using Lloyd's algorithm, iterated from an initial assignment until convergence.

Neither an iteration nor moving a point to an empty cluster increases the sum of squared distances
(inertia), so the result's inertia is never higher than that of the initial assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Iterate until this fraction of the points is assigned to the nearest centroid.
CONVERGENCE_THRESHOLD = 0.99

_ROUNDING_TOLERANCE = 1e-24


def refine_clusters(
    points: DataFrame,
    coordinates: Sequence[Column],
    initial_assignments: Sequence[Column],
    num_clusters: int,
) -> Column:
    """Return each point's 0-based cluster id, refined from the lowest-inertia initial assignment.

    No cluster is empty unless there are fewer distinct points than clusters. Each iteration is one
    aggregation over `points`, which should be materialized and non-empty.
    """
    vector = F.array(*coordinates)

    def summarize(
        cluster: Column, is_misassigned: Column | None = None
    ) -> dict[int, Row]:
        stats_df = points.groupBy(cluster.alias("cluster")).agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, coordinates)).alias("mean"),
            (sum(map(F.var_pop, coordinates)) * F.count("*")).alias("scatter"),
            F.when(F.min(vector) < F.max(vector), F.max(vector)).alias("outermost"),
            F.count_if(
                F.lit(False) if is_misassigned is None else is_misassigned
            ).alias("strays"),
        )
        return {row.cluster: row for row in stats_df.collect()}

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (value - mean) ** 2
            for value, mean in zip(coordinates, centroid, strict=True)
        )

    candidates = [
        (assignment, summarize(assignment)) for assignment in initial_assignments
    ]
    cluster, summary = min(
        candidates, key=lambda pair: sum(row.scatter for row in pair[1].values())
    )
    max_misassigned = (1 - CONVERGENCE_THRESHOLD) * sum(
        row.size for row in summary.values()
    )
    is_first_iteration = True
    while True:
        ids = sorted(summary)
        distances = F.array(
            *(squared_distance(summary[cluster_id].mean) for cluster_id in ids)
        )
        min_distance = F.array_min(distances)
        current_distance = F.element_at(
            distances, F.array_position(F.lit(ids), cluster).cast("int")
        )
        nearest = F.element_at(
            F.lit(ids), F.array_position(distances, min_distance).cast("int")
        )
        next_summary = summarize(
            nearest, current_distance > min_distance + _ROUNDING_TOLERANCE
        )
        # The initial assignment may split identical points across clusters; one iteration fixes that.
        if (
            not is_first_iteration
            and sum(row.strays for row in next_summary.values()) <= max_misassigned
        ):
            return cluster
        cluster, summary, is_first_iteration = nearest, next_summary, False

        for empty_id in sorted(set(range(num_clusters)) - set(summary)):
            if splittable := [row for row in summary.values() if row.outermost]:
                to_split = max(splittable, key=lambda row: (row.scatter, row.cluster))
                cluster = F.when(
                    vector == F.lit(to_split.outermost), empty_id
                ).otherwise(cluster)
                summary = summarize(cluster)
