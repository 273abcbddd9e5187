"""Connected components by hooking and pointer jumping (based on Shiloach and Vishkin, 1982).

Components are stored as a table of `node` and `root`, omitting roots and isolated nodes. Neighbours
are only joined or aggregated with min, never collected, so nodes can have any degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.runtime import stage


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Map each node in a (node, parent) forest to its root. Each iteration halves the depth."""
    components = stage(parents.toDF("node", "root"))
    while True:
        ancestors = stage(
            components.join(components.toDF("root", "above"), "root", "left")
        )
        if ancestors.dropna(subset="above").isEmpty():
            return components
        components = ancestors.select("node", F.coalesce("above", "root").alias("root"))


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by any node pair in `edges`.

    A component with an edge to another merges within two iterations, so the number of iterations
    is logarithmic.
    """
    while True:
        labeled = with_root(
            with_root(edges.toDF("node", "other"), components),
            components,
            "other",
            "far",
        )
        cross_edges = labeled.filter("root != far")
        edges = stage(
            cross_edges.selectExpr(
                "greatest(root, far) AS node", "least(root, far) AS other"
            )
        )
        if edges.isEmpty():
            return components
        components = resolve_roots(components.union(edges.groupBy("node").min("other")))


def with_root(
    df: DataFrame, components: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add a column with each node's component root, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, F.coalesce(root_col, node_col))
