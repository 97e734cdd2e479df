"""Connected components labeled by their minimum node, optimized for graphs that consist mostly of stars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.operators.joins import lookup
from prizeledger.session import materialize


def find_connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component``, the minimum reachable node.

    Component roots are omitted from the result. In each iteration, every node keeps only its minimum parent and
    advances to that parent's parent (pointer jumping), while its other parents are hooked onto the minimum. The edge
    count never grows, and each iteration halves a chain's length. Iterations are materialized to avoid recomputation.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("best")
    edges = materialize(
        undirected_edges.where("a != b").select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        )
    )
    changed_edges = edges
    while not changed_edges.isEmpty():
        forest = edges.groupBy("node").agg(F.min("parent").alias("best"))
        hook_edges = (
            lookup(edges, forest, "node")
            .where(parent != min_parent)
            .select(parent, min_parent, F.lit(True))
        )
        jump_edges = lookup(
            forest, forest.toDF("best", "above"), "best", "left"
        ).select(
            node,
            F.coalesce("above", min_parent).alias("parent"),
            F.col("above").isNotNull().alias("moved"),
        )
        edges = materialize(
            jump_edges.union(hook_edges)
            .groupBy(node, parent)
            .agg(F.max("moved").alias("moved"))
        )
        changed_edges = edges.where("moved")
    return edges.select(node, parent.alias("component"))


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids."""
    joined_df = lookup(df, components.toDF(column, "_component"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_component", column)).drop(
        "_component"
    )
