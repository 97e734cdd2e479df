"""Building blocks for iterative algorithms on graphs with 64-bit node ids."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.operators.joins import lookup
from prizeledger.session import checkpoint, materialize

# Broadcast threshold in nodes. At one numeric value per node, this is tens of megabytes.
BROADCAST_NODES = 500_000

# Iterations between checkpoints run as a single query, in which Spark shuffles the edges only once.
_STEPS_PER_CHECKPOINT = 5


def with_node_ids(nodes_df: DataFrame, name: str) -> DataFrame:
    """Assign a unique id to each row. The result is materialized to keep the ids stable."""
    return materialize(nodes_df.withColumn(name, F.monotonically_increasing_id()))


def join_node_values(
    edges: DataFrame, values_df: DataFrame, node_col: str, node_count: int
) -> DataFrame:
    """Join one value per node onto the edges, using a broadcast for small graphs and a skew-tolerant join otherwise.

    Spark cannot estimate the size of ``values_df`` inside a loop, so the caller counts the nodes once.
    """
    if node_count <= BROADCAST_NODES:
        return edges.join(F.broadcast(values_df), node_col)
    return lookup(edges, values_df, node_col)


def iterate(
    state_df: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing to truncate lineage and limit recomputation after executor loss."""
    for iteration in range(1, num_iterations + 1):
        state_df = step(state_df)
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            state_df = checkpoint(state_df)
    return state_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component``, identified by one member's id.

    Uses randomized contraction: each node is mapped to the node with the lowest hash among itself
    and its neighbours. The hash is reseeded in each iteration, so any graph, including a long chain,
    shrinks by a constant fraction of its nodes per iteration on average (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        candidates_df = edges.select(
            "*", F.explode(F.array("a", "b")).alias("node")
        ).select("node", F.explode(F.array("a", "b")).alias("choice"))
        representative = F.min_by("choice", F.xxhash64(F.lit(len(mappings)), "choice"))
        mapping_df = materialize(
            candidates_df.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping_df)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges, mapping_df.toDF(endpoint, f"merged_{endpoint}"), endpoint
            )
        edges = materialize(
            edges.where(F.col("merged_a") != F.col("merged_b"))
            .select(
                F.least("merged_a", "merged_b").alias("a"),
                F.greatest("merged_a", "merged_b").alias("b"),
            )
            .distinct()
        )
    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = lookup(
            mapping_df, components_df.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components_df
