"""Graph analysis of handles that report the same issues. All results are exact."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.functions.numbers import ceil_div, ratio
from prizeledger.operators.dealing import repartition_by_pair, salt_hot_keys
from prizeledger.operators.graphs import connected_components, iterate, join_node_values
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.operators.overlaps import (
    FinderGraph,
    OverlapRule,
    skew_join_on_issue,
    find_overlapping_pairs,
    group_identical_handles,
)
from prizeledger.session import (
    materialize,
    run_with_metrics,
    run_concurrently,
    scoped_partition_sizing,
)

# Issues with more finders than this are never expanded into handle pairs when counting neighbours.
# When counting overlaps, they are expanded only where prefix filtering cannot avoid it.
LARGE_CROWD = 128

# Target number of finds per PageRank task. Issues with more than `HUGE_CROWD` finders are processed separately.
FINDS_PER_BLOCK = 4_000_000
HUGE_CROWD = 50_000


def _resolve_pair_handles(pairs: DataFrame, handles: DataFrame) -> DataFrame:
    """Replace the ids of each pair with ``handle_a`` and ``handle_b``, in alphabetical order."""
    for side in ("a", "b"):
        member = F.struct("handle_norm", "issues").alias(f"member_{side}")
        pairs = lookup(
            pairs, handles.select(F.col("handle_id").alias(side), member), side
        )
    first = F.least("member_a", "member_b")
    second = F.greatest("member_a", "member_b")
    return pairs.select(
        first["handle_norm"].alias("handle_a"),
        second["handle_norm"].alias("handle_b"),
        "shared_issues",
        "shared_contests",
        first["issues"].alias("issues_a"),
        second["issues"].alias("issues_b"),
    )


def find_co_finder_pairs(graph: FinderGraph, min_shared: int = 3) -> DataFrame:
    """Return the pairs of handles that found at least ``min_shared`` of the same issues."""

    def min_overlap(*_issue_counts: Column) -> Column:
        return F.lit(min_shared)

    return _resolve_pair_handles(
        find_overlapping_pairs(
            graph.finds, OverlapRule(min_overlap, min_overlap, min_overlap), LARGE_CROWD
        ),
        graph.handles,
    )


def find_similar_handles(
    graph: FinderGraph, min_issues: int = 5, min_percent: int = 50
) -> DataFrame:
    """Return possible duplicate accounts: pairs whose issue sets have at least ``min_percent`` Jaccard similarity."""

    def min_overlap(smaller_count: Column, larger_count: Column) -> Column:
        return ceil_div((smaller_count + larger_count) * min_percent, 100 + min_percent)

    rule = OverlapRule(
        min_overlap,
        least_as_smaller=lambda issue_count: min_overlap(issue_count, issue_count),
        least_as_larger=lambda issue_count: ceil_div(issue_count * min_percent, 100),
    )
    pairs = find_overlapping_pairs(
        graph.finds.where(F.col("issues") >= min_issues), rule, LARGE_CROWD
    )
    shared_issues = F.col("shared_issues")
    similarity = ratio(
        shared_issues, F.col("issues_a") + F.col("issues_b") - shared_issues
    )
    return _resolve_pair_handles(pairs, graph.handles).select(
        "handle_a", "handle_b", shared_issues, similarity.alias("similarity")
    )


def find_co_finder_groups(
    graph: FinderGraph, min_shared: int = 3, min_percent: int = 25
) -> DataFrame:
    """Return likely teams: connected components of linked handles, each named after its alphabetically first handle.

    Two handles are linked if they share at least ``min_shared`` issues, making up at least ``min_percent``
    of each one's issues. Handles with identical issue sets are deduplicated before the join, so many
    copies of an account cost no more than one.
    """

    def min_overlap(issue_count: Column) -> Column:
        return F.greatest(F.lit(min_shared), ceil_div(issue_count * min_percent, 100))

    find_counts = graph.finds.groupBy("handle_id", "issues").count()
    candidate_finds = lookup(
        graph.finds,
        find_counts.where(F.col("count") >= min_overlap(F.col("issues"))),
        "handle_id",
        "left_semi",
    )
    classes = group_identical_handles(
        candidate_finds.select("handle_id", "issues", "issue_id")
    )
    representatives = classes.where(F.col("handle_id") == F.col("class_id"))
    rule = OverlapRule(
        lambda _smaller_count, larger_count: min_overlap(larger_count),
        min_overlap,
        min_overlap,
    )
    pairs = find_overlapping_pairs(
        lookup(graph.finds, representatives, "handle_id", "left_semi"),
        rule,
        LARGE_CROWD,
    )
    edges = materialize(pairs.select("a", "b"))

    symmetric_edges = union_by_name(
        edges.toDF("class_id", "handle_id"), edges.toDF("handle_id", "class_id")
    )
    external_degrees = (
        lookup(symmetric_edges, representatives.drop("class_id"), "handle_id")
        .groupBy("class_id")
        .agg(F.sum("class_size").alias("outside"))
    )
    linked_classes = external_degrees.join(
        connected_components(edges).toDF("class_id", "team"), "class_id"
    )
    members = materialize(
        lookup(classes, linked_classes, "class_id", "left")
        .join(graph.handles, "handle_id")
        .select(
            "handle_norm",
            F.coalesce("team", "class_id").alias("team"),
            (F.coalesce("outside", F.lit(0)) + F.col("class_size") - 1).alias("links"),
        )
        .where(F.col("links") > 0)
    )
    teams = members.groupBy("team").agg(
        F.min("handle_norm").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, teams, "team").select(
        "handle_norm", "group_id", "group_size", "links"
    )


def count_neighbours(finds: DataFrame) -> DataFrame:
    """Count the ``neighbours`` of each ``handle_id``: the other handles with which it shares an issue.

    Handles with the same set of large issues (more than :data:`LARGE_CROWD` finders) form an equivalence
    class, and adjacency is computed between whole classes. Small issues add at most :data:`LARGE_CROWD`
    candidates per find, which are counted unless their class has been counted already.
    """
    large_issue_finds = finds.where(F.col("crowd") > LARGE_CROWD).select(
        "handle_id", "issue_id"
    )
    classes = group_identical_handles(large_issue_finds)
    adjacency = _adjacent_classes(large_issue_finds, classes)
    class_degrees = adjacency.groupBy("class_id").agg(
        (F.sum(F.bit_count("bits") * F.col("other_size")) - 1).alias("count")
    )
    large_issue_degrees = lookup(classes, class_degrees, "class_id")

    small_issue_finds = lookup(
        finds.where(F.col("crowd") <= LARGE_CROWD), classes, "handle_id", "left"
    )
    other_finds = small_issue_finds.select(
        "issue_id", F.col("handle_id").alias("other_id"), *_bitmap_position()
    )
    candidates = (
        small_issue_finds.select("issue_id", "handle_id", "class_id")
        .join(other_finds, "issue_id")
        .where(F.col("handle_id") < F.col("other_id"))
    )
    uncounted_pairs = (
        lookup(candidates, adjacency, ["class_id", "other_size", "word"], "left")
        .where(F.coalesce(F.col("bits").bitwiseAND(F.col("bit")), F.lit(0)) == 0)
        .select("handle_id", "other_id")
    )
    (endpoint_count,) = (
        finds.where(F.col("crowd") <= LARGE_CROWD)
        .agg(F.sum(F.col("crowd") - 1))
        .first()
    )
    small_issue_degrees = (
        repartition_by_pair(
            uncounted_pairs, "handle_id", "other_id", (endpoint_count or 0) // 2
        )
        .distinct()
        .select(
            F.explode(F.array("handle_id", "other_id")).alias("handle_id"),
            F.lit(1).alias("count"),
        )
    )
    return (
        union_by_name(large_issue_degrees, small_issue_degrees)
        .groupBy("handle_id")
        .agg(F.sum("count").alias("neighbours"))
    )


def _bitmap_position() -> list[Column]:
    """Return the columns that locate a row's class in a bitmap.

    Each word holds classes of a single size, so its bit count can be weighted by that size.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("class_id") % 64).cast("int")
    )
    return [
        F.col("class_size").alias("other_size"),
        F.shiftright("class_id", 6).alias("word"),
        bit.alias("bit"),
    ]


def _adjacent_classes(large_issue_finds: DataFrame, classes: DataFrame) -> DataFrame:
    """Return, for each ``class_id``, a bitmap of the classes it shares an issue with, as 64-bit words in ``bits``."""
    class_finds = lookup(
        large_issue_finds,
        classes.where(F.col("handle_id") == F.col("class_id")),
        "handle_id",
    )
    issue_bitmaps = (
        class_finds.select("issue_id", *_bitmap_position())
        .groupBy("issue_id", "other_size", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    return materialize(
        skew_join_on_issue(class_finds.select("issue_id", "class_id"), issue_bitmaps)
        .groupBy("class_id", "other_size", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )


def page_rank(
    finds: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``handle_id``, with edges weighted by the number of shared issues.

    The edges are never built. Each handle sends a contribution to its issues and receives those of the other finders,
    so an iteration is linear in the finds, however many finders an issue has. The finds stay partitioned into blocks
    by contest, and an iteration shuffles just one value each way between a handle and each block it has finds in.
    """
    spark = finds.sparkSession
    is_huge = F.col("crowd") > HUGE_CROWD
    salted_finds, row_count = salt_hot_keys(finds, "contest", "issue_id")
    num_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / FINDS_PER_BLOCK)
    )
    finds_with_block = salted_finds.withColumn(
        "block", F.when(~is_huge, F.pmod(F.hash("contest", "lane"), F.lit(num_blocks)))
    )
    weight = F.sum(F.col("crowd") - 1).alias("weight")
    routing_table = finds_with_block.groupBy("handle_id").agg(
        weight, F.collect_set("block").alias("blocks")
    )
    handles, metrics = run_with_metrics(
        routing_table, materialize, handles=F.count("*")
    )
    partitioned_finds = (
        finds_with_block.where(~is_huge)
        .select("block", "handle_id", "issue_id")
        .repartitionById(num_blocks, F.col("block"))
    )
    huge_issue_finds = finds.where(is_huge).select("handle_id", "issue_id")
    huge_issue_count = huge_issue_finds.select("issue_id").distinct().count()
    uniform_score = 1 / max(metrics["handles"], 1)

    def propagate_within_blocks(contributions: DataFrame) -> DataFrame:
        messages = contributions.select(
            F.explode("blocks").alias("block"), "handle_id", "paid"
        )
        joined = partitioned_finds.join(
            messages.repartitionById(num_blocks, F.col("block")).hint("shuffle_hash"),
            ["block", "handle_id"],
        )
        return joined.withColumn(
            "balance", F.sum("paid").over(Window.partitionBy("issue_id", "block"))
        )

    def propagate_via_huge_issues(contributions: DataFrame) -> DataFrame:
        joined = join_node_values(
            huge_issue_finds,
            contributions.drop("blocks"),
            "handle_id",
            metrics["handles"],
        )
        return join_node_values(
            joined,
            joined.groupBy("issue_id").agg(F.sum("paid").alias("balance")),
            "issue_id",
            huge_issue_count,
        )

    def update_scores(scores: DataFrame) -> DataFrame:
        contribution = (F.col("score") / F.col("weight")).alias("paid")
        contributions = scores.join(handles, "handle_id").select(
            "handle_id", "blocks", contribution
        )
        if huge_issue_count:
            # The contributions are read several times, so without this the plan would grow exponentially.
            contributions = materialize(contributions)
            propagated = union_by_name(
                propagate_within_blocks(contributions),
                propagate_via_huge_issues(contributions),
            )
        else:
            propagated = propagate_within_blocks(contributions)
        incoming_score = F.sum(F.col("balance") - F.col("paid"))
        return propagated.groupBy("handle_id").agg(
            ((1 - damping) * uniform_score + damping * incoming_score).alias("score")
        )

    return iterate(
        handles.select("handle_id", F.lit(uniform_score).alias("score")),
        update_scores,
        iterations,
    )


def compute_handle_centrality(graph: FinderGraph, iterations: int = 20) -> DataFrame:
    """Compute the neighbour count and PageRank score of every handle that shares an issue."""
    spark = graph.finds.sparkSession
    with scoped_partition_sizing(spark, graph.finds.count()):
        neighbours, scores = run_concurrently(
            spark,
            [
                lambda: materialize(count_neighbours(graph.finds)),
                lambda: page_rank(graph.finds, iterations),
            ],
        )
    centrality = graph.handles.join(neighbours, "handle_id").join(scores, "handle_id")
    return centrality.select("handle_norm", "neighbours", "score")
