"""Test network analyses against set-based brute force and on graphs too dense to enumerate all pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from prizeledger.operators import dealing, graphs, network, overlaps
from prizeledger.operators.overlaps import FinderGraph
from prizeledger.plans.network import queries
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    frame,
    collect_rows,
    count_shuffled_rows,
    collect_sorted_rows,
)


def issues_by_handle(findings):
    issues = defaultdict(set)
    for contest, finding, handle in findings:
        issues[handle].add((contest, finding))
    return issues


def count_shared_issues(issues):
    handles_by_issue = defaultdict(list)
    for handle, handle_issues in issues.items():
        for issue in handle_issues:
            handles_by_issue[issue].append(handle)
    shared_counts = defaultdict(Counter)
    for handles in handles_by_issue.values():
        for a, b in permutations(handles, 2):
            shared_counts[a][b] += 1
    return shared_counts


def brute_force_groups(issues):
    adjacency = {
        a: {
            b
            for b, shared in shared_counts.items()
            if shared >= 3 and 4 * shared >= max(len(issues[a]), len(issues[b]))
        }
        for a, shared_counts in count_shared_issues(issues).items()
    }
    rows, visited = [], set()
    for root in sorted(handle for handle in adjacency if adjacency[handle]):
        component, frontier = set(), {root} - visited
        while frontier:
            component |= frontier
            frontier = (
                set().union(*[adjacency[handle] for handle in frontier]) - component
            )
        visited |= component
        rows += [
            (handle, root, len(component), len(adjacency[handle]))
            for handle in component
        ]
    return sorted(rows)


def brute_force_centrality(issues, iterations=20):
    adjacency = count_shared_issues(issues)
    weighted_degrees = {handle: adjacency[handle].total() for handle in adjacency}
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contributions = {
            a: sum(
                scores[b] * weight / weighted_degrees[b]
                for b, weight in adjacency[a].items()
            )
            for a in adjacency
        }
        scores = {
            handle: 0.15 / len(adjacency) + 0.85 * contributions[handle]
            for handle in adjacency
        }
    return sorted(
        (handle, len(adjacency[handle]), scores[handle]) for handle in adjacency
    )


def build_finder_graph(spark, findings):
    return FinderGraph.from_awards(
        frame(spark, "contest string, finding string, handle_norm string", findings)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_groups_and_centrality_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    issues = issues_by_handle(
        query_reference_rows(data_dir, "SELECT contest, issue, handle_norm FROM finds")
    )
    assert (
        collect_sorted_rows(queries.co_finder_groups(spark, data_dir))
        == brute_force_groups(issues)
        != []
    )
    assert_same_rows(
        collect_sorted_rows(queries.handle_centrality(spark, data_dir)),
        brute_force_centrality(issues),
    )


def test_large_input_code_paths_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "TILE_SIZE", 3)
    monkeypatch.setattr(network, "LARGE_CROWD", 8)
    monkeypatch.setattr(graphs, "BROADCAST_NODES", 0)
    rng = random.Random(4)
    samples = {
        f"h{n}": [int(rng.paretovariate(0.5)) % 70 for _ in range(rng.randrange(1, 20))]
        for n in range(80)
    }
    samples |= {f"copy{n}": samples[f"h{n % 4}"] for n in range(10)}
    findings = [
        (str(issue % 4), f"H-{issue}", handle)
        for handle, handle_issues in samples.items()
        for issue in handle_issues
    ]
    issues = issues_by_handle(findings)
    graph = build_finder_graph(spark, findings)
    pairs = [(a, b, issues[a], issues[b]) for a, b in combinations(sorted(issues), 2)]

    assert collect_sorted_rows(network.find_co_finder_pairs(graph)) == [
        (a, b, len(x & y), len({contest for contest, _ in x & y}), len(x), len(y))
        for a, b, x, y in pairs
        if len(x & y) >= 3
    ]
    assert collect_sorted_rows(network.find_similar_handles(graph)) == [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for a, b, x, y in pairs
        if min(len(x), len(y)) >= 5 and 2 * len(x & y) >= len(x | y)
    ]
    assert collect_sorted_rows(
        network.find_co_finder_groups(graph)
    ) == brute_force_groups(issues)
    assert_same_rows(
        collect_sorted_rows(network.compute_handle_centrality(graph, iterations=3)),
        brute_force_centrality(issues, 3),
    )


def test_centrality_matches_brute_force_when_contests_and_issues_exceed_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(dealing, "LANE_ROWS", 90)
    monkeypatch.setattr(network, "HUGE_CROWD", 20)
    rng = random.Random(5)
    samples = [
        (int(rng.paretovariate(0.5)) % 40, f"h{rng.randrange(60)}") for _ in range(400)
    ]
    findings = [(str(issue % 4), f"H-{issue}", handle) for issue, handle in samples]
    scores = collect_sorted_rows(
        network.compute_handle_centrality(
            build_finder_graph(spark, findings), iterations=3
        )
    )
    assert_same_rows(scores, brute_force_centrality(issues_by_handle(findings), 3))


def test_page_rank_iteration_does_not_shuffle_per_issue_rows(spark):
    findings = [
        ("1", f"H-{issue}", f"h{(issue + n) % 10}")
        for issue in range(1000)
        for n in range(3)
    ]
    graph = build_finder_graph(spark, findings)
    shuffled_after_two, shuffled_after_three = (
        count_shuffled_rows(network.page_rank(graph.finds, iterations))
        for iterations in (2, 3)
    )
    assert 0 < shuffled_after_three - shuffled_after_two < 100


LARGE_HANDLE_COUNT = 100_000


def build_dense_graph(spark, *finding_cols):
    """Build a large graph where every handle reports the given issues. All pairs would be five billion rows."""
    handles_df = spark.range(LARGE_HANDLE_COUNT).withColumns(
        {"contest": F.lit("1"), "handle_norm": F.col("id").cast("string")}
    )
    return FinderGraph.from_awards(
        handles_df.withColumn("finding", F.explode(F.array(*finding_cols)))
    )


def test_pairs_and_neighbour_counts_scale_to_issues_shared_by_all_handles(spark):
    per_pair_issue = F.format_string("M-%d", F.shiftright("id", 1))
    graph = build_dense_graph(spark, F.lit("H-1"), F.lit("H-2"), per_pair_issue)
    assert collect_rows(
        network.find_co_finder_pairs(graph).groupBy("shared_issues").count()
    ) == [(3, LARGE_HANDLE_COUNT // 2)]
    assert collect_rows(
        network.count_neighbours(graph.finds).groupBy("neighbours").count()
    ) == [(LARGE_HANDLE_COUNT - 1, LARGE_HANDLE_COUNT)]


def test_many_identical_accounts_form_one_group(spark):
    groups_df = network.find_co_finder_groups(
        build_dense_graph(spark, F.lit("H-1"), F.lit("H-2"), F.lit("H-3"))
    )
    assert collect_rows(
        groups_df.groupBy("group_id", "group_size", "links").count()
    ) == [("0", LARGE_HANDLE_COUNT, LARGE_HANDLE_COUNT - 1, LARGE_HANDLE_COUNT)]


def test_connected_components_of_long_chains(spark):
    edges_df = spark.range(600).select(
        F.col("id").alias("a"), (F.col("id") + 2).alias("b")
    )
    components_df = (
        graphs.connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_rows(components_df.drop("component")) == [(0, 301), (1, 301)]


def test_pairs_sharing_one_low_degree_issue_are_not_materialized(spark, monkeypatch):
    # Model handles as grid points and issues as lines, so any two handles share at most one issue.
    grid = [(x, y) for x in range(23) for y in range(23)]
    findings = [
        (str(slope), f"H-{(y + slope * x) % 23}", f"h{x}/{y}")
        for x, y in grid
        for slope in range(5)
    ]
    findings += [
        ("9", f"H-{issue}", handle) for issue in range(3) for handle in ("ann", "bob")
    ]
    graph = build_finder_graph(spark, findings)
    materialized_dfs = []
    original_materialize = overlaps.materialize
    monkeypatch.setattr(
        overlaps,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    assert collect_rows(network.find_co_finder_pairs(graph)) == [
        ("ann", "bob", 3, 1, 3, 3)
    ]
    assert max(df.count() for df in materialized_dfs) <= len(findings)
