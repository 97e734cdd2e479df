"""An exact set-similarity join of handles on their issues, which avoids pair explosion on issues with many finders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.functions.numbers import ceil_div
from prizeledger.operators.dealing import repartition_by_pair, salt_hot_keys
from prizeledger.operators.graphs import with_node_ids
from prizeledger.operators.issues import ISSUE_KEY, filter_issue_awards
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.session import (
    materialize,
    run_with_metrics,
    num_shuffle_partitions,
    scoped_partition_sizing,
)

# Target number of left-side rows per tile (salt bucket) when joining on a skewed issue.
TILE_SIZE = 1_000

_NO_CUTOFF = 2**63 - 1

# The two handle ids, and the number of issues they must share.
_PAIR_COLUMNS = ("a", "b", "required")


@dataclass(frozen=True)
class FinderGraph:
    """Bipartite graph of handles and the issues they found, keyed by numeric ids.

    ``handles`` has ``handle_id``, ``handle_norm`` and the handle's number of ``issues``. ``finds``
    has one row per handle and issue, for issues with at least two finders: ``handle_id``, ``issues``,
    ``issue_id``, ``contest`` and ``crowd`` (the issue's finder count).
    """

    handles: DataFrame
    finds: DataFrame

    @classmethod
    def from_awards(cls, kept: DataFrame) -> "FinderGraph":
        """Build and materialize the graph, ignoring case and duplicate awards."""
        awards, row_count = salt_hot_keys(
            filter_issue_awards(kept).select(*ISSUE_KEY, "handle_norm"),
            "contest",
            "handle_norm",
        )
        with scoped_partition_sizing(kept.sparkSession, row_count):
            salted_finds = materialize(_distinct_finds_by_salt(awards, row_count))
            handles = with_node_ids(
                salted_finds.groupBy("handle_norm").agg(F.count("*").alias("issues")),
                "handle_id",
            )
            finds = lookup(
                _merge_salted_issues(salted_finds).where(F.col("crowd") > 1),
                handles,
                "handle_norm",
            )
            return cls(
                handles,
                materialize(
                    finds.select("handle_id", "issues", "issue_id", "contest", "crowd")
                ),
            )


def _distinct_finds_by_salt(awards: DataFrame, rows: int) -> DataFrame:
    """Deduplicate finds and add an ``issue_id`` and ``crowd`` per issue and salt (``lane``), in a single shuffle."""
    salt_window = Window.partitionBy(*ISSUE_KEY, "lane")
    return (
        awards.repartition(
            num_shuffle_partitions(awards.sparkSession, rows), *ISSUE_KEY, "lane"
        )
        .distinct()
        .withColumn("issue_id", F.monotonically_increasing_id())
        .withColumns(
            {
                "issue_id": F.min("issue_id").over(salt_window),
                "crowd": F.count("*").over(salt_window),
            }
        )
    )


def _merge_salted_issues(finds: DataFrame) -> DataFrame:
    """Give each issue that spans several salt buckets a single id and its total finder count."""
    salted_finds = finds.where(F.col("lane").isNotNull())
    issues = salted_finds.groupBy(*ISSUE_KEY).agg(
        F.min("issue_id").alias("issue_id"), F.count("*").alias("crowd")
    )
    return union_by_name(
        finds.where(F.col("lane").isNull()),
        lookup(salted_finds.drop("issue_id", "crowd"), issues, ISSUE_KEY),
    )


@dataclass(frozen=True)
class OverlapRule:
    """The minimum number of issues two handles must share, as functions of their issue counts.

    ``required`` takes the smaller and the larger count. The other two give its lower bound over
    all qualifying pairs in which a handle is the smaller or the larger side, respectively.
    """

    required: Callable[[Column, Column], Column]
    least_as_smaller: Callable[[Column], Column]
    least_as_larger: Callable[[Column], Column]


def group_identical_handles(finds: DataFrame) -> DataFrame:
    """Group handles with identical ``finds`` into equivalence classes.

    Returns ``handle_id``, ``class_id`` (one member's id) and ``class_size``. Issue sets are compared
    by a 128-bit fingerprint, so a handle's issues are never collected into one row.
    Any columns of ``finds`` besides ``handle_id`` and ``issue_id`` must be equal too.
    """
    fingerprint_aggs = [
        F.bit_xor(F.xxhash64(F.lit(seed), "issue_id")).alias(f"fingerprint{seed}")
        for seed in (1, 2)
    ]
    fingerprints = materialize(
        finds.groupBy(*finds.drop("issue_id").columns).agg(*fingerprint_aggs)
    )
    class_keys = fingerprints.drop("handle_id").columns
    classes = fingerprints.groupBy(*class_keys).agg(
        F.min("handle_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return materialize(
        lookup(fingerprints, materialize(classes), class_keys).select(
            "handle_id", "class_id", "class_size"
        )
    )


def skew_join_on_issue(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two tables on ``issue_id``, salting issues with many ``left`` rows to spread them across tasks."""
    issue_counts = (
        left.groupBy("issue_id")
        .count()
        .withColumn("tiles", ceil_div(F.col("count"), TILE_SIZE))
    )
    skewed_issues, metrics = run_with_metrics(
        issue_counts,
        lambda df: materialize(df.where(F.col("tiles") > 1).drop("count")),
        size=F.sum("count"),
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    salted_left = lookup(left, skewed_issues, "issue_id", "left").withColumn(
        "tile", F.pmod(F.xxhash64(*left.columns), num_tiles)
    )
    replicated_right = lookup(right, skewed_issues, "issue_id", "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
    )
    # The join output is far larger than its input, so Spark must not coalesce partitions based on input size.
    num_partitions = num_shuffle_partitions(left.sparkSession, metrics["size"])
    join_keys = ["issue_id", "tile"]
    partitioned_left = (
        salted_left.drop("tiles").repartition(num_partitions, *join_keys).hint("merge")
    )
    return replicated_right.drop("tiles").join(partitioned_left, join_keys).drop("tile")


def find_overlapping_pairs(
    finds: DataFrame, rule: OverlapRule, large_issue_threshold: int
) -> DataFrame:
    """Return all pairs that satisfy ``rule``: ``a``, ``b``, ``shared_issues`` and ``shared_contests``.

    For a handle that must share ``k`` issues, up to ``k - 1`` of its most frequently found issues form its
    suffix: any match must also share one of the rest, its prefix. Only prefixes are joined, and suffix issues
    are then looked up for the pairs that can still qualify. An issue that every handle found therefore
    generates no candidates by itself, and no pair is missed. This is prefix filtering (Xiao, Wang, Lin and
    Yu, "Efficient similarity joins for near duplicate detection", 2008).

    Only issues with more than ``large_issue_threshold`` finders go into a suffix, since the others are cheaper to join
    than to look up. Pairs with no suffix issues are aggregated in one shuffle, and materialized only if they qualify.
    """
    cutoffs = _prefix_filter_cutoffs(
        finds.where(F.col("crowd") > large_issue_threshold), rule
    )
    cutoff_defaults = {
        "cut_a": _NO_CUTOFF,
        "cut_b": _NO_CUTOFF,
        "held_a": 0,
        "held_b": 0,
    }
    finds_with_cutoffs, metrics = run_with_metrics(
        lookup(finds, cutoffs, "handle_id", "left").fillna(cutoff_defaults),
        materialize,
        ends=F.sum(F.when(F.col("crowd") < F.col("cut_a"), F.col("crowd") - 1)),
        held=F.max(F.greatest("held_a", "held_b")),
    )

    def select_prefix(side: str) -> DataFrame:
        return finds_with_cutoffs.where(F.col("crowd") < F.col(f"cut_{side}")).select(
            "issue_id",
            "contest",
            F.col("handle_id").alias(side),
            F.col("issues").alias(f"issues_{side}"),
            f"cut_{side}",
            f"held_{side}",
        )

    smaller_count = F.col("issues_a")
    larger_count = F.col("issues_b")
    min_overlap = rule.required(smaller_count, larger_count)
    # The join finds every shared issue below the lower cutoff. The rest are in the suffix of the handle with that cutoff.
    a_has_lower_cutoff = F.col("cut_a") <= F.col("cut_b")
    suffix_size = F.when(a_has_lower_cutoff, F.col("held_a")).otherwise(F.col("held_b"))
    estimated_pair_count = metrics["ends"] // 2
    with scoped_partition_sizing(finds.sparkSession, estimated_pair_count):
        prefix_matches = (
            skew_join_on_issue(select_prefix("a"), select_prefix("b").drop("contest"))
            .where(
                (
                    (smaller_count < larger_count)
                    | ((smaller_count == larger_count) & (F.col("a") < F.col("b")))
                )
                & (smaller_count >= min_overlap)
            )
            .withColumns(
                {
                    "required": min_overlap,
                    "a_owns_cut": a_has_lower_cutoff,
                    "held": suffix_size,
                }
            )
        )
        overlaps = (
            repartition_by_pair(
                prefix_matches.where(F.col("held") == 0).select(
                    *_PAIR_COLUMNS, "contest"
                ),
                "a",
                "b",
                estimated_pair_count,
            )
            .groupBy(*_PAIR_COLUMNS, "cell", "contest")
            .count()
            .groupBy(*_PAIR_COLUMNS, "cell")
            .agg(
                F.sum("count").alias("shared_issues"),
                F.count("contest").alias("shared_contests"),
            )
        )
        if metrics["held"]:
            overlaps = union_by_name(
                overlaps,
                _add_suffix_overlap(
                    prefix_matches.where(F.col("held") > 0), finds_with_cutoffs, finds
                ),
            )
        return materialize(
            overlaps.where(F.col("shared_issues") >= F.col("required")).drop(
                "required", "cell"
            )
        )


def _add_suffix_overlap(
    prefix_matches: DataFrame, marked: DataFrame, finds: DataFrame
) -> DataFrame:
    """Sum each pair's prefix overlap, adding the suffix overlap for pairs that can still qualify."""
    prefix_overlaps = materialize(
        prefix_matches.groupBy(*_PAIR_COLUMNS, "a_owns_cut", "held", "contest").agg(
            F.count("*").alias("shared")
        )
    )
    candidates = (
        prefix_overlaps.groupBy(*_PAIR_COLUMNS, "a_owns_cut", "held")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") + F.col("held") >= F.col("required"))
    )
    suffix_matches = _shared_suffix_issues(candidates, marked, finds).select(
        *_PAIR_COLUMNS, "contest", F.lit(1).alias("shared")
    )
    return (
        union_by_name(prefix_overlaps, suffix_matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum("shared").alias("shared_issues"),
            F.count_distinct("contest").alias("shared_contests"),
        )
    )


def _prefix_filter_cutoffs(finds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compute each handle's suffix cutoff and suffix size, as side ``a`` (smaller) and as side ``b``.

    The cutoff is the finder count at which the suffix starts. Each window partition has one row per
    distinct finder count, so at most the square root of twice the number of finds.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("handle_id").orderBy(F.desc("crowd"))
    )
    suffix_sizes = (
        finds.groupBy("handle_id", "issues", "crowd")
        .count()
        .withColumn("held", cumulative_count)
    )
    aggregates = []
    for side, min_overlap in {
        "a": rule.least_as_smaller,
        "b": rule.least_as_larger,
    }.items():
        in_suffix = F.col("held") < min_overlap(F.col("issues"))
        aggregates += [
            F.min(F.when(in_suffix, F.col("crowd")).otherwise(_NO_CUTOFF)).alias(
                f"cut_{side}"
            ),
            F.max(F.when(in_suffix, F.col("held")).otherwise(0)).alias(f"held_{side}"),
        ]
    return materialize(suffix_sizes.groupBy("handle_id").agg(*aggregates))


def _shared_suffix_issues(
    candidates: DataFrame, marked: DataFrame, finds: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared issue in the suffix of the handle with the lower cutoff."""

    def pick_by_lower_cutoff(col_if_a: str, col_if_b: str) -> Column:
        return F.when(F.col("a_owns_cut"), F.col(col_if_a)).otherwise(F.col(col_if_b))

    suffix_finds = (
        marked.withColumn("a_owns_cut", F.explode(F.lit([True, False])))
        .where(F.col("crowd") >= pick_by_lower_cutoff("cut_a", "cut_b"))
        .select(F.col("handle_id").alias("owner"), "a_owns_cut", "issue_id", "contest")
    )
    candidate_issues = lookup(
        candidates.withColumn("owner", pick_by_lower_cutoff("a", "b")),
        suffix_finds,
        ["owner", "a_owns_cut"],
    )
    return candidate_issues.withColumn(
        "handle_id", pick_by_lower_cutoff("b", "a")
    ).join(finds, ["handle_id", "issue_id"], "left_semi")
