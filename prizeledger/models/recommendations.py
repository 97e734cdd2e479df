"""Recommend sponsors that an auditor has not worked for yet but is likely to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.numbers import quotient
from prizeledger.models.holdout import first_test_month
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.operators.ordering import add_positions, top_n_per_group
from prizeledger.session import materialize

# Shares are fixed-point integers at this scale, rounded up, so that scores and ties are exact.
SHARE_SCALE = 10**9

# Each pass multiplies the scan depth in the league rankings by this factor.
_DEPTH_FACTOR = 4


def recommend_sponsors(dated_awards: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` new sponsors for each handle, based on contests before the test period.

    Auditors tend to stay in the same leagues. A sponsor's score is the sum, over all leagues, of its share of the
    league's entries times the handle's number of entries there. Ties are broken by sponsor name. If the handle's
    leagues have too few new sponsors, the list is padded with the most popular ones overall. Contests without a
    sponsor are excluded, including when determining the test period.

    The threshold algorithm gives an exact result without scoring every sponsor. Each league's ranking is scanned
    from the top, and a handle is complete once its ``n``-th best score exceeds the upper bound for unscanned
    sponsors (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001).
    """
    sponsored_awards = dated_awards.withColumnRenamed(
        "contest_sponsor", "sponsor"
    ).dropna(subset="sponsor")
    league = F.coalesce(F.lower("league"), F.lit("")).alias("league")
    entries = materialize(
        sponsored_awards.select(
            "handle_norm", "contest", "month_index", "sponsor", league
        ).distinct()
    )
    history = entries.where(F.col("month_index") < first_test_month(entries))

    rankings = materialize(_rank_sponsors_by_league(history))
    affinities = materialize(
        history.groupBy("handle_norm", "league").agg(F.count("*").alias("taste"))
    )
    known_pairs = history.select("handle_norm", "sponsor").distinct()
    # Scanning a ranking to this depth is guaranteed to find n sponsors that are new to the handle, or all that exist.
    scan_depths = materialize(
        known_pairs.groupBy("handle_norm").agg((F.count("*") + n).alias("depth"))
    )

    completed_batches, pending = [], scan_depths
    while not completed_batches or not pending.isEmpty():
        top_candidates, upper_bounds = _score_candidates(
            lookup(affinities, pending, "handle_norm"), rankings, known_pairs, n
        )
        nth_scores = top_candidates.where(F.col("position") == n).select(
            "handle_norm", "score"
        )
        pending = materialize(
            upper_bounds.join(nth_scores, "handle_norm", "left")
            .where(F.coalesce("score", F.lit(0)) <= F.col("bound"))
            .select("handle_norm", (F.col("depth") * _DEPTH_FACTOR).alias("depth"))
        )
        completed_batches.append(
            top_candidates.join(pending, "handle_norm", "left_anti")
        )
    recommendations = _pad_with_popular_sponsors(
        materialize(union_by_name(*completed_batches)),
        history,
        known_pairs,
        scan_depths,
        n,
    )
    return recommendations.select("handle_norm", "position", "sponsor")


def _rank_sponsors_by_league(history: DataFrame) -> DataFrame:
    rankings = add_positions(
        history.groupBy("league", "sponsor").count(),
        [F.desc("count"), "sponsor"],
        by=["league"],
    )
    league_sizes = rankings.groupBy("league").agg(F.sum("count").alias("size"))
    share = quotient(
        F.col("count").cast("decimal(20,0)") * SHARE_SCALE + F.col("size") - 1,
        F.col("size"),
    )
    return lookup(rankings, league_sizes, "league").select(
        "league", "position", "sponsor", share.alias("share")
    )


def _score_candidates(
    affinities: DataFrame, rankings: DataFrame, known_pairs: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """Return each handle's top ``n`` new sponsors within ``depth``, fully scored, and an upper ``bound`` for any below it."""
    positions = affinities.withColumn(
        "position", F.explode(F.sequence(F.lit(1), "depth"))
    )
    scanned = lookup(positions, rankings, ["league", "position"])
    next_unscanned = lookup(
        affinities.withColumn("position", F.col("depth") + 1),
        rankings,
        ["league", "position"],
    )
    weighted_sum = F.sum(F.col("taste") * F.col("share"))
    candidates = (
        scanned.select(known_pairs.columns)
        .distinct()
        .join(known_pairs, known_pairs.columns, "left_anti")
    )
    score_terms = lookup(
        lookup(candidates, affinities, "handle_norm"), rankings, ["league", "sponsor"]
    )
    scores = score_terms.groupBy(known_pairs.columns).agg(weighted_sum.alias("score"))
    top_candidates = materialize(
        top_n_per_group(scores, n, ["handle_norm"], [F.desc("score"), "sponsor"])
    )
    return top_candidates, next_unscanned.groupBy("handle_norm", "depth").agg(
        weighted_sum.alias("bound")
    )


def _pad_with_popular_sponsors(
    recommendations: DataFrame,
    history: DataFrame,
    known_pairs: DataFrame,
    scan_depths: DataFrame,
    n: int,
) -> DataFrame:
    """Pad the few lists shorter than ``n`` with the most popular sponsors that are new to the handle."""
    incomplete_handles = scan_depths.join(
        recommendations.where(F.col("position") == n), "handle_norm", "left_anti"
    )
    if incomplete_handles.isEmpty():
        return recommendations
    global_ranking = add_positions(
        history.groupBy("sponsor").count(), [F.desc("count"), "sponsor"]
    )
    positions = incomplete_handles.select(
        "handle_norm", F.explode(F.sequence(F.lit(1), "depth")).alias("position")
    )
    fallbacks = lookup(positions, global_ranking, "position").join(
        union_by_name(known_pairs, recommendations), known_pairs.columns, "left_anti"
    )
    combined = union_by_name(recommendations, fallbacks).withColumnRenamed(
        "position", "place"
    )
    return top_n_per_group(
        combined, n, ["handle_norm"], [F.col("score").isNull(), "place"]
    )
