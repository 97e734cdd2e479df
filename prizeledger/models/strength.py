"""Handle ratings adjusted for each contest's payout level and the strength of its participants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.operators.graphs import iterate, join_node_values, with_node_ids
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize, run_concurrently


def estimate_handle_strength(
    joined_awards: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each handle's ``strength``: its earnings as a multiple of a baseline handle's in the same contests.

    Log earnings are modelled as a contest's level plus a handle's skill, fitted by alternating least squares.
    Each handle gets one pseudo-observation at the baseline, which limits the effect of a single large payout.
    """
    log_earnings = F.log1p(F.greatest(F.sum("award_usd"), F.lit(0)).cast("double"))
    earnings = materialize(
        joined_awards.groupBy("contest", "handle_norm").agg(
            log_earnings.alias("earned")
        )
    )

    def build_nodes(key_col: str, id_col: str) -> tuple[DataFrame, int]:
        nodes = with_node_ids(
            earnings.groupBy(key_col).agg(F.count("*").alias("entries")), id_col
        )
        return nodes, nodes.count()

    (handles, handle_count), (contests, contest_count) = run_concurrently(
        joined_awards.sparkSession,
        [
            lambda: build_nodes("handle_norm", "handle_id"),
            lambda: build_nodes("contest", "contest_id"),
        ],
    )
    entries = materialize(
        lookup(lookup(earnings, handles, "handle_norm"), contests, "contest").select(
            "handle_id", "contest_id", "earned"
        )
    )

    def update_skills(skills: DataFrame) -> DataFrame:
        contest_levels = (
            join_node_values(entries, skills, "handle_id", handle_count)
            .groupBy("contest_id")
            .agg(F.avg(F.col("earned") - F.col("skill")).alias("level"))
        )
        return (
            join_node_values(entries, contest_levels, "contest_id", contest_count)
            .groupBy("handle_id")
            .agg(
                (F.sum(F.col("earned") - F.col("level")) / (F.count("*") + 1)).alias(
                    "skill"
                )
            )
        )

    skills = iterate(
        handles.select("handle_id", F.lit(0.0).alias("skill")),
        update_skills,
        iterations,
    )
    return handles.join(skills, "handle_id").select(
        "handle_norm",
        F.col("entries").alias("contests_count"),
        F.exp("skill").alias("strength"),
    )
