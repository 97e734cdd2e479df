"""Metrics on issues and their finders. An issue is keyed by contest and case-insensitive finding id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents, total
from prizeledger.functions.numbers import percent, ratio
from prizeledger.operators.dealing import salt_hot_keys
from prizeledger.operators.joins import union_by_name
from prizeledger.session import num_shuffle_partitions

ISSUE_KEY = ("contest", "finding")

# Allowed difference between a finder's points and an even share, since exports round the points.
SLICE_TOLERANCE = 0.001

# Absorbs floating-point error: as doubles, 1 and 0.999 differ by slightly more than 0.001.
_FLOAT_EPSILON = 1e-12


def filter_issue_awards(awards_df: DataFrame) -> DataFrame:
    """Return the awards that have a finding id, with ``finding`` normalized to upper case."""
    return awards_df.dropna(subset="finding").withColumn("finding", F.upper("finding"))


def solo_findings(eligible_df: DataFrame) -> DataFrame:
    """Return each handle's high and medium issue counts, solo (single-finder) issue counts and solo payout."""
    findings_df = (
        filter_issue_awards(eligible_df)
        .where(F.col("severity").isin("high", "medium"))
        .groupBy(
            *ISSUE_KEY, (F.col("severity") == "high").alias("is_high"), "handle_norm"
        )
        .agg(F.sum("award_usd").alias("usd"))
    )
    solo_df = (
        findings_df.groupBy(*ISSUE_KEY, "is_high")
        .agg(
            (F.count("*") == 1).alias("is_solo"),
            F.max("handle_norm").alias("handle_norm"),
            F.sum("usd").alias("usd"),
        )
        .where("is_solo")
    )
    is_high = F.col("is_high")
    is_solo = F.col("is_solo")
    return (
        union_by_name(findings_df.withColumn("is_solo", F.lit(False)), solo_df)
        .groupBy("handle_norm")
        .agg(
            F.count_if(is_high & ~is_solo).alias("high_issues"),
            F.count_if(is_high & is_solo).alias("high_solo"),
            F.count_if(~is_high & ~is_solo).alias("med_issues"),
            F.count_if(~is_high & is_solo).alias("med_solo"),
            round_to_cents(total(F.when(is_solo, F.col("usd")))).alias("solo_usd"),
        )
    )


def issue_crowding(dated_df: DataFrame) -> DataFrame:
    """Summarize finders per issue and the average payout per finding, by year and severity."""
    issues_df = (
        filter_issue_awards(dated_df)
        .groupBy("year", "severity", *ISSUE_KEY)
        .agg(
            F.count_distinct("handle_norm").alias("finders"),
            F.sum("award_usd").alias("usd"),
        )
    )
    return issues_df.groupBy("year", "severity").agg(
        F.count("*").alias("issues"),
        ratio(F.sum("finders"), F.count("*")).alias("finders_per_issue"),
        F.max("finders").alias("most_finders"),
        percent(F.count_if(F.col("finders") == 1), F.count("*")).alias("solo_pct"),
        ratio(F.sum("usd"), F.sum("finders")).alias("usd_per_find"),
    )


def award_split_audit(awards_df: DataFrame) -> DataFrame:
    """Return issues with duplicate awards for a finder, an incorrect finder count or unevenly split points.

    The partition count scales with the number of awards, and hot contests are salted across several tasks.
    """
    is_uneven = (
        F.abs(F.col("slice") - F.try_divide("pie", "split"))
        > SLICE_TOLERANCE + _FLOAT_EPSILON
    )
    issue_awards_df = filter_issue_awards(awards_df).select(
        *ISSUE_KEY, "handle_norm", "split", is_uneven.alias("uneven")
    )
    issue_awards_df, row_count = salt_hot_keys(
        issue_awards_df, "contest", "handle_norm"
    )
    num_partitions = num_shuffle_partitions(awards_df.sparkSession, row_count)
    is_first = (
        F.row_number().over(
            Window.partitionBy(*ISSUE_KEY, "lane", "handle_norm").orderBy("split")
        )
        == 1
    )
    split_counts_df = (
        issue_awards_df.repartition(num_partitions, *ISSUE_KEY, "lane")
        .withColumn("is_first", is_first)
        .groupBy(*ISSUE_KEY, "lane", "split")
        .agg(
            F.count("*").alias("awards"),
            F.count_if("is_first").alias("firsts"),
            F.count_if("uneven").alias("uneven"),
        )
    )
    return (
        split_counts_df.repartition(num_partitions, *ISSUE_KEY)
        .withColumn("finders", F.sum("firsts").over(Window.partitionBy(*ISSUE_KEY)))
        .groupBy(*ISSUE_KEY, "finders")
        .agg(
            F.sum("awards").alias("award_rows"),
            total(F.when(F.col("split") != F.col("finders"), F.col("awards"))).alias(
                "wrong_split_rows"
            ),
            F.sum("uneven").alias("wrong_slice_rows"),
        )
        .where(
            (F.col("award_rows") > F.col("finders"))
            | (F.col("wrong_split_rows") + F.col("wrong_slice_rows") > 0)
        )
        .select(
            *ISSUE_KEY, "award_rows", "finders", "wrong_split_rows", "wrong_slice_rows"
        )
    )
