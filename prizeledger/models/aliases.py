"""Entity resolution for handles that belong to the same auditor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.money import round_to_cents, total
from prizeledger.functions.times import month_label
from prizeledger.operators.graphs import connected_components, with_node_ids
from prizeledger.operators.issues import ISSUE_KEY, filter_issue_awards
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.operators.ledger import join_contests
from prizeledger.session import materialize

# Matches a base name followed by a separator and a short suffix, as in `ann_alt`. Group 1 captures the base name.
_SUFFIXED_NAME_PATTERN = r"(?s)\A(.+)[\s._-][a-z0-9]{1,8}\z"

_SEPARATOR_PATTERN = r"(?U)[\s._-]"

# Minimum number of issues that must move to an existing handle to count as a rename. A new handle needs only one.
MIN_MOVED_ISSUES = 2


def find_alias_groups(exports: Sequence[DataFrame]) -> DataFrame:
    """Assign each ``handle_norm`` in the valid awards of successive exports a ``component`` shared by its aliases.

    Handles are linked transitively, based on three kinds of ``evidence``:

    * ``spelling``: the names differ only in accents or separators
    * ``second_account``: a name adds a suffix to another, as in ``ann_alt``, and shares most of its issues with it
    * ``renamed``: a handle is missing from the next export, and one other handle has gained most of its issues

    Shared issues or a similar name alone are not enough: teammates share issues, and ``team`` and
    ``team_new`` may be unrelated.
    """
    awards = union_by_name(
        *[
            export_df.withColumn("export", F.lit(index))
            for index, export_df in enumerate(exports)
        ]
    )
    # Maximum award amount per export, or null for exports with no award.
    max_amounts = F.array(
        *[
            F.max(F.when(awards.export == index, awards.award_usd))
            for index in range(len(exports))
        ]
    )
    handles = with_node_ids(
        awards.groupBy("handle_norm").agg(max_amounts.alias("amounts")), "node"
    )
    findings = materialize(
        filter_issue_awards(awards)
        .groupBy(*ISSUE_KEY, "handle_norm")
        .agg(max_amounts.alias("amounts"))
    )
    rename_links = [
        _link_renamed_handles(findings, handles, index)
        for index in range(len(exports) - 1)
    ]
    links = materialize(
        union_by_name(
            _link_by_spelling(handles),
            _link_secondary_accounts(findings, handles),
            *rename_links
        )
    )
    evidence = (
        links.select(F.explode(F.array("a", "b")).alias("node"), "evidence")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("evidence")).alias("evidence"))
    )
    return handles.join(
        connected_components(links).join(evidence, "node"), "node", "left"
    ).selectExpr(
        "handle_norm",
        "coalesce(component, node) AS component",
        "coalesce(evidence, array()) AS evidence",
    )


def resolve_handle_aliases(
    prior_awards: DataFrame, current_awards: DataFrame, contests: DataFrame
) -> DataFrame:
    """Return each handle in two exports with its ``auditor``, that auditor's metrics and the ``evidence``, for review.

    The canonical handle is the one with the most current awards. Metrics cover all valid awards in the current export.
    """
    handle_stats = (
        join_contests(current_awards, contests.select("contest", "start_date"), "left")
        .groupBy("handle_norm")
        .agg(
            F.count("*").alias("awards"),
            F.sum("award_usd").alias("usd"),
            F.min("start_date").alias("first"),
            F.max("start_date").alias("last"),
        )
    )
    members = materialize(
        find_alias_groups([prior_awards, current_awards])
        .join(handle_stats, "handle_norm", "left")
        .fillna(0)
    )
    auditors = members.groupBy("component").agg(
        F.min_by("handle_norm", F.struct(-F.col("awards"), "handle_norm")).alias(
            "auditor"
        ),
        F.count("*").alias("auditor_handles"),
        F.sum("awards").alias("auditor_findings"),
        round_to_cents(F.sum("usd")).alias("auditor_usd"),
        month_label(F.min("first")).alias("first_month"),
        month_label(F.max("last")).alias("last_month"),
    )
    return lookup(members, auditors, "component").select(
        "handle_norm", *auditors.drop("component").columns, "evidence"
    )


def merge_alias_careers(alias_groups: DataFrame, dated_awards: DataFrame) -> DataFrame:
    """Return each handle from :func:`find_alias_groups` with its payout and its auditor's career metrics for one export.

    The ``auditor`` is the group's handle that sorts first. Without dated awards, totals are 0 and months are null.
    """
    monthly_payouts = materialize(
        dated_awards.groupBy("handle_norm", "month").agg(
            F.sum("award_usd").alias("usd")
        )
    )
    activity = alias_groups.select("handle_norm", "component").join(
        monthly_payouts, "handle_norm", "left"
    )
    handles = activity.groupBy("handle_norm", "component").agg(
        round_to_cents(total("usd")).alias("handle_usd")
    )
    auditors = activity.groupBy("component").agg(
        F.min("handle_norm").alias("auditor"),
        round_to_cents(total("usd")).alias("auditor_usd"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.size(F.collect_set("month")).alias("active_months"),
    )
    return lookup(handles, auditors, "component").select(
        "handle_norm", "auditor", "handle_usd", *auditors.columns[2:]
    )


def _name_match_key(handle_norm: Column) -> Column:
    """Build a match key by removing separators and applying a case- and accent-insensitive collation."""
    stripped_name = F.regexp_replace(handle_norm, _SEPARATOR_PATTERN, "")
    return F.collate(F.nullif(stripped_name, F.lit("")), "UNICODE_CI_AI")


def _link_by_spelling(handles: DataFrame) -> DataFrame:
    """Link each handle to one representative with the same match key, which avoids generating all pairs."""
    match_keys = handles.select(
        F.col("node").alias("a"),
        _name_match_key(F.col("handle_norm")).alias("skeleton"),
    ).dropna()
    representatives = (
        match_keys.groupBy("skeleton")
        .agg(F.min("a").alias("b"), F.count("*").alias("alike"))
        .where(F.col("alike") > 1)
    )
    links = lookup(match_keys, representatives, "skeleton").where(
        F.col("a") != F.col("b")
    )
    return links.select("a", "b", F.lit("spelling").alias("evidence"))


def _link_secondary_accounts(findings: DataFrame, handles: DataFrame) -> DataFrame:
    base_names = handles.select(
        "handle_norm",
        F.regexp_extract("handle_norm", _SUFFIXED_NAME_PATTERN, 1).alias("other"),
    )
    candidates = base_names.where("other != ''").withColumn("min_issues", F.lit(1))
    return _confirm_links(
        candidates, findings, findings, handles, evidence="second_account"
    )


def _link_renamed_handles(
    findings: DataFrame, handles: DataFrame, export_index: int
) -> DataFrame:
    """Link handles that were renamed between the export at ``export_index`` and the next one.

    A pair is a candidate when exactly one removed handle lost an award and exactly one handle gained it. A hash of
    each handle's issue set counts as one more award, which disambiguates teammates renamed at the same time.
    """
    usd_before = F.col("amounts")[export_index]
    usd_after = F.col("amounts")[export_index + 1]
    is_lost = usd_before.isNotNull() & usd_after.isNull()
    is_gained = usd_before.isNull() & usd_after.isNotNull()
    findings = findings.withColumns(
        {"usd": F.coalesce(usd_before, usd_after), "lost": is_lost, "gained": is_gained}
    )
    removed_handles = handles.where(is_lost).select("handle_norm")
    lost = lookup(findings.where("lost"), removed_handles, "handle_norm")
    gained = findings.where("gained")
    changes = materialize(union_by_name(lost, gained).drop("amounts"))
    issue_set_hashes = changes.groupBy("handle_norm", "lost", "gained").agg(
        F.bit_xor(F.xxhash64(*ISSUE_KEY)).alias("career")
    )
    candidates = (
        union_by_name(changes, issue_set_hashes)
        .groupBy(*ISSUE_KEY, "usd", "career")
        .agg(
            ((F.count_if("lost") == 1) & (F.count_if("gained") == 1)).alias("moved"),
            F.max(F.when(F.col("lost"), F.col("handle_norm"))).alias("handle_norm"),
            F.max(F.when(F.col("gained"), F.col("handle_norm"))).alias("other"),
        )
        .where("moved")
        .groupBy("handle_norm", "other")
        .count()
        .groupBy("handle_norm")
        .agg(F.max_by("other", F.struct("count", "other")).alias("other"))
    )
    thresholds = handles.select(
        "handle_norm", F.when(is_gained, 1).otherwise(MIN_MOVED_ISSUES)
    ).toDF("other", "min_issues")
    return _confirm_links(
        lookup(candidates, thresholds, "other"),
        lost,
        gained,
        handles,
        evidence="renamed",
    )


def _confirm_links(
    candidates: DataFrame,
    source_findings: DataFrame,
    target_findings: DataFrame,
    handles: DataFrame,
    evidence: str,
) -> DataFrame:
    """Link each ``handle_norm`` to its one candidate ``other`` if they share most of its issues, and at least ``min_issues``."""
    target_issues = target_findings.select(
        *ISSUE_KEY, F.col("handle_norm").alias("other"), F.lit(True).alias("shared")
    )
    confirmed_pairs = (
        lookup(source_findings, candidates, "handle_norm")
        .join(target_issues, [*ISSUE_KEY, "other"], "left")
        .groupBy("handle_norm", "other")
        .agg(
            F.expr(
                "count(shared) >= max(min_issues) AND 2 * count(shared) > count(*)"
            ).alias("confirmed")
        )
        .where("confirmed")
    )
    nodes = handles.select("handle_norm", "node")
    links = lookup(
        confirmed_pairs.join(nodes.toDF("handle_norm", "a"), "handle_norm"),
        nodes.toDF("other", "b"),
        "other",
    )
    return links.select("a", "b", F.lit(evidence).alias("evidence"))
