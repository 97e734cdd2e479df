"""Data quality checks that explain which exported rows are excluded from the totals, and where totals disagree."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.categories import reasons
from prizeledger.functions.evaluation import with_pushdown_barrier
from prizeledger.functions.money import round_to_cents, total
from prizeledger.functions.numbers import parse_money, ratio
from prizeledger.functions.text import cleaned
from prizeledger.functions.times import parse_time
from prizeledger.operators.joins import lookup, union_by_name
from prizeledger.operators.ledger import (
    DEFAULT_MIN_YEAR,
    is_complete,
    is_dated,
    is_eligible,
    is_shown,
    join_contests,
)
from prizeledger.operators.trends import payout_aggregates
from prizeledger.schemas import (
    CONTEST_COLUMNS,
    FINDING_COLUMNS,
    MONEY_COLUMNS,
    SCORE_COLUMNS,
    TIME_COLUMNS,
)

POPULATIONS = ("raw", "kept", "joined", "dated", "eligible", "shown")

# A contest's total awards match its prize pool if they are within this percentage of it.
POOL_TOLERANCE_PERCENT = 1


def _population_bit(population: str) -> int:
    return 1 << POPULATIONS.index(population)


def _membership_mask(**conditions: Column) -> Column:
    """Build a bitmask with one bit set for each population whose condition is true."""
    return reduce(
        operator.add,
        [
            F.when(condition, _population_bit(name)).otherwise(0)
            for name, condition in conditions.items()
        ],
    )


def population_funnel(
    raw_findings: DataFrame, contests: DataFrame, min_year: int = DEFAULT_MIN_YEAR
) -> DataFrame:
    """Compute row, contest and handle counts and total payout for the raw findings and each derived set of awards.

    Every row is tagged with a bitmask of the populations it belongs to, so all six are aggregated in one pass.
    """
    contest_masks = contests.select(
        "contest",
        _membership_mask(
            joined=F.lit(True),
            dated=is_dated(),
            eligible=is_eligible(min_year),
            shown=is_shown(),
        ).alias("of_contest"),
    )
    findings = raw_findings.select(
        cleaned(F.col("contest")).alias("contest"),
        F.lower(cleaned(F.col("handle"))).alias("handle_norm"),
        parse_money(F.col("awardusd")).alias("usd"),
    )
    is_valid = F.col("contest").isNotNull() & F.col("handle_norm").isNotNull()
    row_mask = _membership_mask(raw=F.lit(True), kept=is_valid) + F.coalesce(
        F.when(is_valid, F.col("of_contest")), F.lit(0)
    )
    grouping_keys = ["contest", "handle_norm", "member_of"]
    groups = (
        join_contests(findings, contest_masks, "left")
        .withColumn("member_of", row_mask)
        .groupingSets([[key] for key in grouping_keys], *grouping_keys)
        .agg(
            F.bit_or("member_of").alias("found_in"),
            F.count("*").alias("rows"),
            F.sum("usd").alias("usd"),
        )
    )

    def aggregate_population(population: str) -> Column:
        in_population = F.col("found_in").bitwiseAND(_population_bit(population)) != 0
        include_in_totals = in_population & F.col("member_of").isNotNull()
        return F.struct(
            F.lit(population).alias("population"),
            total(F.when(include_in_totals, F.col("rows"))).alias("findings_count"),
            F.count(F.when(in_population, F.col("contest"))).alias("contests_count"),
            F.count(F.when(in_population, F.col("handle_norm"))).alias(
                "unique_handles"
            ),
            round_to_cents(total(F.when(include_in_totals, F.col("usd")))).alias(
                "payout_usd"
            ),
        )

    return groups.agg(
        F.array(*map(aggregate_population, POPULATIONS)).alias("populations")
    ).select(F.inline("populations"))


def flagged_findings(
    raw_findings: DataFrame, contests: DataFrame, min_year: int = DEFAULT_MIN_YEAR
) -> DataFrame:
    """Return the raw findings that are dropped, excluded from some total or counted as zero, with all ``reasons``."""
    contest_checks = {
        "undated": ~is_dated(),
        "before_min_year": ~is_eligible(min_year),
        "incomplete_contest": ~is_complete(),
    }
    contest_reasons = contests.select(
        F.col("contest").alias("key"), reasons(contest_checks).alias("of_contest")
    )
    contest_key = F.col("key")
    all_reasons = F.concat(
        reasons(
            {
                "blank_contest": contest_key.isNull(),
                "blank_handle": cleaned(F.col("handle")).isNull(),
            }
        ),
        F.coalesce("of_contest", reasons({"orphan": contest_key.isNotNull()})),
        reasons({"no_usd": parse_money(F.col("awardusd")).isNull()}),
    )
    return (
        lookup(
            raw_findings.withColumn("key", cleaned(F.col("contest"))),
            contest_reasons,
            "key",
            "left",
        )
        .select(
            *raw_findings.columns, with_pushdown_barrier(all_reasons).alias("reasons")
        )
        .where(F.array_size("reasons") > 0)
    )


def export_column_profile(
    raw_contests: DataFrame, raw_findings: DataFrame
) -> DataFrame:
    """Profile every column of both exports: blank, padded, unparseable and distinct counts, and maximum length."""
    value = F.col("value")
    return union_by_name(
        _profile_columns(
            "contests", raw_contests, CONTEST_COLUMNS, TIME_COLUMNS, parse_time(value)
        ),
        _profile_columns(
            "findings",
            raw_findings,
            FINDING_COLUMNS,
            SCORE_COLUMNS + MONEY_COLUMNS,
            parse_money(value),
        ),
    )


def _profile_columns(
    table_name: str,
    raw_df: DataFrame,
    columns: Sequence[str],
    typed_columns: Sequence[str],
    parsed_value: Column,
) -> DataFrame:
    """Profile the columns of one table, grouping by value first so each distinct value is parsed and measured once."""
    value, cell_count = F.col("value"), F.col("cells")
    value_counts = (
        raw_df.unpivot([], list(columns), "column_name", "raw")
        .withColumn("value", cleaned(F.col("raw")))
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(value != F.col("raw")).alias("padded"),
        )
    )
    # These rows add nothing to the counts, but ensure every column has an output row even if the table is empty.
    placeholder_rows = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    is_typed = F.col("column_name").isin(*typed_columns)
    return (
        union_by_name(value_counts, placeholder_rows)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            total(cell_count).alias("row_count"),
            total(F.when(value.isNull(), cell_count)).alias("blank_count"),
            total("padded").alias("padded_count"),
            total(
                F.when(is_typed & value.isNotNull() & parsed_value.isNull(), cell_count)
            ).alias("unreadable_count"),
            F.count(value).alias("distinct_count"),
            F.coalesce(F.max(F.length(value)), F.lit(0)).alias("max_length"),
        )
        .withColumn("unreadable_count", F.when(is_typed, F.col("unreadable_count")))
    )


def orphan_contests(valid_awards: DataFrame, contests: DataFrame) -> DataFrame:
    """Return contest ids that appear in awards but not in ``contests``, with their payout and a suggested match.

    Spreadsheets turn ``7`` into ``07`` or ``7.0``. An id is suggested if it is the only one that
    matches the orphan when such zeros and case are ignored.
    """
    normalized_id = F.lower(
        F.regexp_replace("contest", r"\A0+(?=\d)|\.0+\z", "")
    ).alias("likeness")
    unique_match = F.when(F.count("*") == 1, F.min("contest"))
    suggestions = contests.groupBy(normalized_id).agg(
        unique_match.alias("suggested_contestid")
    )
    contest_totals = valid_awards.groupBy("contest").agg(
        *payout_aggregates(valid_awards)
    )
    orphans = contest_totals.join(contests, "contest", "left_anti").select(
        "*", normalized_id
    )
    return lookup(orphans, suggestions, "likeness", "left").drop("likeness")


def leaderboard_reconciliation(eligible_awards: DataFrame) -> DataFrame:
    """Return the handles whose leaderboard rows and summed contest results differ because of casing or rounding."""
    per_contest = eligible_awards.groupBy("handle", "contest").agg(
        F.sum("award_usd").alias("usd")
    )
    per_spelling = per_contest.groupBy("handle").agg(
        round_to_cents(F.sum("usd")).alias("rounded_once"),
        F.sum(round_to_cents("usd")).alias("rounded_per_contest"),
    )
    return (
        per_spelling.groupBy(F.lower("handle").alias("handle_norm"))
        .agg(
            F.sort_array(F.collect_list("handle")).alias("spellings"),
            F.sum("rounded_once").alias("leaderboard_usd"),
            F.sum("rounded_per_contest").alias("results_usd"),
        )
        .withColumn("difference_usd", F.col("results_usd") - F.col("leaderboard_usd"))
        .where((F.array_size("spellings") > 1) | (F.col("difference_usd") != 0))
    )


def prize_pool_reconciliation(
    valid_awards: DataFrame, contests: DataFrame
) -> DataFrame:
    """Compare each listed contest's announced prize pool with the sum of its awards."""
    contest_totals = valid_awards.groupBy("contest").agg(
        F.count("*").alias("awards"), round_to_cents(F.sum("award_usd")).alias("usd")
    )
    pool = F.col("prize_pool_usd")
    paid = F.coalesce("usd", F.lit(0))
    status = (
        F.when(F.col("awards").isNull(), "no_findings")
        .when(pool.isNull() | (pool == 0), "no_pool")
        .when(paid * 100 > pool * (100 + POOL_TOLERANCE_PERCENT), "over")
        .when(paid * 100 < pool * (100 - POOL_TOLERANCE_PERCENT), "under")
        .otherwise("matched")
    )
    return contests.join(contest_totals, "contest", "left").select(
        F.col("contest").alias("contestid"),
        pool,
        F.coalesce("awards", F.lit(0)).alias("findings_count"),
        paid.alias("paid_usd"),
        ratio(paid, pool).alias("paid_ratio"),
        status.alias("status"),
    )
