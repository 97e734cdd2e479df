"""Parity tests between SQL functions and their Column equivalents, using all sample and edge-case values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prizeledger.functions import categories, money, numbers, text, times
from prizeledger.functions.sql import quoted, register_functions
from prizeledger.operators.enrichment import DEFAULT_REPO_HOME
from prizeledger.operators.joins import union_by_name
from prizeledger.session import materialize
from prizeledger.sources.tables import read_export
from tests.support import frame, physical_plan, collect_rows


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    register_functions(isolated_session, DEFAULT_REPO_HOME)
    return isolated_session


@pytest.fixture(scope="module")
def cells(session, sample_dir, odd_dir):
    tables = [
        table.drop("row_no")
        for data_dir in (sample_dir, odd_dir)
        for table in read_export(session, data_dir)
    ]
    return materialize(
        union_by_name(
            *[table.select(F.explode(F.array("*")).alias("x")) for table in tables]
        ).distinct()
    )


def assert_sql_matches_columns(df, expr_pairs):
    for sql_expr, column_expr in expr_pairs.items():
        comparison_df = df.select(
            "x", F.expr(sql_expr).alias("by_sql"), column_expr.alias("by_column")
        )
        rows = collect_rows(comparison_df)
        assert [row for row in rows if row[1] != row[2]] == [] and any(
            row[1] for row in rows
        ), sql_expr
        assert comparison_df.dtypes[1][1] == comparison_df.dtypes[2][
            1
        ] and "Python" not in physical_plan(comparison_df)


def test_sql_parsers_match_column_functions(cells):
    x = F.col("x")
    expr_pairs = {
        "cleaned(x)": text.cleaned(x),
        "parse_number(x)": numbers.parse_number(x),
        "parse_money(x)": numbers.parse_money(x),
        "prize_pool(x)": money.prize_pool(x),
        "repo_slug(x)": text.repo_slug(x, DEFAULT_REPO_HOME),
        "repo_slug(x, 'Example.org/')": text.repo_slug(x, "Example.org/"),
        "severity(x)": categories.severity(x),
        "parse_time(x)": times.parse_time(x),
        "year_label(parse_time(x))": times.year_label(times.parse_time(x)),
        "month_label(parse_time(x))": times.month_label(times.parse_time(x)),
        "week_label(date(parse_time(x)))": times.week_label(times.parse_time(x)),
    }
    assert_sql_matches_columns(cells, expr_pairs)


def test_sql_labels_and_buckets_match_column_functions_at_boundaries(session):
    boundaries = [
        0,
        1,
        3,
        6,
        12,
        24,
        48,
        1000,
        1005,
        5000,
        20_000,
        100_000,
        500_000,
        999_995,
        10**6,
        10**9,
        10**20,
    ]
    amounts = [
        (sign * (bound + Decimal(offset)),)
        for bound in boundaries
        for offset in ("-1e-7", 0, "0.005")
        for sign in (1, -1)
    ]
    x = F.col("x")
    expr_pairs = {
        "money_label(x)": money.money_label(x, "report"),
        "money_label(x, style => 'dashboard')": money.money_label(x, "dashboard"),
        "payout_bucket(x)": categories.payout_bucket(x),
        "span_bucket(try_cast(x AS INT))": categories.span_bucket(x.try_cast("int")),
    }
    assert_sql_matches_columns(
        frame(session, "x decimal(38, 10)", [*amounts, (None,)]), expr_pairs
    )


def test_quoted_literal_round_trips_special_characters(session):
    value = "it's \\n \\% ${spark.sql.session.timeZone} {x}\n猫"
    assert collect_rows(session.sql(f"SELECT {quoted(value)} AS value")) == [(value,)]


def test_sql_functions_work_in_filters_group_by_and_aggregates(session):
    query = """
        SELECT severity(finding) AS grade, money_label(sum(parse_money(usd))) AS paid
        FROM VALUES ('h-1', '1,000'), ('H-2', ' 5e2 '), ('L-1', '-7'), ('G-1', '$5') AS awards(finding, usd)
        WHERE parse_number(usd) IS NOT NULL GROUP BY severity(finding) ORDER BY grade"""
    assert collect_rows(session.sql(query)) == [
        ("high", "$1.50k"),
        ("medium", "-$7.00"),
    ]
    with pytest.raises(Exception, match="no style loud"):
        session.sql("SELECT money_label(1, 'loud')").collect()
