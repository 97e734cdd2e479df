"""Value-level tests for the column functions."""

import random
import re
import sys
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from prizeledger.functions import categories, money, numbers, text, times
from prizeledger.session import settings
from tests.support import frame, utc_timestamp, collect_rows


@pytest.fixture
def check(spark):
    def assert_results(column_func, expected, value_type="string"):
        input_df = frame(spark, f"value {value_type}", [(value,) for value in expected])
        assert (
            dict(
                collect_rows(
                    input_df.select(
                        "value", column_func(F.col("value")).alias("result")
                    )
                )
            )
            == expected
        )

    return assert_results


def with_decimal_keys(cases):
    return {Decimal(value): result for value, result in cases.items()}


def test_whitespace_trimming_matches_python_strip(check):
    whitespace = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    non_whitespace = [
        "~",
        "!",
        "\x00",
        "\x7f",
        "é",
        "🦉",
        "\N{ZERO WIDTH SPACE}",
        "\N{BYTE ORDER MARK}",
    ]
    values = [
        template.format(char)
        for char in whitespace + non_whitespace
        for template in ("{0}", "{0}a", "a{0}", "{0}a{0}b{0}{0}")
    ]
    values += ["", "a" + " " * 200_000 + "b "]
    check(
        text.cleaned, {None: None} | {value: value.strip() or None for value in values}
    )
    check(text.is_filled, {value: bool(value.strip()) for value in values})


VALID_NUMBERS = {
    "1,234.5": "1234.5",
    " -2\n": "-2",
    "+5.": "5",
    ".5": "0.5",
    "1e3": "1000",
    "25E-3": "0.025",
    "1,e,2": "100",
    "007": "7",
    "0e99": "0",
    "1e-999999999": "0",
    "-999999999999999999": "-999999999999999999",
    "1e0000017": "1e17",
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "$5",
    "12d",
    "1f",
    "0x1p3",
    "1_000",
    "NaN",
    "Infinity",
    "-",
    ".",
    "e3",
    "1e",
    "1 000",
    "5 ,",
    "٣",
    "1e18",
    "-1e18",
    "1000000000000000000",
    "1e999",
    "1e2147483647",
]


def test_parses_valid_numbers_and_returns_null_for_invalid(check):
    invalid_cases = dict.fromkeys(INVALID_NUMBERS)
    check(
        numbers.parse_money,
        invalid_cases | {raw: Decimal(value) for raw, value in VALID_NUMBERS.items()},
    )
    check(
        numbers.parse_number,
        invalid_cases | {raw: float(value) for raw, value in VALID_NUMBERS.items()},
    )


def test_parse_money_matches_python_on_random_strings(check):
    def reference_parse(raw):
        normalized = raw.strip().replace(",", "")
        if (
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", normalized)
            and Decimal(normalized).copy_abs() < 10**18
        ):
            return Decimal(normalized).quantize(Decimal("1e-10"), ROUND_HALF_UP)
        return None

    rng = random.Random(1)
    raw_values = [
        "".join(rng.choices("000159.,e-+ \t", k=rng.randrange(9)))
        for _ in range(20_000)
    ]
    check(numbers.parse_money, {raw: reference_parse(raw) for raw in raw_values})


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Apia"])
def test_time_functions_are_independent_of_session_time_zone(spark, check, zone):
    valid_times = {
        "2021-12-31T23:30:00-05:00": "2021-12-31T23:30",
        "2021-02-17T20:00Z": "2021-02-17T20:00",
        "2021-02-17 20:00:01.1234569": "2021-02-17T20:00:01.123456",
        "from 2021-02-17 to 2021-03-01T10:00": "2021-02-17",
        "2021-02-17 8:00": "2021-02-17",
        "2018-11-04T00:30": "2018-11-04T00:30",
        "nov 4, 2018": "2018-11-04",
        "DECEMBER 30, 2011": "2011-12-30",
        "May 05, 2021": "2021-05-05",
        "02/03/2021": "2021-02-03",
        "13/2/2021": "2021-02-13",
    }
    invalid_times = [
        None,
        "TBD",
        "2021",
        "2021-02",
        "2021-02-30",
        "2021-02-17T24:00",
        "2021-02-17T10:00:60",
        "0000-01-01",
        "Feb 30, 2021",
        "Sept 1, 2021",
        "on Feb 7, 2021",
        "13/13/2021",
        "2/7/21",
        "2/7/+20210",
        "002/7/2021",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        check(
            times.parse_time,
            dict.fromkeys(invalid_times)
            | {k: datetime.fromisoformat(v) for k, v in valid_times.items()},
        )
        timestamps = [
            utc_timestamp("2026-01-01T23:59:59.999999"),
            utc_timestamp("2026-01-02"),
            utc_timestamp("1969-12-31T23:00"),
        ]
        check(
            times.utc_date, {value: value.date() for value in timestamps}, "timestamp"
        )


def test_period_labels_match_python_strftime(check):
    days = [date(2014, 12, 20) + timedelta(days=n) for n in range(4_500)]
    check(
        times.week_label, {None: None} | {day: f"{day:%G-W%V}" for day in days}, "date"
    )
    check(times.year_label, {day: f"{day:%Y}" for day in days}, "date")
    for label_func in (
        times.month_label,
        lambda day: times.month_index_to_label(times.month_index(day)),
    ):
        check(
            label_func,
            {day: f"{day:%Y-%m}" for day in days} | {date(987, 1, 1): "0987-01"},
            "date",
        )


def test_prize_pool(check):
    valid_cases = {
        "$50,000 USDC": 50_000,
        "$1.5M": 1.5,
        "$10 + $20": 10,
        "$ 5 or $7.": 7,
    }
    check(
        money.prize_pool,
        valid_cases | dict.fromkeys(["$ 50", "27 ETH", "$" + "9" * 30, None]),
    )


def test_repo_slug(check):
    check(
        lambda url: text.repo_slug(url, "code.example.org/our-org"),
        {
            "https://Code.Example.org/Our-Org/Vault/tree/main": "Vault",
            "code.example.org/our-org/a#readme": "a",
            "code.example.org/our-org//b": "b",
            "codeXexample.org/our-org/a/b": "b",
            "https://example.org/x/b//": "b",
            "https://example.org/x/c?y=1": "c?y=1",
            "plain": "plain",
            "/": None,
            None: None,
        },
    )


def test_money_labels(check):
    common_cases = {
        "0": "$0.00",
        "1.005": "$1.01",
        "999.995": "$1000.00",
        "1000": "$1.00k",
        "1004.9999999999": "$1.00k",
        "1005": "$1.01k",
        "999999": "$1000.00k",
        "1e6": "$1.00m",
        "2.5e9": "$2.50b",
        "1e15": "$1000000.00b",
    }
    negative_cases = {
        "dashboard": {"-1500": "$-1.50k", "-0.001": "$-0.00"},
        "report": {"-1500": "-$1.50k", "-20": "-$20.00"},
    }
    for style, labels in negative_cases.items():
        check(
            lambda amount: money.money_label(amount, style),
            with_decimal_keys(common_cases | labels),
            "decimal(38,10)",
        )


def test_severity(check):
    known_severities = {
        "H-01": "high",
        "h-": "high",
        "m-2": "medium",
        "L-3": "medium",
        "g-4": "gas",
    }
    check(
        categories.severity,
        known_severities | dict.fromkeys(["Q-01", "H01", "XH-1", None], "other"),
    )


def test_bucket_upper_bounds_are_inclusive(check):
    spans = {
        1: "1-3m",
        3: "1-3m",
        4: "4-6m",
        12: "7-12m",
        13: "13-24m",
        48: "25-48m",
        49: "49m+",
        None: None,
    }
    payouts = {
        "-1.01": None,
        "-1": "<5k",
        "5000": "<5k",
        "5000.01": "5k-20k",
        "500000": "100k-500k",
        "1e9": "500k+",
    }
    check(categories.span_bucket, spans, "int")
    check(categories.payout_bucket, with_decimal_keys(payouts), "decimal(38,10)")


def test_share_of_max_is_clipped(check):
    check(
        lambda value: numbers.share_of_max(value, F.lit(8)),
        {-1: 0, 2: 25, 9: 100, None: None},
        "int",
    )
    check(
        lambda max_value: numbers.share_of_max(F.lit(0.5), max_value),
        {0: 50, -3: 50, None: 50},
        "int",
    )
