"""SQL UDFs that expose the library's parsing and labelling rules to ad hoc queries.

They are defined in SQL, so Spark inlines them into the calling query and no Python runs on the executors. They
share their regex patterns and mappings with the column functions of the same names.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from prizeledger.functions import categories, money, numbers, text, times
from prizeledger.schemas import CENTS, MONEY


def register_functions(spark: SparkSession, repo_home: str) -> None:
    """Create or replace the session's SQL functions. ``repo_home`` is the default ``home`` for ``repo_slug``."""
    for signature, body in build_function_definitions(repo_home).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def build_function_definitions(repo_home: str) -> dict[str, str]:
    """Map each function signature to its SQL body, in dependency order."""
    return (
        _text_functions(repo_home)
        | _number_functions()
        | _time_functions()
        | _label_functions()
    )


def quoted(value: str) -> str:
    """Quote a string as a SQL literal. Braces are also escaped to prevent Spark's variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def _text_functions(repo_home: str) -> dict[str, str]:
    return {
        "cleaned(text STRING) RETURNS STRING": f"regexp_substr(text, {quoted(text.TRIMMED_TEXT_PATTERN)})",
        f"repo_slug(address STRING, home STRING DEFAULT {quoted(repo_home)}) RETURNS STRING": r"""coalesce(
            regexp_substr(address, r'(?i)(?<=\Q' || trim(TRAILING '/' FROM home) || r'/\E)[^/#?]+'),
            nullif(substring_index(trim(TRAILING '/' FROM address), '/', -1), ''))""",
    }


def _number_functions() -> dict[str, str]:
    money_type = MONEY.simpleString()
    is_plain = f"text RLIKE {quoted(numbers.PLAIN_NUMBER_PATTERN)}"
    return {
        "numeral(text STRING) RETURNS STRING": f"""CASE
            WHEN {is_plain} THEN text
            WHEN text NOT RLIKE {quoted(numbers.NUMERIC_TOKEN_PATTERN)} THEN NULL
            WHEN replace(text, ',') RLIKE {quoted(numbers.EFFECTIVE_ZERO_PATTERN)} THEN '0'
            WHEN replace(text, ',') RLIKE {quoted(numbers.SCIENTIFIC_NOTATION_PATTERN)}
                THEN regexp_replace(replace(text, ','), {quoted(text.WHITESPACE_PATTERN)}, '')
            END""",
        f"parse_money(text STRING) RETURNS {money_type}": f"try_cast(numeral(text) AS {money_type})",
        "parse_number(text STRING) RETURNS DOUBLE": (
            f"CASE WHEN {is_plain} OR abs(double(numeral(text))) < {numbers.MAX_MAGNITUDE} THEN double(numeral(text)) END"
        ),
        f"prize_pool(announcement STRING) RETURNS {money_type}": (
            f"try_cast(replace(regexp_extract(announcement, {quoted(money.DOLLAR_AMOUNT_PATTERN)}), ',') AS {money_type})"
        ),
    }


def _time_functions() -> dict[str, str]:
    month = f"(array_position(array({_to_sql_list(times.MONTH_SPELLINGS)}), lower(split_part(text, ' ', 1))) + 1) DIV 2"
    first = "split_part(text, '/', 1)"
    second = "split_part(text, '/', 2)"
    return {
        "parse_time(text STRING) RETURNS TIMESTAMP_NTZ": f"""try_cast(CASE
            WHEN text RLIKE {quoted(times.MONTH_NAME_DATE_PATTERN)}
                THEN concat_ws('-', right(text, 4), {month}, split_part(split_part(text, ',', 1), ' ', 2))
            WHEN text NOT RLIKE {quoted(times.SLASH_DATE_PATTERN)} THEN regexp_extract(text, {quoted(times.ISO_TIME_PATTERN)})
            WHEN try_cast({first} AS INT) <= 12 THEN concat_ws('-', right(text, 4), {first}, {second})
            ELSE concat_ws('-', right(text, 4), {second}, {first})
            END AS TIMESTAMP_NTZ)""",
        "year_label(moment TIMESTAMP_NTZ) RETURNS STRING": "left(string(moment), 4)",
        "month_label(moment TIMESTAMP_NTZ) RETURNS STRING": "left(string(moment), 7)",
        "week_label(moment TIMESTAMP_NTZ) RETURNS STRING": (
            "lpad(extract(YEAROFWEEK FROM moment), 4, '0') || '-W' || lpad(weekofyear(moment), 2, '0')"
        ),
    }


def _label_functions() -> dict[str, str]:
    cents_type = CENTS.simpleString()
    severity_cases = [
        f"WHEN left(upper(finding), 2) IN ({_to_sql_list(prefixes)}) THEN '{name}'"
        for name, prefixes in categories.SEVERITY_PREFIXES.items()
    ]
    unit_cases = [
        f"WHEN abs(usd) >= {10**power} THEN cast(round(abs(usd), {2 - power}) / {10**power} AS {cents_type}) || '{unit}'"
        for unit, power in reversed(money.UNIT_EXPONENTS.items())
    ]
    sign_cases = [
        f"WHEN '{style}' THEN if(usd < 0, '{sign}', '$')"
        for style, sign in money.NEGATIVE_SIGNS.items()
    ]
    return {
        "severity(finding STRING) RETURNS STRING": f"CASE {' '.join(severity_cases)} ELSE 'other' END",
        "money_label(usd DECIMAL(38, 10), style STRING DEFAULT 'report') RETURNS STRING": f"""
            CASE style {" ".join(sign_cases)} ELSE raise_error('A money label has no style ' || style) END
            || CASE {" ".join(unit_cases)} ELSE string(cast(abs(usd) AS {cents_type})) END""",
        "span_bucket(months BIGINT) RETURNS STRING": _bucket(
            "months", categories.SPAN_BUCKETS
        ),
        "payout_bucket(usd DECIMAL(38, 10)) RETURNS STRING": (
            f"CASE WHEN usd >= {categories.LOWEST_BUCKETED_PAYOUT} THEN {_bucket('usd', categories.PAYOUT_BUCKETS)} END"
        ),
    }


def _bucket(value: str, buckets: Mapping[str, int | None]) -> str:
    conditions = {
        label: "IS NOT NULL" if bound is None else f"<= {bound}"
        for label, bound in buckets.items()
    }
    return (
        "CASE "
        + " ".join(
            f"WHEN {value} {condition} THEN '{label}'"
            for label, condition in conditions.items()
        )
        + " END"
    )


def _to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(map(quoted, values))
