"""Test each query against its reference SQL on sample, edge-case and empty datasets."""

import re
from functools import partial

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from prizeledger.plans.catalog import all_queries, get_reference_sql
from prizeledger.session import run_concurrently
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_duckdb,
    collect_sorted_rows,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def assert_matches_reference(data_dir, shuffle_partitions, time_zone):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        session.conf.set("spark.sql.session.timeZone", time_zone)
        result_df = QUERIES[name](session, data_dir)
        actual = result_df.toArrow()
        expected = run_duckdb(data_dir, get_reference_sql(QUERIES[name]))

        expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert result_df.schema.simpleString() == expected_schema.simpleString()
        assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
        assert actual.num_rows > 0 or data_dir == empty_dir
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", physical_plan(result_df)
        )

    cases = [
        (sample_dir, 8, "UTC"),
        (odd_dir, 3, "Asia/Kolkata"),
        (empty_dir, 1, "UTC"),
    ]
    run_concurrently(
        spark, [partial(assert_matches_reference, *case) for case in cases]
    )
