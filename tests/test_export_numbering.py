"""Test that exports without ``row_no`` are numbered correctly regardless of block boundaries."""

import random
import re

import pytest

from prizeledger.schemas import FINDING_HEADERS
from prizeledger.session import materialize, settings
from prizeledger.sources import csv_blocks
from prizeledger.sources.csv_files import FindingExport, read_finding_export
from tests.support import (
    award,
    to_csv_bytes,
    physical_plan,
    parse_reference_csv,
    collect_sorted_rows,
)


def generate_export_file(seed, row_count):
    """Generate a CSV of synthetic awards. Many handles contain newlines, and some exceed a small block."""
    rng = random.Random(seed)
    suffixes = ["", "", "", "\n", '"\r\n,', "\n\n", "\nteam" * 150]
    return to_csv_bytes(
        FINDING_HEADERS,
        [award(str(seed), f"h{n}{rng.choice(suffixes)}") for n in range(row_count)],
    )


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_numbers_cross_block_records_without_shuffling_other_rows(
    spark, tmp_path, monkeypatch, block_bytes
):
    payloads = [
        generate_export_file(1, 40) + b'1,"never\nclosed',
        b'"two\nlines",handle,contest\n\nx,ann,2\n',
        generate_export_file(3, 0),
        generate_export_file(4, 30),
    ]
    for file_id, payload in enumerate(payloads):
        (tmp_path / f"{file_id}.csv").write_bytes(payload)
    expected = [
        record
        for payload in payloads
        for record in parse_reference_csv(payload, ["contest", "handle"])
    ]
    materialized_dfs = []
    monkeypatch.setattr(
        csv_blocks,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        export_df = read_finding_export(spark, str(tmp_path))
    assert collect_sorted_rows(export_df, "row_no", "contest", "handle") == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]
    assert not re.search(
        r"\bExchange", physical_plan(export_df)
    ) and "Scan text" in physical_plan(export_df)
    assert max(df.count() for df in materialized_dfs) < len(expected) / 2


def test_projecting_leading_columns_preserves_row_numbers_and_values(spark, tmp_path):
    # Synthetic records with quotes and commas before, within and after the selected fields. Some have missing fields.
    payload = b'contest,handle,finding\n1,ann,"H,1"\n"1,2",bob,x\n3,"c,""y",x\n4,d"e,f\n5\n,\n6,"g"h,"\n"\n7,i\n'
    (tmp_path / "findings.csv").write_bytes(payload)
    export = FindingExport(spark, str(tmp_path))
    for columns in [["contest", "handle"], ["contest", "handle", "finding", "risk"]]:
        expected = [
            (n, *row) for n, row in enumerate(parse_reference_csv(payload, columns), 1)
        ]
        assert collect_sorted_rows(export.select("row_no", *columns)) == expected
