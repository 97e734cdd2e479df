"""Test reading CSV from payloads and files. All malformed input here is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from prizeledger import schemas
from prizeledger.plans.exports import queries
from prizeledger.session import settings
from prizeledger.sources import csv_blocks, csv_files
from prizeledger.sources.payloads import HEADERS_BY_KIND, decode_files
from prizeledger.sources.tables import read_export, table_path
from tests.support import (
    final_adaptive_plan,
    frame,
    parse_reference_csv,
    collect_rows,
    collect_sorted_rows,
)


def decode(spark, payloads):
    files = [
        {"file_id": n, "kind": "findings", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return decode_files(
        frame(spark, schemas.EXPORT_FILES_SCHEMA, files), "findings"
    ).orderBy("file_id", "record_no")


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_downloaded_files_match_python_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = pq.read_table(table_path(data_dir, "export_files")).to_pylist()
    records = {
        kind: [
            (f, record)
            for f in files
            if f["kind"] == kind
            for record in parse_reference_csv(f["payload"], headers)
        ]
        for kind, headers in HEADERS_BY_KIND.items()
    }
    for kind, query in {
        "contests": queries.read_contest_files,
        "findings": queries.read_finding_files,
    }.items():
        assert Counter(collect_rows(query(spark, data_dir))) == Counter(
            (f["file_id"], *row) for f, row in records[kind]
        )

    rows_by_key = {}
    for file, record in records["contests"]:
        trimmed = tuple((field or "").strip() for field in record)
        rows_by_key.setdefault((file["download_id"], trimmed[0]), []).append(trimmed)
    duplicates = [
        (*key, len(rows), len(set(rows)))
        for key, rows in rows_by_key.items()
        if key[1] and len(rows) > 1
    ]
    assert (
        collect_sorted_rows(queries.duplicate_contest_keys(spark, data_dir))
        == sorted(duplicates)
        != []
    )


def test_random_payloads_match_python_csv_reader(spark):
    rng = random.Random(2)
    headers = [
        b"contest,handle",
        b'\xef\xbb\xbf"handle",x,contest',
        b"\n\r\nhandle,contest,handle",
        b"Handle, contest",
    ]
    tokens = [
        b"a",
        b" ",
        b",",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\\",
        b"\x00",
        b"\xff",
        b"\xe7\x8c",
        "猫".encode(),
    ]
    payloads = [
        rng.choice(headers) + b"\n" + b"".join(rng.choices(tokens, k=rng.randrange(25)))
        for _ in range(3_000)
    ]
    payloads += [None, b"", b"\xef\xbb\xbf", b"contest,handle"]
    expected = [
        (n, *row)
        for n, payload in enumerate(payloads)
        for row in parse_reference_csv(payload, ["contest", "handle"])
    ]
    assert (
        collect_rows(decode(spark, payloads), "file_id", "contest", "handle")
        == expected
    )


def test_large_fields_and_records_are_not_truncated(spark):
    field = 'a"b,\n' * 200_000
    payload = 'contest,handle\n1,"{}"{}\n2,lone\rreturn'.format(
        field.replace('"', '""'), ",x" * 200_000
    )
    assert collect_rows(decode(spark, [payload.encode()]), "contest", "handle") == [
        ("1", field),
        ("2", "lone\rreturn"),
    ]


def test_exports_round_trip_through_csv(spark, odd_dir, tmp_path):
    readers = {
        "contests": csv_files.read_contest_export,
        "findings": csv_files.read_finding_export,
    }
    for raw_df, (name, reader) in zip(read_export(spark, odd_dir), readers.items()):
        csv_files.write_export(raw_df.repartition(3), str(tmp_path / name))
        assert collect_sorted_rows(
            reader(spark, str(tmp_path / name)).replace("", None)
        ) == collect_sorted_rows(raw_df.replace("", None))


def test_export_is_read_by_header_name(spark, tmp_path):
    path = tmp_path / "findings.csv"
    path.write_bytes(
        b'\xef\xbb\xbfawardUSD,a.note,handle\r\n"1,000",x,"a ""b""\\"\r\n\r\n5\r\n7,,b\xffb,surplus\r\n'
    )
    assert collect_sorted_rows(
        csv_files.read_finding_export(spark, str(path)),
        "row_no",
        "contest",
        "handle",
        "awardusd",
    ) == [
        (1, None, 'a "b"\\', "1,000"),
        (2, None, None, "5"),
        (3, None, "b\N{REPLACEMENT CHARACTER}b", "7"),
    ]


@pytest.mark.parametrize(
    "risk", ['a ""b"", c', "two\nlines", "lone\rreturn", "\r\n" * 150], ids=range(4)
)
def test_large_file_is_split_across_tasks_regardless_of_field_content(
    spark, tmp_path, risk
):
    for part, row_numbers in enumerate([range(1, 40), range(40, 900)]):
        csv_body = "".join(f'{n},5" disk,"{risk}"\n' for n in row_numbers)
        (tmp_path / f"part-{part}.csv").write_bytes(
            f"handle,note,risk\n{csv_body}".encode("utf-8-sig")
        )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(csv_body) // 9)}
    ):
        assert (
            csv_files.read_csv(spark, str(tmp_path), ["handle"])
            .select("file", "block")
            .distinct()
            .count()
            > 9
        )
        findings_df = csv_files.read_finding_export(spark, str(tmp_path))
    expected = [(n, str(n), risk.replace('""', '"')) for n in range(1, 900)]
    assert collect_sorted_rows(findings_df, "row_no", "handle", "risk") == expected


CSV_EDGE_CASES = {
    b"contest,handle,awardUSD,Handle\n1,ann,5,x\n": [("1", "ann")],
    b"handle,contest,handle\r\nx,1,ann\r\n": [("1", "ann")],
    b"contest,handle\n7,a\rb,5\n": [("7", "a\rb")],
    b'contest,handle\r\n"a\r\n\r\nb","a,b" c\r\n': [("a\r\n\r\nb", "a,b c")],
    b'\xef\xbb\xbf\r\n\n"a\nnote",handle\n\n,ends\r': [(None, "ends\r")],
    b'handle\n"'
    + b'""\n' * 40
    + b'"\n"never closed\r\n': [(None, '"\n' * 40), (None, "never closed\r\n")],
    b"contest,handle": [],
    b"": [],
}


@pytest.mark.parametrize("bytes_per_task", ["24", "1m"])
def test_file_and_payload_readers_match_regardless_of_split_size(
    spark, tmp_path, bytes_per_task
):
    rng = random.Random(4)
    tokens = [
        b"a",
        b",",
        b'"',
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\xff",
        "猫".encode(),
    ]
    random_payloads = [
        b"handle,contest\n" + b"".join(rng.choices(tokens, k=rng.randrange(90)))
        for _ in range(22)
    ]
    payloads = [*CSV_EDGE_CASES, *random_payloads]
    for file_id, payload in enumerate(payloads):
        (tmp_path / f"{file_id:02}.csv").write_bytes(payload)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": bytes_per_task,
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        records_df = csv_files.read_csv(
            spark, str(tmp_path), ["contest", "handle"]
        ).orderBy(csv_files.FILE_ORDER)
    file_rows = [
        (int(file[-6:-4]), *fields)
        for file, *fields in collect_rows(records_df, "file", "contest", "handle")
    ]

    expected = [
        (file_id, *row)
        for file_id, rows in enumerate(CSV_EDGE_CASES.values())
        for row in rows
    ]
    assert file_rows[: len(expected)] == expected
    assert file_rows == collect_rows(
        decode(spark, payloads), "file_id", "contest", "handle"
    )


@pytest.mark.parametrize("note", ['"one, line"', '"two\nlines"'])
def test_only_block_summaries_and_cross_block_records_are_materialized_or_shuffled(
    spark, tmp_path, monkeypatch, note
):
    materialized_dfs = []
    materialize = csv_blocks.materialize
    monkeypatch.setattr(
        csv_blocks,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    (tmp_path / "large.csv").write_text(
        "handle,note\n" + "".join(f"{n},{note}\n" for n in range(20_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        records_df = csv_files.read_csv(
            spark, str(tmp_path), ["handle", "note"]
        ).select("handle", "note")
    # Use a small batch size so that records also span Arrow batch boundaries.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "99"}):
        plan = final_adaptive_plan(records_df)
        assert sorted(collect_rows(records_df)) == sorted(
            (str(n), note.strip('"')) for n in range(20_000)
        )
    assert (
        max(df.count() for df in materialized_dfs) < 20 and "partitioning" not in plan
    )
    assert ("MapInArrow" in plan) == ("\n" in note)


def test_reads_same_rows_when_block_metadata_exceeds_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "_BROADCAST_BYTES", 0)
    (tmp_path / "export.csv").write_text(
        '"a\nnote",handle\n' + "".join(f'"\n\n",{n}\n' for n in range(1, 300))
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        findings = collect_sorted_rows(
            csv_files.read_finding_export(spark, str(tmp_path)), "row_no", "handle"
        )
    assert findings == [(n, str(n)) for n in range(1, 300)]


@pytest.mark.parametrize("bytes_per_task", ["600", "1m"])
def test_unterminated_quote_fails_at_record_size_limit(spark, tmp_path, bytes_per_task):
    (tmp_path / "export.csv").write_text('handle\n"ann\n' + "bob\n" * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        with pytest.raises(Exception, match="longer than 2000 bytes"):
            csv_files.read_csv(
                spark, str(tmp_path), ["handle"], max_record_bytes=2000
            ).collect()


def test_missing_row_number_raises(spark, tmp_path):
    (tmp_path / "findings.csv").write_text("row_no,handle\n1,ann\n,bob\n")
    with pytest.raises(Exception, match="unreadable row_no"):
        csv_files.read_finding_export(spark, str(tmp_path)).collect()


def test_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("contestid,title\n1,Alpha\n")
    (tmp_path / "b.csv").write_text("title,contestid\nBeta,2\n")
    contests_df = csv_files.read_contest_export(spark, str(tmp_path))
    assert collect_sorted_rows(contests_df, "contestid", "title") == [
        ("1", "Alpha"),
        ("2", "Beta"),
    ]
