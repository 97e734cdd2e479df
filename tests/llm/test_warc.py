"""Test WARC archives: lossless round trips, the container format, and random access."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from prizeledger.llm.queries import archived_pages
from prizeledger.llm.seekable import CorruptBundleError, FrameReader, FrameWriter
from prizeledger.llm.warc import fetch_records, read_archive, read_index, write_archive
from prizeledger.llm.warc_records import build_page_record, parse_pages
from tests.llm.support import PAGES_SCHEMA, generate_words, with_clashing_columns
from tests.support import frame, collect_rows, collect_sorted_rows

LONG_TEXT = " ".join(generate_words(0, 100_000))
# Synthetic test data: a payload that mimics a WARC record, and a URL that attempts header injection.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né\x00"
PAGE_ROWS = [
    (7, "http://a.example/7", "<p>same</p>"),
    (3, "http://a.example/3", "<p>same</p>"),
    (3, "http://a.example/3", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (-1, None, None),
    (5, "http://a.example/5", ""),
    (8, "http://a.example/é x\r\nWARC-Type: revisit", FAKE_WARC_HEADER),
    (9, "http://a.example/9", LONG_TEXT),
    *[
        (page_id, f"http://b.example/{page_id}", " ".join(generate_words(page_id, 200)))
        for page_id in range(100, 160)
    ],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_clashing_columns(frame(spark, PAGES_SCHEMA, PAGE_ROWS)).repartition(
        2
    )
    write_archive(pages_df, str(archive_dir), frame_bytes=4000, bundle_bytes=8000)
    return archive_dir


def test_all_pages_round_trip(spark, archive):
    revisit_targets = {7: 3, None: 3, 5: -1}
    expected = []
    for page_id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", revisit_targets[page_id], None)
            if page_id in revisit_targets
            else ("response", None, payload)
        )
        expected.append((page_id, len(payload), digest, *record_fields))

    records = read_archive(spark, str(archive)).toArrow()
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(collect_rows(records, *columns), key=repr) == sorted(
        expected, key=repr
    )
    urls = dict(collect_rows(records, "page_id", "url"))
    assert (urls[-1], urls[8]) == (
        None,
        "http://a.example/é%20x%0D%0AWARC-Type:%20revisit",
    )


def test_standard_decoder_reads_each_record_via_index_and_seek_table(spark, archive):
    entries = collect_rows(
        read_index(spark, str(archive)),
        "record_id",
        "bundle",
        "frame",
        "offset",
        "length",
    )
    assert len({entry[1] for entry in entries}) > 2 and any(
        entry[2] > 1 and entry[3] > 0 for entry in entries
    )
    for record_id, bundle, frame_index, offset, length in entries:
        data = (archive / "bundles" / bundle).read_bytes()
        assert data.endswith(b"\x80\xb1\xea\x92\x8f")
        frame_count = int.from_bytes(data[-9:-5], "little")
        seek_table = list(struct.iter_unpack("<III", data[-9 - 12 * frame_count : -9]))
        start = sum(entry[0] for entry in seek_table[:frame_index])
        record = zstandard.decompress(data[start : start + seek_table[frame_index][0]])[
            offset : offset + length
        ]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: {record_id}\r\n".encode() in record

        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") and len(
            decompressed
        ) == sum(entry[1] for entry in seek_table)


def test_fetches_records_by_id_and_ignores_orphan_files(spark, archive):
    (archive / "bundles" / "000000-failed-attempt.warc.zst").write_bytes(b"half a file")
    record_ids_df = frame(
        spark,
        "record_id string",
        [(f"<urn:crawl:pages:{page_id}>",) for page_id in (9, 9, 7, 404)] + [(None,)],
    )
    fetched = collect_sorted_rows(
        fetch_records(record_ids_df, str(archive)), "page_id", "refers_to", "payload"
    )
    assert fetched == [(7, 3, None), (9, None, LONG_TEXT.encode())]
    assert read_archive(spark, str(archive)).count() == len(PAGE_ROWS)


def test_corruption_is_detected_and_isolated_to_its_frame():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer)
    for content in (b"first frame", b"second frame"):
        writer.append(content)
    writer.finish()
    # Deliberately corrupted for the test.
    corrupt_reader = FrameReader(
        io.BytesIO(buffer.getvalue().replace(b"first", b"fIrst"))
    )
    assert corrupt_reader.frame(1) == b"second frame"
    with pytest.raises(CorruptBundleError):
        corrupt_reader.frame(0)
    for truncated in (buffer.getvalue()[:-1], b""):
        with pytest.raises(CorruptBundleError):
            FrameReader(io.BytesIO(truncated))
    with pytest.raises(CorruptBundleError):
        list(
            parse_pages(
                build_page_record(
                    "c", "2024-01-01T00:00:00Z", 1, None, b"body", None
                ).replace(b"body", b"bOdy")
            )
        )


def test_empty_archive_round_trips(spark, tmp_path):
    write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_archived_pages_returns_all_sample_pages(spark, sample_dir):
    pages = collect_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    expected = sorted((page_id, len(html.encode())) for page_id, html in pages)
    assert (
        collect_sorted_rows(
            archived_pages(spark, sample_dir), "page_id", "payload_bytes"
        )
        == expected
    )
