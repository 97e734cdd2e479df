"""Read and write web archives as seekable Zstandard bundles, with an index for random access to records.

An archive is a directory. ``bundles/`` contains the ``.warc.zst`` files, in which whole records are grouped
into independently compressed frames. ``index/`` is a Parquet table that maps each record ID to its
bundle, frame and offset within that frame.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from prizeledger.llm.batches import iter_chunks
from prizeledger.llm.columns import sanitize_utf8
from prizeledger.llm.files import (
    create_file,
    resolve_folder_uri,
    generate_file_name,
    open_file,
)
from prizeledger.llm.seekable import FrameReader, FrameWriter
from prizeledger.llm.tables import prepare_join_side
from prizeledger.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_pages,
    record_id,
)
from prizeledger.operators.joins import lookup
from prizeledger.sources.versions import utc_now

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    location: str,
    crawl: str = "pages",
    date: str | None = None,
    frame_bytes: int = 512 << 10,
    bundle_bytes: int = 256 << 20,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads are deduplicated: the page with the
    smallest ID is a ``response`` and the others are ``revisit`` records that refer to it. Duplicate rows
    are all written. A page with a null ID is never referenced. A null or empty URL is read back as null;
    spaces and control characters in a URL are percent-encoded. Other columns are ignored.

    A frame is closed after the record that reaches ``frame_bytes``, so even large records never span frames.
    A bundle is closed after the frame that reaches ``bundle_bytes``. ``date`` defaults to the current time.
    Empty input produces an archive with no records.
    """
    folder = resolve_folder_uri(pages.sparkSession, f"{location}/bundles")
    date = date or utc_now().replace("+00:00", "Z")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_chunks(batches, "payload")
            for row in chunk.to_pylist()
        )
        frames = _build_frames(rows, crawl, date, frame_bytes)
        for first_frame in frames:
            bundle = f"{generate_file_name()}.warc.zst"
            with create_file(folder, bundle) as file:
                writer = FrameWriter(file)
                writer.append(build_warcinfo_record(crawl, date, bundle))
                for content, entries in chain([first_frame], frames):
                    frame_ref = {"bundle": bundle, "frame": writer.append(content)}
                    yield pa.RecordBatch.from_pylist(
                        [entry | frame_ref for entry in entries], _INDEX_SCHEMA
                    )
                    if writer.size >= bundle_bytes:
                        break
                writer.finish()

    _add_duplicate_refs(pages).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{location}/index")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the record index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{location}/index"
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read all page records. A revisit has the original payload's length and digest, but a null ``payload``."""
    folder = resolve_folder_uri(spark, f"{location}/bundles")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (
            name for batch in batches for name in batch["bundle"].to_pylist()
        ):
            with open_file(folder, bundle) as file:
                reader = FrameReader(file)
                for frame_index in range(len(reader)):
                    yield pa.RecordBatch.from_pylist(
                        list(parse_pages(reader.frame(frame_index))), _RECORD_SCHEMA
                    )

    # Frame 0 holds the warcinfo record, so each bundle has exactly one index entry at the start of frame 1.
    bundles = (
        read_index(spark, location).where("frame = 1 AND offset = 0").select("bundle")
    )
    return bundles.repartitionByRange(max(1, bundles.count()), "bundle").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(
    lookup_keys: DataFrame, location: str, key: str = "record_id"
) -> DataFrame:
    """Fetch records whose ``key`` (``record_id`` or ``page_id``) is in ``lookup_keys``, reading only their frames."""
    spark = lookup_keys.sparkSession
    folder = resolve_folder_uri(spark, f"{location}/bundles")

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(folder, bundle) as file:
                reader = FrameReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame_index)
                    records = [
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(
                        list(parse_pages(b"".join(records))), _RECORD_SCHEMA
                    )

    return (
        read_index(spark, location)
        .join(lookup_keys.select(key).distinct(), key, "left_semi")
        .repartition("bundle")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(fetch_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _add_duplicate_refs(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``. The lookup side holds only duplicated payloads' hashes, so the HTML is rarely shuffled."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        sanitize_utf8("url"),
        sanitize_utf8("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        payloads.groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    return lookup(payloads, prepare_join_side(duplicates), "content", "left").select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )


def _build_frames(
    pages: Iterable[dict], crawl: str, date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Serialize pages into frames, yielding each frame with the index entries of its records."""
    content, entries = bytearray(), []
    for page in pages:
        record = build_page_record(crawl, date, **page)
        id_fields = {
            "record_id": record_id(crawl, page["page_id"]),
            "page_id": page["page_id"],
        }
        entries.append({**id_fields, "offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries
