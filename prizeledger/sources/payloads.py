"""Parse downloaded CSV files stored in a binary column, each with its own header.

Spark's CSV reader requires files that share one schema, so payloads are split into records
and fields with column expressions instead. The bytes never leave the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.functions.evaluation import with_pushdown_barrier
from prizeledger.schemas import CONTEST_HEADERS, FINDING_HEADERS
from prizeledger.sources import csv_syntax

HEADERS_BY_KIND = {"contests": CONTEST_HEADERS, "findings": FINDING_HEADERS}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def decode_files(files: DataFrame, kind: str) -> DataFrame:
    """Parse files of a ``kind`` into one row per record: ``download_id``, ``file_id``, ``record_no`` and raw values.

    Fields are mapped to columns by header name. Missing columns and missing or empty fields become null;
    unknown columns and extra fields are ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    headers = HEADERS_BY_KIND[kind]
    id_columns = ["download_id", "file_id"]
    text = F.col("text")
    text_without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return (
        files.where(F.col("kind") == kind)
        .select(
            *id_columns,
            F.make_valid_utf8(F.col("payload").cast("string")).alias("text")
        )
        .select(*id_columns, csv_syntax.records(text_without_bom).alias("records"))
        .withColumn("names", csv_syntax.cells(F.get("records", 0)))
        .withColumn("places", csv_syntax.header_positions(F.col("names"), headers))
        .select(
            *id_columns,
            "places",
            F.posexplode_outer("records").alias("record_no", "record")
        )
        .where(F.col("record_no") > 0)
        .withColumn("cells", with_pushdown_barrier(csv_syntax.cells(F.col("record"))))
        .select(*id_columns, "record_no", *csv_syntax.cells_to_columns(headers))
    )
