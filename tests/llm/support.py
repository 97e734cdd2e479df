"""Small synthetic corpora and shared helpers for the operator tests."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "label",
    "score",
    "count",
    "place",
    "draw",
    "source",
    "shard",
    "slot",
    "digest",
    "content",
    "payload",
    "host",
    "wrapper",
    "kept",
    "n_words",
    "hits",
    "rate",
    "pattern",
    "blocked",
    "dotted.name",
)

_SYLLABLES = "ba be da do fa ga ke la li ma me na no pa ra re sa se ta ti va ve".split()


def generate_words(
    seed: int, num_words: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    """Generate random synthetic words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, DOCS_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ],
    )


def run_reference_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", query):
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(query))
