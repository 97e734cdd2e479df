"""Predefined queries over a directory of corpus tables, each stored as ``<name>.parquet``."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prizeledger.llm.batches import in_small_batches
from prizeledger.llm.decontamination import benchmark_overlap
from prizeledger.llm.domains import DomainClassifier
from prizeledger.llm.extraction import extract_main_text
from prizeledger.llm.lexical_search import search_top_documents
from prizeledger.llm.mixing import Mixture, copies, fit_rates
from prizeledger.llm.near_duplicates import near_duplicates
from prizeledger.llm.packing import read_packed, write_packed
from prizeledger.llm.search import nearest, quantize
from prizeledger.llm.sharding import assign_shards
from prizeledger.llm.substrings import remove_repeated_spans
from prizeledger.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
)
from prizeledger.llm.url_lists import classify_captures
from prizeledger.llm.warc import read_archive, write_archive
from prizeledger.session import new_work_dir
from prizeledger.sources.tables import table_path

SHARDS = 24

# Target fraction of tokens per language in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

# Maximum upsampling rate for documents in an underrepresented language.
MAX_RATE = 4.0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_reference_sql(query: Callable) -> str:
    """Load the brute-force DuckDB reference SQL stored alongside a query."""
    return (resources.files(__package__) / f"{query.__name__}.sql").read_text("utf-8")


def held_out() -> Column:
    """Return a predicate for the third of documents whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out labels."""
    return ToxicityModel.fit(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~held_out()),
    )


def fit_language_mixture(
    docs: DataFrame, data_dir: str, max_rate: float = MAX_RATE
) -> Mixture:
    """Fit sampling rates for ``docs`` to :data:`LANGUAGE_WEIGHTS`, trusting ``lang`` only on labelled documents."""
    labelled_ids = read_corpus_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id"
    )
    languages = docs.select("doc_id", F.col("lang").alias("domain")).join(
        labelled_ids, "doc_id", "left_semi"
    )
    classifier = DomainClassifier.fit(docs, languages, keep=LANGUAGE_WEIGHTS)
    return fit_rates(
        classifier.memberships(docs),
        classifier.domains,
        LANGUAGE_WEIGHTS,
        max_rate=max_rate,
    )


def get_block_verdicts_utc(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return whether each capture was blocked at fetch time, and by which entry, with timestamps converted to UTC."""
    utc_columns = {
        name: F.convert_timezone(F.current_timezone(), F.lit("UTC"), name)
        for name in ("fetched_at", "valid_from", "valid_to")
    }
    return classify_captures(captures, entries).withColumns(utc_columns)


@in_small_batches
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the bundles back and return each record's metadata."""
    location = new_work_dir(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), location)
    return read_archive(spark, location).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


@in_small_batches
def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and read each sequence back with its segments."""
    location = new_work_dir(spark, "packed")
    write_packed(read_corpus_table(spark, data_dir, "documents"), location)
    return (
        read_packed(spark, location)
        .drop("file")
        .withColumns(
            {
                "n_tokens": F.element_at("cu_seqlens", -1),
                "position_resets": F.slice("cu_seqlens", 1, F.size("doc_ids")),
            }
        )
    )


@in_small_batches
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, with each document's size (text and id) and checksum."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


@in_small_batches
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


@in_small_batches
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and a similarity of at least 0.75."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every hundredth vector by integer inner product, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


@in_small_batches
def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior over ``domains``, sampling rate (capped at 4) and sampled copy count."""
    mixture = fit_language_mixture(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    domains = F.lit(list(mixture.target)).cast("array<string>").alias("domains")
    return mixture.rates.select(
        "doc_id", "n_tokens", domains, "posterior", "rate", copies().alias("copies")
    )


@in_small_batches
def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_top_documents(benchmark, docs, k=10)


@in_small_batches
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by duplicated 35-word spans, and hash the remaining text."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window=35
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
