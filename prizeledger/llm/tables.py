"""Helpers for joining narrow result tables to wide text tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.session import materialize

# Maximum row count for broadcasting a table with a few numeric columns, which amounts to tens of megabytes.
BROADCAST_ROWS = 500_000


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table for a join. It is broadcast if its row count is small, and shuffled otherwise."""
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    Null labels and ids are ignored. If a document has several labels, the maximum is used.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(prepare_join_side(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working ``columns`` beside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()],
    )


def unwrap_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and append ``result_cols``, replacing any of the same name."""
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *result_cols
    )
