"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage but the last returns rows of ``docs`` unchanged, with all their columns; only
mixing duplicates rows. Null text is treated as empty, which no filter rejects. Texts are never truncated, and
empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from prizeledger.llm.batches import in_small_batches
from prizeledger.llm.decontamination import drop_contaminated
from prizeledger.llm.mixing import resample
from prizeledger.llm.near_duplicates import drop_near_duplicates
from prizeledger.llm.queries import (
    SHARDS,
    fit_language_mixture,
    read_corpus_table,
    train_toxicity_model,
)
from prizeledger.llm.sharding import assign_shards, write_shards
from prizeledger.llm.toxicity import drop_toxic
from prizeledger.session import build_session, materialize_with_cleanup, scratch_space


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose restored text has a toxicity score of 0.7 or higher. Each row is scored on its own text only."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest ``doc_id``. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words fall in passages that overlap the benchmark.

    Each row is checked on its own text, so duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@in_small_batches
def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each language to its target share of the stage's input tokens.

    A row is sampled at most four times, and a warning reports the shortfall of any language still below target. If the
    corpus is already on target, monolingual or unlabeled, every row is kept once. A row's language is inferred from its
    text, even if ``lang`` is null, and rows with the same ``doc_id`` are sampled the same number of times.
    """
    return resample(docs, fit_language_mixture(docs, sf_dir))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` columns from a uniform shuffle, replacing any existing columns with those names."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory.

    A stage's input and intermediate tables are deleted once its output is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args, spark = parser.parse_args(), build_session()
    with scratch_space(spark):
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
