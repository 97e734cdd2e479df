"""Soft classification of texts into the domains of a labelled table."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prizeledger.llm.batches import TokenizedTexts, iter_chunks, reduce_segments, words
from prizeledger.llm.columns import sanitize_utf8
from prizeledger.llm.tables import sample_labelled_docs

# Words are hashed into this many buckets, so a model takes 0.5 MB per domain, up to a limit of MODEL_DOMAINS.
BUCKETS = 1 << 17
MODEL_DOMAINS = 512
OTHER_DOMAIN = "other"

# Pseudo-count, in words, that smooths each bucket's counts towards the overall domain distribution.
_SMOOTHING = 4.0


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words. ``evidence[bucket, domain]`` is a word's log-likelihood ratio."""

    domains: list[str]
    log_priors: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        keep: Collection[str] = (),
        max_domains: int | None = None,
    ) -> "DomainClassifier":
        """Train on at most ``max_examples`` of the ``docs`` that appear in ``labels`` (``doc_id``, ``domain``).

        Null domains are ignored. With no training examples, the classifier has no domains. If ``max_domains``
        is set, the least frequent domains are collapsed into :data:`OTHER_DOMAIN` to meet that limit.
        Raises ``ValueError`` if more than :data:`MODEL_DOMAINS` domains remain.

        Domains in ``keep``, such as those with a target weight, are never collapsed, even if they exceed
        ``max_domains``. Any that are missing from the sample are trained on an additional sample of their own.
        """
        domain_labels, domains = _collapse_excess_domains(
            labels.select("doc_id", F.col("domain").cast("string")).dropna(),
            keep,
            max_domains,
        )
        if len(domains) > MODEL_DOMAINS:
            raise ValueError(
                f"A model has room for {MODEL_DOMAINS} domains. Give max_domains to pool the rarest."
            )
        # An extra row after the last bucket holds the number of examples per domain.
        num_cells = (BUCKETS + 1) * len(domains)

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_cells, np.int64)
            for chunk in iter_chunks(batches):
                domain_ids = pc.index_in(chunk["label"], pa.array(domains)).to_numpy()
                tokens, buckets = _hash_words_to_buckets(chunk["text"])
                np.add.at(
                    counts, buckets * len(domains) + domain_ids[tokens.owners()], 1
                )
                np.add.at(counts, BUCKETS * len(domains) + domain_ids, 1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        def sample_and_count(labels_df: DataFrame) -> np.ndarray:
            examples = sample_labelled_docs(
                docs, labels_df, "domain", max_examples
            ).select(sanitize_utf8("text"), "label")
            partial_counts = examples.mapInArrow(
                count_partition, "cell long, count long"
            )
            cell_ids, sums = (
                partial_counts.groupBy("cell").sum("count").toArrow().columns
            )
            return np.bincount(cell_ids.to_numpy(), sums.to_numpy(), num_cells).reshape(
                BUCKETS + 1, len(domains)
            )

        counts = new_counts = sample_and_count(domain_labels)
        while new_counts.any() and (
            missing_domains := [
                name
                for name, size in zip(domains, counts[-1])
                if name in keep and not size
            ]
        ):
            new_counts = sample_and_count(
                domain_labels.where(F.col("domain").isin(missing_domains))
            )
            counts = counts + new_counts
        observed_ids = np.flatnonzero(counts[-1])
        word_counts = counts[:-1, observed_ids]
        example_counts = counts[-1, observed_ids]

        p_domain = (word_counts.sum(axis=0) + 1) / (
            word_counts.sum() + len(observed_ids)
        )
        p_domain_given_word = (word_counts + _SMOOTHING * p_domain) / (
            word_counts.sum(axis=1, keepdims=True) + _SMOOTHING
        )
        evidence = np.log(p_domain_given_word / p_domain).astype(np.float32)
        return cls(
            [domains[domain_id] for domain_id in observed_ids],
            np.log(example_counts),
            np.ascontiguousarray(evidence),
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (word count) and the ``posterior`` over :attr:`domains` for each document.

        Words are far from independent, so the summed evidence is divided by the square root of the word count.
        This spreads the posterior of a mixed text across several domains. Null or empty texts get the priors.
        """

        def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                tokens, buckets = _hash_words_to_buckets(chunk["text"])
                lengths = tokens.counts().astype(np.int64)
                evidence = reduce_segments(
                    np.add, self.evidence.take(buckets, axis=0), tokens.offsets
                )
                logits = (
                    self.log_priors
                    + evidence / np.sqrt(np.maximum(lengths, 1))[:, None]
                )
                posteriors = np.exp(
                    logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
                )
                columns = [
                    chunk["doc_id"],
                    pa.array(lengths),
                    pa.array(list(posteriors), pa.list_(pa.float64())),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "n_tokens", "posterior"]
                )

        texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
        return texts.mapInArrow(
            classify, "doc_id long, n_tokens long, posterior array<double>"
        )


def _collapse_excess_domains(
    labels: DataFrame, keep: Collection[str], max_domains: int | None
) -> tuple[DataFrame, list[str]]:
    """Collapse domains beyond ``max_domains``, except those in ``keep``. Return the labels and sorted domain names."""
    domain = F.col("domain")
    ranked_domains = (
        labels.groupBy("domain")
        .count()
        .orderBy(domain.isin(list(keep)).desc(), F.desc("count"), "domain")
    )
    top_domains = [
        row.domain
        for row in ranked_domains.take(max(max_domains or MODEL_DOMAINS, len(keep)) + 1)
    ]
    if max_domains is None or len(top_domains) <= max_domains:
        return labels, sorted(top_domains)
    top_domains = [
        name
        for rank, name in enumerate(top_domains)
        if rank < max_domains - 1 or name in keep
    ]
    collapsed_labels = labels.withColumn(
        "domain", F.when(domain.isin(top_domains), domain).otherwise(OTHER_DOMAIN)
    )
    return collapsed_labels, sorted({*top_domains, OTHER_DOMAIN})


def _hash_words_to_buckets(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize the texts and return the tokens with the hash bucket of each."""
    tokens = words(pc.ascii_lower(texts))
    return tokens, (tokens.hashes() % BUCKETS).astype(np.int64)[tokens.ids]
