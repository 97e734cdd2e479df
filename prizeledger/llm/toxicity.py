"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalized by :mod:`deobfuscation`. The model then learns a lexicon of cues from labelled texts:
words, prefixes and suffixes that occur in toxic texts and rarely in clean ones. A logistic regression maps the
total cue weight of a text, overall and in its highest-weighted passage, to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.llm.batches import (
    TokenizedTexts,
    map_in_chunks,
    iter_chunks,
    reduce_segments,
    words,
)
from prizeledger.llm.columns import sanitize_utf8
from prizeledger.llm.deobfuscation import Deobfuscator
from prizeledger.llm.near_duplicates import near_duplicates
from prizeledger.llm.tables import prepare_join_side, sample_labelled_docs
from prizeledger.session import materialize

DEFAULT_TOXICITY_THRESHOLD = 0.7

# A cue is a prefix or suffix of a word padded with a space on each side, so " cat " matches a whole word.
_CUE_LENGTHS = range(4, 11)

# A cue can be predictive on any occurrence, or only when dense: at least two hits and at least this share of the words.
_DENSE_SHARE = 0.005

# Minimum log-likelihood ratio against the base rate for a cue to become a candidate.
_MIN_LOG_LIKELIHOOD_RATIO = 8.0

# Number of candidates collected to the driver per pass. Affects the number of passes, never which cues are selected.
_FETCHED = 2048

# Sort order used to break ties between candidates with equal gain.
_CUE_SORT_COLUMNS = ["minus_evidence", "minus_length", "cue", "dense"]

_PASSAGE_WORDS = 200
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, cue weights, and regression coefficients for the features computed by :func:`measures`."""

    deobfuscator: Deobfuscator
    cues: dict[str, float]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Learn spelling from all ``docs`` (``doc_id``, ``text``) and cues from ``labels`` (``doc_id``, ``toxic``).

        At most ``max_examples`` labelled documents are sampled, then deduplicated by text. Null labels are
        ignored, and conflicting labels resolve to toxic. If labels are missing or uninformative, no cues are
        learned and scores follow the share of toxic examples, or are 0.5 if there are no examples.
        """
        deobfuscator = Deobfuscator.fit(docs)
        examples = materialize(
            sample_labelled_docs(docs, labels, "toxic", max_examples)
            .groupBy("text")
            .agg(F.max(F.col("label").cast("int") > 0).alias("toxic"))
            .select(deobfuscator.restored(letters_only=True).alias("text"), "toxic")
            .withColumn("serial", F.monotonically_increasing_id())
        )
        cues = _select_cues(examples, _candidates(examples))

        def extract_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield pa.record_batch(
                    {
                        "toxic": chunk["toxic"],
                        "measures": list(measures(chunk["text"], cues)),
                    }
                )

        training_data = examples.mapInArrow(
            extract_features, "toxic boolean, measures array<double>"
        ).toArrow()
        features = pc.list_flatten(training_data["measures"]).to_numpy().reshape(-1, 4)
        return cls(
            deobfuscator,
            cues,
            _fit_logistic_regression(features, training_data["toxic"].to_numpy()),
        )

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text in column ``text`` is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return map_in_chunks(texts, self.probabilities)

        return score(sanitize_utf8(text))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate and score texts within a task. A text of any length scores at least as high as any passage."""
        features = measures(
            self.deobfuscator.restore(texts, letters_only=True), self.cues
        )
        intercept, log_length, _, peak = features.T
        passage_features = np.column_stack(
            [intercept, np.minimum(log_length, np.log1p(_PASSAGE_WORDS)), peak, peak]
        )
        return pa.array(
            _sigmoid(
                (np.stack([features, passage_features]) * self.coefficients)
                .sum(axis=2)
                .max(axis=0)
            )
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row of ``docs``, including duplicates. Only the text is scored."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, keeping all columns. Does not shuffle."""
    return docs.where(model.score() < threshold)


def measures(normalized_texts: pa.Array, cues: dict[str, float]) -> np.ndarray:
    """Return features per text: an intercept, and log1p of word count, total cue weight and peak passage weight."""
    tokens = words(normalized_texts)
    lexicon = pa.array(cues, tokens.vocabulary.type)
    cue_weights = np.array([*cues.values(), 0.0])
    word_weights = np.zeros(len(tokens.vocabulary))
    for affixes in _iter_affixes(
        tokens.vocabulary, {len(cue) if cue[0] == " " else -len(cue) for cue in cues}
    ):
        word_weights = np.maximum(
            word_weights,
            cue_weights[pc.index_in(affixes, lexicon).fill_null(-1).to_numpy()],
        )

    hits = np.flatnonzero((word_weights > 0)[tokens.ids])
    weights = word_weights[tokens.ids[hits]]
    bounds = np.searchsorted(hits, tokens.offsets)
    cumulative = np.concatenate([[0], weights.cumsum()])
    passage_ends = np.minimum(
        np.searchsorted(hits, hits + _PASSAGE_WORDS),
        np.repeat(bounds[1:], np.diff(bounds)),
    )
    peak = reduce_segments(
        np.maximum, cumulative[passage_ends] - cumulative[:-1], bounds
    )
    return np.column_stack(
        [
            np.ones(len(normalized_texts)),
            *np.log1p([tokens.counts(), np.diff(cumulative[bounds]), peak]),
        ]
    )


def _iter_affixes(vocabulary: pa.Array, lengths: Iterable[int]) -> Iterator[pa.Array]:
    """Yield the padded words' prefixes for each length, or suffixes if it is negative; null for words too short."""
    space, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, vocabulary, space, separator)
    sizes = pc.utf8_length(padded).to_numpy()
    for length in lengths:
        affix = (
            pc.utf8_slice_codeunits(padded, 0, length)
            if length > 0
            else pc.utf8_slice_codeunits(padded, length)
        )
        yield pc.if_else(
            sizes >= length if length > 0 else sizes > -length, affix, None
        )


def _iter_cue_occurrences(split: TokenizedTexts) -> Iterator[pa.Table]:
    """Yield tables of every possible ``cue`` in each ``text``, with its ``hits`` count and a ``dense`` flag."""
    pairs, term_counts = np.unique(split.owners() << 32 | split.ids, return_counts=True)
    text_ids = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    for affixes in _iter_affixes(
        split.vocabulary, [sign * length for sign in (1, -1) for length in _CUE_LENGTHS]
    ):
        encoded = affixes.dictionary_encode()
        cue_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
        keys, inverse = np.unique(
            (text_ids << 32 | cue_ids)[cue_ids >= 0], return_inverse=True
        )
        hits = np.bincount(inverse, term_counts[cue_ids >= 0], len(keys)).astype(
            np.int64
        )
        dense = hits >= np.maximum(2, _DENSE_SHARE * split.counts()[keys >> 32])
        cue = pa.DictionaryArray.from_arrays(keys & 0xFFFFFFFF, encoded.dictionary)
        yield pa.table({"text": keys >> 32, "cue": cue, "hits": hits, "dense": dense})


def _log_likelihood_ratio(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of toxic and clean text counts against ``base_rate``; 0 unless most are toxic."""
    ratio = toxic * F.log(toxic / (toxic + clean) / base_rate) + F.coalesce(
        clean * F.log(clean / (toxic + clean) / (1 - base_rate)), F.lit(0)
    )
    return F.when(toxic > clean, ratio).otherwise(0.0)


def _candidates(examples: DataFrame) -> DataFrame:
    """Return each ``cue`` whose presence, or ``dense`` presence, is significantly associated with toxic texts.

    ``false_alarms`` counts false positives. ``weight`` is the log ratio of the cue's frequency in toxic to clean text.
    """

    def count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for matches in _iter_cue_occurrences(words(chunk["text"])):
                cue, is_toxic = (
                    matches["cue"].chunk(0),
                    pc.take(chunk["toxic"], matches["text"]).to_numpy(),
                )
                metrics = (
                    np.ones(len(matches)),
                    matches["dense"].to_numpy(),
                    matches["hits"].to_numpy(),
                )
                sums = [
                    np.bincount(
                        cue.indices, values * class_mask, len(cue.dictionary)
                    ).astype(np.int64)
                    for class_mask in (is_toxic, ~is_toxic)
                    for values in metrics
                ]
                yield pa.record_batch(
                    [cue.dictionary, *sums], names=["cue", *count_columns]
                )

    count_columns = [
        f"{label}_{metric}"
        for label in ("toxic", "clean")
        for metric in ("texts", "dense", "hits")
    ]
    class_sizes = {toxic: (1, 1) for toxic in (False, True)} | {
        toxic: (texts + 1, chars + 1)
        for toxic, texts, chars in examples.groupBy("toxic")
        .agg(F.count("*"), F.sum(F.length("text")))
        .collect()
    }
    base_rate = class_sizes[True][0] / (class_sizes[True][0] + class_sizes[False][0])
    weight = F.log(F.col("toxic_hits") / (F.col("clean_hits") + 1)) + math.log(
        class_sizes[False][1] / class_sizes[True][1]
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    llr = _log_likelihood_ratio(toxic, clean, base_rate)
    unpivot_expr = (
        "stack(2, false, toxic_texts, clean_texts, true, toxic_dense, clean_dense)"
    )
    return (
        examples.mapInArrow(
            count_cues,
            ", ".join(["cue string", *[f"{name} long" for name in count_columns]]),
        )
        .groupBy("cue")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select("*", F.expr(unpivot_expr).alias("dense", "toxic", "clean"))
        .where((llr >= _MIN_LOG_LIKELIHOOD_RATIO) & (weight > 0))
        .withColumns({"minus_evidence": -llr, "minus_length": -F.length("cue")})
        .select(clean.alias("false_alarms"), *_CUE_SORT_COLUMNS, weight.alias("weight"))
    )


def _with_marked_texts(candidates: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``marked``, the toxic texts that each candidate matches, as indices in ``serial`` order.

    ``copied`` flags candidates that are not significant when each near-duplicate cluster counts as one text.
    Candidates that match identical sets of texts are deduplicated to the best prefix and the best suffix.
    """
    toxic_docs = examples.where("toxic").select(F.col("serial").alias("doc_id"), "text")
    clusters = (
        near_duplicates(toxic_docs)
        .select("doc_id", "component_id")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids, cluster_ids = (column.to_numpy() for column in clusters.columns)
    num_clusters = len(np.unique(cluster_ids))
    base_rate = (num_clusters + 1) / (
        num_clusters + examples.where("NOT toxic").count() + 2
    )

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            doc_indices = np.searchsorted(doc_ids, chunk["doc_id"].to_numpy()).astype(
                np.int32
            )
            for matches in _iter_cue_occurrences(words(chunk["text"])):
                indices = doc_indices[matches["text"].to_numpy()]
                postings = pa.table(
                    {
                        "cue": matches["cue"].cast(pa.string()),
                        "place": indices,
                        "family": cluster_ids[indices],
                    }
                )
                for dense, rows in (
                    (False, postings),
                    (True, postings.filter(matches["dense"])),
                ):
                    grouped = rows.group_by("cue", use_threads=False).aggregate(
                        [("place", "list"), ("family", "list")]
                    )
                    yield from grouped.append_column(
                        "dense", pa.repeat(dense, len(grouped))
                    ).to_batches()

    cluster_count = F.size(F.array_distinct(F.flatten(F.collect_list("family_list"))))
    return (
        toxic_docs.mapInArrow(
            build_postings,
            "cue string, place_list array<int>, family_list array<long>, dense boolean",
        )
        .join(prepare_join_side(candidates), ["cue", "dense"])
        .groupBy(*candidates.columns)
        .agg(
            F.sort_array(F.flatten(F.collect_list("place_list"))).alias("marked"),
            cluster_count.alias("families"),
        )
        .withColumn(
            "copied",
            _log_likelihood_ratio(F.col("families"), F.col("false_alarms"), base_rate)
            < _MIN_LOG_LIKELIHOOD_RATIO,
        )
        .groupBy("marked", F.col("cue").startswith(" "))
        .agg(
            F.min(
                F.struct("false_alarms", *_CUE_SORT_COLUMNS, "weight", "copied")
            ).alias("best")
        )
        .select("best.*", "marked")
    )


class _CueCoverage:
    """Tracks which toxic texts a batch of candidates matches and computes each candidate's marginal gain."""

    def __init__(self, candidates: pa.Table | pa.RecordBatch):
        self.owners = pc.list_parent_indices(candidates["marked"]).to_numpy()
        self.texts = pc.list_flatten(candidates["marked"]).to_numpy()
        self.costs = candidates["false_alarms"].to_numpy().astype(float)
        self.cues = candidates["cue"]
        self.weights = candidates["weight"].to_numpy()
        self.is_copied = np.asarray(candidates["copied"])[self.owners]

    def gains(self, text_weights: np.ndarray) -> np.ndarray:
        weights = text_weights[self.texts]
        return (
            np.bincount(
                self.owners,
                np.where(self.is_copied, weights == 1, weights),
                len(self.costs),
            )
            - self.costs
        )

    def strike_within(self, cue: str, weight: float, is_covered: np.ndarray) -> None:
        is_subsumed = (
            np.bincount(self.owners[~is_covered[self.texts]], minlength=len(self.costs))
            == 0
        )
        is_more_specific = np.asarray(pc.match_substring(self.cues, cue)) & (
            self.weights > weight
        )
        self.costs[is_subsumed & ~is_more_specific] = np.inf


def _select_cues(examples: DataFrame, candidates: DataFrame) -> dict[str, float]:
    """Greedily select the candidate with the highest gain (toxic minus clean matches) until no gain is positive.

    A toxic text's weight is halved each time a selected cue matches it. So once the true cues of a heavily duplicated
    text are selected, its benign words no longer outweigh their false positives. A candidate whose matches are a
    subset of one selected cue's, such as a substring of that cue, is pruned. It is kept if it extends the cue and has
    a higher weight; otherwise a suffix shared with benign words would be used in place of an insult.
    A candidate that is significant only because of near-duplicates gains only from texts not yet covered.

    The candidates stay in a DataFrame. Each pass collects the top ones and selects from them while they still beat
    all uncollected candidates, whose gains can only have decreased. The full DataFrame is then reranked.
    """
    ranked = _with_marked_texts(candidates, examples)
    ranked = materialize(
        ranked.withColumn(
            "gain", (F.size("marked") - F.col("false_alarms")).cast("double")
        )
    )
    cues = {}
    text_weights = np.ones(examples.where("toxic").count())
    while (
        top_candidates := ranked.orderBy(F.desc("gain"), *_CUE_SORT_COLUMNS)
        .limit(_FETCHED)
        .toArrow()
    ):
        is_last_pass = len(top_candidates) < _FETCHED
        gain_threshold = 0 if is_last_pass else pc.min(top_candidates["gain"]).as_py()
        top_candidates = top_candidates.sort_by(
            [(name, "ascending") for name in _CUE_SORT_COLUMNS]
        )
        coverage = _CueCoverage(top_candidates)
        selected = []
        while (gains := coverage.gains(text_weights)).max() > (
            gain_threshold if selected else 0
        ):
            best = gains.argmax()
            cue = coverage.cues[best].as_py()
            weight = float(coverage.weights[best])
            cues[cue] = weight
            is_covered = (
                np.bincount(
                    coverage.texts[coverage.owners == best], minlength=len(text_weights)
                )
                > 0
            )
            text_weights[is_covered] /= 2
            coverage.strike_within(cue, weight, is_covered)
            selected.append((cue, weight, is_covered))
        if is_last_pass:
            break
        ranked = materialize(_rerank_candidates(ranked, text_weights, selected))
    return cues


def _rerank_candidates(
    ranked: DataFrame,
    text_weights: np.ndarray,
    selected: list[tuple[str, float, np.ndarray]],
) -> DataFrame:
    """Recompute ``gain`` given the newly ``selected`` (cue, weight, coverage mask) tuples and keep positive gains."""

    def update_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coverage = _CueCoverage(batch)
            for selection in selected:
                coverage.strike_within(*selection)
            gains = coverage.gains(text_weights)
            yield batch.append_column("gain", pa.array(gains)).filter(gains > 0)

    return ranked.drop("gain").mapInArrow(update_gains, ranked.schema)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit coefficients by Newton's method with a ridge penalty. Rows are sorted first for deterministic results."""
    order = np.lexsort([labels, *features.T])
    features, labels = features[order], labels[order]
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        fitted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * fitted * (1 - fitted)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (labels - fitted) - _RIDGE_PENALTY * coefficients
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
