"""Fit sampling rates that give a corpus a target domain mixture, given soft domain assignments.

A document with ``t`` tokens, posterior ``p`` and rate ``r`` is expected to add ``r * t * p[k]`` tokens to domain
``k``. Projected gradient descent finds rates between 0 and an upper bound that minimize

    sum over k of (expected[k] - target[k]) ** 2 / natural[k]

where ``natural`` is the token count per domain at rate 1. With distances between rates weighted by tokens, the
gradient for a document is ``p . (expected - target) / natural``, and a step size of 1 is safe because each
posterior sums to 1. Each step runs one aggregation over all documents and collects one value per domain.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prizeledger.llm.columns import inclusive_range, uniform
from prizeledger.llm.tables import wrap_rows, prepare_join_side, unwrap_rows
from prizeledger.operators.joins import lookup
from prizeledger.session import materialize

# Rates are materialized at this step interval. In between, each row replays the steps since the last checkpoint.
_STEPS_PER_CHECKPOINT = 20

# A domain misses its target if it deviates by more than this fraction of the token budget.
_TARGET_MISS_THRESHOLD = 0.005

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` (``doc_id``, ``n_tokens``, ``posterior``, ``rate``) and token totals by domain.

    ``converged`` is false if gradient descent reached its step limit while the totals were still changing.
    """

    rates: DataFrame
    natural: dict[str, float]
    target: dict[str, float]
    expected: dict[str, float]
    converged: bool

    @property
    def missed(self) -> dict[str, float]:
        """The token surplus (positive) or deficit (negative) of each domain that misses its target."""
        deviations = {
            domain: self.expected[domain] - target_tokens
            for domain, target_tokens in self.target.items()
        }
        return {
            domain: deviation
            for domain, deviation in deviations.items()
            if abs(deviation) > _TARGET_MISS_THRESHOLD * sum(self.target.values())
        }


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit a sampling rate to each row of ``memberships`` (``doc_id``, ``n_tokens``, ``posterior`` over ``domains``).

    Domains missing from ``weights`` keep their natural share, and the others split the remainder by weight. Weights of
    domains absent from the corpus are ignored. ``budget`` is the total token count that the shares apply to, and
    defaults to the corpus size. A corpus that is already on target, or has one domain, thus keeps rate 1 throughout.

    Descent stops when no total changes by more than ``tolerance`` times its natural size. Infeasible targets give the
    least-squares solution, in which a scarce domain is sampled at ``max_rate`` and the others still meet their own
    targets. Missed targets and non-convergence are logged as warnings and reported in the result.

    Rows without tokens or a posterior add to no total, duplicate rows each count, and long texts count in full. Rows
    with equal posteriors get equal rates, and empty input yields no rates. Other columns are ignored.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("max_rate must be positive, and no weight negative.")
    initial_rate = F.lit(min(1.0, float(max_rate))).alias("rate")
    checkpoint = materialize(
        memberships.select("doc_id", "n_tokens", "posterior", initial_rate)
    )
    natural = _expected_domain_tokens(
        checkpoint.withColumn("rate", F.lit(1.0)), len(domains)
    )
    target_shares = _compute_target_shares(
        natural, [weights.get(domain) for domain in domains]
    )
    target = (natural.sum() if budget is None else budget) * target_shares
    scale = np.maximum(natural, 1e-9)

    rates, expected, gradients = checkpoint, natural * min(1.0, max_rate), []
    converged = not natural.any()
    for _ in range(0 if converged else max_steps):
        if len(gradients) == _STEPS_PER_CHECKPOINT:
            checkpoint, gradients = materialize(rates), []
        gradients.append(((expected - target) / scale).tolist())
        rates = checkpoint.withColumn(
            "rate", _apply_gradient_steps(gradients, max_rate)
        )
        previous, expected = expected, _expected_domain_tokens(rates, len(domains))
        if converged := bool((np.abs(expected - previous) <= tolerance * scale).all()):
            break

    mixture = Mixture(
        rates,
        *[
            dict(zip(domains, totals.tolist()))
            for totals in (natural, target, expected)
        ],
        converged,
    )
    if not converged:
        log.warning("The rates still moved after %d steps.", max_steps)
    for domain, deviation in mixture.missed.items():
        log.warning(
            "Domain %s misses its target of %.0f tokens by %+.0f.",
            domain,
            mixture.target[domain],
            deviation,
        )
    return mixture


def copies(seed: int = 0) -> Column:
    """Return a row's number of copies: its ``rate`` after unbiased stochastic rounding keyed on ``doc_id``."""
    return F.floor(F.col("rate") + uniform(F.lit(seed), F.lit("copies"), "doc_id"))


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Replicate or drop each row of ``docs`` according to :func:`copies`, preserving all columns.

    Rows with the same ``doc_id``, including null, use their mean rate. A row without a rate is kept once.
    """
    copy_counts = (
        mixture.rates.groupBy("doc_id")
        .agg(F.avg("rate").alias("rate"))
        .select("doc_id", copies(seed).alias("copies"))
        .where("copies != 1")
    )
    rows = lookup(
        wrap_rows(docs, doc_id=F.col("doc_id")),
        prepare_join_side(copy_counts),
        "doc_id",
        "left",
    )
    return unwrap_rows(
        rows.select(
            "row", F.explode(inclusive_range(1, F.coalesce("copies", F.lit(1))))
        )
    )


def _compute_target_shares(
    natural: np.ndarray, weights: Sequence[float | None]
) -> np.ndarray:
    shares = natural / (natural.sum() or 1)
    effective_weights = np.array([weight or 0.0 for weight in weights]) * (natural > 0)
    has_weight = np.array([weight is not None for weight in weights], bool)
    if not effective_weights.any():
        return shares * ~has_weight / (shares[~has_weight].sum() or 1)
    return np.where(
        has_weight,
        shares[has_weight].sum() * effective_weights / effective_weights.sum(),
        shares,
    )


def _apply_gradient_steps(gradients: list[list[float]], max_rate: float) -> Column:
    """Apply one descent step per gradient to the ``rate`` column, clipping to ``[0, max_rate]`` after each."""

    def apply_step(rate: Column, gradient: Column) -> Column:
        doc_gradient = F.aggregate(
            F.zip_with("posterior", gradient, lambda p, g: p * g),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return F.least(
            F.greatest(rate - F.coalesce(doc_gradient, F.lit(0.0)), F.lit(0.0)),
            F.lit(float(max_rate)),
        )

    return F.aggregate(F.lit(gradients), F.col("rate"), apply_step)


def _expected_domain_tokens(rates: DataFrame, num_domains: int) -> np.ndarray:
    """Return the expected token count of each domain."""
    doc_tokens = rates.select(
        (F.col("rate") * F.col("n_tokens")).alias("tokens"), "posterior"
    )
    sum_exprs = [
        F.sum(F.col("tokens") * F.get("posterior", domain))
        for domain in range(num_domains)
    ]
    return np.array(
        [total or 0.0 for total in doc_tokens.agg(*sum_exprs).first()]
        if sum_exprs
        else []
    )
