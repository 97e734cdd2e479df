"""Test fitted sampling rates against analytical solutions, and the domain classifier on held-out texts."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from prizeledger.llm import domains, queries
from prizeledger.llm.domains import BUCKETS, OTHER_DOMAIN, DomainClassifier
from prizeledger.llm.mixing import fit_rates, resample
from prizeledger.llm.queries import LANGUAGE_WEIGHTS, mixing_rates
from tests.llm.support import (
    DOCS_SCHEMA,
    make_docs_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, collect_sorted_rows

MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, posterior array<double>"
DOMAINS_SCHEMA = "doc_id long, domain string"
MAX_DOMAINS = 64
ONE_HOT_MEMBERSHIPS = [
    (1, 800, [1.0, 0.0, 0.0]),
    (2, 100, [0.0, 1.0, 0.0]),
    (3, 100, [0.0, 0.0, 1.0]),
]


def collect_rates(mixture):
    return [rate for _, rate in collect_sorted_rows(mixture.rates, "doc_id", "rate")]


@pytest.mark.parametrize(
    ("weights", "options", "rates"),
    [
        ({"a": 2, "b": 1, "c": 1}, {}, [0.625, 2.5, 2.5]),
        ({"a": 2, "b": 1, "unknown": 5}, {}, [0.75, 3, 1]),
        ({"a": 1, "b": 1, "c": 0}, {"max_rate": 1}, [500 / 800, 1, 0]),
        ({"a": 8, "b": 1, "c": 1}, {"max_rate": 1}, [1, 1, 1]),
        ({"a": 1, "b": 1, "c": 0}, {"budget": 1600}, [1, 4, 0]),
    ],
)
def test_rates_for_one_hot_memberships(spark, weights, options, rates):
    assert collect_rates(
        fit_rates(
            frame(spark, MEMBERSHIPS_SCHEMA, ONE_HOT_MEMBERSHIPS),
            "abc",
            weights,
            **options,
        )
    ) == pytest.approx(rates)


def test_soft_memberships_converge_to_nearest_exact_solution(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 1000, 300)
    posteriors = rng.dirichlet([1.5, 1, 0.7], 300)
    memberships_df = frame(
        spark, MEMBERSHIPS_SCHEMA, zip(range(300), tokens.tolist(), posteriors.tolist())
    )
    mixture = fit_rates(
        memberships_df, "abc", {"a": 0.42, "b": 0.33, "c": 0.25}, tolerance=1e-5
    )

    residual = tokens.sum() * np.array([0.42, 0.33, 0.25]) - tokens @ posteriors
    expected_rates = 1 + posteriors @ np.linalg.solve(
        posteriors.T * tokens @ posteriors, residual
    )
    assert collect_rates(mixture) == pytest.approx(expected_rates, abs=1e-3)
    assert mixture.expected == pytest.approx(mixture.target, rel=1e-4)


def bounded_least_squares(matrix, target, limit):
    """Solve by enumerating active sets: fix each rate at 0 or ``limit`` or leave it free, then fit the free rates."""
    feasible = []
    for fixed_rates in map(
        np.array, product([0, limit, np.nan], repeat=matrix.shape[1])
    ):
        is_free, rates = np.isnan(fixed_rates), np.nan_to_num(fixed_rates)
        rates[is_free] = np.linalg.lstsq(matrix[:, is_free], target - matrix @ rates)[0]
        feasible += [rates] if 0 <= rates.min() and rates.max() <= limit else []
    return min(feasible, key=lambda rates: np.linalg.norm(matrix @ rates - target))


def test_infeasible_target_is_reported_and_yields_bounded_least_squares_solution(spark):
    tokens = np.array([900, 300, 20, 500])
    weights = np.array([0.45, 0.3, 0.24, 0.01])
    posteriors = 0.8 * np.eye(4) + 0.2 * np.random.default_rng(2).dirichlet(
        np.ones(4), 4
    )
    memberships_df = frame(
        spark, MEMBERSHIPS_SCHEMA, zip(range(4), tokens.tolist(), posteriors.tolist())
    )
    mixture = fit_rates(
        memberships_df, "abcd", dict(zip("abcd", weights)), max_rate=3, tolerance=1e-6
    )

    scale = np.sqrt(tokens @ posteriors)
    solution = bounded_least_squares(
        (posteriors / scale).T * tokens, tokens.sum() * weights / scale, 3
    )
    assert collect_rates(mixture) == pytest.approx(solution, abs=1e-4) and solution[
        2:
    ].tolist() == [3, 0]
    assert mixture.converged and mixture.missed["c"] < 0 < mixture.missed["d"]
    assert not fit_rates(
        memberships_df, "abcd", dict(zip("abcd", weights)), max_steps=1
    ).converged


def test_posteriors_match_reference_naive_bayes(spark):
    texts = [
        " ".join(generate_words(n, 5 + n, ["ka", "Ma", "to"][n % 2 :]))
        for n in range(9)
    ]
    domain_names = "xyxyxyxyx"
    hashed_docs = [
        [
            xxhash.xxh3_64_intdigest(word) % BUCKETS
            for word in text.lower().encode().split()
        ]
        for text in texts
    ]
    domain_counts = [Counter(sum(hashed_docs[offset::2], [])) for offset in (0, 1)]
    token_shares = np.array([counts.total() + 1 for counts in domain_counts]) / (
        sum(map(len, hashed_docs)) + 2
    )

    def compute_posterior(words):
        word_counts = np.array(
            [[counts[word] for counts in domain_counts] for word in words]
        )
        log_likelihood = np.log(
            (word_counts + 4 * token_shares)
            / (word_counts.sum(axis=1, keepdims=True) + 4)
            / token_shares
        ).sum(axis=0)
        odds = np.array([5, 4]) * np.exp(log_likelihood / np.sqrt(len(words)))
        return odds / odds.sum()

    docs_df = make_docs_df(spark, texts)
    memberships = collect_sorted_rows(
        DomainClassifier.fit(
            docs_df, frame(spark, DOMAINS_SCHEMA, enumerate(domain_names))
        ).memberships(docs_df)
    )
    assert np.array([row[2] for row in memberships]) == pytest.approx(
        np.array(list(map(compute_posterior, hashed_docs))), abs=1e-5
    )


def test_rates_are_nonnegative_when_exact_solution_is_negative(spark):
    memberships_df = frame(
        spark, MEMBERSHIPS_SCHEMA, [(1, 100, [0.9, 0.1]), (2, 100, [0.1, 0.9])]
    )
    mixture = fit_rates(memberships_df, "ab", {"a": 1, "b": 0}, budget=100)
    assert collect_rates(mixture) == pytest.approx([90 / 82, 0], abs=1e-3)


def test_resample_follows_rates_and_preserves_edge_case_rows(spark):
    rows = [
        (doc_id, 10, [1.0, 0.0] if doc_id % 5 else [0.0, 1.0]) for doc_id in range(4000)
    ]
    rows += [(None, 0, [0.0, 1.0]), (-1, None, None), (-1, None, None)]
    mixture = fit_rates(
        with_clashing_columns(frame(spark, MEMBERSHIPS_SCHEMA, rows)),
        "ab",
        {"a": 1, "b": 1},
    )
    docs_df = with_clashing_columns(
        frame(
            spark, DOCS_SCHEMA, [(row[0], None) for row in rows] + [(-2, "not rated")]
        )
    )
    sample_df = resample(docs_df, mixture)
    sample_counts = Counter(doc_id for (doc_id,) in collect_rows(sample_df, "doc_id"))
    assert (
        sample_df.columns == docs_df.columns
        and (sample_counts[-1], sample_counts[-2]) == (2, 1)
        and sample_counts[None] in (2, 3)
    )
    for ids, expected_counts in [
        (range(0, 4000, 5), {2, 3}),
        ([n for n in range(4000) if n % 5], {0, 1}),
    ]:
        assert {sample_counts[n] for n in ids} == expected_counts and sum(
            sample_counts[n] for n in ids
        ) == pytest.approx(2000, rel=0.05)


def test_mixed_text_belongs_to_both_domains(spark):
    def make_text(seed, n_north, n_south):
        return " ".join(
            generate_words(seed, n_north, ["ka", "ki", "ko"])
            + generate_words(seed, n_south, ["ma", "mi", "mo"])
        )

    docs_df = with_clashing_columns(
        make_docs_df(
            spark,
            [make_text(n // 2, 99 * (n % 2), 99 * (1 - n % 2)) for n in range(40)],
        )
    )
    labels_df = frame(
        spark,
        DOMAINS_SCHEMA,
        [(n, ["south", "north"][n % 2]) for n in range(40)]
        + [(0, None), (77, "absent")],
    )
    classifier = DomainClassifier.fit(docs_df, labels_df)
    memberships = collect_sorted_rows(
        classifier.memberships(
            make_docs_df(
                spark, [make_text(50, 200_000, 0), make_text(51, 80, 80), "", None]
            )
        )
    )
    assert classifier.domains == ["north", "south"] and [
        row[1] for row in memberships
    ] == [200_000, 160, 0, 0]
    assert np.array([row[2] for row in memberships]) == pytest.approx(
        np.array([[1, 0], *[[0.5, 0.5]] * 3]), abs=0.01
    )


def test_rare_domains_are_grouped_as_other_only_when_max_domains_is_set(
    spark, monkeypatch
):
    common_domains = [f"common{number:02d}" for number in range(MAX_DOMAINS - 1)]
    domain_names = common_domains * 2 + [f"rare{number}" for number in range(30)]
    docs_df = make_docs_df(spark, [f"{name} " * 50 for name in domain_names])
    labels_df = frame(spark, DOMAINS_SCHEMA, enumerate(domain_names))
    assert DomainClassifier.fit(docs_df, labels_df).domains == sorted(set(domain_names))
    monkeypatch.setattr(domains, "MODEL_DOMAINS", 80)
    with pytest.raises(ValueError, match="max_domains"):
        DomainClassifier.fit(docs_df, labels_df)
    classifier = DomainClassifier.fit(docs_df, labels_df, max_domains=MAX_DOMAINS)
    assert classifier.domains == [*common_domains, OTHER_DOMAIN]
    predictions = [
        classifier.domains[np.argmax(row[2])]
        for row in collect_sorted_rows(classifier.memberships(docs_df))
    ]
    assert predictions == common_domains * 2 + [OTHER_DOMAIN] * 30


def test_rare_domain_can_be_upweighted_among_many_domains(spark, tmp_path, monkeypatch):
    domain_names = [f"common{number}" for number in range(MAX_DOMAINS)] * 2 + ["rare"]
    rows = [
        (number, f"{name} " * 200, name) for number, name in enumerate(domain_names)
    ]
    docs_df = frame(spark, f"{DOCS_SCHEMA}, lang string", rows)
    docs_df.select("doc_id").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(queries, "LANGUAGE_WEIGHTS", {"rare": 2, "common0": 1})
    expected = queries.fit_language_mixture(
        docs_df, str(tmp_path), max_rate=4.0
    ).expected
    assert len(expected) == MAX_DOMAINS + 1 and expected["rare"] == pytest.approx(
        2 * expected["common0"], rel=0.01
    )


def test_keep_retains_domains_despite_max_domains_and_sampling(spark):
    domain_names = [f"domain{number:02d}" for number in range(MAX_DOMAINS + 6)]
    labels_df = frame(spark, DOMAINS_SCHEMA, enumerate(domain_names))
    classifier = DomainClassifier.fit(
        make_docs_df(spark, domain_names),
        labels_df,
        40,
        keep=domain_names,
        max_domains=MAX_DOMAINS,
    )
    assert classifier.domains == domain_names


@pytest.mark.parametrize("texts", [[], ["no labels at all", None]])
def test_resample_preserves_all_rows_without_labels(spark, texts):
    docs_df = make_docs_df(spark, texts)
    classifier = DomainClassifier.fit(docs_df, frame(spark, DOMAINS_SCHEMA, []))
    mixture = fit_rates(classifier.memberships(docs_df), classifier.domains, {"a": 1})
    assert collect_sorted_rows(resample(docs_df, mixture)) == list(enumerate(texts))


def test_query_meets_target_weights_and_classifies_unlabelled_documents(
    spark, sample_dir
):
    result = collect_sorted_rows(
        mixing_rates(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "domains",
        "posterior",
        "rate",
    )
    doc_ids, tokens, domain_names, posteriors, rates = map(np.array, zip(*result))
    token_shares = rates * tokens @ posteriors / tokens.sum()
    assert dict(zip(domain_names[0], token_shares)) == pytest.approx(
        LANGUAGE_WEIGHTS, abs=1e-3
    )
    assert 0 <= rates.min() < 1 < rates.max() <= 4

    expected_langs = np.array(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "lang"
        )
    )[:, 1]
    is_unlabelled = ~np.isin(
        doc_ids,
        collect_rows(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"),
    )
    assert (domain_names[0][posteriors.argmax(axis=1)] == expected_langs)[
        is_unlabelled
    ].mean() > 0.9
