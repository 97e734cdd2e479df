"""Test Viterbi decoding against exhaustive path search, and toxicity scores against held-out labels.

All insults and obfuscated spellings in this module are synthetic test data.
"""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from prizeledger.llm import toxicity
from prizeledger.llm.deobfuscation import Deobfuscator, count_ngrams, build_lattice
from prizeledger.llm.queries import toxicity_scores
from prizeledger.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    make_docs_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import frame, collect_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "worthless", "stupid"]
ENGLISH_TEXT = "you are a worthless idiot and a stupid loser but the good book will tell us all about élan in the street"


@pytest.fixture(scope="module")
def restorer():
    return Deobfuscator.from_counts(count_ngrams(pa.array([ENGLISH_TEXT] * 50)))


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("y0u 1d10t", "you idiot"),
        ("W0RTH1E55 $tup!d l0$3r", "worthless stupid loser"),
        ("you i d i o t, you", "you idiot, you"),
        ("s.t.u.p.i.d l-o-s-e-r", "stupid loser"),
        ("s t u p i d l o s e r", "stupid loser"),
        ("1 d 1 0 t", "idiot"),
        ("i  d  i  o  t and l. o. s. e. r.", "idiot and loser."),
        ("s t u p i d  l o s e r", "stupid  loser"),
        (
            "id\N{ZERO WIDTH SPACE}iot lo\N{SOFT HYPHEN}ser ＳＴＵｐｉｄ",
            "idiot loser stupid",
        ),
        ("idi\N{CYRILLIC SMALL LETTER O}\N{CYRILLIC SMALL LETTER TE}", "idiot"),
        ("l\N{GREEK SMALL LETTER OMICRON}5er", "loser"),
        ("море, τι", "море, τι"),
        ("you stu pid id 10t, all 1053r", "you stupid idiot, all loser"),
        (
            "stuuuuupid gooooood worthlessss iddiot l0000ser",
            "stupid good worthless idiot loser",
        ),
        (
            "The good book, in 2024: $15 all!  Élan 😀",
            "the good book, in 2024: $15 all!  élan 😀",
        ),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(restorer, disguised, plain):
    assert restorer.restore(pa.array(["a", disguised, None, "", " "])).to_pylist() == [
        "a",
        plain,
        "",
        "",
        " ",
    ]


def test_deobfuscation_is_independent_of_offset_in_long_token(restorer):
    for obfuscated in ["s.t.u.p.i.d", "5tup1d", f"st{'u' * 700}pid"]:
        padded_texts = [
            f"{':' * offset}{obfuscated}{':' * 300}" for offset in range(520)
        ]
        assert {
            text.strip(":")
            for text in restorer.restore(pa.array(padded_texts)).to_pylist()
        } == {"stupid"}


def test_merges_words_only_when_cost_saving_exceeds_space_penalty(restorer):
    def word_cost(word):
        symbols = [0, 0, 0, *[ord(letter) - ord("a") + 1 for letter in word], 0]
        return sum(
            restorer.costs[a * 1024 + b * 32 + c, d]
            for a, b, c, d in zip(*[symbols[n:] for n in range(4)])
        )

    words = ["you", "are", "idiot", "stupid", "loser", "about", "the"]
    pairs = [
        (word[:i], word[i:]) for word in words for i in range(1, len(word))
    ] + list(product(words, repeat=2))
    expected = [
        f"{a}{b}" if word_cost(a + b) + 11 < word_cost(a) + word_cost(b) else f"{a} {b}"
        for a, b in pairs
    ]
    assert restorer.restore(pa.array(map(" ".join, pairs))).to_pylist() == expected
    assert {"stupid", "you are"} <= set(expected)


def test_language_model_probabilities_sum_to_one(restorer):
    assert np.allclose(np.exp(-restorer.costs[1:]).sum(axis=1), 1, atol=1e-4)


def test_viterbi_finds_minimum_cost_path(restorer):
    def language_model_cost(code_points):
        state, total = 0, 0.0
        for code_point in [
            *(code_point for code_point in code_points if code_point >= 0),
            ord(" "),
        ]:
            symbol = code_point - ord("a") + 1 if chr(code_point).isalpha() else 0
            total = total + restorer.costs[state, symbol]
            state = (state * 32 + symbol) % 32**3 if symbol else 0
        return total

    rng = random.Random(1)
    words = [
        "".join(rng.choices("dlot1l10$. ", k=rng.randint(1, 7))) for _ in range(200)
    ]
    words += [
        f"{prefix[:4]}sto{suffix[:4]}" for prefix, suffix in zip(words, words[1:80])
    ]
    lengths = np.array(list(map(len, words)))
    candidates, channel_costs = build_lattice(
        np.array(list(map(ord, "".join(words))), np.int32), lengths
    )
    positions = iter(
        zip(
            candidates.tolist(),
            channel_costs.tolist(),
            restorer.best_paths(candidates, channel_costs, lengths).tolist(),
        )
    )
    for word in words:
        word_positions = [next(positions) for _ in word]
        arcs = [
            {
                code_point: cost
                for code_point, cost in zip(code_points, costs)
                if cost < np.inf
            }
            for code_points, costs, _ in word_positions
        ]
        path_costs = {
            path: language_model_cost(path) + sum(map(dict.get, arcs, path))
            for path in product(*arcs)
        }
        assert path_costs[
            tuple(decoded for _, _, decoded in word_positions)
        ] == pytest.approx(min(path_costs.values()), abs=1e-3)


def generate_text(seed, insults=(), words=150):
    tokens = generate_words(seed, words) + list(insults)
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [
        generate_text(n, rng.choices(INSULTS, k=3 * (n % 6 == 0)), rng.randint(5, 400))
        for n in range(600)
    ]
    near_duplicates = [f"{texts[0]} copy{i}" for i in range(100)]
    labels = [(n, int(n % 6 == 0 or n >= 600)) for n in range(700)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, [*texts, *near_duplicates, None])
    )
    return ToxicityModel.fit(
        docs_df, with_clashing_columns(frame(spark, LABELS_SCHEMA, labels))
    )


def test_obfuscated_insults_score_the_same_as_plain_insults(spark, model):
    toxic_texts = [
        generate_text(1000, ["idiot", "loser", "stupid"]),
        generate_text(1000, ["1d10t", "l0$er", "5tup1d"]),
        generate_text(1000, ["i d i o t", "l.o.s.e.r", "STUUUUPID!!!"]),
        f"{generate_text(1001, words=100_000)} worthless stupid idiot loser",
    ]
    clean_texts = [
        generate_text(1000),
        generate_text(1001, words=100_000),
        "é1" * 50_000,
        "",
        None,
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(make_docs_df(spark, toxic_texts + clean_texts), model)
        )
    ]
    assert min(scores[:4]) > 0.7 and max(scores[4:]) < 0.5 and scores[-1] == scores[-2]
    assert scores[1:3] == pytest.approx([scores[0]] * 2)


def test_scores_match_per_word_reference_implementation(model):
    def word_weight(word):
        matching_cues = [
            cue
            for cue in model.cues
            if f" {word} ".startswith(cue) or f" {word} ".endswith(cue)
        ]
        return max(map(model.cues.get, matching_cues), default=0)

    def reference_score(text):
        weights = list(map(word_weight, text.split()))
        max_window_sum = max(
            (sum(weights[start : start + 200]) for start in range(len(weights))),
            default=0,
        )
        feature_vectors = [
            (len(weights), sum(weights), max_window_sum),
            (min(len(weights), 200), max_window_sum, max_window_sum),
        ]
        return max(
            1 / (1 + np.exp(-model.coefficients @ [1, *np.log1p(features)]))
            for features in feature_vectors
        )

    rng = random.Random(5)
    texts = pa.array(
        [
            generate_text(n, rng.choices([*INSULTS, "l0sers"], k=n % 7), n * 15)
            for n in range(60)
        ]
    )
    restored_texts = model.deobfuscator.restore(texts, letters_only=True).to_pylist()
    assert model.probabilities(texts).to_pylist() == pytest.approx(
        list(map(reference_score, restored_texts))
    )


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark, model):
    rows = [
        (1, "stupid idiot loser"),
        (2, None),
        (3, "fine"),
        (3, "fine"),
        (None, "fine"),
    ]
    docs_df = with_clashing_columns(frame(spark, DOCS_SCHEMA, rows))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(None,), (2,), (3,), (3,)]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["a text", None], []), (["a text", None], [(0, 0), (1, 0)])],
)
def test_model_without_positive_labels_flags_nothing(spark, texts, labels):
    docs_df = make_docs_df(spark, texts)
    scores = collect_rows(
        score_toxicity(
            docs_df, ToxicityModel.fit(docs_df, frame(spark, LABELS_SCHEMA, labels))
        ),
        "score",
    )
    assert len(scores) == len(texts) and all(0 <= score <= 0.5 for (score,) in scores)


def generate_pseudowords(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choice("bdfgkmnprvz") + rng.choice("aeiou") for _ in range(5))
        for _ in range(count)
    ]


def test_long_near_duplicates_do_not_displace_insult_cues(spark):
    insults = generate_pseudowords(1, 300)
    long_text = " ".join(generate_pseudowords(2, 1000))
    toxic_texts = [generate_text(n, [insults[n % 300]] * 2, 20) for n in range(3600)]
    toxic_texts += [f"{long_text} {insults[0]} copy{i}" for i in range(300)]
    texts = toxic_texts + [generate_text(n, words=22) for n in range(4000, 10_000)]
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    fitted_model = ToxicityModel.fit(make_docs_df(spark, texts), labels_df)
    held_out_texts = [
        generate_text(20_000 + n, [insult] * 2, 20) for n, insult in enumerate(insults)
    ]
    assert min(fitted_model.probabilities(pa.array(held_out_texts)).to_pylist()) > 0.7
    assert (
        max(
            fitted_model.probabilities(
                pa.array([generate_text(30_000 + n, words=22) for n in range(50)])
            ).to_pylist()
        )
        < 0.5
    )


def test_cue_selection_is_independent_of_fetch_size(spark, monkeypatch):
    rng = random.Random(3)
    docs_df = make_docs_df(
        spark,
        [
            generate_text(n, rng.choices(INSULTS, k=2 * (n % 4 == 0)), 30)
            for n in range(400)
        ],
    )
    labels_df = frame(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    expected = list(ToxicityModel.fit(docs_df, labels_df).cues.items())
    monkeypatch.setattr(toxicity, "_FETCHED", 2)
    assert list(ToxicityModel.fit(docs_df, labels_df).cues.items()) == expected and len(
        expected
    ) >= len(INSULTS)


def greedy_cues(candidates, num_texts):
    text_weights, selected = [1.0] * num_texts, []
    remaining = sorted(candidates, key=lambda candidate: candidate["minus_evidence"])

    def marginal_gain(candidate):
        weights = [text_weights[text_id] for text_id in candidate["marked"]]
        return (weights.count(1) if candidate["copied"] else sum(weights)) - candidate[
            "false_alarms"
        ]

    def should_keep(candidate, best):
        is_refinement = (
            best["cue"] in candidate["cue"] and candidate["weight"] > best["weight"]
        )
        return is_refinement or not set(candidate["marked"]) <= set(best["marked"])

    while remaining and marginal_gain(best := max(remaining, key=marginal_gain)) > 0:
        selected.append((best["cue"], best["weight"]))
        for text_id in best["marked"]:
            text_weights[text_id] /= 2
        remaining = [
            candidate for candidate in remaining if should_keep(candidate, best)
        ]
    return selected


@pytest.mark.parametrize("fetched", [10, toxicity._FETCHED])
def test_cue_selection_matches_naive_greedy_search(spark, monkeypatch, fetched):
    rng = random.Random(4)
    candidates = [
        {
            "false_alarms": rng.randrange(3),
            "minus_evidence": -rng.random(),
            "minus_length": -size,
            "cue": "".join(letters),
            "dense": False,
            "weight": rng.random(),
            "copied": rng.random() < 0.2,
            "marked": sorted(rng.sample(range(20), rng.randint(1, 9))),
        }
        for size in range(1, 5)
        for letters in product("ab", repeat=size)
    ]
    schema = (
        "false_alarms long, minus_evidence double, minus_length int, cue string, dense boolean, weight double, "
        "copied boolean, marked array<int>"
    )
    monkeypatch.setattr(toxicity, "_FETCHED", fetched)
    monkeypatch.setattr(
        toxicity, "_with_marked_texts", lambda candidates_df, _: candidates_df
    )
    cues = toxicity._select_cues(
        spark.range(20).selectExpr("true AS toxic"), frame(spark, schema, candidates)
    )
    assert list(cues.items()) == greedy_cues(candidates, 20) and len(cues) > 5


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(
        collect_rows(
            spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id", "toxic"
        )
    )
    result = collect_rows(toxicity_scores(spark, large_dir))
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, _, _ in result
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in result
        if is_held_out and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.9
    )
