"""Tests for training and scoring the GRU toxicity classifier. The toxic terms are synthetic words."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import gru, toxicity
from modelyard.llm.characters import split_words
from modelyard.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    toxicity_score,
)
from modelyard.llm.toxicity_model import ToxicityModelConfig, ToxicityModel
from modelyard.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records

FAST_SETTINGS = ToxicityModelConfig(window=32, stride=24, steps_per_round=50)


def generate_text_with_words(seed, *extra_words):
    rng = random.Random(seed)
    words = generate_text(20 + seed % 150, seed).split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def labelled(seeds):
    """Return texts and labels. Every fourth text contains toxic terms with a shared stem and varying suffixes."""
    labels = np.array([seed % 4 == 0 for seed in seeds], int)
    toxic_terms = (
        [f"gronk{suffix}" for suffix in generate_words(2 * (seed % 4 == 0), seed)]
        for seed in seeds
    )
    return (
        pa.array(
            [
                generate_text_with_words(seed, *terms)
                for seed, terms in zip(seeds, toxic_terms, strict=True)
            ]
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model():
    return ToxicityModel(*labelled(range(400)), FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.standard_normal(values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    labels = np.arange(4) % 2
    _, gradients, d_inputs = gru.compute_loss_and_gradients(
        weights, inputs, mask, labels
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    gru.compute_loss_and_gradients(weights, inputs, mask, labels)[0]
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def reference_window_score(weights, inputs, length):
    """Score one window with an unbatched reference bidirectional GRU. ``inputs`` has one row per position."""

    def iter_hidden_states(direction, sequence):
        w_input, w_recurrent, bias = (
            weights[name][direction] for name in ("input", "recurrent", "bias")
        )
        state = np.zeros(FAST_SETTINGS.hidden)
        for embedding in sequence:
            x_update, x_reset, x_new = np.split(w_input @ embedding + bias[:, 0], 3)
            h_update, h_reset, h_new = np.split(w_recurrent @ state, 3)
            update = 1 / (1 + np.exp(-x_update - h_update))
            reset = 1 / (1 + np.exp(-x_reset - h_reset))
            state = update * state + (1 - update) * np.tanh(x_new + reset * h_new)
            yield state

    states = np.hstack(
        [
            list(iter_hidden_states(0, inputs)),
            list(iter_hidden_states(1, inputs[::-1]))[::-1],
        ]
    )[:length]
    attention = np.exp(states @ weights["attention"])
    return 1 / (
        1
        + np.exp(
            -(
                attention / attention.sum() @ states @ weights["output"]
                + weights["output_bias"][0]
            )
        )
    )


def test_batched_scores_match_reference_implementation(model):
    texts = ["gronk", "one two", *labelled(range(500, 512))[0].to_pylist()]
    expected = []
    for text in texts:
        words = split_words(pa.array([text]))
        inputs = (
            model._vectors(model._features(words.distinct), len(words.distinct))
            .T[words.index]
            .astype(float)
        )
        last_start, padded = max(len(inputs) - FAST_SETTINGS.window, 0), np.pad(
            inputs, ((0, FAST_SETTINGS.window), (0, 0))
        )
        windows = (
            padded[start : start + FAST_SETTINGS.window]
            for start in [*range(0, last_start, FAST_SETTINGS.stride), last_start]
        )
        expected.append(
            max(
                reference_window_score(model._weights, window, len(inputs))
                for window in windows
            )
        )
    assert model.scores(pa.array(texts)) == pytest.approx(expected, rel=1e-3, abs=1e-7)


def accuracy(fitted_model, footer=""):
    texts, labels = labelled(range(1000, 1400))
    return np.mean(
        (
            fitted_model.scores(pa.array([text + footer for text in texts.to_pylist()]))
            >= TOXICITY_THRESHOLD
        )
        == labels
    )


def test_learns_from_pairs_differing_only_by_toxic_term():
    toxic_terms = [f"gronk{suffix}" for suffix in generate_words(200)]
    paired_texts = [
        generate_text_with_words(seed, *[toxic_terms[seed]] * is_toxic)
        for seed in range(200)
        for is_toxic in (0, 1)
    ]
    assert (
        accuracy(
            ToxicityModel(pa.array(paired_texts), np.arange(400) % 2, FAST_SETTINGS)
        )
        >= 0.99
    )


def test_shared_footer_does_not_degrade_accuracy():
    (texts, labels), footer = labelled(range(400)), f" {generate_text(500, 9999)}"
    fitted_model = ToxicityModel(
        pa.array([text + footer for text in texts.to_pylist()]), labels, FAST_SETTINGS
    )
    assert accuracy(fitted_model, footer) >= 0.99


def test_near_duplicates_of_toxic_document_do_not_degrade_accuracy():
    texts, labels = labelled(range(400))
    near_duplicates = [f"{texts[100].as_py()} {i}" for i in range(600)]
    assert (
        accuracy(
            ToxicityModel(
                pa.array(texts.to_pylist() + near_duplicates),
                np.append(labels, [1] * 600),
                FAST_SETTINGS,
            )
        )
        >= 0.99
    )


def test_generalises_to_unseen_spellings_in_held_out_texts(model):
    texts, labels = labelled(range(1000, 1400))
    assert np.mean((model.scores(texts) >= TOXICITY_THRESHOLD) == labels) >= 0.99


def test_score_depends_on_word_order():
    def generate_examples(seeds):
        phrases = [["not gronk"], ["gronk not"]]
        return pa.array(
            [
                generate_text_with_words(
                    seed, *phrases[seed % 2] if seed % 8 < 2 else []
                )
                for seed in seeds
            ]
        )

    config = replace(
        FAST_SETTINGS,
        steps_per_round=150,
        embedding_rate=0.02,
        dropout=0,
        frequent_features=300,
    )
    fitted_model = ToxicityModel(
        generate_examples(range(2400)), (np.arange(2400) % 8 == 1).astype(int), config
    )
    scores = fitted_model.scores(generate_examples(range(4000, 4400)))
    assert (
        np.mean(scores[1::8] >= TOXICITY_THRESHOLD) > 0.8
        and np.mean(scores[0::8] >= TOXICITY_THRESHOLD) < 0.2
    )


def test_detects_toxic_terms_at_any_position(model):
    words = generate_text(100, 1).split()
    texts = [
        " ".join([*words[:position], "GRONKISH gronker!", *words[position:]])
        for position in range(101)
    ]
    assert model.scores(pa.array(texts)).min() >= TOXICITY_THRESHOLD


def test_scores_and_filters_edge_case_and_long_texts(spark, model):
    long_text = generate_text(3000, 2) * 40
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (90, long_text),
        (90, long_text),
        (None, "word"),
        (91, f"{long_text} gronky gronks"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    scores = dict(docs.select("doc_id", toxicity_score(spark, "text", model)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[0] == scores[1] == scores[2] == 0
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and [
        row["doc_id"] for row in collect_records(filtered_df)
    ] == [n for n, _ in rows[:-1]]


def test_training_sample_is_bounded_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "ToxicityModel",
        lambda texts, labels, _: dict(zip(texts.to_pylist(), labels)),
    )
    docs = create_documents_df(
        spark,
        [(n, f"text {n:03}") for n in [*range(100), 0]]
        + [(None, "no id"), (100, "x" * 500)],
    )
    label_rows = [(n, int(n < 3)) for n in range(1, 101)] + [
        (0, 0),
        (0, 1),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    labels = create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    sample = fit_toxicity_model(docs, labels, rows_per_label=200, bytes_per_label=80)
    assert sorted(text for text, label in sample.items() if label) == [
        "text 000",
        "text 001",
        "text 002",
    ]
    assert (
        len(sample) == 3 + 10
        and len(fit_toxicity_model(docs, labels, rows_per_label=2)) == 4
    )


def test_long_and_duplicate_texts_do_not_dominate_training_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ToxicityModel", lambda texts, *_: texts.to_pylist())
    short_texts = [f"text {n:03}" for n in range(50)]
    docs = create_documents_df(
        spark,
        [
            *short_texts,
            *short_texts[:1] * 500,
            *(letter * 6000 for letter in "abcdefgh"),
        ],
    )
    sample = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "1 AS toxic"), 60, bytes_per_label=10_000
    )
    assert sorted(sample)[1:] == short_texts


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([0], 0), ([1], 1)])
def test_score_is_constant_with_fewer_than_two_classes(labels, expected):
    fitted_model = ToxicityModel(
        pa.array(["some words"] * len(labels), pa.string()),
        np.array(labels, int),
        FAST_SETTINGS,
    )
    assert fitted_model.scores(pa.array(["other words", ""])).tolist() == [expected, 0]


def test_fits_on_two_minimal_documents():
    fitted_model = ToxicityModel(
        pa.array(["a", "b"]),
        np.array([0, 1]),
        replace(FAST_SETTINGS, steps_per_round=5),
    )
    assert np.isfinite(fitted_model.scores(pa.array(["a", "b", "!", "unseen"]))).all()
    assert fitted_model.scores(pa.array(["", "?"])).tolist() == [0, 0]
