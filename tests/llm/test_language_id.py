"""Tests for GRU gradients and language identification on unseen texts."""

import random

import numpy as np
import pytest

from skyledger.llm import gru
from skyledger.llm.language_id import fit_language_model, identify_language
from tests.llm import corpora
from tests.llm.corpora import create_df

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "far": ["да", "нет"]}


def generate_language_text(lang, seed, length=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(length))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows += [(None, None, "up"), (1, "abc", None), (2, "123", "digits")]
    return fit_language_model(
        create_df(spark, rows, LABELLED_SCHEMA), per_language=20, steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(7)
    network = gru.GRUWeights(*map(np.float64, gru.init_weights(3, 4, rng)))
    windows = rng.integers(97, 101, (5, 7), np.uint8)
    labels = rng.integers(3, size=5)
    windows[0, 3:] = gru.PAD
    _, gradients = gru.loss_and_gradient(network, windows, labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        delta = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradient(
                network._replace(**{name: perturbed}), windows, labels
            )[0]
            for perturbed in (weights + delta, weights - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_language_text(lang, n, 5).upper(), lang)
        for lang in SYLLABLES
        for n in range(100, 120)
    ]
    predictions = identify_language(
        create_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("down", "far", "up")
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_reflects_entire_long_text(spark, model):
    text = f"{generate_language_text('up', 1, 100_000)} {generate_language_text('down', 2, 300_000)}"
    prediction = (
        identify_language(create_df(spark, [(1, text)]), model).drop("text").first()
    )
    assert (prediction.lang_pred, prediction.lang_share) == (
        "down",
        pytest.approx(0.75, abs=0.02),
    )


def test_edge_case_rows_and_conflicting_columns(spark, model):
    docs = corpora.add_conflicting_columns(
        create_df(spark, [*corpora.make_edge_case_rows(), (950, "12 ½ ?! 😀")])
    )
    predictions = identify_language(docs, model).collect()
    undetermined_scores = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined_scores == {900: 0, 901: 0, 902: 0, 950: 0}
    assert (
        len(
            {
                (r.lang_pred, round(r.score, 4))
                for r in predictions
                if r.doc_id in (905, None)
            }
        )
        == 1
    )
    corpora.assert_conflicting_columns_preserved(predictions, replaced=["score"])


def test_empty_table(spark, model):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    assert identify_language(empty_df, model).collect() == []
    untrained_prediction = identify_language(
        create_df(spark, [(1, "abc")]), fit_language_model(empty_df)
    ).first()
    assert (untrained_prediction.lang_pred, untrained_prediction.score) == ("und", 0)
