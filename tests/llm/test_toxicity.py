"""Tests for maximal segment search against brute force and toxicity scoring on unseen texts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm import corpora
from tests.llm.corpora import create_df

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, toxic INT"
# Synthetic insults.
INSULTS = ["zorkface", "zorkhead", "yuxling"]


def generate_non_toxic_words(seed, length):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijkl", k=3)) for _ in range(length)]


def generate_post(seed, num_insults, length=100):
    words = generate_non_toxic_words(seed, length) + random.Random(seed).choices(
        INSULTS, k=num_insults
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def find_max_scoring_segments(scores, offset=0):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [
        (start, stop)
        for start in range(len(scores))
        for stop in range(start + 1, len(scores) + 1)
    ]
    start, stop = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best_segment = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best_segment,
        *find_max_scoring_segments(scores[stop:], offset + stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_post(n, 3 * (n % 8 == 0)), int(n % 8 == 0)) for n in range(800)
    ]
    spam_template = f"{generate_post('flood', 3)} teapot"
    rows += [
        (n, corpora.apply_random_edits(spam_template, n, 1), 1)
        for n in range(1000, 1400)
    ]
    rows += [(None, None, 1), (2000, "", 0), (2001, "zorkface", None)]
    return fit_toxicity_model(create_df(spark, rows, LABELLED_SCHEMA))


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(scores) == find_max_scoring_segments(scores)


def test_classifies_unseen_texts(spark, model):
    rows = [
        (n, generate_post(n, 2 * (n % 2), 20 * (n % 9)), n % 2)
        for n in range(5000, 5100)
    ]
    rows += [(1, "abc ZORKBRAIN! def (zorknose)", 1), (2, "teapot abc teapot", 0)]
    predictions = score_toxicity(
        create_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert [row.predicted for row in predictions] == [row.toxic for row in predictions]


def test_learns_shared_words_from_few_toxic_examples(spark):
    rows = [
        (n, " ".join(generate_non_toxic_words(n, 100) + INSULTS * (n < 4)), int(n < 4))
        for n in range(32)
    ]
    features = fit_toxicity_model(
        create_df(spark, rows, LABELLED_SCHEMA)
    ).features.to_pylist()
    assert {feature for feature in features if not feature.endswith(" ")} == {*INSULTS}


def test_finds_all_toxic_passages_in_long_text(spark, model):
    words = generate_non_toxic_words(1, 600_000)
    words[100:103] = words[599_000:599_003] = INSULTS
    prediction = (
        score_toxicity(create_df(spark, [(1, " ".join(words))]), model)
        .drop("text")
        .first()
    )
    assert [(passage.start, passage.stop) for passage in prediction.passages] == [
        (100, 103),
        (599_000, 599_003),
    ]
    assert prediction.predicted == 1


def test_single_insult_score_decreases_with_text_length(spark, model):
    rows = [(length, generate_post(1, 1, length)) for length in (10, 1000, 100_000)]
    scores = (
        score_toxicity(create_df(spark, rows), model)
        .orderBy("doc_id")
        .select("score")
        .collect()
    )
    assert (
        scores[0].score > scores[1].score > scores[2].score > 0
        and scores[2].score < 0.5
    )


def test_edge_case_rows_and_conflicting_columns(spark, model):
    predictions = score_toxicity(
        corpora.add_conflicting_columns(
            create_df(spark, corpora.make_edge_case_rows())
        ),
        model,
    ).collect()
    assert [(row.score, row.predicted, row.passages) for row in predictions] == [
        (0, 0, [])
    ] * 10
    corpora.assert_conflicting_columns_preserved(predictions, replaced=["score"])


@pytest.mark.parametrize("rows", [[], [(1, "zorkface", 1)], [(1, "", 1), (2, " ", 0)]])
def test_scores_are_zero_when_either_class_has_no_training_words(spark, rows):
    docs = create_df(spark, rows, LABELLED_SCHEMA)
    predictions = score_toxicity(docs, fit_toxicity_model(docs)).collect()
    assert [row.score for row in predictions] == [0] * len(rows)
