"""Tests for the label model on votes of known accuracy and the classifier on held-out synthetic data."""

import random

import numpy as np
import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    random_prose,
    split_words,
)
from tickloom.llm.weak_labels import (
    drop_low_quality,
    fit_label_model,
    fit_quality_classifier,
    score_quality,
)


def make_mixed_corpus(rng: random.Random, count: int) -> list[tuple[str, bool]]:
    corruption_fns = [
        lambda words: " | ".join(words),
        lambda words: " ".join(f"{word.upper()}!!" for word in words),
        lambda words: " ".join(word + 3 * rng.choice("#$%&*") for word in words),
        lambda words: " ".join(word for word in words[:5] for _ in range(20)),
        lambda words: "\n".join([" ".join(words[:8])] * 20),
    ]
    texts = [random_prose(rng, rng.randint(40, 300)) for _ in range(count)]
    return [
        (
            (text, True)
            if index % 5
            else (rng.choice(corruption_fns)(split_words(text)), False)
        )
        for index, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [text for text, _ in make_mixed_corpus(random.Random(5), 1200)]
    return fit_quality_classifier(
        make_documents(spark, texts + texts[:1] * 600), max_examples=800
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.8, 0.55])
    is_good = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    model_predictions = model.posterior(votes) >= 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert np.mean(model_predictions == is_good[:, 0]) > np.mean(
        majority_predictions == is_good[:, 0]
    )


def test_classifies_quality_of_held_out_documents(spark, classifier, rng):
    texts, labels = zip(*make_mixed_corpus(rng, 500), strict=True)
    scores = collect_sorted_tuples(
        score_quality(make_documents(spark, texts), classifier)
    )
    assert tuple(is_kept for _, _, is_kept in scores) == labels


def test_drops_no_rows_from_clean_corpus(spark, rng):
    docs_df = make_documents(
        spark, [random_prose(rng, rng.choice([3, 30, 300, 3000])) for _ in range(200)]
    )
    assert drop_low_quality(docs_df).count() == 200


def test_handles_edge_case_rows(classifier, odd_docs):
    for scores in (
        collect_sorted_tuples(score_quality(odd_docs)),
        collect_sorted_tuples(score_quality(odd_docs, classifier)),
    ):
        assert len(scores) == len(make_edge_case_rows()) and all(
            0 <= score <= 1 for _, score, _ in scores
        )
        assert [doc_id for doc_id, score, _ in scores if score == 0] == [
            None,
            -3,
            -2,
            -1,
        ]
    filtered_df = drop_low_quality(odd_docs, classifier)
    assert filtered_df.columns == odd_docs.columns
    assert [
        row
        for row in collect_sorted_tuples(filtered_df, "doc_id")
        if row in [(-6,), (-4,)]
    ] == [(-6,), (-6,), (-4,)]


def test_handles_empty_input(no_docs):
    assert score_quality(no_docs).isEmpty()
