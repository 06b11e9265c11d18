"""Tests for the string kernel against its definition and the classifier on held-out synthetic data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.builders import (
    LABEL_SCHEMA,
    make_documents,
    make_edge_case_rows,
    random_prose,
    table,
    split_words,
)
from tickloom.llm.jobs import held_out, fit_toxicity_on_training_folds
from tickloom.llm.string_kernel import DECAY, MAX_SKIPPED, kernel_matrix
from tickloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    sample_labelled_examples,
    score_toxicity,
)
from tickloom.schemas import INT, TEXT, build_schema

INSULTS = ["idiot", "moron", "stupid", "pathetic", "worthless", "disgusting"]


def make_toxic_text(rng: random.Random, word_count: int, insult: str) -> str:
    words = split_words(random_prose(rng, word_count))
    words.insert(rng.randrange(word_count), f"is {insult} is")
    return " ".join(words)


def make_labelled_sentences(rng: random.Random, count: int) -> list[tuple[str, int]]:
    return [
        (
            (make_toxic_text(rng, 12, rng.choice(INSULTS)), 1)
            if n % 5 == 0
            else (random_prose(rng, 15), 0)
        )
        for n in range(count)
    ]


def collect_predictions(spark, model, texts) -> list[int]:
    return [
        row[2]
        for row in collect_sorted_tuples(
            score_toxicity(make_documents(spark, texts), model)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_sentences(random.Random(3), 1500)
    noisy_rows = [
        ("a harmless line", 1),
        ("an idiot in a clean line", 0),
        (None, 1),
        ("idiot", None),
    ]
    return fit_toxicity(
        table(spark, build_schema(text=TEXT, toxic=INT), rows + noisy_rows)
    )


def test_kernel_counts_gap_weighted_common_subsequences():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if c - a - 2 <= MAX_SKIPPED:
                weights[padded[a], padded[b], padded[c]] += DECAY ** (c - a - 2)
        return weights

    words = ["idiot", "id1iot", "idle", "banana", "a"]
    gram_matrix = np.array(
        [
            [
                sum(w * extract_features(b)[s] for s, w in extract_features(a).items())
                for b in words
            ]
            for a in words
        ]
    )
    norms = np.sqrt(gram_matrix.diagonal())
    assert kernel_matrix(words, words) == pytest.approx(
        gram_matrix / np.outer(norms, norms), abs=1e-6
    )


def test_classifies_held_out_sentences_and_documents(spark, model, rng):
    texts, labels = map(list, zip(*make_labelled_sentences(rng, 500), strict=True))
    texts += [random_prose(rng, 20_000), f"{random_prose(rng, 20_000)} You MORON!"]
    assert collect_predictions(spark, model, texts) == [*labels, 0, 1]


def test_detects_insults_obfuscated_by_separators_or_inserted_characters(
    spark, model, rng
):
    separator_variants = [
        separator.join(word) for word in INSULTS for separator in " .-*"
    ]
    assert all(
        collect_predictions(
            spark,
            model,
            [make_toxic_text(rng, 30, word) for word in separator_variants],
        )
    )
    insertion_variants = [
        word[:position] + char + word[position:]
        for word in INSULTS
        for position in range(1, len(word))
        for char in ("7", "y", word[position])
    ]
    assert (
        np.mean(
            collect_predictions(
                spark, model, [make_toxic_text(rng, 30, w) for w in insertion_variants]
            )
        )
        >= 0.9
    )


def test_edge_case_rows_score_as_non_toxic_and_are_unchanged(model, odd_docs, no_docs):
    scores = collect_sorted_tuples(score_toxicity(odd_docs, model))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < score < 0.5 for _, score, _ in scores
    )
    assert collect_sorted_tuples(drop_toxic(odd_docs, model)) == collect_sorted_tuples(
        odd_docs
    )
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(-6, 0), (-6, 0), (-1, 0), (-4, None), (None, 1)]]
)
def test_drops_no_rows_when_trained_without_toxic_examples(spark, odd_docs, labels):
    model = fit_toxicity(
        sample_labelled_examples(odd_docs, table(spark, LABEL_SCHEMA, labels))
    )
    assert drop_toxic(odd_docs, model).count() == len(make_edge_case_rows())


def test_held_out_labels_are_excluded_from_training(spark, rng):
    texts, labels = zip(*make_labelled_sentences(rng, 500), strict=True)
    docs_df = make_documents(spark, texts)
    labels_df = table(spark, LABEL_SCHEMA, enumerate(labels))
    scores_df = score_toxicity(
        docs_df, fit_toxicity_on_training_folds(docs_df, labels_df.where(held_out()))
    )
    assert scores_df.select("score").distinct().count() == 1
    assert sample_labelled_examples(docs_df, labels_df, max_examples=40).count() == 40
