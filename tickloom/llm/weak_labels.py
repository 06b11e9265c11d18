"""A weakly supervised text quality classifier that needs no human labels.

Overlapping labelling functions vote on every document. Expectation-maximisation over the vote
pattern counts estimates each function's accuracy on good and on bad text (Dawid and Skene, 1979).
The resulting posteriors are soft labels for a logistic regression on hashed word features, which
also scores the documents on which the labelling functions abstain.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import TextBuffer, byte_class, mix64
from tickloom.llm.columns import (
    Batches,
    chunk_batches,
    map_batches,
    or_empty,
    make_text_udf,
)
from tickloom.llm.quality_rules import (
    CONTINUATION,
    SYMBOL,
    repeated_trigram_mask,
    hash_nonblank_lines,
)
from tickloom.llm.regression import fit_logistic, logistic

MAX_EXAMPLES = 10_000
NUM_FEATURES = 2**10

GOOD, ABSTAIN, BAD = 1, 0, -1


class LabellingFunction(NamedTuple):
    """Thresholds for voting good or bad on a metric; abstains between them and on short texts."""

    measure: str
    good_up_to: float
    bad_from: float
    min_words: int


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols_per_word", 0.03, 0.15, 5),
    LabellingFunction("mark_share", 0.06, 0.1, 20),
    LabellingFunction("capital_share", 0.1, 0.35, 8),
    LabellingFunction("odd_word_share", 0.15, 0.35, 15),
    LabellingFunction("shouted_word_share", 0.05, 0.3, 5),
    LabellingFunction("top_word_share", 0.12, 0.22, 40),
    LabellingFunction("reused_word_share", 0.5, 0.8, 30),
    LabellingFunction("repeated_window_share", 0.2, 0.5, 20),
    LabellingFunction("repeated_line_share", 0.2, 0.45, 20),
    LabellingFunction("stutter_share", 0.05, 0.3, 12),
)

# Prior (correct, incorrect) pseudo-counts for each labelling function. They prevent label switching
# by encoding that good text rarely triggers a heuristic and bad text triggers only some.
_CREDIT_ON_GOOD = (50.0, 0.5)
_CREDIT_ON_BAD = (2.0, 3.0)
_EM_ITERATIONS = 200
_RIDGE = 0.01

_OTHER, _LOWER, _UPPER, _DIGIT, _STOP, _MARK, _WIDE = range(7)
_CHAR_CLASS_PATTERNS = {
    _LOWER: rb"[a-z]",
    _UPPER: rb"[A-Z]",
    _DIGIT: rb"[0-9]",
    _STOP: rb"[.,;:'\"()-]",
    _MARK: rb"[!#$%&*+/<=>?@\[\\\]^_`{|}~]",
    _WIDE: rb"[\x80-\xFF]",
}
_CHAR_CLASS_TABLE = bytes(
    sum(
        char_class * np.frombuffer(byte_class(p), np.uint8)
        for char_class, p in _CHAR_CLASS_PATTERNS.items()
    )
)
_CAPITAL = byte_class(_CHAR_CLASS_PATTERNS[_UPPER])
_MARKED = byte_class(_CHAR_CLASS_PATTERNS[_MARK])
# Added to each word count to shrink the scores of very short texts towards the intercept.
_SMOOTHING_WORDS = 10


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over hashed features, and the label model that produced its training labels."""

    labels: LabelModel
    intercept: float
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good, or 0 if it is null or has no words."""
        weights, intercept = self.weights, self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            profile = _TextProfile(texts)
            words = profile.words
            word_counts = profile.words.sizes()
            weight_sums = words.reduce(np.add, weights[profile.features()].sum(axis=0))
            return pa.array(
                logistic(intercept + weight_sums / (word_counts + _SMOOTHING_WORDS))
                * (word_counts > 0)
            )

        return make_text_udf(score_batch, "double")(text)


def fit_quality_classifier(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Fit the label model on every ``text`` and the classifier on up to ``max_examples`` texts."""
    pattern_counts = (
        docs.select(heuristic_votes().alias("votes")).groupBy("votes").count()
    )
    pattern_counts = sorted(pattern_counts.collect())
    votes = np.array([votes for votes, _ in pattern_counts]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = fit_label_model(
        votes, np.array([count for _, count in pattern_counts])
    )

    def label_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text"):
            profile = _TextProfile(chunk["text"])
            soft_labels = label_model.posterior(profile.votes())
            yield pa.record_batch(
                {"shares": list(map(bytes, profile.shares())), "good": soft_labels}
            )

    examples = map_batches(
        _sample_by_hash(docs, max_examples), label_batches, "shares binary, good double"
    )
    examples = examples.toArrow()
    features = np.frombuffer(b"".join(examples["shares"].to_pylist()), np.float16)
    soft_labels = examples["good"].to_numpy()
    coefficients = fit_logistic(
        features.reshape(-1, NUM_FEATURES),
        soft_labels,
        np.ones(len(soft_labels)),
        _RIDGE,
    )
    return QualityClassifier(label_model, *coefficients)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` (score of at least 0.5) for each row.

    If no ``classifier`` is given, one is fitted on ``docs``. Texts that are null or have no words
    score 0. Ids do not affect scores, so identical texts get identical scores. Extra columns are
    ignored, and empty input produces empty output.
    """
    score = (classifier or fit_quality_classifier(docs)).score()
    return docs.select("doc_id", score.alias("score")).withColumn(
        "kept", F.col("score") >= 0.5
    )


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier | None = None
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` marks as ``kept``, preserving all columns."""
    return docs.where((classifier or fit_quality_classifier(docs)).score() >= 0.5)


def heuristic_votes(text: Column | str = "text") -> Column:
    """Return an array with one vote from each of the :data:`LABELLING_FUNCTIONS`."""

    def compute_votes(texts: pa.Array) -> pa.Array:
        votes = pa.FixedSizeListArray.from_arrays(
            _TextProfile(texts).votes().ravel(), len(LABELLING_FUNCTIONS)
        )
        return votes.cast(pa.list_(pa.int8()))

    return make_text_udf(compute_votes, "array<tinyint>")(text)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on distinct rows of ``votes``, weighted by their ``counts``."""

    def estimate_accuracy(
        weights: np.ndarray, label: int, pseudo_counts: tuple[float, float]
    ) -> np.ndarray:
        return (weights @ (votes == label) + pseudo_counts[0]) / (
            weights @ (votes != ABSTAIN) + sum(pseudo_counts)
        )

    p_good = 0.2 ** (votes == BAD).sum(axis=1)
    for _ in range(_EM_ITERATIONS):
        model = LabelModel(
            (counts @ p_good + 2) / (counts.sum() + 3),
            estimate_accuracy(counts * p_good, GOOD, _CREDIT_ON_GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD, _CREDIT_ON_BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
            break
    return model


def _sample_by_hash(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct texts with the smallest hashes, sorting only the hashes."""
    texts = docs.select(or_empty().alias("text"))
    text_hash = F.xxhash64("text")
    smallest_hashes = (
        texts.select(text_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
    )
    return texts.where(
        text_hash <= smallest_hashes.agg(F.max("draw")).first()[0]
    ).distinct()


class _TextProfile:
    """Word-level statistics for a batch of texts, shared by labelling and feature extraction."""

    def __init__(self, column: pa.Array):
        self.texts = TextBuffer(column)
        self.starts, ends = self.texts.runs()
        self.words, self.lengths = (
            self.texts.hashes(self.starts, ends),
            ends - self.starts,
        )
        char_classes = self.texts.translated(_CHAR_CLASS_TABLE)
        self.first = char_classes[self.starts]
        self.last = char_classes[ends - 1]
        self.second = char_classes[self.starts + 1]
        self.before_last = char_classes[ends - 2]
        self.uses = self.words.occurrences()
        self.repeated = repeated_trigram_mask(self.words)
        self.stutters = self.words.values == np.roll(self.words.values, 1)
        self.stutters[self.words.bounds[:-1][self.words.sizes() > 0]] = False

    def votes(self) -> np.ndarray:
        metrics = self._measures()
        word_counts = self.words.sizes()
        votes = np.full((len(word_counts), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8)
        for i, lf in enumerate(LABELLING_FUNCTIONS):
            value = metrics[lf.measure]
            has_min_words = word_counts >= lf.min_words
            votes[has_min_words & (value <= lf.good_up_to), i] = GOOD
            votes[has_min_words & (value >= lf.bad_from), i] = BAD
        return votes

    def features(self) -> np.ndarray:
        """Return three hashed feature indices per word: identity, shape and repetition pattern."""
        word_shape = np.zeros(len(self.starts), np.uint64)
        for char_class in (self.first, self.second, self.before_last, self.last):
            word_shape = word_shape * 8 + char_class
        repetition = 2**12 + (self.uses > 1) + 2 * self.repeated + 4 * self.stutters
        hashes = np.stack(
            [self.words.values, mix64(word_shape), mix64(repetition.astype(np.uint64))]
        )
        return (hashes % NUM_FEATURES).view(np.int64)

    def shares(self) -> np.ndarray:
        """Return each text's feature counts, normalised by its smoothed word count."""
        word_counts = self.words.sizes()
        flat_indices = self.words.owners() * NUM_FEATURES + self.features()
        feature_counts = np.bincount(
            flat_indices.ravel(), minlength=len(word_counts) * NUM_FEATURES
        ).reshape(-1, NUM_FEATURES)
        return (feature_counts / (word_counts[:, None] + _SMOOTHING_WORDS)).astype(
            np.float16
        )

    def _measures(self) -> dict[str, np.ndarray]:
        texts, words = self.texts, self.words
        word_counts = np.maximum(words.sizes(), 1)
        char_counts = np.maximum(
            words.total(self.lengths) - texts.count(CONTINUATION), 1
        )
        lines = hash_nonblank_lines(texts, self.starts)
        has_irregular_shape = (
            (self.first == _MARK) | (self.last == _MARK) | (self.second == _UPPER)
        )
        has_trailing_marks = (self.last == _MARK) & (self.before_last == _MARK)
        return {
            "symbols_per_word": texts.count(SYMBOL) / word_counts,
            "mark_share": texts.count(_MARKED) / char_counts,
            "capital_share": texts.count(_CAPITAL) / char_counts,
            "odd_word_share": words.total(has_irregular_shape) / word_counts,
            "shouted_word_share": words.total(has_trailing_marks) / word_counts,
            "top_word_share": words.reduce(np.maximum, self.uses) / word_counts,
            "reused_word_share": words.total(self.uses > 1) / word_counts,
            "repeated_window_share": words.total(self.repeated) / word_counts,
            "repeated_line_share": 1
            - lines.sets().sizes() / np.maximum(lines.sizes(), 1),
            "stutter_share": words.total(self.stutters) / word_counts,
        }
