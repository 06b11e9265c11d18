"""Score toxicity with a string-kernel SVM that is robust to obfuscated spelling.

Training uses multiple-instance learning (Andrews et al., 2002). A sentence is a bag of words that
is toxic if it contains at least one toxic keyword (the witness instance), and clean otherwise. All
sentences in a clean example are clean. In a toxic example, the sentences with the strongest
evidence are treated as toxic, so examples can be labelled sentences or whole labelled documents.

A text's score is a logistic function of its highest word margins. Every word is scored, so a toxic
word at the end of a long text has the same effect as one in a short text.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import Lists, TextBuffer, sizes_to_offsets
from tickloom.llm.columns import make_text_udf
from tickloom.llm.regression import fit_logistic
from tickloom.llm.string_kernel import WordMachine, train_svm
from tickloom.plans.rows import top_n_per_key
from tickloom.sources.files import materialize

MAX_EXAMPLES = 20_000
LANDMARKS = 600

_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_TOXIC_SENTENCES_PER_TEXT = 3
_STEM_LENGTHS = range(3, 11)
_MIN_PRECISION = 0.75
_MAX_WORD_CHARS = 30

# Limits on the size of the SVM training set.
_MAX_TOXIC_KEYWORDS = 600
_CLEAN_WORDS_PER_PASS, _PASSES = 1500, 4

_SVM_COST = 30.0
_AUGMENTATION_CHARS = "x0qz1"
_RIDGE = 0.3

_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast SVM weights and bias, and the coefficients that calibrate its margins."""

    machine: Broadcast
    calibration: tuple[float, ...]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as clean text."""
        intercept, *slopes = self.calibration
        pooled = _pooled_margins(self.machine, text)
        logit = sum(
            (pooled[i] * slope for i, slope in enumerate(slopes)), F.lit(intercept)
        )
        return 1 / (1 + F.exp(-logit))


def fit_toxicity(examples: DataFrame, num_landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on rows of ``text`` and ``toxic`` (0 or 1), e.g. from :func:`sample_labelled_examples`.

    Unlabelled rows are ignored. If no word separates the classes, such as when one is missing,
    every text gets the same score, which is below 0.5 unless most examples are toxic.
    """
    sc = examples.sparkSession.sparkContext
    is_toxic = F.col("toxic").cast("boolean").alias("toxic")
    examples = materialize(
        examples.select("text", is_toxic).dropna(subset="toxic"), "examples"
    )
    vocabulary = _build_vocabulary(examples)
    toxic_keywords = _select_toxic_keywords(examples.where("toxic"), vocabulary)
    clean_words = vocabulary.where(F.col("evidence").isNull() & (F.col("in_clean") > 0))

    svm, negatives = WordMachine.rejecting_all(), []
    hard_negatives = clean_words.orderBy(F.desc("in_clean"), "word")
    for _ in range(_PASSES if toxic_keywords else 0):
        mined_negatives = [
            row.word for row in hard_negatives.limit(_CLEAN_WORDS_PER_PASS).collect()
        ]
        negatives = list(dict.fromkeys(mined_negatives + negatives))
        svm = _train_word_classifier(toxic_keywords, negatives, num_landmarks)
        margin = _word_margin(sc.broadcast((svm.weights, svm.bias)))
        hard_negatives = clean_words.withColumn("margin", margin).orderBy(
            F.desc("margin"), "word"
        )

    broadcast_svm = sc.broadcast((svm.weights, svm.bias))
    pooled = F.transform(
        _pooled_margins(broadcast_svm, "text"), lambda value: F.round(value, 1)
    )
    counts = (
        examples.select(pooled.alias("pooled"), "toxic")
        .groupBy("pooled", "toxic")
        .count()
    )
    return ToxicityModel(broadcast_svm, _fit_platt_scaling(sorted(counts.collect())))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` labels by id hash and return their ``text`` and ``toxic``."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5, else 0) for each row.

    Scores depend only on the text, so null ids, duplicate ids and other columns have no effect.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows that score below 0.5, preserving all columns."""
    return docs.where(model.score() < 0.5)


def _words(column: pa.Array) -> pa.ListArray:
    """Split into lowercase words without ASCII punctuation, merging runs of single letters."""
    stripped = [
        text.translate(None, _PUNCTUATION)
        for text in column.cast(pa.binary()).to_pylist()
    ]
    texts = TextBuffer(pa.array(stripped, pa.binary()))
    starts, ends = texts.runs()
    token_lengths = Lists(ends - starts, np.searchsorted(starts, texts.bounds))
    is_single_char = token_lengths.values == 1
    is_word_start = ~(is_single_char & np.roll(is_single_char, 1)) | (
        token_lengths.places() == 0
    )
    word_offsets = sizes_to_offsets(token_lengths.values)[
        np.append(is_word_start, True)
    ].astype(np.int32)
    data = pa.py_buffer(texts.raw.translate(None, string.whitespace.encode()))
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    text_offsets = token_lengths.where(is_word_start).bounds.astype(np.int32)
    return pa.ListArray.from_arrays(text_offsets, pc.utf8_lower(words))


def _distinct_words(text: Column | str) -> Column:
    return F.explode(F.array_distinct(make_text_udf(_words, "array<string>")(text)))


def _word_margin(broadcast_svm: Broadcast) -> Column:
    def compute_margins(words: pa.Array) -> pa.Array:
        return pa.array(WordMachine(*broadcast_svm.value).margins(words.to_pylist()))

    return make_text_udf(compute_margins, "double")("word")


def _pooled_margins(broadcast_svm: Broadcast, text: Column | str) -> Column:
    """Return a text's top two word margins, from 0 (clean) to 2, and log1p of its toxic word count."""

    def pool_margins(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        dict_encoded = words.values.dictionary_encode()
        margins = WordMachine(*broadcast_svm.value).margins(
            dict_encoded.dictionary.to_pylist()
        )
        scores = np.clip(margins + 1, 0, 2)[dict_encoded.indices.to_numpy()]
        nonzero = Lists(scores, words.offsets.to_numpy()).where(scores > 0)
        sorted_scores = nonzero.values[np.lexsort((-nonzero.values, nonzero.owners()))]
        top_scores = [
            nonzero.reduce(np.add, sorted_scores * (nonzero.places() == rank))
            for rank in (0, 1)
        ]
        pooled = np.column_stack(
            [*top_scores, np.log1p(nonzero.total(nonzero.values > 1))]
        )
        return pa.FixedSizeListArray.from_arrays(pooled.ravel(), 3).cast(
            pa.list_(pa.float64())
        )

    return make_text_udf(pool_margins, "array<double>", 2**22)(text)


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return each word's document frequency per class and any ``evidence`` that it is toxic.

    Evidence is the highest log-likelihood ratio among the word and its stems, so rare inflections
    share it. It is null below a significance threshold that accounts for multiple comparisons.
    """
    words = materialize(
        examples.select("toxic", _distinct_words("text").alias("word"))
        .where(F.length("word") <= _MAX_WORD_CHARS)
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        ),
        "words",
    )
    sum_exprs = F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    total_toxic, total_clean, vocabulary_size = words.agg(
        *sum_exprs, F.count("*")
    ).first()
    if not total_toxic or not total_clean:
        return words.withColumn("evidence", F.lit(None).cast("double"))

    prefixes = [
        F.when(F.length("word") > n, F.left("word", F.lit(n))) for n in _STEM_LENGTHS
    ]
    stems = F.array(F.concat("word", F.lit(" ")), *prefixes)
    stemmed = words.withColumn("stem", F.explode(stems)).dropna(subset="stem")
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    precision = toxic_count / (toxic_count + clean_count)
    base_rate = total_toxic / (total_toxic + total_clean)
    clean_term = F.when(
        clean_count > 0, clean_count * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    toxic_stems = materialize(
        stemmed.groupBy("stem")
        .agg(*sum_exprs)
        .where(precision >= max(_MIN_PRECISION, base_rate))
        .select(
            "stem",
            (toxic_count * F.log(precision / base_rate) + clean_term).alias("evidence"),
        ),
        "stems",
    )
    # On small samples no stem is significant, so fall back to the highest-scoring stems.
    threshold = min(
        math.log(vocabulary_size),
        (toxic_stems.agg(F.max("evidence")).first()[0] or 0) / 2,
    )
    evidence = (
        stemmed.where(toxic_count > 0)
        .join(toxic_stems.where(F.col("evidence") >= threshold), "stem")
        .groupBy("word")
        .agg(F.max("evidence").alias("evidence"))
    )
    return materialize(words.join(evidence, "word", "left"), "vocabulary")


def _select_toxic_keywords(
    toxic_examples: DataFrame, vocabulary: DataFrame
) -> list[str]:
    """Return the highest-evidence words of the toxic sentences, most frequent first."""
    sentences = F.posexplode(F.split("text", _SENTENCE_END)).alias("number", "sentence")
    candidates = (
        toxic_examples.select(F.xxhash64("text").alias("example"), sentences)
        .select("example", "number", _distinct_words("sentence").alias("word"))
        .join(vocabulary.where(F.col("evidence").isNotNull()), "word")
        .groupBy("example", "number")
        .agg(F.max(F.struct("evidence", "word")).alias("witness"))
    )
    top_sentences = top_n_per_key(
        candidates, ["example"], _TOXIC_SENTENCES_PER_TEXT, F.desc("witness")
    )
    counts = (
        top_sentences.groupBy("witness.word").count().orderBy(F.desc("count"), "word")
    )
    return [row.word for row in counts.limit(_MAX_TOXIC_KEYWORDS).collect()]


def _train_word_classifier(
    toxic_keywords: list[str], negatives: list[str], num_landmarks: int
) -> WordMachine:
    """Train on clean words and toxic keywords, augmenting keywords with one-character insertions."""
    costs = {}
    for word in toxic_keywords:
        for pos in range(1, len(word)):
            costs[
                word[:pos]
                + _AUGMENTATION_CHARS[pos % len(_AUGMENTATION_CHARS)]
                + word[pos:]
            ] = 1 / len(word)
    costs |= dict.fromkeys(toxic_keywords, 1.0) | dict.fromkeys(negatives, -1.0)
    signed_costs = np.array(list(costs.values()))
    landmarks = (toxic_keywords[: num_landmarks // 2] + negatives)[:num_landmarks]
    return train_svm(
        list(costs), np.sign(signed_costs), _SVM_COST * np.abs(signed_costs), landmarks
    )


def _fit_platt_scaling(counts: list) -> tuple[float, ...]:
    """Fit Platt scaling by ridge logistic regression on ``(pooled margins, label, count)`` rows."""
    # Add one clean pseudo-example with zero features so the fit is defined even on empty input.
    pooled, labels, weights = map(np.array, zip(([0, 0, 0], False, 1), *counts))
    intercept, slopes = fit_logistic(pooled, labels, weights, _RIDGE)
    return intercept, *slopes.tolist()
