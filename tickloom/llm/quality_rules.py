"""Rule-based quality filtering: simple text statistics, then per-language perplexity bounds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import Lists, TextBuffer, byte_class, mix64
from tickloom.llm.columns import or_empty, struct_array, make_text_udf
from tickloom.llm.kneser_ney import LanguageModel, document_key, fit_language_model
from tickloom.plans.rows import broadcast_if_small, join_summary
from tickloom.sources.files import materialize

SYMBOL = byte_class(rb"[#*$%&|<>]")
CONTINUATION = byte_class(rb"[\x80-\xBF]")

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_IN_LINE = byte_class(rb"[^\n]")
_REPEAT_WORDS = 3
# Perplexity is measured per word and per byte, because junk can look normal on either alone. The
# margin is at least this fraction of the upper quartile, so near-duplicates cannot collapse the range.
_MIN_MARGINS = {"word": 0.1, "byte": 0.05}
# Near-duplicates share a MinHash key with 99% probability at a Jaccard similarity of 0.7. Each key
# combines several min-hashes, so that one common line does not cluster unrelated texts.
_SHINGLE_WORDS = 5
_CROWD_KEYS = 16
_HASHES_PER_KEY = 4


def apply_quality_rules(
    docs: DataFrame,
    model: LanguageModel | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Check each row's ``text`` against the base rules and the perplexity bounds for its ``lang``.

    Returns ``doc_id``, the :func:`text_statistics`, ``base_failed``, ``kept``, ``word_perplexity``
    and ``byte_perplexity``, and the bounds for each, such as ``min_word_perplexity`` and
    ``max_word_perplexity``. The bounds lie ``iqr_multiplier`` interquartile ranges beyond the log
    perplexity quartiles of the language's texts that pass the base rules. The upper bound rejects
    gibberish and the lower bound rejects formulaic text. If no ``model`` is given, one is
    cross-fitted on ``docs``.

    Each cluster of exact or near-duplicates counts once in the quartiles and in that model.
    Otherwise it would skew the bounds and the model would memorise it. Each duplicate is still
    evaluated individually.

    Null texts are treated as empty and fail the base rules, and long texts are not truncated. Null
    and empty ``lang`` together form one additional language. Bounds are inclusive. Every row gets a
    result, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    doc_stats = materialize(
        _compute_document_stats(docs).withColumn("base_failed", base_failed),
        "described",
    )
    duplicates = broadcast_if_small(
        materialize(_find_near_duplicates(doc_stats), "copies")
    )
    if model is None:
        texts = docs.select(
            F.xxhash64(document_key()).alias("row_hash"), "lang", "text"
        )
        model = fit_language_model(
            texts.join(duplicates, "row_hash", "left_anti"), cross_fit=True
        )
    scored_docs = _with_log_perplexity(doc_stats, model.log_probabilities(docs))
    passing_docs = scored_docs.where(~F.col("base_failed"))
    bounds = _compute_perplexity_bounds(
        passing_docs.join(duplicates, "row_hash", "left_anti"), iqr_multiplier
    )
    keep_condition = ~F.col("base_failed")
    perplexity_columns = []
    for unit in _MIN_MARGINS:
        keep_condition &= F.col(unit).between(
            F.col(f"min_{unit}"), F.col(f"max_{unit}")
        )
        log_columns = (unit, f"min_{unit}", f"max_{unit}")
        perplexity_columns += [
            F.exp(name).alias(f"{name}_perplexity") for name in log_columns
        ]
    return join_summary(scored_docs, bounds, ["lang"], "left").select(
        "doc_id",
        *_STATISTIC_COLUMNS,
        "base_failed",
        keep_condition.alias("kept"),
        *perplexity_columns,
    )


def _compute_document_stats(docs: DataFrame) -> DataFrame:
    """Compute each row's text statistics and MinHash band keys (``crowd_keys``)."""
    doc_stats = docs.select(
        "doc_id",
        document_key(),
        or_empty("lang").alias("lang"),
        F.octet_length(or_empty()).alias("n_bytes"),
        text_statistics().alias("of"),
        _minhash_keys().alias("crowd_keys"),
    )
    return doc_stats.select("*", "of.*", F.xxhash64("row").alias("row_hash")).drop("of")


def _with_log_perplexity(
    doc_stats: DataFrame, log_probabilities: DataFrame
) -> DataFrame:
    """Return each row's statistics with its log perplexity per ``word`` and per ``byte``."""
    neg_log_likelihood = -F.col("log_probability")
    scored_docs = doc_stats.join(log_probabilities, "row").select(
        "doc_id",
        "row.content",
        "row_hash",
        "lang",
        *_STATISTIC_COLUMNS,
        "base_failed",
        (neg_log_likelihood / (F.col("n_words") + 1)).alias("word"),
        (neg_log_likelihood / (F.col("n_bytes") + 1)).alias("byte"),
    )
    return materialize(scored_docs, "measured")


def _compute_perplexity_bounds(
    scored_docs: DataFrame, iqr_multiplier: float
) -> DataFrame:
    """Compute the inclusive lower and upper log perplexity bounds per ``lang`` and unit."""
    bounds = []
    for unit, min_margin in _MIN_MARGINS.items():
        # Rounding limits the number of distinct values the exact percentile has to count.
        q1, q3 = (F.percentile(F.round(unit, 3), quantile) for quantile in (0.25, 0.75))
        margin = F.greatest(iqr_multiplier * (q3 - q1), min_margin * q3, F.lit(0.001))
        bounds += [
            (q1 - margin).alias(f"min_{unit}"),
            (q3 + margin).alias(f"max_{unit}"),
        ]
    distinct_texts = scored_docs.select("lang", "content", *_MIN_MARGINS).distinct()
    return distinct_texts.groupBy("lang").agg(*bounds)


def _find_near_duplicates(doc_stats: DataFrame) -> DataFrame:
    """Return the ``row_hash`` of rows sharing a MinHash key with an earlier row of their language.

    Rows that pass the base rules sort first, so a language with such rows always has bounds.
    """
    sort_key = F.struct("base_failed", "row.content", "row_hash").alias("rank")
    representatives = (
        doc_stats.select(
            "lang", sort_key, F.posexplode("crowd_keys").alias("place", "key")
        )
        .groupBy(F.xxhash64("lang", "place", "key"))
        .agg(F.min("rank")["row_hash"].alias("row_hash"))
        .groupBy("row_hash")
        .count()
        .where(F.col("count") == _CROWD_KEYS)
    )
    return (
        doc_stats.select("row_hash")
        .distinct()
        .join(representatives, "row_hash", "left_anti")
    )


def _minhash_keys() -> Column:
    """Return a column of MinHash band keys computed from each text's shingles."""

    def compute_band_keys(column: pa.Array) -> pa.Array:
        shingles = (
            TextBuffer(column, lower=True)
            .words()
            .shingles(_SHINGLE_WORDS, keep_short=True)
        )
        multipliers = (
            mix64(np.arange(1, _CROWD_KEYS * _HASHES_PER_KEY + 1, dtype=np.uint64)) | 1
        )
        min_hashes = [
            shingles.reduce(np.minimum, shingles.values * multiplier)
            for multiplier in multipliers
        ]
        band_keys = (
            np.column_stack(min_hashes)
            .reshape(-1, _HASHES_PER_KEY)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.FixedSizeListArray.from_arrays(band_keys, _CROWD_KEYS).cast(
            pa.list_(pa.int64())
        )

    return make_text_udf(compute_band_keys, "array<long>")("text")


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of counts for a text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in trigrams that occur more than once.
    """

    def compute_statistics(column: pa.Array) -> pa.Array:
        texts = TextBuffer(column)
        starts, ends = texts.runs()
        words = texts.hashes(starts, ends)
        lines = hash_nonblank_lines(texts, starts)
        return struct_array(
            n_words=words.sizes(),
            word_chars=words.total(ends - starts) - texts.count(CONTINUATION),
            n_symbols=texts.count(SYMBOL),
            n_dup_lines=lines.sizes() - lines.sets().sizes(),
            n_repeat_words=words.total(repeated_trigram_mask(words)),
        )

    return make_text_udf(
        compute_statistics, ", ".join(f"{name} long" for name in _STATISTIC_COLUMNS)
    )(text)


def hash_nonblank_lines(texts: TextBuffer, word_starts: np.ndarray) -> Lists:
    """Hash each line that contains at least one word."""
    starts, ends = texts.runs(_IN_LINE)
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    return texts.hashes(starts[has_word], ends[has_word])


def repeated_trigram_mask(words: Lists) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    trigrams = words.shingles(_REPEAT_WORDS)
    repeated = np.flatnonzero(trigrams.occurrences() > 1)
    text_ids = np.searchsorted(trigrams.bounds, repeated, side="right") - 1
    first_word = repeated - trigrams.bounds[text_ids] + words.bounds[text_ids]
    mask = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WORDS):
        mask[first_word + offset] = True
    return mask
