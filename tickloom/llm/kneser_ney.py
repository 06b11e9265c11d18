"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

The model operates on UTF-8 bytes, so it needs no vocabulary and has no out-of-vocabulary words.
Spark counts the n-grams of all documents and estimates the model without pruning.

A text's log probability is the sum of a uniform base term, a log weight for each observed n-gram,
and a backoff weight for each observed context. These entries are broadcast as a sorted array of
hashes and a parallel array of weights. If they exceed the broadcast limit, the least frequent
entries stay in a DataFrame and are joined to the few n-grams that need them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    Lists,
    is_run_start,
    sizes_to_offsets,
    sliding_uint64_view,
    find,
    mix64,
    concat_ranges,
)
from tickloom.llm.columns import (
    Batches,
    chunk_batches,
    map_batches,
    or_empty,
    partial_sums,
    row_key,
    struct_array,
    make_text_udf,
)
from tickloom.plans.rows import join_summary
from tickloom.sources.files import materialize

ORDER = 4
MAX_ARRAY_ENTRIES = 2**22

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
_BEGIN, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
_RARITY_LEVELS_PER_HALVING = 4

# Each distinct n-gram is looked up once per chunk of texts, so use larger chunks than elsewhere.
_LOOKUP_BYTES = 2**22
_LOOKUP_RESULT_SCHEMA = "gains double, missed array<long>"


def document_key() -> Column:
    """Return the key that identifies a document in :meth:`LanguageModel.log_probabilities`."""
    return row_key("doc_id", "lang", "text").alias("row")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted Kneser-Ney model.

    ``arrays`` holds the broadcast sorted hashes and their weights. ``rare`` holds any entries that
    did not fit in the broadcast.
    """

    order: int
    cross_fitted: bool
    arrays: Broadcast
    rare: DataFrame | None

    def log_probabilities(self, docs: DataFrame) -> DataFrame:
        """Return the text's ``log_probability`` for each distinct :func:`document_key`.

        The end-of-text marker is included. Unseen languages are scored with a uniform distribution.
        """
        language = _language_key(
            ~_in_first_half() if self.cross_fitted else None
        ).alias("language")
        base_log_prob = (
            (F.octet_length(or_empty()) + 1) * -math.log(_ALPHABET_SIZE)
        ).alias("base")
        lookups = docs.select(
            document_key(),
            language,
            base_log_prob,
            self._looked_up(language).alias("of"),
        )
        broadcast_log_prob = (F.col("base") + F.col("of.gains")).alias(
            "log_probability"
        )
        if self.rare is None:
            return lookups.select("row", broadcast_log_prob).dropDuplicates(["row"])
        lookups = materialize(lookups.dropDuplicates(["row"]), "looked_up")
        rare_weights = (
            lookups.withColumn("gram", F.explode("of.missed"))
            .withColumn("key", F.explode(_entry_keys(F.col("gram"), self.order)))
            .join(self.rare, ["language", "key"])
        )
        terms = lookups.select("row", broadcast_log_prob).union(
            rare_weights.select("row", "weight")
        )
        return terms.groupBy("row").agg(
            F.sum("log_probability").alias("log_probability")
        )

    def _looked_up(self, language: Column) -> Column:
        """Look up each text's n-grams in the broadcast arrays.

        Returns ``gains`` (the summed log weights) and ``missed`` (n-grams to look up in ``rare``).
        """
        order = self.order
        arrays = self.arrays
        has_rare_entries = self.rare is not None

        def lookup_batch(texts: pa.Array, languages: pa.Array) -> pa.Array:
            weight_sums = np.empty(len(texts))
            missed_ngrams = [[]] * len(texts)
            for language_key, row_indices, ngrams in _ngrams_by_language(
                texts, languages, order
            ):
                encoded = pa.array(ngrams.values).dictionary_encode()
                log_weights, miss_counts = _lookup_log_weights(
                    encoded.dictionary.to_numpy(), order, language_key, *arrays.value
                )
                codes = encoded.indices.to_numpy()
                weight_sums[row_indices] = ngrams.reduce(np.add, log_weights[codes])
                if has_rare_entries:
                    values, offsets = ngrams.where(miss_counts[codes] > 0)
                    for row_index, row_ngrams in zip(
                        row_indices, np.split(values.view(np.int64), offsets[1:-1])
                    ):
                        missed_ngrams[row_index] = row_ngrams
            return struct_array(
                gains=weight_sums, missed=pa.array(missed_ngrams, pa.list_(pa.int64()))
            )

        return make_text_udf(lookup_batch, _LOOKUP_RESULT_SCHEMA, _LOOKUP_BYTES)(
            "text", language
        )


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    max_array_entries: int = MAX_ARRAY_ENTRIES,
    cross_fit: bool = False,
) -> LanguageModel:
    """Fit one model per ``lang`` on the ``text`` column. Nulls are treated as empty strings.

    A model assigns high probability to its own training data, even gibberish. To score ``docs``
    themselves, use ``cross_fit``: each language is split into two folds, and each fold is scored by
    a model trained on the other.
    """
    if not 2 <= order <= 7:
        raise ValueError("the order must be from 2 to 7")
    counts = _count_ngrams(
        docs, _language_key(_in_first_half() if cross_fit else None), order
    )
    entries = materialize(
        _interpolate_log_weights(_apply_discounts(counts), order), "entries"
    )

    rarity = F.floor(-_RARITY_LEVELS_PER_HALVING * F.log2("uses"))
    rare_entries, cumulative_count = None, 0
    for level, count in sorted(entries.groupBy(rarity).count().collect()):
        cumulative_count += count
        if cumulative_count > max_array_entries:
            entries, rare_entries = entries.where(rarity < level), entries.where(
                rarity >= level
            )
            break
    arrays = docs.sparkSession.sparkContext.broadcast(_sorted_arrays(entries))
    return LanguageModel(order, cross_fit, arrays, rare_entries)


def _sorted_arrays(entries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = entries.select("language", "key", F.col("weight").cast("float")).toArrow()
    hashes = _hash_keys(
        table["key"].to_numpy().view(np.uint64), table["language"].to_numpy()
    )
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], table["weight"].to_numpy()[sort_indices]


def _language_key(fold: Column | None) -> Column:
    return F.xxhash64(or_empty("lang"), F.lit(fold))


def _in_first_half() -> Column:
    """Split texts into two folds by hash, so that duplicates fall in the same fold."""
    return F.xxhash64(or_empty()) < 0


def _key_tag(length, is_context: bool):
    """Return the tag stored in the most significant byte of an entry key.

    The remaining bytes hold the symbols, with the earliest in the least significant byte.
    """
    return (2 * length + int(is_context)) * 2**56


def _entry_keys(ngram: Column, order: int) -> Column:
    """Return the entry keys needed to score an n-gram: its suffixes and their contexts."""
    keys = []
    for length in range(1, order + 1):
        suffix = F.shiftright(ngram, 8 * (order - length))
        context = suffix % _ALPHABET_SIZE ** (length - 1)
        keys += [suffix + _key_tag(length, False), context + _key_tag(length, True)]
    return F.array(*keys)


def _hash_keys(keys: np.ndarray, language: np.ndarray) -> np.ndarray:
    return mix64(keys) ^ language.view(np.uint64)


def _ngrams_by_language(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[np.int64, np.ndarray, Lists]]:
    """Yield each language key, its row indices and the n-gram ending at each symbol of those rows."""
    languages = languages.to_numpy()
    texts = texts.cast(pa.large_binary())
    padding = _BEGIN * (order - 1)
    for language in np.unique(languages):
        row_indices = np.flatnonzero(languages == language)
        encoded_texts = texts.take(row_indices).to_pylist()
        sizes = np.array([len(text) + 1 for text in encoded_texts])
        windows = sliding_uint64_view(
            padding + (_END + padding).join([*encoded_texts, bytes(7)])
        )
        is_valid = np.ones(len(windows) - len(padding), bool)
        is_valid[
            concat_ranges(
                np.cumsum(sizes + len(padding)) - len(padding),
                np.full(len(row_indices), len(padding)),
            )
        ] = 0
        ngrams = (windows[: len(is_valid)] & (_ALPHABET_SIZE**order - 1))[is_valid]
        yield language, row_indices, Lists(ngrams, sizes_to_offsets(sizes))


def _lookup_log_weights(
    ngrams: np.ndarray,
    order: int,
    language: np.int64,
    hashes: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return a two-row array with each n-gram's summed log weight and its lookup miss count."""

    def lookup_keys(keys: np.ndarray) -> np.ndarray:
        indices, found = find(hashes, _hash_keys(keys, language))
        return np.stack([np.where(found, weights[indices], 0), ~found], dtype=float)

    def lookup_sorted(unique_ngrams: np.ndarray, length: int) -> np.ndarray:
        contexts = unique_ngrams & (_ALPHABET_SIZE ** (length - 1) - 1)
        totals = lookup_keys(unique_ngrams + _key_tag(length, False)) + lookup_keys(
            contexts + _key_tag(length, True)
        )
        if length > 1:
            is_new_suffix = is_run_start(unique_ngrams >> 8)
            totals += lookup_sorted(unique_ngrams[is_new_suffix] >> 8, length - 1)[
                :, np.cumsum(is_new_suffix) - 1
            ]
        return totals

    totals = np.stack([np.zeros(len(ngrams)), np.ones(len(ngrams))])
    if len(hashes):
        sort_indices = np.argsort(ngrams)
        totals[:, sort_indices] = lookup_sorted(ngrams[sort_indices], order)
    return totals


def _count_ngrams(docs: DataFrame, language: Column, order: int) -> DataFrame:
    """Count the n-grams of each length up to ``order``.

    ``uses`` is the raw frequency. ``count`` equals ``uses`` at the highest order; at lower orders
    it is the continuation count (the number of distinct preceding symbols).
    """

    def count_chunks(batches: Batches) -> Iterator[pa.Table]:
        for chunk in chunk_batches(batches, "text"):
            for language_key, _, ngrams in _ngrams_by_language(
                chunk["text"], chunk["language"], order
            ):
                unique_ngrams, counts = np.unique(
                    ngrams.values.view(np.int64), return_counts=True
                )
                languages = np.full(len(unique_ngrams), language_key)
                yield pa.table(
                    {"language": languages, "gram": unique_ngrams, "count": counts}
                )

    def count_partition(batches: Batches) -> Batches:
        return partial_sums(count_chunks(batches), ["language", "gram"])

    texts = docs.select(language.alias("language"), or_empty().alias("text"))
    highest_order = map_batches(
        texts, count_partition, "language long, gram long, count long"
    )
    highest_order = materialize(
        highest_order.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    suffixes = F.array(
        *[F.shiftright("gram", 8 * offset) for offset in range(order - 1)]
    )
    lower_orders = (
        highest_order.select(
            "language", "count", F.posexplode(suffixes).alias("cut", "gram")
        )
        .groupBy("language", "cut", "gram")
        .agg(F.sum("count").alias("uses"))
        .groupBy(
            "language",
            F.shiftright("gram", 8).alias("gram"),
            (order - 1 - F.col("cut")).alias("n"),
        )
        .agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
    )
    highest_order = highest_order.withColumns(
        {"n": F.lit(order), "uses": F.col("count")}
    )
    return materialize(highest_order.unionByName(lower_orders), "counts")


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` mass."""
    count_of_counts = [F.count_if(F.col("count") == k) for k in range(1, 5)]
    scale = F.try_divide(
        count_of_counts[0], count_of_counts[0] + 2 * count_of_counts[1]
    )
    discounts = []
    for k in (1, 2, 3):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k], count_of_counts[k - 1]
        )
        # Fall back to k / 2 when there are too few rare n-grams for a valid estimate (common for unigrams).
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        )
    discounts_by_order = counts.groupBy("language", "n").agg(
        F.array(*discounts).alias("discounts")
    )

    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    context = F.expr("gram % shiftleft(1L, 8 * (n - 1))")
    context_window = Window.partitionBy("language", "n", "context")
    context_total = F.sum("count").over(context_window)
    discounted_probs = (
        join_summary(counts, discounts_by_order, ["language", "n"])
        .withColumn("context", context)
        .select(
            "language",
            "n",
            "gram",
            "context",
            "uses",
            ((F.col("count") - discount) / context_total).alias("own"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        )
    )
    return materialize(discounted_probs, "shares")


def _interpolate_log_weights(discounted_probs: DataFrame, order: int) -> DataFrame:
    """Interpolate probabilities from unigrams up to ``order`` and return additive log weights."""
    backoff_prob = F.col("backoff") * F.col("lower")
    probs_by_order = [
        discounted_probs.where(F.col("n") == 1).withColumn(
            "lower", F.lit(1 / _ALPHABET_SIZE)
        )
    ]
    for n in range(2, order + 1):
        lower_order = probs_by_order[-1].select(
            "language",
            F.col("gram").alias("suffix"),
            (F.col("own") + backoff_prob).alias("lower"),
        )
        current_order = discounted_probs.where(F.col("n") == n).withColumn(
            "suffix", F.shiftright("gram", 8)
        )
        probs_by_order.append(
            current_order.join(lower_order, ["language", "suffix"]).drop("suffix")
        )
    ngram_weights = reduce(DataFrame.unionByName, probs_by_order).select(
        "language",
        (F.col("gram") + _key_tag(F.col("n"), False)).alias("key"),
        F.log1p(F.col("own") / backoff_prob).alias("weight"),
        "uses",
    )
    contexts = discounted_probs.groupBy(
        "language", F.col("context") + _key_tag(F.col("n"), True)
    )
    return ngram_weights.union(contexts.agg(F.log(F.max("backoff")), F.sum("uses")))
