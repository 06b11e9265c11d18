"""Tests for text statistics, the language model and perplexity filtering.

The statistics and the model are compared with reference implementations.
"""

import math
import string
from collections import Counter, defaultdict

import pytest

from tests.builders import records, collect_sorted_tuples
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_rows,
    random_prose,
    table,
    split_words,
)
from tickloom.llm.kneser_ney import fit_language_model
from tickloom.llm.quality_rules import apply_quality_rules, text_statistics


def plain_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def byte_ngrams(text: str, order: int) -> list[bytes]:
    padded = b"\xfe" * (order - 1) + text.encode() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def fit_reference_model(texts: list[str], order: int):
    counts = {
        order: Counter(ngram for text in texts for ngram in byte_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        for freq in (1, 2, 3):
            scale = count_of_counts[1] / max(
                count_of_counts[1] + 2 * count_of_counts[2], 1
            )
            estimate = freq - (freq + 1) * scale * count_of_counts[freq + 1] / (
                count_of_counts[freq] or math.inf
            )
            discounts[n, freq] = estimate if 0 < estimate < freq else freq / 2
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        n = len(ngram)
        context_counts = counts_by_context[ngram[:-1]]
        if not context_counts:
            return lower_order_prob
        discounted_count = counts[n][ngram] - discounts.get(
            (n, min(counts[n][ngram], 3)), 0
        )
        return (
            discounted_count
            + lower_order_prob * sum(discounts[n, min(c, 3)] for c in context_counts)
        ) / sum(context_counts)

    return probability


def test_text_statistics_match_reference(spark, rng):
    fragments = ["a", "b", "é", "😀", "#", "<>", "a_long_word_indeed", *"  \n\r\t\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(500)]
    texts += [text for _, text, *_ in make_edge_case_rows()] + [
        "a\x00 a a\x00\x00",
        "a a a a",
        "x\nx\n \n ",
    ]
    stats_df = make_documents(spark, texts).select(
        "doc_id", text_statistics().alias("of")
    )
    actual = collect_sorted_tuples(stats_df.select("doc_id", "of.*"))
    assert [row[1:] for row in actual] == list(map(plain_statistics, texts))


@pytest.mark.parametrize(("order", "array_entries"), [(2, 10**6), (3, 0), (5, 4000)])
def test_probabilities_match_reference_modified_kneser_ney(
    spark, rng, order, array_entries
):
    corpus = {
        "en": [random_prose(rng, 80) for _ in range(15)],
        None: [random_prose(rng, 300)[::-1], ""],
    }
    rows = [(0, text, lang) for lang, texts in corpus.items() for text in texts]
    model = fit_language_model(
        table(spark, DOCUMENT_SCHEMA, rows), order, array_entries
    )
    assert len(model.arrays.value[0]) <= array_entries
    assert (model.rare is None) == (array_entries == 10**6)

    reference_models = {
        lang: fit_reference_model(corpus.get(lang, []), order)
        for lang in (*corpus, "new")
    }
    context = byte_ngrams("The", order)[-1][:-1]
    assert sum(
        reference_models["en"](context + bytes([n])) for n in range(256)
    ) == pytest.approx(1)
    texts = [corpus["en"][0], random_prose(rng, 50), "Zq 六!", ""]
    queries = [(text, lang) for text in texts for lang in reference_models]
    actual_df = model.log_probabilities(
        table(spark, DOCUMENT_SCHEMA, [(n, *query) for n, query in enumerate(queries)])
    )
    expected = [
        sum(math.log(reference_models[lang](g)) for g in byte_ngrams(t, order))
        for t, lang in queries
    ]
    assert [value for _, value in collect_sorted_tuples(actual_df)] == pytest.approx(
        expected, rel=1e-5
    )


def test_per_language_perplexity_bounds_reject_gibberish_and_repetitive_text(
    spark, rng
):
    vowel_mapping = str.maketrans("aeiou", "yxwqz")
    rows = [(n, random_prose(rng, 300), "en") for n in range(150)]
    rows += [
        (150 + n, random_prose(rng, 300).translate(vowel_mapping), "xx")
        for n in range(150)
    ]
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(100)
    )
    stopword_text = " ".join(
        rng.choices(["the", "of", "and", "to", "in", "a", "is"], k=50)
    )
    mislabelled = random_prose(rng, 100).translate(vowel_mapping)
    rows += [
        (-1 - n, text, "en")
        for n, text in enumerate([gibberish, stopword_text, mislabelled])
    ]
    results = records(
        apply_quality_rules(table(spark, DOCUMENT_SCHEMA, rows)).orderBy("doc_id")
    )

    assert [row["kept"] for row in results] == [False] * 3 + [True] * 300
    assert not any(row["base_failed"] for row in results)
    below_min_perplexity = [
        row["word_perplexity"] < row["min_word_perplexity"] for row in results[:3]
    ]
    assert below_min_perplexity == [False, True, False]


def test_many_duplicates_do_not_collapse_perplexity_bounds(spark, rng):
    texts = [random_prose(rng, 200) for _ in range(60)] + [random_prose(rng, 200)] * 500
    assert apply_quality_rules(make_documents(spark, texts)).where("NOT kept").isEmpty()


@pytest.mark.parametrize(("copies", "edits"), [(75, 2), (1500, 6)])
def test_keeps_near_duplicates_and_still_rejects_low_quality_text(
    spark, rng, copies, edits
):
    distinct_texts = [random_prose(rng, 300) for _ in range(150)]
    original_words = random_prose(rng, 300).split(" ")

    def make_near_duplicate() -> str:
        replacements = {
            n: rng.choice(original_words)
            for n in rng.sample(range(len(original_words)), edits)
        }
        return " ".join(
            replacements.get(n, word) for n, word in enumerate(original_words)
        )

    # Synthetic low-quality text: prose with every tenth word reversed.
    corrupted_text = " ".join(
        w if n % 10 else w[::-1]
        for n, w in enumerate(split_words(random_prose(rng, 300)))
    )
    texts = [
        corrupted_text,
        *distinct_texts,
        *(make_near_duplicate() for _ in range(copies)),
    ]
    rejected_df = apply_quality_rules(make_documents(spark, texts)).where(
        "kept IS NOT TRUE"
    )
    assert collect_sorted_tuples(rejected_df, "doc_id", "base_failed") == [(0, False)]


def test_edge_case_rows_are_kept_only_if_base_rules_pass(odd_docs):
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        word_count, *_, repeated_count = statistics = plain_statistics(text)
        expected.append(
            (doc_id, *statistics, word_count < 50 or 2 * repeated_count > word_count)
        )
    actual = collect_sorted_tuples(apply_quality_rules(odd_docs))
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert {row[6:8] for row in actual} == {(True, False), (False, True)}


def test_handles_empty_input(no_docs):
    assert apply_quality_rules(no_docs).isEmpty()
