"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_sorted_tuples
from tests.llm.builders import (
    make_documents,
    apply_random_edits,
    lower_ascii,
    random_prose,
    split_words,
)
from tickloom.llm.arrays import Lists, sizes_to_offsets, mix64
from tickloom.llm.count_tree import CountTree, IntersectionCounter
from tickloom.llm.jaccard import drop_near_duplicates, find_similar_groups
from tickloom.llm.prefix_blocks import build_prefix_blocks
from tickloom.llm.tiled_join import TILE_WEIGHT, TiledJoin


def brute_force_groups(
    texts: list[str], threshold_pct: int = 75, width: int = 5
) -> list[tuple]:
    shingle_sets = []
    for words in (split_words(lower_ascii(text)) for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components, link_counts = list(range(len(texts))), [0] * len(texts)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return list(zip(range(len(texts)), map(len, shingle_sets), components, link_counts))


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.fixture
def tangle(rng) -> list[str]:
    """Return duplicates, near-threshold groups, a long chain, boilerplate and very short texts."""
    texts = ["a b", "A  b", "a b c", "É b", "é b", "one two three four five", "", None]
    for length in (12, 40, 100, 300):
        base = random_prose(rng, length)
        texts += [base, base, base.upper()]
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 2 + length // 30))
            for _ in range(40)
        ]
    texts += [
        make_numbered_words(10 * step, 10 * step + 100, "chain") for step in range(40)
    ]
    footer = random_prose(rng, 80)
    texts += [f"{random_prose(rng, rng.randint(1, 60))} {footer}" for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_weight", [TILE_WEIGHT, 1000])
@pytest.mark.parametrize("count_links", [False, True])
def test_groups_and_link_counts_match_brute_force(
    spark, tangle, tile_weight, count_links
):
    docs = make_documents(spark, tangle).repartition(3)
    actual = collect_sorted_tuples(
        find_similar_groups(docs, count_links=count_links, tile_weight=tile_weight)
    )
    assert actual == [row[: 3 + count_links] for row in brute_force_groups(tangle)]


@pytest.mark.parametrize(("percent", "width"), [(40, 2), (100, 5)])
def test_custom_thresholds_and_shingle_widths(spark, tangle, percent, width):
    actual_df = find_similar_groups(
        make_documents(spark, tangle), percent / 100, width, count_links=True
    )
    assert collect_sorted_tuples(actual_df) == brute_force_groups(
        tangle, percent, width
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(25, 104),
        make_numbered_words(0, 104, "v"),
        make_numbered_words(26, 104, "v"),
    ]
    actual = collect_sorted_tuples(find_similar_groups(make_documents(spark, texts)))
    assert actual == [(0, 100, 0), (1, 75, 0), (2, 100, 2), (3, 74, 3)]


def test_large_near_duplicate_cluster_is_grouped_with_linear_work(
    spark, rng, monkeypatch
):
    original_tiles, row_counts = TiledJoin._tiles, []

    def spy_tiles(*args):
        row_counts.append((df := original_tiles(*args)).count())
        return df

    monkeypatch.setattr(TiledJoin, "_tiles", spy_tiles)
    base = random_prose(rng, 100)
    docs = make_documents(
        spark, [apply_random_edits(rng, base, 1) for _ in range(3000)]
    ).repartition(3)
    groups = (
        find_similar_groups(docs, tile_weight=20_000).groupBy("component_id").count()
    )
    assert collect_sorted_tuples(groups) == [(0, 3000)]
    assert sum(row_counts) < 3 * 3000


def make_prefix_blocks(spark, texts: list[str]):
    keyed_df = (
        make_documents(spark, texts)
        .withColumn("key", F.xxhash64("text"))
        .repartition(3)
    )
    return build_prefix_blocks(keyed_df, Fraction(3, 4), width=5, shingles=0)


def test_templated_pages_below_threshold_are_not_compared(spark, rng):
    template = random_prose(rng, 84)
    texts = [
        f"{template} {make_numbered_words(0, 20, f'page{page}-')}"
        for page in range(2000)
    ]
    assert make_prefix_blocks(spark, texts).where("leads").isEmpty()


def test_rare_and_frequent_shared_passages_produce_no_blocks(spark):
    passages = [
        make_numbered_words(0, 60, f"quote{min(n // 2, 100)}-") for n in range(600)
    ]
    texts = [
        f"{passage} {make_numbered_words(0, 25, f'own{n}-')}"
        for n, passage in enumerate(passages)
    ]
    assert make_prefix_blocks(spark, texts).isEmpty()


def test_handles_edge_case_rows(odd_docs):
    groups = find_similar_groups(odd_docs, count_links=True)
    assert collect_sorted_tuples(groups.where("doc_id IS DISTINCT FROM -4")) == [
        (None, 0, None, 0),
        (None, 66, None, 0),
        (-(2**63), 1, -(2**63), 0),
        (-7, 76, -7, 0),
        (-7, 86, -7, 0),
        (-6, 116, -6, 1),
        (-6, 116, -6, 1),
        (-5, 1, -5, 0),
        (-3, 0, -3, 0),
        (-2, 0, -2, 0),
        (-1, 0, -1, 0),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    longest_doc = odd_docs.where("doc_id = -4")
    near_duplicate = longest_doc.withColumns(
        {"doc_id": -longest_doc.doc_id, "text": longest_doc.text[900 : 10**7]}
    )
    deduped_df = drop_near_duplicates(odd_docs.union(near_duplicate))
    assert deduped_df.columns == odd_docs.columns
    is_shorter_with_same_id = "doc_id <=> -7 AND source IS NULL"
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        odd_docs.where(f"NOT ({is_shorter_with_same_id})").distinct()
    )


def test_handles_empty_input_and_rejects_invalid_threshold(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_similar_groups(no_docs, threshold=0)


def to_hashed_lists(sets: list[set[int]]) -> Lists:
    values = np.array([value for members in sets for value in members], np.uint64)
    return Lists(mix64(values), sizes_to_offsets(list(map(len, sets))))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=40, max_size=90))
def test_count_tree_candidates_include_all_similar_pairs(sets):
    lists = to_hashed_lists(sets)
    indices = np.arange(len(sets))
    left, right = np.hstack(
        list(CountTree(lists, indices).candidates(indices, Fraction(3, 4)))
    )
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = {
        (a, b) for (a, x), (b, y) in pairs if 4 * len(x & y) >= 3 * len(x | y)
    }
    assert similar_pairs <= set(zip(left, right))
    left, right = left[left < right], right[left < right]
    intersection_sizes = [len(sets[a] & sets[b]) for a, b in zip(left, right)]
    assert list(IntersectionCounter(lists)(left, right)) == intersection_sizes


def test_count_tree_prunes_disjoint_sets():
    sets = [set(range(200 * n, 200 * n + 200)) for n in range(300)]
    indices = np.arange(300)
    left, right = np.hstack(
        list(
            CountTree(to_hashed_lists(sets), indices).candidates(
                indices, Fraction(3, 4)
            )
        )
    )
    assert (left == right).all()
