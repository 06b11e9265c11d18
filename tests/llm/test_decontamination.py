"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.builders import (
    BENCHMARK_ITEM_SCHEMA,
    make_documents,
    lower_ascii,
    make_edge_case_rows,
    table,
)
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    measure_contamination,
    cut_contaminated_spans,
    drop_contaminated,
)


def reference_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_overlap(text: str | None, items: list[tuple], width: int) -> tuple:
    words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_words(item_text)
        size = min(width, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_overlap_matches_brute_force_search(
    spark, rng, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", max_broadcast_bytes)

    def random_text(n_words: int) -> str:
        words = rng.choices(["a", "B", "b", "é", "É", "7", "ab", "x\xa0y"], k=n_words)
        return "".join(
            word + rng.choice([" ", "_", ", ", "\n", "\x00", "`"]) for word in words
        )

    items = [(i % 25, random_text(rng.randint(2, 9))) for i in range(30)]
    items += [(90, None), (91, "?!"), (92, "lonely"), (None, random_text(6))]
    texts = [random_text(rng.randint(0, 60)) for _ in range(300)] + [
        "So LONELY.",
        items[-1][1],
    ]
    actual = collect_sorted_tuples(
        measure_contamination(
            make_documents(spark, texts),
            table(spark, BENCHMARK_ITEM_SCHEMA, items),
            width=4,
        )
    )
    assert [row[1:4] for row in actual] == [
        reference_overlap(text, items, 4) for text in texts
    ]
    for _, _, n_hit, _, spans in actual:
        assert n_hit == sum(span["end"] - span["start"] for span in spans)


def test_removes_contaminated_spans_or_whole_documents(spark):
    texts = [
        "  Intro: what is two-plus two? Outro. What is two!",
        "what is three",
        None,
    ]
    docs = make_documents(spark, texts)
    benchmark = table(spark, BENCHMARK_ITEM_SCHEMA, [(1, "What is two plus two")])
    actual = collect_sorted_tuples(
        cut_contaminated_spans(docs, benchmark, width=3), "doc_id", "text"
    )
    assert actual == [(0, "  Intro: Outro. "), (1, texts[1]), (2, None)]
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark, width=3), "doc_id"
    ) == [(1,), (2,)]


def test_edge_case_rows_are_evaluated_independently(spark, odd_docs):
    rows = make_edge_case_rows()
    items = [(i, rows[i][1][-200:]) for i in (3, 5, 7, 9)]
    benchmark = table(spark, BENCHMARK_ITEM_SCHEMA, items)
    expected = [
        (doc_id, *reference_overlap(text, items, 10)) for doc_id, text, *_ in rows
    ]
    actual = collect_sorted_tuples(
        measure_contamination(odd_docs, benchmark).drop("spans")
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    filtered_df = drop_contaminated(odd_docs, benchmark)
    redacted_df = cut_contaminated_spans(odd_docs, benchmark)
    assert filtered_df.columns == redacted_df.columns == odd_docs.columns
    assert (filtered_df.count(), redacted_df.count()) == (len(rows) - 5, len(rows))


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(
        odd_docs, table(spark, BENCHMARK_ITEM_SCHEMA, [])
    ).count() == len(make_edge_case_rows())
    assert measure_contamination(
        no_docs, table(spark, BENCHMARK_ITEM_SCHEMA, [(1, "item")])
    ).isEmpty()


def test_plan_uses_broadcast_hash_join_and_no_python_udfs(spark, odd_docs, capsys):
    measure_contamination(
        odd_docs, table(spark, BENCHMARK_ITEM_SCHEMA, [(1, "item")])
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|NestedLoop", plan
    )
