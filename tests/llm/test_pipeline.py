"""End-to-end pipeline tests on a synthetic corpus, plus edge-case tests for each stage."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import records, collect_sorted_tuples
from tests.llm.builders import (
    BENCHMARK_ITEM_SCHEMA,
    LABEL_SCHEMA,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_prose,
    table,
    split_words,
)

CLEAN_DOC_COUNT = 400


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write the pipeline's input tables and return their directory.

    The corpus has ``CLEAN_DOC_COUNT`` clean documents, half of which share a passage,
    followed by documents that the pipeline must filter out.
    """
    rng = random.Random(2)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    shared_passage = random_prose(rng, 55)
    benchmark_items = [random_prose(rng, 30) for _ in range(5)]
    clean = [
        f"{random_prose(rng, rng.randint(100, 300))} {shared_passage * (n % 2)}"
        for n in range(CLEAN_DOC_COUNT)
    ]
    toxic = [
        f"{random_prose(rng, 60)} {insult} {random_prose(rng, 60)}"
        for insult in ["idiot", "moron"] * 30
    ]
    low_quality = [
        " ".join(f"{word.upper()}!!" for word in split_words(random_prose(rng, 90)))
        for _ in range(40)
    ]
    duplicates = clean[:10] + [apply_random_edits(rng, text, 1) for text in clean[5:25]]
    contaminated = [
        f"{random_prose(rng, 80)} {item.lower()} {random_prose(rng, 80)}"
        for item in benchmark_items
    ]
    # Leave the last 10 toxic documents unlabelled.
    labels = [
        (n, int(n >= CLEAN_DOC_COUNT)) for n in range(CLEAN_DOC_COUNT + len(toxic) - 10)
    ]
    input_tables = {
        "documents": make_documents(
            spark, clean + toxic + low_quality + duplicates + contaminated
        ),
        "labels": table(spark, LABEL_SCHEMA, labels),
        "benchmark": table(spark, BENCHMARK_ITEM_SCHEMA, enumerate(benchmark_items)),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_packs_exactly_the_clean_documents(spark, tables):
    pieces = records(corpus_pipeline.run(spark, tables))
    assert sorted(piece["doc_id"] for piece in pieces) == list(range(CLEAN_DOC_COUNT))
    for piece in pieces:
        ids = np.frombuffer(piece["ids"], "<u4")
        assert (len(ids), ids[-1]) == (piece["length"], 0)


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("toxicity", []),
        ("quality_classifier", [None, -3, -2, -1]),
        ("jaccard_join", [-7, -6]),
        ("decontamination", []),
    ],
)
def test_filter_stage_drops_expected_edge_case_rows_and_preserves_others(
    spark, tables, odd_docs, name, removed
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, tables)
    unmatched_rows = collect_sorted_tuples(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    for row in collect_sorted_tuples(filtered_df):
        unmatched_rows.remove(row)
    assert [doc_id for doc_id, *_ in unmatched_rows] == removed


def test_all_edge_case_rows_are_packed(spark, tables, odd_docs):
    pieces_df = corpus_pipeline.pack(spark, odd_docs, tables)
    assert pieces_df.where("piece = 0").count() == len(make_edge_case_rows())


def test_empty_tables_pass_through_all_stages(spark, no_docs, tmp_path):
    labels_df = table(spark, LABEL_SCHEMA, [])
    benchmark_df = table(spark, BENCHMARK_ITEM_SCHEMA, [])
    for name, df in {
        "documents": no_docs,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
