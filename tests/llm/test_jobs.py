"""Tests for the corpus jobs on the sample tables, against SQL, plain Python and held-out labels."""

import html
import re
import runpy
import sys

import numpy as np
import pytest

from tests.builders import records, collect_sorted_tuples
from tests.comparison import assert_same_table, connect_duckdb
from tickloom.llm import jobs, statements


@pytest.fixture
def given(spark, sample_tables):
    return lambda name: jobs.read_input(spark, sample_tables, name)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS, id="groups"
        ),
        pytest.param(
            jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP, id="overlap"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_tables, job, statement):
    expected = connect_duckdb(sample_tables).sql(statement).to_arrow_table()
    assert_same_table(job(spark, sample_tables).toArrow(), expected)


def test_toxicity_predictions_agree_with_held_out_labels(spark, sample_tables, given):
    scored_df = jobs.toxicity_scores(spark, sample_tables).join(
        given("labels"), "doc_id"
    )
    predicted, labels = np.array(
        collect_sorted_tuples(scored_df.where("held_out"), "predicted", "toxic")
    ).T
    assert (
        predicted[labels == 1].mean() >= 0.7 and predicted[labels == 0].mean() <= 0.03
    )


def test_quality_scores_agree_with_labels(spark, sample_tables, given):
    scored_df = jobs.quality_scores(spark, sample_tables).join(
        given("labels"), "doc_id"
    )
    predicted, labels = np.array(collect_sorted_tuples(scored_df, "kept", "quality")).T
    assert (
        predicted[labels == 1].mean() >= 0.95 and predicted[labels == 0].mean() <= 0.3
    )


def test_license_report_counts_license_mentions(spark, sample_tables, given):
    report_df = jobs.license_report(spark, sample_tables).join(
        given("documents"), "doc_id"
    )
    actual = collect_sorted_tuples(report_df, "n_matches", "text")
    assert all(
        count == len(re.findall(r"Licen[sc]e.*|rights reserved", text))
        for count, text in actual
    )


def test_page_texts_match_article_element_blocks(spark, sample_tables, given):
    expected = []
    for page_id, page_html in collect_sorted_tuples(given("pages"), "page_id", "html"):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected.append((page_id, "\n".join(filter(None, blocks))))
    assert (
        collect_sorted_tuples(jobs.page_texts(spark, sample_tables), "page_id", "text")
        == expected
    )


def test_cli_writes_training_sequences(spark, sample_tables, tmp_path, monkeypatch):
    output_path = str(tmp_path / "sequences")
    command = [
        "training_sequences",
        sample_tables,
        "--capacity",
        "512",
        "--output",
        output_path,
    ]
    monkeypatch.setattr(sys, "argv", ["tickloom.llm", *command])
    runpy.run_module("tickloom.llm", run_name="__main__")
    lengths = [
        len(sequence["ids"]) // 4
        for sequence in records(spark.read.parquet(output_path))
    ]
    assert max(lengths) == 512 and np.mean(lengths) > 0.98 * 512
