"""Tests for URL rules, and for trust and distrust scores against an exact PageRank solution."""

import numpy as np
import pytest

from tests.builders import collect_sorted_tuples
from tests.llm.builders import PAGE_SCHEMA, table, with_clashing_columns
from tickloom.llm.jobs import URL_RULES
from tickloom.llm.url_filter import (
    filter_urls,
    extract_host_links,
    compute_host_reputation,
)
from tickloom.schemas import TEXT, build_schema

RULE_SCHEMA = build_schema(host=TEXT, path=TEXT, verdict=TEXT)
SEED_SCHEMA = build_schema(host=TEXT, verdict=TEXT)


def make_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="out" href="https://{host}/page">there</a>' for host in hosts
    )


def test_applies_longest_matching_rule_and_allows_edge_case_rows(spark):
    cases = [
        ("http://a.NET/x", "a.net", "/x", "net/", "block"),
        (
            "http://a.example.net/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
        ("http://b.net?/", "b.net", "", None, "allow"),
        ("http://c.net:80/", "c.net:80", "/", None, "allow"),
        ("http://Ä.example.com/DE/", "Ä.example.com", "/DE/", None, "allow"),
        ("http://tie.example/", "tie.example", "/", "tie.example", "block"),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    long_html = "<a <!-- " + "word " * 200_000
    rows = [(None, None, None)] * 2 + [
        (n, case[0], long_html) for n, case in enumerate(cases)
    ]
    edge_case_rules = [
        ("tie.example", None, "allow"),
        ("tie.example", "", "block"),
        (None, "/", "block"),
    ]
    pages_df = with_clashing_columns(table(spark, PAGE_SCHEMA, rows))
    verdicts_df = filter_urls(
        pages_df, table(spark, RULE_SCHEMA, [*URL_RULES, *edge_case_rules])
    )
    assert collect_sorted_tuples(verdicts_df.drop("trust", "distrust")) == [
        (None, "", "", None, "allow")
    ] * 2 + [(n, *case[1:]) for n, case in enumerate(cases)]


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_exceeds_distrust(spark):
    links = {
        "library.example": ["news.example"],
        "news.example": ["bad.example"],
        "farm.example": ["bad.example"],
        "feeder.example": ["farm.example"],
        "bad.example": ["victim.example"],
        "victim.example": [],
        "best-casino.example": [],
    }
    rows = [
        (0, f"http://{host}/", make_links_html(*targets))
        for host, targets in links.items()
    ]
    seeds_df = table(
        spark, SEED_SCHEMA, [("library.example", "allow"), ("bad.example", "block")]
    )
    verdicts_df = filter_urls(
        table(spark, PAGE_SCHEMA, rows), table(spark, RULE_SCHEMA, []), seeds_df
    )
    hosts = collect_sorted_tuples(verdicts_df.where("verdict = 'block'"), "host")
    blocked = [host.removesuffix(".example") for (host,) in hosts]
    assert blocked == ["bad", "best-casino", "farm", "feeder"]


def test_many_unrelated_seeds_do_not_affect_verdicts(spark):
    chain = {"farm.example": "bad.net", "feeder.example": "farm.example"}
    rows = [
        (0, f"http://{host}/", make_links_html(target))
        for host, target in chain.items()
    ]
    rows += [(0, "http://bad.net/", "")] + [
        (1, f"http://h{n}.net/", "") for n in range(2000)
    ]
    verdicts_df = filter_urls(
        table(spark, PAGE_SCHEMA, rows), table(spark, RULE_SCHEMA, URL_RULES)
    )
    assert collect_sorted_tuples(
        verdicts_df.where("page_id = 0"), "host", "verdict", "distrust"
    ) == [
        (host, "block", pytest.approx(0.85**n))
        for n, host in enumerate(["bad.net", *chain])
    ]


def test_trust_from_many_seeds_propagates_until_convergence(spark):
    seeds = [(f"seed{n}", "allow") for n in range(2000)]
    edges = [(host, "0") for host, _ in seeds] + [
        (str(n), str(n + 1)) for n in range(6)
    ]
    links_df = table(spark, build_schema(source=TEXT, target=TEXT), edges)
    scores_df = compute_host_reputation(
        links_df, table(spark, SEED_SCHEMA, seeds), damping=0.2, tolerance=0.01
    )
    trust = dict(collect_sorted_tuples(scores_df, "host", "trust"))
    expected = [2000 * 0.2 ** (n + 1) for n in range(7)]
    assert [trust.get(str(n), 0) for n in range(7)] == pytest.approx(expected, abs=0.01)


def test_scores_match_exact_personalised_pagerank(spark, rng):
    host_count, damping = 25, 0.3
    edges = {tuple(rng.sample(range(host_count), 2)) for _ in range(50)}
    edges |= {(source, 0) for source in range(1, host_count)}
    links_df = table(
        spark,
        build_schema(source=TEXT, target=TEXT),
        [map(str, edge) for edge in edges],
    )
    seeds_df = table(spark, SEED_SCHEMA, [("3", "allow"), ("0", "block")])
    actual = np.zeros((host_count, 2))
    for host, *scores in collect_sorted_tuples(
        compute_host_reputation(links_df, seeds_df, damping, tolerance=1e-4)
    ):
        actual[int(host)] = scores

    adjacency = np.zeros((host_count, host_count))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    for scores, graph, seed in (
        (actual[:, 0], adjacency, 3),
        (actual[:, 1], adjacency.T, 0),
    ):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(host_count) - damping * transition_matrix.T, np.eye(host_count)[seed]
        )
        assert scores == pytest.approx(expected, abs=2e-4)


def test_extracts_only_cross_host_links_outside_comments_and_scripts(spark):
    html = f"""{make_links_html("B.example", "b.example", "a.example")}<A HREF=//c.example>x</A>
        <a href="/local">x</a><!-- {make_links_html("d.example")} --><script>{make_links_html("e.example")}"""
    links_df = extract_host_links(
        table(spark, PAGE_SCHEMA, [(1, "http://a.example", html), (2, None, html)])
    )
    assert collect_sorted_tuples(links_df) == [
        ("a.example", "b.example"),
        ("a.example", "c.example"),
    ]


def test_handles_empty_input(spark):
    assert filter_urls(
        table(spark, PAGE_SCHEMA, []), table(spark, RULE_SCHEMA, URL_RULES)
    ).isEmpty()
