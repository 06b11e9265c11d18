"""Allow or block pages using URL rules, falling back to link-based host reputation.

Trust propagates forward along links from trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates backward from blocked hosts to hosts that link to them
(Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Both are personalised PageRank.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import ascii_lower, or_empty
from tickloom.llm.urls import url_host, url_path
from tickloom.plans.rows import join_summary
from tickloom.sources.files import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that blocklists associate with gambling, adult, drug, advertising or scam sites.
SUSPECT_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "tracker"),
    *("malware", "phishing", "spam", "warez"),
)

# HTML comments and scripts are matched only so that links inside them are skipped.
_LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+))"""
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    seeds: DataFrame | None = None,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Assign an allow or block verdict to each page (``page_id``, ``url``, ``html``).

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain by path prefix. The longest match wins; ties go to the longer host, then to a block.

    A page with no matching rule is blocked if its host's distrust exceeds its trust and is at least
    ``min_distrust``, where each seed starts with a score of 1. In order of precedence, seeds are
    the ``host`` and ``verdict`` rows of ``seeds``, hosts whose name contains one of the
    ``suspect_words``, and hosts where the rules allow or block a majority of pages.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for
    every input row, including duplicates and rows with a null id. A URL that is null or lacks
    ``://`` has an empty host and path and is allowed. Null HTML has no links, and long HTML is not
    truncated. A rule with a null path matches all paths; a rule with any other null is ignored.
    Extra columns are ignored, and empty input produces empty output.
    """
    pages_with_rules = materialize(_apply_rules(pages, rules), "ruled")
    all_seeds = _default_seeds(pages_with_rules, suspect_words)
    if seeds is not None:
        all_seeds = all_seeds.join(seeds, "host", "left_anti").union(
            seeds.select("host", "verdict")
        )
    scores = compute_host_reputation(extract_host_links(pages), all_seeds)
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    return (
        join_summary(pages_with_rules, scores, ["host"], "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)),
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) links between hosts, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    )
    source, target = F.col("source"), F.col("target")
    return (
        pages.select(url_host().alias("source"), F.explode(targets).alias("target"))
        .withColumn("target", ascii_lower(target))
        .where((source != "") & (target != "") & (source != target))
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds.

    Each seed starts with a mass of 1, so scores do not shrink as the graph grows. In each iteration
    a host splits the mass it just received, scaled by ``damping``, evenly among its neighbours.
    Iterations are summed until the remaining ones could add at most ``tolerance`` across all hosts,
    so no score is underestimated by more than that, regardless of the number of seeds.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the damping must be from 0 to below 1, and the tolerance above 0"
        )
    forward = links.select("source", "target", F.lit(ALLOW))
    backward = links.select("target", "source", F.lit(BLOCK))
    join_keys = ["host", "verdict"]
    edges = materialize(
        forward.union(backward).toDF("host", "next", "verdict"), "links"
    )
    edge_weights = edges.groupBy(*join_keys).agg(
        (damping / F.count("*")).alias("share")
    )
    edges = materialize(join_summary(edges, edge_weights, join_keys), "links")

    deltas = [
        materialize(
            seeds.select(*join_keys).dropna().distinct().withColumn("mass", F.lit(1.0))
        )
    ]
    # The remaining iterations add at most the latest mass times (damping + damping ** 2 + ...).
    while (deltas[-1].agg(F.sum("mass")).first()[0] or 0) * damping / (
        1 - damping
    ) > tolerance:
        contributions = edges.join(deltas[-1], join_keys).withColumn(
            "mass", F.col("mass") * F.col("share")
        )
        by_target = contributions.groupBy(F.col("next").alias("host"), "verdict")
        deltas.append(materialize(by_target.agg(F.sum("mass").alias("mass")), "rank"))

    def sum_mass(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0))

    by_host = reduce(DataFrame.union, deltas).groupBy("host")
    return by_host.agg(
        sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust")
    )


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page with its best matching ``rule`` and ``verdict``, or nulls if none match."""
    domain = ascii_lower(F.col("host"))
    path_prefix = or_empty("path")
    rule_name = F.concat(domain, path_prefix)
    rule_struct = F.struct(
        F.length(rule_name).alias("length"),
        F.length(domain).alias("host_length"),
        "verdict",
        rule_name.alias("name"),
        path_prefix.alias("path"),
    )
    rules = rules.where((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(domain.alias("domain"), rule_struct.alias("rule"))
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    urls = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    host_suffixes = [
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    rules_by_host = (
        urls.select("host")
        .distinct()
        .withColumn("domain", F.explode(F.array_distinct(F.array(*host_suffixes))))
        .join(rules, "domain")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    return join_summary(urls, rules_by_host, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        best_rule["name"].alias("rule"),
        best_rule["verdict"].alias("verdict"),
    )


def _default_seeds(
    pages_with_rules: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    def verdict_if_majority(verdict: str) -> Column:
        return F.when(
            2 * F.count_if(F.col("verdict") == verdict) > F.count("*"), verdict
        )

    keywords = F.lit(list(suspect_words)).cast("array<string>")
    keyword_verdict = F.when(
        F.arrays_overlap(F.split("host", "[^a-z]+"), keywords), BLOCK
    )
    verdict = F.coalesce(
        keyword_verdict, verdict_if_majority(BLOCK), verdict_if_majority(ALLOW)
    )
    return (
        pages_with_rules.where(F.col("host") != "")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
    )
