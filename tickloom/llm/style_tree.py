"""Extract the main text of web pages with a site style tree.

The method follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining"
(2003). The pages of a host are merged into one tree, where elements with the same path of tags and
names share a node. Boilerplate repeats across a site while content varies, so a node's importance
is the entropy of its texts and child layouts across pages.

Rotating adverts and reader comments also vary, so text that the markup identifies as boilerplate
gets zero weight. So does link text, except in a title.

Node ids are hashes of the host and path, and the merge is an aggregation by node, so no task needs
to hold an entire site in memory.
"""

from collections import Counter
from collections.abc import Container, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm.article import extract_article_text
from tickloom.llm.columns import (
    Batches,
    chunk_batches,
    map_batches,
    or_empty,
    row_key,
    make_text_udf,
)
from tickloom.llm.dom import HEADING_TAGS, PROSE_TAGS, Block, Element, parse_html
from tickloom.llm.urls import url_host
from tickloom.plans.rows import join_summary
from tickloom.sources.files import materialize

MIN_IMPORTANCE = 0.25

# Above this many noisy nodes, look them up with a join instead of a broadcast.
MAX_BROADCAST_NODES = 2_000_000

# Pseudo-count of pages added to each node, so a few similar pages do not mark it as noise.
_SMOOTHING_PAGES = 1
# A node's content weight, relative to its layout, decays by this factor per distinct layout.
_ATTENUATION, _LEAST_CONTENT_WEIGHT = 0.9, 0.8
# Subtrees with more than this share of a site's varying content are kept despite any boilerplate.
_ESSENTIAL_SHARE = 0.5
# Siblings with these tags share a node. Other siblings are distinguished by position.
_REPEATABLE_TAGS = PROSE_TAGS - {"ul", "ol", "table", "tr", "td"} | {"article"}


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, one block per line.

    Subtrees scoring at most ``min_importance`` times their site's importance are pruned. The text
    comes from the remaining article markup, falling back to the paragraphs that follow the title.

    Null or empty pages produce empty text. Pages without a host are grouped into one site. Sites
    with a single page or only duplicates have nothing to compare, so only marked boilerplate and
    links are removed. Long pages are not truncated. Every row produces a result, including
    duplicates and rows with null ids. Other columns are ignored. Empty input produces empty output.
    """
    pages = pages.select("page_id", "url", "html")
    tree = site_style_tree(pages)
    is_low_importance = F.col("importance") <= min_importance * F.col("site_importance")
    noisy_nodes = materialize(
        tree.where(is_low_importance & ~F.col("essential")).select("node"), "noise"
    )
    if noisy_nodes.count() <= max_broadcast_nodes:
        broadcast_nodes = pages.sparkSession.sparkContext.broadcast(
            np.sort(noisy_nodes.toArrow()["node"])
        )

        def extract_texts(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
            pairs = zip(htmls.to_pylist(), hosts.to_pylist())
            noisy = _SortedNodeSet(broadcast_nodes.value)
            return pa.array(
                [_extract_page_text(*pair, noisy) for pair in pairs], pa.string()
            )

        text = make_text_udf(extract_texts, "string")("html", url_host())
    else:
        pages = _with_noisy_nodes(pages, noisy_nodes)
        text = make_text_udf(_extract_text_batch, "string")("html", url_host(), "noisy")
    return pages.select("page_id", "url", text.alias("text"))


def site_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per ``node`` whose subtree contains text, with its ``site``, ``importance``
    (0 to 1), ``site_importance`` and ``essential`` flag."""
    schema = "lineage array<long>, is_layout boolean, form long, uses long, chars long, own long"
    sum_exprs = [F.sum(name).alias(name) for name in ("uses", "chars", "own")]
    variants = (
        map_batches(
            pages.select(or_empty("html").alias("html"), url_host()),
            _extract_node_variants,
            schema,
        )
        .groupBy("lineage", "is_layout", "form")
        .agg(*sum_exprs)
    )

    def normalised_entropy(is_layout: bool, weight_col: str) -> Column:
        """Return the weighted entropy of a node's layouts or texts, normalised by its maximum."""
        is_selected = F.col("is_layout") == is_layout
        counts = F.when(is_selected, F.col("uses"))
        weights = F.when(is_selected, F.col(weight_col))
        mean_log_count = F.try_divide(F.sum(weights * F.log(counts)), F.sum(weights))
        return 1 - mean_log_count / F.log(F.sum(counts) + _SMOOTHING_PAGES)

    nodes = variants.groupBy("lineage").agg(
        normalised_entropy(True, "uses").alias("presentation"),
        F.count_if("is_layout").alias("layouts"),
        (normalised_entropy(False, "own") * F.sum("own")).alias("content"),
        F.sum("chars").alias("chars"),
        F.sum("own").alias("own"),
    )
    is_subtree_root = F.col("node") == F.element_at("lineage", -1)
    content = F.coalesce(F.sum("content"), F.lit(0.0))
    weight = F.pow(_ATTENUATION, F.max(F.when(is_subtree_root, F.col("layouts"))))
    weight = F.greatest(weight, F.lit(_LEAST_CONTENT_WEIGHT))
    presentation = F.max(F.when(is_subtree_root, F.col("presentation"))) * F.sum("own")
    importance = F.try_divide(
        weight * content + (1 - weight) * presentation, F.sum("chars")
    )
    subtrees = materialize(
        nodes.withColumn("node", F.explode("lineage"))
        .groupBy(F.col("lineage")[0].alias("site"), "node")
        .agg(
            importance.alias("importance"),
            content.alias("content"),
            F.sum("own").alias("own"),
        )
        .dropna(subset="importance"),
        "style_tree",
    )
    sites = subtrees.where(F.col("node") == F.col("site")).select(
        "site",
        F.col("content").alias("site_content"),
        F.zeroifnull(F.try_divide("content", "own")).alias("site_importance"),
    )
    is_essential = F.col("content") > _ESSENTIAL_SHARE * F.col("site_content")
    return subtrees.join(sites, "site").select(
        "site", "node", "importance", "site_importance", is_essential.alias("essential")
    )


class _ElementContext(NamedTuple):
    """An element, its node path from the site root, and its boilerplate and article flags."""

    element: Element
    lineage: tuple[int, ...]
    in_furniture: bool = False
    in_article: bool = False


class _ParsedPage:
    """A parsed page that maps its elements to nodes in the site style tree."""

    def __init__(self, html: str, host: str):
        self.root = _ElementContext(parse_html(html), (_hash(host),))

    def places(self) -> Iterator[_ElementContext]:
        stack = [self.root]
        while stack:
            yield (context := stack.pop())
            stack += self.children(context)

    def children(self, parent: _ElementContext) -> Iterator[_ElementContext]:
        """Yield child contexts. Plain prose and elements in boilerplate share the parent's node."""
        label_counts = Counter()
        for child in parent.element.inner():
            if parent.in_furniture or _is_plain_prose(child):
                yield _ElementContext(child, *parent[1:])
                continue
            # In HTML, nested articles represent comments and related content.
            is_marked = child.furniture or parent.in_article and child.tag == "article"
            is_boilerplate = is_marked and not self._frames_content(child, parent)
            label = (child.tag, child.names, is_boilerplate)
            label_counts[label] += child.tag not in _REPEATABLE_TAGS
            lineage = (
                *parent.lineage,
                _hash(f"{label}{label_counts[label]}", parent.lineage[-1]),
            )
            yield _ElementContext(
                child,
                lineage,
                is_boilerplate,
                parent.in_article or child.tag == "article",
            )

    def prune(self, context: _ElementContext, noisy: Container[int]) -> None:
        """Remove noisy subtrees in place, along with any that are left with only subheadings."""
        has_empty_child = False
        for child in list(self.children(context)):
            if child.lineage is context.lineage:
                continue
            if child.lineage[-1] in noisy:
                child.element.children = []
            else:
                self.prune(child, noisy)
            has_empty_child |= not child.element.children
        remaining = [
            c for c in context.element.children if type(c) is Block or c.children
        ]
        only_subheadings = has_empty_child and all(
            type(c) is Element and c.tag in HEADING_TAGS - {"h1"} for c in remaining
        )
        context.element.children = [] if only_subheadings else remaining

    def _frames_content(self, element: Element, parent: _ElementContext) -> bool:
        """Check whether an element marked as boilerplate wraps the title or the main content."""
        if element.tag in ("nav", "aside", "footer") or not element.holds("h1", "main"):
            return False
        page = self.root.element
        if (
            element.holds("main")
            or 2 * element.unlinked_chars() > page.unlinked_chars()
        ):
            return True
        *_, last_title = (
            descendant for descendant in page.elements() if descendant.tag == "h1"
        )
        is_site_header = parent is self.root or element.holds("nav")
        return last_title in element.elements() and (
            parent.in_article or not is_site_header
        )


class _SortedNodeSet(NamedTuple):
    nodes: np.ndarray

    def __contains__(self, node: int) -> bool:
        index = self.nodes.searchsorted(node)
        return index < len(self.nodes) and self.nodes[index] == node


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _is_plain_prose(element: Element) -> bool:
    """Check whether an element is an unnamed paragraph, excluding link-only lists and tables."""
    if element.names or element.tag not in PROSE_TAGS or not element.is_paragraph():
        return False
    return element.tag not in ("ul", "ol", "table") or element.unlinked_chars() > 0


def _extract_node_variants(batches: Batches) -> Batches:
    """Yield each node's layouts and texts with occurrence, character and content character counts."""
    for chunk in chunk_batches(batches, "html"):
        counts, total_chars, content_chars = Counter(), Counter(), Counter()
        for html, host in zip(
            *(column.to_pylist() for column in chunk.columns), strict=True
        ):
            seen_lineages = set()
            for element, lineage, in_boilerplate, _ in _ParsedPage(html, host).places():
                layout = []
                for child in element.children:
                    if type(child) is Element:
                        layout.append(child.tag)
                        continue
                    variant = (
                        lineage,
                        False,
                        0 if in_boilerplate else _hash(child.text),
                    )
                    counts[variant] += 1
                    total_chars[variant] += len(child.text)
                    if not in_boilerplate:
                        content_chars[variant] += (
                            len(child.text) if element.tag == "h1" else child.unlinked
                        )
                if lineage not in seen_lineages:
                    seen_lineages.add(lineage)
                    counts[lineage, True, _hash(" ".join(layout))] += 1
        totals = (
            [counter[variant] for variant in counts]
            for counter in (counts, total_chars, content_chars)
        )
        column_names = ["lineage", "is_layout", "form", "uses", "chars", "own"]
        yield pa.record_batch(
            list(map(pa.array, [*zip(*counts, strict=True), *totals])), column_names
        )


def _extract_page_text(html: str, host: str, noisy: Container[int]) -> str:
    page = _ParsedPage(html, host)
    page.prune(page.root, noisy)
    return extract_article_text(page.root.element)


def _with_noisy_nodes(pages: DataFrame, noisy_nodes: DataFrame) -> DataFrame:
    """Add a ``noisy`` column listing the noisy node ids in each page."""

    def extract_node_ids(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        pairs = zip(htmls.to_pylist(), hosts.to_pylist())
        node_ids = [
            list({context.lineage[-1] for context in _ParsedPage(*pair).places()})
            for pair in pairs
        ]
        return pa.array(node_ids, pa.list_(pa.int64()))

    pages = pages.withColumn("row", row_key("page_id", "url", "html"))
    node = F.explode_outer(
        make_text_udf(extract_node_ids, "array<long>")("html", url_host())
    )
    matched_nodes = pages.select("row", node.alias("node")).join(
        noisy_nodes, "node", "left_semi"
    )
    noisy = matched_nodes.groupBy("row").agg(F.collect_set("node").alias("noisy"))
    return join_summary(pages, noisy, ["row"], "left")


def _extract_text_batch(htmls: pa.Array, hosts: pa.Array, noisy: pa.Array) -> pa.Array:
    rows = zip(htmls.to_pylist(), hosts.to_pylist(), noisy.to_pylist())
    texts = [
        _extract_page_text(html, host, set(node_ids or ()))
        for html, host, node_ids in rows
    ]
    return pa.array(texts, pa.string())
