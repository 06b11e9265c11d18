"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group exact duplicates and keep one representative per group.
2. A single count-vector R-tree can't cover a corpus, so assign the representatives to blocks without
   losing any similar pair (:mod:`prefix_blocks`), and the blocks to tiles of bounded weight.
3. In each tile, find candidate pairs with the R-tree (:mod:`count_tree`) and verify them. Each task
   emits only link counts and a spanning forest (:mod:`tiled_join`).
4. Compute the connected components of the forests to get the groups.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import or_empty, struct_array, make_text_udf
from tickloom.llm.prefix_blocks import build_prefix_blocks, shingle_sets
from tickloom.llm.tiled_join import TILE_WEIGHT, TiledJoin, set_weight, with_component
from tickloom.plans.rows import broadcast_if_small, join_summary
from tickloom.sources.files import materialize

THRESHOLD, SHINGLE_WORDS = 0.75, 5

_EXACT_DUPLICATE_KEYS = ["key", "check", "n_shingles"]


def find_similar_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    count_links: bool = False,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Group documents by the Jaccard similarity of their ``width``-word shingle sets.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``width`` words
    forms a single shingle. For each row, returns ``doc_id``, ``n_shingles`` and ``component_id``
    (the minimum id in its connected component). ``count_links`` adds ``n_links``, the number of
    other rows linked to it, which takes time quadratic in the number of distinct texts in a group.

    Documents are linked when their similarity is at least ``threshold`` (inclusive). Rows with a
    null id, null text or no words are never linked. Repeated rows count as duplicates, and rows
    that contain words and share an id belong to the same component. Text is never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), or_empty().alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("text"))
    set_summaries = texts.select(
        "id", "key", _shingle_set_summary(width).alias("set")
    ).select("id", "key", "set.*")
    set_summaries = materialize(set_summaries, "sets")

    is_linkable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    exact_groups = set_summaries.where(is_linkable).groupBy(*_EXACT_DUPLICATE_KEYS)
    exact_groups = exact_groups.agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    total_shingles = set_summaries.agg(F.sum("n_shingles")).first()[0] or 0
    block_members = materialize(
        build_prefix_blocks(texts, threshold_ratio, width, total_shingles)
        .join(exact_groups, "key")
        .select(
            "anchor",
            "leads",
            "id",
            "key",
            "copies",
            set_weight("n_shingles").alias("weight"),
        ),
        "members",
    )

    tiled_join = TiledJoin(texts, threshold_ratio, width, tile_weight, count_links)
    forests = tiled_join.forests(block_members)
    groups = with_component(exact_groups, forests)
    component = F.when(is_linkable, F.col("component"))
    output_columns = ["n_shingles", F.coalesce(component, "id").alias("component_id")]
    if count_links:
        link_counts = forests.groupBy("key").agg(F.sum("links").alias("links"))
        groups = groups.join(link_counts, "key", "left")
        n_links = F.zeroifnull("links") + F.col("copies") - 1
        output_columns.append(
            F.when(is_linkable, n_links).otherwise(0).alias("n_links")
        )
    else:
        groups = groups.where(
            (F.col("copies") > 1) | (F.col("component") != F.col("id"))
        )
    joined = join_summary(
        set_summaries, groups.drop("id"), _EXACT_DUPLICATE_KEYS, "left"
    )
    return joined.select(F.col("id").alias("doc_id"), *output_columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_similar_groups`.

    Ties are broken by longest text. Rows with a null id are always kept. All columns are preserved.
    """
    grouped_by_id = (
        find_similar_groups(docs, threshold, width)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    is_representative = F.every(F.col("doc_id") == F.col("component_id")).alias("leads")
    id_stats = grouped_by_id.agg(is_representative, F.count("*").alias("rows"))
    duplicate_ids = materialize(
        id_stats.where(~F.col("leads") | (F.col("rows") > 1)), "contested"
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("doc"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if not (tied_ids := duplicate_ids.where("leads")).isEmpty():
        longest_doc = F.max_by(
            "doc", F.struct(F.length("doc.text"), F.xxhash64("doc.text"))
        )
        deduplicated = deduplicated.union(
            keyed_docs.join(tied_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(longest_doc)
        )
    return deduplicated.select("doc.*")


def _shingle_set_summary(width: int) -> Column:
    """Return the shingle set's size and a checksum that guards against text hash collisions."""

    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        checksums = sets.reduce(np.add, sets.values).view(np.int64)
        return struct_array(check=checksums, n_shingles=sets.sizes())

    return make_text_udf(summarize_sets, "check long, n_shingles long")("text")
