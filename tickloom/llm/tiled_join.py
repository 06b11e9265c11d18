"""Run a similarity join over blocks of texts with the count-vector R-tree, in size-bounded tiles.

Small blocks are pooled into one tile. Large blocks are split into partitions, and each pair of
partitions forms a tile unless both are ``passive``. Passive members do not need to be compared
with each other.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.stats import sum_if
from tickloom.llm.arrays import Lists
from tickloom.llm.count_tree import (
    CountTree,
    IntersectionCounter,
    meets_jaccard_threshold,
)
from tickloom.llm.prefix_blocks import shingle_sets
from tickloom.plans.components import smallest_connected
from tickloom.plans.rows import prefilter_by_keys, join_summary
from tickloom.sources.files import materialize

# Target partition size in shingles, including an overhead of _SET_WEIGHT per set.
TILE_WEIGHT = 2**18
_SET_WEIGHT = 256
# Target weight of a pool of small blocks, or of a hub, as a fraction of a partition.
_POOL_SHARE = 0.25
_MIN_HUB_SETS = 4
# With this many partitions or more, pre-clustering a block is cheaper than comparing all pairs.
_CROWDED_PARTS = 8

_FOREST_SCHEMA = "id long, key long, root long, links long"


def set_weight(shingle_count_col: str) -> Column:
    """Return a set's weight in a tile: its shingle count plus a fixed overhead."""
    return F.col(shingle_count_col) + _SET_WEIGHT


def with_component(df: DataFrame, forests: DataFrame) -> DataFrame:
    """Add a ``component`` column with the smallest id connected to each ``id`` in ``forests``."""
    components = smallest_connected(forests.select("id", "root")).toDF(
        "id", "component"
    )
    return df.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


@dataclass(frozen=True)
class TiledJoin:
    """A similarity join within blocks. ``texts`` maps each member's ``key`` to its ``text``."""

    texts: DataFrame
    threshold: Fraction
    width: int
    tile_weight: int
    count_links: bool

    def forests(self, members: DataFrame) -> DataFrame:
        """Return the ``id``, ``key`` and spanning tree ``root`` of each matched member per tile.

        With ``count_links``, a member's ``links`` sum to its number of matches, including copies.
        """
        members = members.withColumn(
            "passive", ~F.col("leads") & F.lit(not self.count_links)
        )
        blocks = self._blocks(members)
        skewed_blocks = blocks.where(F.col("active_parts") >= _CROWDED_PARTS)
        if self.count_links or skewed_blocks.isEmpty():
            return self._compared(members, blocks)
        skewed_members = self._around_hubs(members, skewed_blocks)
        hub_forests = self._compared(skewed_members, self._blocks(skewed_members))
        members = _mark_heaviest_component_passive(members, hub_forests)
        return hub_forests.union(self._compared(members, self._blocks(members)))

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Return the blocks that have at least one candidate pair, with their partition counts."""

        def count_partitions(condition: Column) -> Column:
            by_weight = F.ceil(sum_if(condition, "weight") / self.tile_weight)
            return F.least(by_weight, F.count_if(condition))

        blocks = members.groupBy("anchor").agg(
            count_partitions(~F.col("passive")).alias("active_parts"),
            count_partitions(F.col("passive")).alias("passive_parts"),
            (F.sum("weight") / (self.tile_weight * _POOL_SHARE)).alias("pools"),
            F.count("*").alias("sets"),
        )
        return materialize(blocks.where("sets > 1 AND active_parts > 0"), "blocks")

    def _around_hubs(self, members: DataFrame, skewed_blocks: DataFrame) -> DataFrame:
        """Assign each member to its largest skewed block and sample a few as active hubs.

        Comparing every member with the hubs connects most of a near-duplicate group in linear time.
        """
        sample_interval = F.ceil(F.least("pools", F.col("sets") / _MIN_HUB_SETS)).alias(
            "one_in"
        )
        largest_block = F.max(F.struct(sample_interval, "anchor")).alias("block")
        deduplicated = (
            members.join(skewed_blocks, "anchor")
            .groupBy("id", "key", "copies", "weight")
            .agg(largest_block)
        )
        is_passive = F.pmod("key", "block.one_in") != 0
        return deduplicated.select(
            "*", "block.anchor", is_passive.alias("passive")
        ).drop("block")

    def _tiles(self, members: DataFrame, blocks: DataFrame) -> DataFrame:
        """Join members to their texts and return one row per member and assigned tile."""
        is_small = F.col("pools") <= 1
        is_passive = F.col("passive")
        num_active = F.col("active_parts")
        num_pools = int(blocks.where(is_small).agg(F.sum("pools")).first()[0] or 0) + 1
        key_hash = F.xxhash64("key")
        partition_id = F.when(
            is_passive, num_active + F.pmod(key_hash, "passive_parts")
        ).otherwise(F.pmod(key_hash, num_active))
        num_tiles = num_active + F.when(is_passive, 0).otherwise(F.col("passive_parts"))
        # Anchors are non-negative, so negative pool ids cannot collide with block ids.
        pool_id = -1 - F.pmod(F.xxhash64("anchor"), F.lit(num_pools))
        assignment = F.struct(
            F.when(is_small, pool_id).otherwise(F.col("anchor")).alias("block"),
            F.when(is_small, 0).otherwise(partition_id).alias("part"),
            F.when(is_small, 1).otherwise(num_tiles).alias("partners"),
        )
        assignments = members.join(blocks, "anchor").groupBy("key", "id", "copies")
        assignments = materialize(
            assignments.agg(F.collect_set(assignment).alias("places")), "placed"
        )
        return (
            prefilter_by_keys(
                self.texts.select("key", "text"),
                F.col("key"),
                assignments.select("key"),
            )
            .dropDuplicates(["key"])
            .join(assignments, "key")
            .select("*", F.col("places.block").alias("blocks"), F.inline("places"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
            .select(
                "block",
                F.least("part", "other").alias("low"),
                F.greatest("part", "other").alias("high"),
                (F.col("part") <= F.col("other")).alias("indexed"),
                (F.col("part") >= F.col("other")).alias("asking"),
                F.filter("blocks", lambda block: block < F.col("block")).alias(
                    "earlier"
                ),
                "id",
                "key",
                "copies",
                "text",
            )
        )

    def _compared(self, members: DataFrame, blocks: DataFrame) -> DataFrame:
        settings = self.threshold, self.width, self.count_links

        def join_tile(table: pa.Table) -> pa.Table:
            (tile,) = table.sort_by("id").combine_chunks().to_batches()
            return _build_spanning_forest(tile, *_find_similar_pairs(tile, *settings))

        tiles = self._tiles(members, blocks).groupBy("block", "low", "high")
        return materialize(tiles.applyInArrow(join_tile, _FOREST_SCHEMA), "forests")


def _mark_heaviest_component_passive(
    members: DataFrame, forests: DataFrame
) -> DataFrame:
    """Replace a block's passive members with its heaviest component if that has a greater weight."""
    members = materialize(with_component(members, forests), "members")
    weights = members.groupBy("anchor", "component").agg(
        F.sum("weight").alias("weight"),
        sum_if(F.col("passive"), "weight").alias("spared"),
    )
    heaviest = F.max(F.struct("weight", "component"))
    passive_component = F.when(
        heaviest["weight"] > F.sum("spared"), heaviest["component"]
    ).alias("chosen")
    members = join_summary(
        members, weights.groupBy("anchor").agg(passive_component), ["anchor"]
    )
    return members.withColumn(
        "passive", F.coalesce(F.expr("component = chosen"), "passive")
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: Fraction, width: int, deduplicate: bool
) -> np.ndarray:
    """Return verified R-tree pairs. With ``deduplicate``, emit each only in its first block."""
    is_indexed, is_probe = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("indexed", "asking")
    )
    sets = shingle_sets(tile["text"], width)
    tree = CountTree(sets, np.flatnonzero(is_indexed))
    candidates = [np.empty((2, 0), np.int64)]
    for left, right in tree.candidates(np.flatnonzero(is_probe), threshold):
        candidates.append(
            np.stack([left, right])[:, (left < right) | ~is_indexed[left]]
        )
    pairs = np.hstack(candidates)
    if deduplicate:
        earlier_blocks = Lists(
            tile["earlier"].flatten().to_numpy(), tile["earlier"].offsets.to_numpy()
        )
        pairs = pairs[:, IntersectionCounter(earlier_blocks)(*pairs) == 0]
    return pairs[
        :,
        meets_jaccard_threshold(
            IntersectionCounter(sets)(*pairs),
            sets.sizes()[pairs].sum(axis=0),
            threshold,
        ),
    ]


def _build_spanning_forest(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    roots = tile["id"].take(_find_component_roots(left, right, len(tile)))
    forest = pa.table(
        {"id": tile["id"], "key": tile["key"], "root": roots, "links": link_counts}
    )
    return forest.filter(link_counts > 0)


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
