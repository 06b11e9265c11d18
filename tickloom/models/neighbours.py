"""Approximate nearest-neighbour search over symbols' price moves, without comparing all pairs.

Symbols are sorted by several random-hyperplane LSH signatures, and each is compared with those
nearby in each sort order (Charikar, 2002). NN-Descent then refines this initial k-NN graph by
checking neighbours of neighbours (Dong et al., 2011) until the graph as a whole has nearly converged.
Each iteration does a bounded amount of work per symbol, and all reported similarities are exact.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div
from tickloom.operators.closes import consecutive_minute_closes
from tickloom.operators.filters import exclude_cancels
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.rows import explode_distinct, top_n_per_key
from tickloom.plans.running import with_row_number
from tickloom.sources.files import materialize

log = logging.getLogger(__name__)

_WORD_BITS = 64
_NUM_SORT_ORDERS = 16
_SIGNATURE_BITS = 16
_EXTRA_NEIGHBOURS = 25
_MIN_SEARCH_RADIUS = 5


def build_direction_vectors(ticks: DataFrame, min_moves: int) -> DataFrame:
    """Build bitmasks of the minutes each symbol rose (``up``) and fell (``down``), per ``word``."""
    bit = F.expr(f"shiftleft(1L, cast(pmod(minute, {_WORD_BITS}) as int))")
    is_up = F.col("close") > F.col("previous")
    bitmasks = (
        consecutive_minute_closes(exclude_cancels(ticks))
        .where(F.col("close") != F.col("previous"))
        .groupBy("symbol", floor_div(F.col("minute"), _WORD_BITS).alias("word"))
        .agg(
            F.bit_or(F.when(is_up, bit).otherwise(0)).alias("up"),
            F.bit_or(F.when(~is_up, bit).otherwise(0)).alias("down"),
        )
    )
    move_count = F.sum(F.bit_count("up") + F.bit_count("down")).alias("moves")
    active_symbols = (
        bitmasks.groupBy("symbol").agg(move_count).where(F.col("moves") >= min_moves)
    )
    return bitmasks.join(active_symbols, "symbol")


def find_nearest_symbols(
    vectors: DataFrame, k: int, min_progress: float = 0.01
) -> DataFrame:
    """Find each symbol's approximate ``k`` nearest neighbours by cosine similarity of direction.

    The search stops once an iteration replaces at most a ``min_progress`` fraction of the results.
    A neighbour is only ever replaced by a more similar one, which guarantees termination.
    """
    vectors = materialize(vectors, "directions")
    degree = k + _EXTRA_NEIGHBOURS
    graph = None
    candidates = _adjacent_pairs(vectors, max(k, _MIN_SEARCH_RADIUS))
    while True:
        graph = _refine_knn_graph(graph, candidates, vectors, degree)
        top_k = graph.where(F.col("place") <= k)
        new_count, total_count = top_k.agg(F.count_if("is_new"), F.count("*")).first()
        log.info("%d of %d neighbours are new", new_count, total_count)
        if new_count <= min_progress * total_count:
            return top_k.select("symbol", "neighbour", "similarity")
        candidates = _two_hop_pairs(graph, degree)


def _refine_knn_graph(
    graph: DataFrame | None, candidates: DataFrame, vectors: DataFrame, degree: int
) -> DataFrame:
    """Merge ``candidates`` into ``graph``, keeping each symbol's ``degree`` most similar edges."""
    candidates = (
        candidates.subtract(graph.select("symbol", "neighbour"))
        if graph
        else candidates.distinct()
    )
    vector_pairs = candidates.join(vectors, "symbol").join(
        _rename_as_neighbour(vectors), ["neighbour", "word"], "left"
    )
    edges = _cosine_similarities(vector_pairs).withColumn("is_new", F.lit(True))
    if graph:
        edges = edges.unionByName(
            graph.drop("place").withColumn("is_new", F.lit(False))
        )
    top_edges = top_n_per_key(
        edges, ["symbol"], degree, F.desc("similarity"), "is_new", _hash_tiebreaker()
    )
    return materialize(top_edges, "graph")


def _adjacent_pairs(vectors: DataFrame, radius: int) -> DataFrame:
    """Return pairs of symbols within ``radius`` positions of each other in any sort order."""

    def project(bit: int) -> Column:
        hyperplane = F.xxhash64("sort_order", F.lit(bit), "word")
        return F.sum(
            _dot(F.col("up"), F.col("down"), hyperplane, F.bitwise_not(hyperplane))
        )

    signature = sum(
        (project(bit) > 0).cast("long") * 2**bit for bit in range(_SIGNATURE_BITS)
    )
    signatures = materialize(
        vectors.withColumn("sort_order", explode_distinct(range(_NUM_SORT_ORDERS)))
        .groupBy("sort_order", "symbol")
        .agg(
            signature.alias("signature"),
            F.xxhash64("sort_order", "symbol").alias("lot"),
        ),
        "signatures",
    )
    signatures = with_even_blocks(signatures, "block", F.col("signature"), F.col("lot"))
    sort_keys = ["signature", "lot", "symbol"]
    ranked = with_row_number(
        signatures, ["sort_order"], sort_keys, F.col("block"), "place"
    )
    shifted = ranked.withColumn(
        "step", explode_distinct([n for n in range(-radius, radius + 1) if n])
    ).select(
        "sort_order",
        (F.col("place") + F.col("step")).alias("place"),
        F.col("symbol").alias("neighbour"),
    )
    return ranked.join(shifted, ["sort_order", "place"]).select("symbol", "neighbour")


def _two_hop_pairs(graph: DataFrame, degree: int) -> DataFrame:
    """Return pairs two hops apart via at least one new edge, treating edges as undirected."""
    edges = graph.select("symbol", "neighbour", "similarity", "is_new")
    reverse_edges = edges.toDF("neighbour", "symbol", "similarity", "is_new")
    reverse_edges = top_n_per_key(
        reverse_edges, ["symbol"], degree, F.desc("similarity"), _hash_tiebreaker()
    )
    all_edges = edges.unionByName(reverse_edges.drop("place"))
    edges = all_edges.groupBy("symbol", "neighbour").agg(F.some("is_new"))
    return (
        edges.toDF("via", "symbol", "first_new")
        .join(edges.toDF("via", "neighbour", "second_new"), "via")
        .where(F.col("symbol") != F.col("neighbour"))
        .where(F.col("first_new") | F.col("second_new"))
        .select("symbol", "neighbour")
    )


def _rename_as_neighbour(vectors: DataFrame) -> DataFrame:
    renames = {name: f"their_{name}" for name in ("up", "down", "moves")}
    return vectors.withColumnsRenamed({"symbol": "neighbour", **renames})


def _cosine_similarities(vector_pairs: DataFrame) -> DataFrame:
    dot = F.sum(
        _dot(F.col("up"), F.col("down"), F.col("their_up"), F.col("their_down"))
    )
    cosine = F.coalesce(dot / F.sqrt(F.max("moves") * F.max("their_moves")), F.lit(0.0))
    return vector_pairs.groupBy("symbol", "neighbour").agg(cosine.alias("similarity"))


def _dot(up: Column, down: Column, other_up: Column, other_down: Column) -> Column:
    same = up.bitwiseAND(other_up).bitwiseOR(down.bitwiseAND(other_down))
    opposite = up.bitwiseAND(other_down).bitwiseOR(down.bitwiseAND(other_up))
    return F.bit_count(same) - F.bit_count(opposite)


def _hash_tiebreaker() -> Column:
    """Break ties by hashing the pair, so identical symbols don't all pick the same neighbours."""
    return F.xxhash64("symbol", "neighbour")
