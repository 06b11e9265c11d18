"""Detect groups of symbols whose large cancellations repeatedly occur in the same time windows.

Links are found by an exact set-similarity join with prefix, length and position filters (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Two linked symbols must
share one of their rarer windows, so a market-wide burst of cancellations does not generate pairs.
Symbols that differ only in windows unique to them are deduplicated before the join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, floor_div, period_index
from tickloom.operators.filters import is_type
from tickloom.plans.components import smallest_connected
from tickloom.plans.rows import join_summary
from tickloom.plans.running import with_row_number
from tickloom.schemas import CANCEL, LARGE_SIZE
from tickloom.session import SHUFFLE_PARTITIONS
from tickloom.sources.files import materialize

# Windows with more patterns than this are split into tiles to spread the self-join across tasks.
PATTERNS_PER_TILE = 1000

_WORD_BITS = 64


def find_coordinated_groups(
    ticks: DataFrame, window_sec: int, min_overlap: int, min_jaccard_pct: int
) -> DataFrame:
    """Return the link count and connected component of each symbol with a large CANCEL.

    A window is marked for a symbol if it contains one of that symbol's large CANCELs. Two symbols
    are linked if they share at least ``min_overlap`` marked windows and the Jaccard similarity of
    their marked windows is at least ``min_jaccard_pct`` percent.
    """

    def meets_thresholds(overlap: Column, other_size: Column) -> Column:
        union_size = F.col("marked_windows") + other_size - overlap
        return (overlap >= min_overlap) & (
            overlap * 100 >= union_size * min_jaccard_pct
        )

    large_cancels = ticks.where(is_type(CANCEL) & (F.col("size") >= LARGE_SIZE))
    symbol_windows = large_cancels.select(
        "symbol", period_index("ts", window_sec).alias("window")
    ).distinct()
    symbol_windows = materialize(symbol_windows, "marks")
    window_frequencies = symbol_windows.groupBy("window").agg(
        F.count("*").alias("crowd")
    )
    symbol_windows = join_summary(symbol_windows, window_frequencies, ["window"])
    symbols = materialize(_group_identical_patterns(symbol_windows), "patterns")

    representatives = symbols.where(F.col("symbol") == F.col("pattern"))
    pattern_windows = (
        symbol_windows.where(F.col("crowd") > 1)
        .join(representatives, "symbol")
        .drop("symbol")
    )
    links = materialize(_find_linked_pairs(pattern_windows, meets_thresholds), "links")

    endpoints = F.stack(F.lit(2), "pattern", "other_twins", "other", "twins").alias(
        "pattern", "linked"
    )
    inter_pattern_counts = (
        links.select(endpoints).groupBy("pattern").agg(F.sum("linked").alias("linked"))
    )
    components = smallest_connected(links.select("pattern", "other")).toDF(
        "pattern", "root"
    )
    intra_pattern_count = F.when(
        meets_thresholds(F.col("common_windows"), F.col("marked_windows")),
        F.col("twins") - 1,
    )
    link_count = F.zeroifnull("linked") + F.zeroifnull(intra_pattern_count)
    group_symbol = F.when(link_count > 0, F.coalesce("root", "pattern")).otherwise(
        F.col("symbol")
    )
    members = join_summary(
        symbols,
        inter_pattern_counts.join(components, "pattern", "left"),
        ["pattern"],
        "left",
    )
    members = members.select(
        "symbol",
        "marked_windows",
        link_count.alias("links"),
        group_symbol.alias("group_symbol"),
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return join_summary(members, group_sizes, ["group_symbol"]).select(
        *members.columns, "group_size"
    )


def _group_identical_patterns(symbol_windows: DataFrame) -> DataFrame:
    """Group equivalent symbols, adding the smallest as ``pattern`` and their count as ``twins``.

    Equivalent symbols have the same window count and the same set of common windows (those marked
    for multiple symbols). They therefore have the same links and need no pairwise comparison.
    Equal sets are identified by their size and a 192-bit fingerprint.
    """
    is_common = F.col("crowd") > 1
    hashes = [
        F.when(is_common, F.xxhash64(F.lit(salt), "window")).otherwise(0)
        for salt in range(3)
    ]
    symbols = symbol_windows.groupBy("symbol").agg(
        F.count("*").alias("marked_windows"),
        F.count_if(is_common).alias("common_windows"),
        F.struct(*map(F.bit_xor, hashes)).alias("fingerprint"),
    )
    pattern_keys = ["marked_windows", "common_windows", "fingerprint"]
    patterns = symbols.groupBy(*pattern_keys).agg(
        F.min("symbol").alias("pattern"), F.count("*").alias("twins")
    )
    return join_summary(symbols, patterns, pattern_keys).drop("fingerprint")


def _find_linked_pairs(
    pattern_windows: DataFrame, meets_thresholds: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each pair of patterns that meets the similarity thresholds, exactly once."""
    size = F.col("marked_windows")
    other_size = F.col("other_windows")

    # With each pattern's windows sorted rarest first, ``rest`` is the suffix length including the
    # current window: an upper bound on a pair's overlap if this is its first shared window.
    block = F.struct("crowd", floor_div(F.col("window"), DAY))
    ranked = with_row_number(
        pattern_windows, ["pattern"], ["crowd", "window"], block, "rank"
    )
    ranked = ranked.withColumn("rest", F.col("common_windows") - F.col("rank") + 1)
    suffix_length = F.col("rest")
    prefix_cols = ["window", "pattern", "marked_windows", "twins", "rest"]
    prefixes = materialize(
        ranked.where(meets_thresholds(suffix_length, suffix_length)).select(
            *prefix_cols
        ),
        "prefixes",
    )
    bucket_counts = prefixes.groupBy("window").agg(
        F.ceil(F.count("*") / PATTERNS_PER_TILE).alias("parts")
    )
    prefixes = join_summary(prefixes, bucket_counts, ["window"])

    tile_keys = ["window", "larger_part", "smaller_part"]
    num_partitions = int(pattern_windows.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def replicate_to_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        df = df.withColumn(hash_col, F.pmod(F.xxhash64("pattern"), "parts"))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        return df.select(*tile_keys, *prefix_cols[1:]).repartition(
            num_partitions, *tile_keys
        )

    larger_patterns = replicate_to_tiles(prefixes, "larger_part", "smaller_part")
    smaller_patterns = replicate_to_tiles(
        prefixes.where(meets_thresholds(suffix_length, size)),
        "smaller_part",
        "larger_part",
    )
    smaller_patterns = smaller_patterns.toDF(
        *tile_keys, "other", "other_windows", "other_twins", "other_rest"
    )
    is_larger = (size > other_size) | (
        (size == other_size) & (F.col("pattern") > F.col("other"))
    )
    pair_cols = [
        "pattern",
        "other",
        "marked_windows",
        "other_windows",
        "twins",
        "other_twins",
    ]
    candidates = (
        larger_patterns.join(smaller_patterns, tile_keys)
        .where(is_larger & meets_thresholds(F.least("rest", "other_rest"), other_size))
        .select(*pair_cols)
        .distinct()
    )

    bit_mask = F.expr(f"shiftleft(1L, cast(pmod(window, {_WORD_BITS}) as int))")
    bitmaps = pattern_windows.groupBy(
        "pattern", floor_div(F.col("window"), _WORD_BITS).alias("word")
    ).agg(F.bit_or(bit_mask).alias("bits"))
    return (
        candidates.join(bitmaps, "pattern")
        .join(bitmaps.toDF("other", "word", "other_bits"), ["other", "word"])
        .groupBy(*pair_cols)
        .agg(
            F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))).alias(
                "shared"
            )
        )
        .where(meets_thresholds(F.col("shared"), other_size))
    )
