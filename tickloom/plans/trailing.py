"""Per-row sums over a trailing time window, with handling for skewed keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND, floor_div
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.running import with_running_aggregates
from tickloom.plans.sliding import BLOCK, SlidingBlocks
from tickloom.sources.files import materialize

# A block is skewed if it exceeds the average row count per core, clamped to these bounds.
MIN_CROWD, MAX_CROWD = 100_000, 5_000_000
# Above this many skewed keys, all keys use the slower fallback path.
MAX_LISTED_KEYS = 1_000

_AT = "_at"
_MIN_BLOCK = 30 * MICROS_PER_SECOND


class TrailingSum(NamedTuple):
    """Sum of an integer over the microsecond offsets ``start`` to ``end``, both at most 0."""

    value: Column
    start: int
    end: int


def with_trailing_sums(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add the named trailing sums relative to each row's ``ts``, partitioned by ``keys``.

    This normally takes one shuffle into short time blocks. Rows are first counted per block, and
    keys with a skewed block, caused by heavy duplication or a dense burst, use a slower fallback
    that never sends a whole block to one task.
    """
    lookback = -min(spec.start for spec in sums.values())
    blocks = SlidingBlocks(keys, _AT, max(3 * lookback, _MIN_BLOCK), lookback)
    sum_cols = {name: blocks.sum(*spec) for name, spec in sums.items()}
    df = df.withColumn(_AT, F.unix_micros("ts"))
    is_skewed = _skewed_key_condition(df, blocks)
    if is_skewed is None:
        return blocks.apply(df, sum_cols).drop(_AT, BLOCK)
    skewed_df = df.where(is_skewed)
    return (
        blocks.apply(df.where(~is_skewed), sum_cols)
        .drop(BLOCK)
        .unionByName(
            skewed_df.join(_sums_per_timestamp(skewed_df, keys, sums), [*keys, _AT])
        )
        .drop(_AT)
    )


def _skewed_key_condition(df: DataFrame, blocks: SlidingBlocks) -> Column | None:
    """Return a predicate matching at least the keys with a skewed block, or None if none exist."""
    block_counts = df.groupBy(*blocks.keys, floor_div(F.col(_AT), blocks.width)).count()
    max_count, total_count = (
        block_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    rows_per_core = total_count / df.sparkSession.sparkContext.defaultParallelism
    threshold = min(max(rows_per_core, MIN_CROWD), MAX_CROWD)
    if max_count <= threshold:
        return None
    key_hash = F.xxhash64(*blocks.keys)
    skewed_keys = (
        block_counts.where(F.col("count") > threshold)
        .select(key_hash)
        .distinct()
        .take(MAX_LISTED_KEYS + 1)
    )
    return (
        key_hash.isin([row[0] for row in skewed_keys])
        if len(skewed_keys) <= MAX_LISTED_KEYS
        else F.lit(True)
    )


def _sums_per_timestamp(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums per key and timestamp as running totals of deltas.

    Each value is added when it enters its window and subtracted when it leaves.
    """

    def compute_delta(spec: TrailingSum, offset: int) -> Column:
        sign = (offset == -spec.end) - (offset == 1 - spec.start)
        return spec.value.cast("long") * sign

    offsets = (
        {0}
        | {-spec.end for spec in sums.values()}
        | {1 - spec.start for spec in sums.values()}
    )
    events = [
        F.struct(
            (F.col(_AT) + offset).alias(_AT),
            F.lit(offset == 0).alias("has_row"),
            *[compute_delta(spec, offset).alias(name) for name, spec in sums.items()],
        )
        for offset in sorted(offsets)
    ]
    deltas = (
        df.select(*keys, F.inline(F.array(*events)))
        .groupBy(*keys, _AT)
        .agg(
            F.some("has_row").alias("has_row"),
            *[F.sum(name).alias(name) for name in sums],
        )
    )
    deltas = with_even_blocks(materialize(deltas, "changes"), "block", F.col(_AT))
    totals = with_running_aggregates(
        deltas, keys, [_AT], F.col("block"), {c: F.col(c) for c in sums}
    )
    return totals.where("has_row").select(*keys, _AT, *sums)
