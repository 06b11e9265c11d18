"""Build and merge open/high/low/close/volume (OHLCV) candles.

Aggregations group by both symbol and time, so a hot symbol is spread over many tasks,
and all of them use partial aggregation before the shuffle.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    time_bucket,
)
from tickloom.operators.filters import exclude_cancels
from tickloom.plans.rows import conform_to_schema, explode_distinct
from tickloom.plans.sliding import SlidingBlocks
from tickloom.schemas import CANDLE, CANDLE_KEY, TICK_POSITION
from tickloom.sources.table import MergeSpec

CANDLE_FOLD = MergeSpec(
    {
        "open": "min_by(open, open_key)",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, close_key)",
        "volume": "sum(volume)",
        "tick_count": "sum(tick_count)",
        "open_key": "min(open_key)",
        "close_key": "max(close_key)",
    }
)

_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


class Order(StrEnum):
    """The sort order that determines a candle's first and last tick."""

    EVENT_TIME = "event_time"
    """By ``ts``, then ``id``. Late ticks are placed by their event time."""

    ARRIVAL = "arrival"
    """By ``id`` alone."""

    BATCH_EVENT_TIME = "batch_event_time"
    """By ``batch_id``, ``ts``, ``id``. A later batch keeps the open and replaces the close."""

    def position(self) -> Column:
        """Return the tick's sort key. A numeric key lets Spark aggregate without sorting."""
        if self is Order.ARRIVAL:
            return F.col("id")
        batch_cols = ["batch_id"] if self is Order.BATCH_EVENT_TIME else []
        return F.struct(*batch_cols, "ts", "id")

    def stored_position(self) -> Column:
        """Return the sort key as the ``TICK_POSITION`` struct stored in mergeable candles."""
        batch_id = F.col("batch_id") if self is Order.BATCH_EVENT_TIME else F.lit(0)
        micros = F.lit(_AFTER_ALL) if self is Order.ARRIVAL else F.unix_micros("ts")
        return F.struct(F.lit(0), batch_id, micros, "id").cast(TICK_POSITION)


def ohlcv(sort_key: Column, counted: Column | None = None) -> list[Column]:
    """Return OHLCV and tick count aggregates over ticks, optionally filtered by ``counted``."""

    def apply_filter(value: Column) -> Column:
        return value if counted is None else F.when(counted, value)

    price = apply_filter(F.col("price"))
    return [
        F.min_by(price, apply_filter(sort_key)).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, apply_filter(sort_key)).alias("close"),
        F.sum(apply_filter(F.col("size"))).alias("volume"),
        F.sum(apply_filter(F.lit(1))).alias("tick_count"),
    ]


def combined_ohlcv() -> list[Column]:
    """Return OHLCV and tick count aggregates over consecutive candles."""
    return [
        F.min_by("open", "ts_bucket").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts_bucket").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
    ]


def candle_key(interval_sec: int = 1) -> list[Column]:
    """Return the grouping key that assigns a tick to a candle."""
    return [time_bucket("ts", interval_sec).alias("ts_bucket"), F.col("symbol")]


def build_candles(
    ticks: DataFrame, ordering: Order = Order.EVENT_TIME, interval_sec: int = 1
) -> DataFrame:
    """Build mergeable candles from non-CANCEL ticks. Intervals without such ticks have no row."""
    sort_key = ordering.stored_position()
    return (
        exclude_cancels(ticks)
        .groupBy(*candle_key(interval_sec))
        .agg(
            *ohlcv(sort_key),
            F.min(sort_key).alias("open_key"),
            F.max(sort_key).alias("close_key"),
        )
    )


def drop_merge_columns(candles: DataFrame) -> DataFrame:
    """Drop the columns that are only needed for merging."""
    return conform_to_schema(candles, CANDLE)


def candles_by_event_time(ticks: DataFrame, interval_sec: int = 1) -> DataFrame:
    """Build candles with open and close determined by the publishers' timestamps."""
    return _build_final_candles(ticks, Order.EVENT_TIME, interval_sec)


def candles_by_arrival(ticks: DataFrame, interval_sec: int = 1) -> DataFrame:
    """Build candles with open and close determined by arrival order."""
    return _build_final_candles(ticks, Order.ARRIVAL, interval_sec)


def _build_final_candles(
    ticks: DataFrame, ordering: Order, interval_sec: int
) -> DataFrame:
    return (
        exclude_cancels(ticks)
        .groupBy(*candle_key(interval_sec))
        .agg(*ohlcv(ordering.position()))
    )


def to_mergeable_candles(candles: DataFrame) -> DataFrame:
    """Make candles from earlier runs mergeable. They sort before any tick."""
    min_sort_key = F.struct(
        *[F.lit(_BEFORE_ALL).alias(name) for name in TICK_POSITION.names]
    )
    return drop_merge_columns(candles).withColumns(
        {"open_key": min_sort_key, "close_key": min_sort_key}
    )


def with_merge_sequence(candles: DataFrame, merge_sequence: int) -> DataFrame:
    """Set the sequence number of mergeable candles, which takes precedence over tick order."""
    sort_key_cols = ("open_key", "close_key")
    sequence_lit = F.lit(merge_sequence).cast("long")
    return candles.withColumns(
        {name: F.col(name).withField("turn", sequence_lit) for name in sort_key_cols}
    )


def merge_candles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge existing and incoming candles into one mergeable candle per key.

    A matching key keeps the earlier open, takes the later close, widens high and low, and sums
    volume and tick count. The result does not depend on how ticks were split between the inputs.
    """
    return CANDLE_FOLD.merged(existing.unionByName(incoming))


def merge_action(merge_sequence: int = 0) -> Column:
    """Classify a candle as ``inserted``, ``updated`` or ``kept`` by the given merge."""
    return (
        F.when(F.col("close_key.turn") != merge_sequence, "kept")
        .when(F.col("open_key.turn") != merge_sequence, "updated")
        .otherwise("inserted")
    )


def apply_late_ticks(
    candles: DataFrame, ticks: DataFrame, ordering: Order
) -> DataFrame:
    """Update mergeable candles with additional ticks, regardless of how late they arrive."""
    return merge_candles(candles, build_candles(ticks, ordering))


def candle_revisions(ticks: DataFrame) -> DataFrame:
    """Return a snapshot of each candle after every batch that added ticks to it."""
    running_window = Window.partitionBy(*CANDLE_KEY).orderBy("batch_id")
    return (
        exclude_cancels(ticks)
        .groupBy(*candle_key(), "batch_id")
        .agg(*ohlcv(Order.EVENT_TIME.position()))
        .select(
            *CANDLE_KEY,
            "batch_id",
            F.count("*").over(running_window).alias("revision"),
            F.col("tick_count").alias("added_ticks"),
            F.first("open").over(running_window).alias("open"),
            F.max("high").over(running_window).alias("high"),
            F.min("low").over(running_window).alias("low"),
            "close",
            F.sum("volume").over(running_window).alias("volume"),
            F.sum("tick_count").over(running_window).alias("tick_count"),
        )
    )


def find_ordering_mismatches(ticks: DataFrame) -> DataFrame:
    """Return the candles whose open or close differs across the three tick orderings."""
    orderings = {
        "event": Order.EVENT_TIME,
        "arrival": Order.ARRIVAL,
        "batch": Order.BATCH_EVENT_TIME,
    }
    open_close_aggs = [
        agg_func("price", ordering.position()).alias(f"{name}_{field}")
        for name, ordering in orderings.items()
        for field, agg_func in (("open", F.min_by), ("close", F.max_by))
    ]

    def has_mismatch(field: str) -> Column:
        price_cols = [f"{name}_{field}" for name in orderings]
        return F.least(*price_cols) != F.greatest(*price_cols)

    candles = exclude_cancels(ticks).groupBy(*candle_key()).agg(*open_close_aggs)
    return candles.where(has_mismatch("open") | has_mismatch("close"))


def roll_up(candles: DataFrame, widths_sec: Sequence[int]) -> DataFrame:
    """Resample candles into bars of each width, using one scan and one shuffle."""
    micros = F.unix_micros("ts_bucket")
    bar_start = micros - F.pmod(
        micros, F.col("width_sec").cast("long") * MICROS_PER_SECOND
    )
    return (
        candles.withColumn("width_sec", explode_distinct(widths_sec))
        .groupBy(
            "width_sec", "symbol", F.timestamp_micros(bar_start).alias("bar_start")
        )
        .agg(*combined_ohlcv(), F.count("*").alias("candles"))
    )


def forward_fill_gaps(candles: DataFrame, max_age_sec: int) -> DataFrame:
    """Forward-fill each second-aligned candle's close into gaps, for up to ``max_age_sec``."""
    blocks = SlidingBlocks(["symbol"], "second", 10 * MINUTE, back=0, ahead=max_age_sec)
    aligned_candles = candles.where(F.col("ts_bucket") == time_bucket("ts_bucket"))
    gap_sec = F.lead("second").over(blocks.window()) - F.col("second") - 1
    fill_sec = F.least(gap_sec, F.lit(max_age_sec)).cast("int")
    return (
        blocks.apply(
            aligned_candles.withColumn("second", period_index("ts_bucket", 1)),
            {"carried": fill_sec},
        )
        .withColumn("age_sec", F.explode(F.sequence(F.lit(0), "carried")))
        .select(
            "symbol",
            F.timestamp_seconds(F.col("second") + F.col("age_sec")).alias("ts_bucket"),
            "close",
            F.when(F.col("age_sec") == 0, F.col("volume")).otherwise(0).alias("volume"),
            "age_sec",
        )
    )
