"""Spoofing indicators: cancelled orders, order bursts, and trades just before a cancellation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.stats import sum_if
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
)
from tickloom.operators.filters import is_side, is_type, side_sign
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.running import with_running_aggregates
from tickloom.plans.sessions import Sessionizer
from tickloom.plans.sliding import SlidingBlocks
from tickloom.schemas import BUY, CANCEL, LARGE_SIZE, LIMIT, MARKET, SELL
from tickloom.sources.files import materialize

_ORDER_MATCH_KEY = ["symbol", "side", "price", "size"]


def match_cancels(ticks: DataFrame, max_rest_sec: int) -> DataFrame:
    """Match each CANCEL to the latest prior LIMIT with the same match key within ``max_rest_sec``.

    Most LIMITs are never cancelled and are filtered out by a semi-join. For the rest, the latest
    LIMIT is forward-filled in time order, which avoids generating candidate pairs.
    """
    bucket = period_index("ts", max_rest_sec)
    orders = ticks.where(is_type(LIMIT, CANCEL)).select(
        *_ORDER_MATCH_KEY, "ts", "id", is_type(LIMIT).alias("is_limit")
    )
    cancels = orders.where(~F.col("is_limit"))
    # Hash the join keys to keep them small. A collision only retains a LIMIT that won't be matched.
    join_keys = [F.xxhash64(*_ORDER_MATCH_KEY, bucket - offset) for offset in (0, 1)]
    cancel_keys = cancels.select(
        F.explode(F.array(*join_keys)).alias("sought")
    ).distinct()
    limits = orders.where("is_limit").join(
        cancel_keys, join_keys[0] == F.col("sought"), "left_semi"
    )
    candidates = materialize(cancels.unionByName(limits), "orders")
    matched = with_running_aggregates(
        with_even_blocks(candidates, "block", F.unix_micros("ts"), F.col("id")),
        _ORDER_MATCH_KEY,
        ["ts", "id"],
        F.col("block"),
        maxima={"placed": F.when(F.col("is_limit"), F.struct("ts", "id"))},
    )
    resting_time_us = micros_between("placed.ts", "ts")
    is_recent = resting_time_us <= max_rest_sec * MICROS_PER_SECOND
    return matched.where(~F.col("is_limit")).select(
        F.col("id").alias("cancel_id"),
        "symbol",
        F.when(is_recent, F.col("placed.id")).alias("limit_id"),
        F.when(is_recent, resting_time_us).alias("rested_us"),
    )


def spoofing_bursts(ticks: DataFrame, gap_sec: int, min_orders: int) -> DataFrame:
    """Sessionize large orders by symbol and side and return the sessions that qualify as bursts.

    A burst starts with a LIMIT and has at least ``min_orders`` each of LIMITs and CANCELs.
    """
    is_limit = is_type(LIMIT)
    sums = {
        "limits": is_limit.cast("int"),
        "cancels": (~is_limit).cast("int"),
        "placed_size": F.when(is_limit, F.col("size")).otherwise(0),
        "cancelled_size": F.when(~is_limit, F.col("size")).otherwise(0),
    }
    large_orders = ticks.where(is_type(LIMIT, CANCEL) & (F.col("size") >= LARGE_SIZE))
    events = large_orders.withColumns(
        {**sums, "opener": F.struct("ts", "id", is_limit.alias("is_limit"))}
    )
    return (
        Sessionizer(["symbol", "side"], gap_sec, sums=list(sums), minima=["opener"])
        .of(events)
        .where(F.col("opener.is_limit") & (F.least("limits", "cancels") >= min_orders))
        .drop("opener")
    )


def trades_and_large_cancels(ticks: DataFrame) -> DataFrame:
    """Filter to the MARKET orders and large CANCELs that :func:`trades_before_cancels` uses."""
    is_large_cancel = is_type(CANCEL) & (F.col("size") >= LARGE_SIZE)
    return ticks.where(is_side(BUY, SELL) & (is_type(MARKET) | is_large_cancel))


def trades_before_cancels(ticks: DataFrame, within_sec: int) -> DataFrame:
    """Return MARKET orders followed by large opposite-side CANCELs in ``(ts, ts + within_sec]``."""
    window_us = within_sec * MICROS_PER_SECOND
    is_cancel = is_type(CANCEL)
    # Flip the sign of CANCELs so that they share a direction with opposite-side trades.
    ticks = trades_and_large_cancels(ticks).withColumn(
        "direction", F.when(is_cancel, -side_sign()).otherwise(side_sign())
    )
    # Timestamps are negated, which turns the lookahead after a trade into a trailing window.
    blocks = SlidingBlocks(
        ["symbol", "direction"],
        "at",
        max(MINUTE * MICROS_PER_SECOND, window_us),
        window_us,
    )
    cancel_totals = ticks.groupBy("symbol", "direction", "ts").agg(
        F.count_if(is_cancel).alias("cancels"),
        sum_if(is_cancel, "size").alias("cancelled_size"),
    )
    lookahead_aggs = {
        "cancels": blocks.sum("cancels", -window_us, -1),
        "cancelled_size": blocks.sum("cancelled_size", -window_us, -1),
        "first_cancel_ts": blocks.last(F.when(F.col("cancels") > 0, F.col("ts")), -1),
    }
    cancel_totals = cancel_totals.withColumn("at", -F.unix_micros("ts"))
    subsequent_cancels = blocks.apply(cancel_totals, lookahead_aggs).where(
        F.col("cancels") > 0
    )
    trades = ticks.where(~is_cancel).join(
        subsequent_cancels, ["symbol", "direction", "ts"]
    )
    return trades.select("id", "ts", "symbol", "side", *lookahead_aggs)
