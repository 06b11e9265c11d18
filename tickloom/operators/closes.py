"""Closing prices and returns, the input to most research jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import relative_change
from tickloom.functions.times import MINUTE, floor_div, period_index
from tickloom.operators.filters import exclude_cancels, filter_positive
from tickloom.plans.running import with_row_number
from tickloom.plans.sliding import SlidingBlocks

SERIES_BLOCK_SEC = 10 * MINUTE

_MINUTES_PER_BLOCK = 240


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the non-CANCEL ticks with a positive price."""
    return filter_positive(exclude_cancels(ticks), "price")


def second_closes(ticks: DataFrame) -> DataFrame:
    """Return the last positive price and the volume per symbol and epoch ``second``.

    The output has at most one row per symbol and second, which limits skew downstream.
    """
    grouped_ticks = filter_priced_ticks(ticks).groupBy(
        "symbol", period_index("ts", 1).alias("second")
    )
    return grouped_ticks.agg(_last_price(), F.sum("size").alias("volume"))


def series_block() -> Column:
    """Return the block index used to partition :func:`second_closes` for running totals."""
    return floor_div(F.col("second"), SERIES_BLOCK_SEC)


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return the last price per symbol and epoch ``minute``."""
    return ticks.groupBy("symbol", period_index("ts", MINUTE).alias("minute")).agg(
        _last_price()
    )


def flag_price_spikes(closes: DataFrame, factor: float) -> DataFrame:
    """Flag :func:`minute_closes` at least ``factor`` times above or below their rolling median.

    The median uses a centred five-row window. It ignores mistyped prices, which last only a close
    or two, but tracks sustained price moves.
    """
    block = floor_div(F.col("minute"), _MINUTES_PER_BLOCK)
    closes = with_row_number(closes, ["symbol"], ["minute"], block, "close_no")
    blocks = SlidingBlocks(["symbol"], "close_no", _MINUTES_PER_BLOCK, back=2, ahead=2)
    sorted_closes = F.sort_array(
        F.collect_list("close").over(blocks.window().rowsBetween(-2, 2))
    )
    median_low, median_high = (
        F.get("around", F.shiftright(F.size("around") - offset, 1)) for offset in (1, 0)
    )
    is_spike = (F.col("close") * factor <= median_low) | (
        F.col("close") >= median_high * factor
    )
    closes = blocks.apply(closes, {"around": sorted_closes})
    return closes.select("symbol", "minute", "close", is_spike.alias("is_spike"))


def consecutive_minute_closes(ticks: DataFrame) -> DataFrame:
    """Return ``previous`` and ``close`` prices for each pair of consecutive epoch minutes."""
    blocks = SlidingBlocks(["symbol"], "minute", _MINUTES_PER_BLOCK, back=1)
    closes = minute_closes(ticks)
    is_consecutive = F.lag("minute").over(blocks.window()) == F.col("minute") - 1
    return (
        blocks.apply(
            closes,
            {"previous": F.when(is_consecutive, F.lag("close").over(blocks.window()))},
        )
        .where(F.col("previous").isNotNull())
        .select("symbol", "minute", "previous", "close")
    )


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's one-minute close-to-close return as ``change``."""
    change = relative_change(F.col("previous"), F.col("close"))
    return consecutive_minute_closes(filter_priced_ticks(ticks)).select(
        "symbol", "minute", change.alias("change")
    )


def _last_price() -> Column:
    return F.max_by("price", F.struct("ts", "id")).alias("close")
