"""Technical indicators and bars over each symbol's full history."""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import UNITS_PER_PRICE, relative_change, to_units
from tickloom.functions.stats import scaled_sum_squared_deviations, exact_square
from tickloom.functions.times import floor_div, period_index
from tickloom.operators.candles import Order, ohlcv
from tickloom.operators.closes import SERIES_BLOCK_SEC, second_closes, series_block
from tickloom.operators.filters import exclude_cancels, filter_positive
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.running import with_lag, with_row_number, with_running_aggregates
from tickloom.plans.sliding import BLOCK, SlidingBlocks
from tickloom.sources.files import materialize

_ROWS_PER_BLOCK = 4096
# Small enough that dividing by the cumulative decay over a full block cannot overflow.
_SMOOTHING_ROWS = 512


def price_bands(candles: DataFrame, period: int, num_stddevs: int) -> DataFrame:
    """Classify each close as inside, above or below its Bollinger Bands.

    Also returns the rolling mean and population standard deviation of the last ``period`` closes.
    """
    blocks = SlidingBlocks(
        ["symbol"], "row_no", max(_ROWS_PER_BLOCK, period), period - 1
    )
    close_units = to_units(F.col("close"))
    total = F.col("total")
    scaled_variance = scaled_sum_squared_deviations(
        F.lit(period), total, F.col("squares")
    )
    scaled_deviation = close_units * period - total
    band = (
        F.when(
            exact_square(scaled_deviation) <= scaled_variance * num_stddevs**2, "inside"
        )
        .when(scaled_deviation > 0, "above")
        .otherwise("below")
    )
    scale = period * UNITS_PER_PRICE
    columns = {
        "mean_close": total / scale,
        "stddev_close": F.sqrt(scaled_variance) / scale,
        "band": band,
    }
    terms = {"total": close_units, "squares": exact_square(close_units)}
    rolling_sums = {
        name: blocks.sum(value, 1 - period) for name, value in terms.items()
    }
    return (
        blocks.apply(_number_closes(candles), rolling_sums)
        .withColumns(
            {name: F.when(F.col("row_no") >= period, c) for name, c in columns.items()}
        )
        .select("symbol", "ts_bucket", "close", *columns)
    )


def smoothed_indicators(
    candles: DataFrame, ema_periods: Sequence[int], rsi_period: int
) -> DataFrame:
    """Compute exponential moving averages and the relative strength index of positive closes.

    Exponential smoothing is linear, so each block is smoothed from a zero initial state, and the
    decayed carry-over from earlier blocks is added afterwards.
    """
    if min(*ema_periods, rsi_period) < 2:
        raise ValueError("smoothing needs a length of at least 2")
    blocks = SlidingBlocks(["symbol"], "row_no", _SMOOTHING_ROWS, back=1)
    close = F.col("close").cast("double")
    delta = F.col("step").cast("double")
    smoothers = {
        f"ema_{n}": _ExponentialSmoothing(close, 2 / (n + 1), first_row=1)
        for n in ema_periods
    }
    ema_columns = list(smoothers)
    smoothers["gain"] = _ExponentialSmoothing(
        F.greatest(delta, F.lit(0.0)), 1 / rsi_period, first_row=2
    )
    smoothers["loss"] = _ExponentialSmoothing(
        F.greatest(-delta, F.lit(0.0)), 1 / rsi_period, first_row=2
    )

    delta_columns = {"step": F.col("close") - F.lag("close").over(blocks.window())}
    block_smoothed = materialize(
        blocks.apply(_number_closes(filter_positive(candles, "close")), delta_columns)
        .withColumns({name: s.within(blocks) for name, s in smoothers.items()})
        .drop("close", "step"),
        "smoothed",
    )
    carry_over = block_smoothed.where(_row_in_block() == _SMOOTHING_ROWS - 1).select(
        "symbol",
        (F.col(BLOCK) + 1).alias("next_block"),
        *[
            s.at_block_end(name).alias(f"{name}_before")
            for name, s in smoothers.items()
        ],
    )
    rsi = 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    return (
        block_smoothed.join(
            carry_over.withColumnRenamed("next_block", BLOCK), ["symbol", BLOCK], "left"
        )
        .withColumns(
            {name: s.completed(name, f"{name}_before") for name, s in smoothers.items()}
        )
        .select("symbol", "ts_bucket", *ema_columns, rsi.alias(f"rsi_{rsi_period}"))
    )


class _ExponentialSmoothing:
    """Compute ``alpha * value + (1 - alpha) * previous``, seeded by the value at ``first_row``."""

    def __init__(self, value: Column, alpha: float, first_row: int):
        self._input = F.when(F.col("row_no") == first_row, value).otherwise(
            value * alpha
        )
        self._decay = 1 - alpha

    def within(self, blocks: SlidingBlocks) -> Column:
        """Return the smoothed value using only the rows in the current block."""
        decay_factor = F.pow(self._decay, _row_in_block())
        return decay_factor * F.sum(self._input / decay_factor).over(blocks.window())

    def at_block_end(self, name: str) -> Column:
        """Sum the decayed block-end values so far, omitting those whose weight would underflow."""
        block_decay = self._decay**_SMOOTHING_ROWS
        lookback_blocks = math.ceil(math.log(sys.float_info.min, block_decay))
        lookback_window = (
            Window.partitionBy("symbol").orderBy(BLOCK).rowsBetween(-lookback_blocks, 0)
        )
        block_end_values = F.collect_list(name).over(lookback_window)
        return F.aggregate(
            block_end_values, F.lit(0.0), lambda acc, x: acc * block_decay + x
        )

    def completed(self, name: str, carry_over_col: str) -> Column:
        """Add the decayed carry-over from the previous block to the block-local result."""
        decay_factor = F.pow(self._decay, _row_in_block() + 1)
        return F.col(name) + decay_factor * F.coalesce(carry_over_col, F.lit(0.0))


def realized_volatility(ticks: DataFrame, window_sec: int) -> DataFrame:
    """Compute the root sum of squared log returns between one-second closes, per window."""
    closes = with_lag(
        second_closes(ticks),
        ["symbol"],
        ["second"],
        series_block(),
        previous=F.col("close"),
    )
    window_start = F.timestamp_seconds(
        floor_div(F.col("second"), window_sec) * window_sec
    )
    # Only the magnitude matters, and measuring from the lower price keeps the logarithm accurate.
    upward_return = relative_change(
        F.least("previous", "close"), F.greatest("previous", "close")
    )
    return (
        closes.where(F.col("previous").isNotNull())
        .withColumn("move", F.log1p(upward_return))
        .groupBy("symbol", window_start.alias("window_start"))
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("volatility"),
            F.max("move").alias("max_move"),
        )
    )


def volume_bars(ticks: DataFrame, bar_volume: int) -> DataFrame:
    """Build OHLCV bars bucketed by cumulative volume. A tick is never split across bars."""
    bar_ticks = filter_positive(exclude_cancels(ticks), "size").select(
        "symbol", "ts", "id", "price", "size"
    )
    bar_ticks = with_even_blocks(bar_ticks, "block", F.unix_micros("ts"), F.col("id"))
    bar_ticks = with_running_aggregates(
        bar_ticks, ["symbol"], ["ts", "id"], F.col("block"), {"so_far": F.col("size")}
    )
    bar_no = floor_div(F.col("so_far") - F.col("size"), bar_volume)
    return bar_ticks.groupBy("symbol", bar_no.alias("bar_no")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        *ohlcv(Order.EVENT_TIME.position()),
    )


def _number_closes(candles: DataFrame) -> DataFrame:
    closes = candles.select("symbol", "ts_bucket", "close")
    block = period_index("ts_bucket", SERIES_BLOCK_SEC)
    return with_row_number(closes, ["symbol"], ["ts_bucket"], block, "row_no")


def _row_in_block() -> Column:
    return F.pmod("row_no", F.lit(_SMOOTHING_ROWS))
