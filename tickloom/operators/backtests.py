"""Backtests of simple strategies on one-second closes. Prices are compared exactly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickloom.functions.prices import from_units, to_units
from tickloom.functions.stats import to_wide_decimal
from tickloom.functions.times import HOUR, floor_div
from tickloom.operators.closes import second_closes, series_block
from tickloom.plans.running import with_row_number
from tickloom.plans.sequential import find_trigger_points
from tickloom.plans.sliding import BLOCK, SlidingBlocks
from tickloom.schemas import PRICE_CHANGE
from tickloom.sources.files import materialize

PROFIT_TYPE = DecimalType(24, 4)

_ROWS_PER_BLOCK = 4096


def crossover(ticks: DataFrame, window_lengths: Sequence[tuple[int, int]]) -> DataFrame:
    """Backtest a moving average crossover: long one unit while fast > slow, short while below.

    All ``(fast, slow)`` pairs share one sort of the closes. Each block is aggregated to its net
    PnL, cumulative PnL extremes and local drawdown, which are combined into the overall drawdown.
    """
    max_length = max(slow for _, slow in window_lengths)
    blocks = SlidingBlocks(
        ["symbol"], "row_no", max(_ROWS_PER_BLOCK, max_length), max_length
    )
    window = blocks.window()
    pairs = dict(enumerate(dict.fromkeys(map(tuple, window_lengths))))

    def compute_position(fast: int, slow: int) -> Column:
        scaled_ma_diff = (
            blocks.sum("units", 1 - fast) * slow - blocks.sum("units", 1 - slow) * fast
        )
        return F.when(
            F.col("row_no") >= slow, F.signum(scaled_ma_diff).cast("int")
        ).otherwise(0)

    def summarise_block(i: int) -> list[Column]:
        cumulative_pnl = F.col(f"gained_{i}")
        return [
            F.count_if(F.col(f"position_{i}") != F.col(f"held_{i}")).alias("trades"),
            F.max_by(cumulative_pnl, "row_no").alias("gain"),
            F.max(cumulative_pnl).alias("top"),
            F.min(cumulative_pnl).alias("bottom"),
            F.max(F.col(f"peak_{i}") - cumulative_pnl).alias("fall"),
        ]

    closes = second_closes(ticks).withColumn("units", to_units(F.col("close")))
    price_change = F.coalesce(F.col("units") - F.lag("units").over(window), F.lit(0))
    summaries = [
        F.struct(
            F.lit(fast).alias("fast_n"),
            F.lit(slow).alias("slow_n"),
            *summarise_block(i),
        )
        for i, (fast, slow) in pairs.items()
    ]
    row_pnl = {i: F.col(f"held_{i}") * F.col("step") for i in pairs}
    return _combine_blocks(
        blocks.spread(
            with_row_number(closes, ["symbol"], ["second"], series_block(), "row_no")
        )
        .withColumns(
            {"step": price_change}
            | {f"position_{i}": compute_position(*pairs[i]) for i in pairs}
        )
        .withColumns(
            {f"held_{i}": F.lag(f"position_{i}", 1, 0).over(window) for i in pairs}
        )
        .where(blocks.is_own())
        .withColumns({f"gained_{i}": F.sum(row_pnl[i]).over(window) for i in pairs})
        .withColumns({f"peak_{i}": F.max(f"gained_{i}").over(window) for i in pairs})
        .groupBy("symbol", BLOCK)
        .agg(F.array(*summaries).alias("summaries"))
        .select("symbol", BLOCK, F.inline("summaries"))
    )


def _combine_blocks(summaries: DataFrame) -> DataFrame:
    strategy_keys = ["symbol", "fast_n", "slow_n"]
    window = Window.partitionBy(*strategy_keys).orderBy(BLOCK)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    starting_pnl = F.col("start")
    drawdown = F.greatest("fall", F.col("peak") - starting_pnl - F.col("bottom"))
    return (
        summaries.withColumn("gain", to_wide_decimal(F.col("gain")))
        .withColumn("start", F.coalesce(F.sum("gain").over(preceding_window), F.lit(0)))
        .withColumn(
            "peak",
            F.greatest(
                F.max(starting_pnl + F.col("top")).over(preceding_window), F.lit(0)
            ),
        )
        .groupBy(*strategy_keys)
        .agg(
            F.sum("trades").alias("trades"),
            from_units(F.sum("gain"), PROFIT_TYPE).alias("pnl"),
            from_units(F.max(drawdown), PROFIT_TYPE).alias("max_drawdown"),
        )
    )


@dataclass(frozen=True)
class TrailingStop:
    """Sell ``pct`` percent below the high since entry; buy as far above the low since exit.

    Values are prices. The state holds the tracked direction (1 while long, -1 while flat) and the
    extreme price reached in that direction.
    """

    pct: int

    def events(self, state: list[int], values: list[int]) -> list[int]:
        return self._follow(state, values)[1]

    def skip(self, state: list[int], summary: list[int]) -> list[int]:
        return self._follow(state, summary)[0]

    def summarise(self, values: list[int]) -> list[int]:
        """Return the turning points, dropping nested swings that cannot affect the final state."""
        turning_points: list[int] = []
        for price in values:
            if (
                len(turning_points) >= 2
                and (turning_points[-1] - turning_points[-2])
                * (price - turning_points[-1])
                >= 0
            ):
                turning_points.pop()
            while len(turning_points) >= 3 and self._is_undone(
                *turning_points[-3:], price
            ):
                del turning_points[-2:]
            turning_points.append(price)
        return turning_points

    def _is_undone(self, start: int, pivot: int, retracement: int, end: int) -> bool:
        if start <= retracement <= pivot <= end:
            return True
        # A rebound can trigger a buy while the following decline is too small to trigger a sell.
        remains_long = self._trades(-1, pivot, retracement) and not self._trades(
            1, retracement, end
        )
        return start >= retracement >= pivot >= end and not remains_long

    def _trades(self, direction: int, extreme: int, price: int) -> bool:
        return direction * (extreme - price) * 100 >= extreme * self.pct

    def _follow(
        self, state: list[int], prices: list[int]
    ) -> tuple[list[int], list[int]]:
        direction, extreme = state or (1, prices[0])
        trade_indices = [] if state else [0]
        for index, price in enumerate(prices):
            if direction * (price - extreme) >= 0:
                extreme = price
            elif self._trades(direction, extreme, price):
                direction, extreme = -direction, price
                trade_indices.append(index)
        return [direction, extreme], trade_indices


def trailing_stop(ticks: DataFrame, stop_pcts: Sequence[int]) -> DataFrame:
    """Return one row per :class:`TrailingStop` position, valuing open ones at the last close."""
    close_units = to_units(F.col("close")).alias("value")
    closes = materialize(
        second_closes(ticks).select("symbol", "second", close_units), "closes"
    )
    trades = with_row_number(
        materialize(find_trigger_points(closes, TrailingStop, stop_pcts), "trades"),
        ["symbol", "setting"],
        ["second"],
        floor_div(F.col("second"), HOUR),
        "trade_no",
    )
    # Buys and sells alternate, so trades 1 and 2 form the first position, and so on.
    is_closed = F.count("*") == 2
    positions = trades.groupBy(
        "symbol", "setting", floor_div(F.col("trade_no") - 1, 2)
    ).agg(
        F.min("second").alias("entry_second"),
        F.min_by("value", "second").alias("entry"),
        F.when(is_closed, F.max("second")).alias("exit_second"),
        F.when(is_closed, F.max_by("value", "second")).alias("exit"),
    )
    last_closes = closes.groupBy("symbol").agg(
        F.max_by("value", "second").alias("last")
    )
    return positions.join(last_closes, "symbol").select(
        "symbol",
        F.col("setting").alias("stop_pct"),
        F.timestamp_seconds("entry_second").alias("entry_ts"),
        from_units(F.col("entry")).alias("entry_price"),
        F.timestamp_seconds("exit_second").alias("exit_ts"),
        from_units(F.col("exit")).alias("exit_price"),
        from_units(F.coalesce("exit", "last") - F.col("entry"), PRICE_CHANGE).alias(
            "pnl"
        ),
    )
