"""Price crash analysis: drawdowns, crash episodes and simulated circuit breaker halts."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import UNITS_PER_PRICE, to_units
from tickloom.functions.times import floor_div, period_index
from tickloom.operators.closes import SERIES_BLOCK_SEC, second_closes
from tickloom.operators.filters import filter_positive
from tickloom.plans.rows import join_summary
from tickloom.plans.running import with_running_aggregates
from tickloom.plans.sequential import find_trigger_points
from tickloom.plans.sliding import SlidingBlocks
from tickloom.sources.files import materialize


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in closing price and its recovery timestamp."""
    closes = filter_positive(candles, "close").select("symbol", "ts_bucket", "close")
    earliest_tiebreaker = -F.unix_micros("ts_bucket")
    peaks = with_running_aggregates(
        closes,
        ["symbol"],
        ["ts_bucket"],
        period_index("ts_bucket", SERIES_BLOCK_SEC),
        maxima={
            "peak": F.struct(
                "close", earliest_tiebreaker.alias("earliness"), "ts_bucket"
            )
        },
    )
    peak = to_units(F.col("peak.close"))
    trough = F.struct(
        ((peak - to_units(F.col("close"))) / peak).alias("drawdown"),
        earliest_tiebreaker.alias("earliness"),
        F.col("peak.ts_bucket").alias("peak_ts"),
        F.col("peak.close").alias("peak_close"),
        F.col("ts_bucket").alias("trough_ts"),
        F.col("close").alias("trough_close"),
    )
    max_drawdowns = peaks.groupBy("symbol").agg(F.max(trough).alias("trough"))
    max_drawdowns = max_drawdowns.select("symbol", "trough.*").drop("earliness")
    is_recovered = (F.col("ts_bucket") > F.col("trough_ts")) & (
        F.col("close") >= F.col("peak_close")
    )
    return (
        join_summary(closes, max_drawdowns, ["symbol"])
        .groupBy(*max_drawdowns.columns)
        .agg(F.min(F.when(is_recovered, F.col("ts_bucket"))).alias("recovered_ts"))
    )


def plunge_episodes(
    ticks: DataFrame, window_sec: int, min_drawdown_pct: int
) -> DataFrame:
    """Find runs of closes at least ``min_drawdown_pct`` percent below the trailing window's high.

    Only closes that meet the threshold, at most one per second, are partitioned by symbol alone.
    """
    blocks = SlidingBlocks(["symbol"], "second", window_sec, window_sec)
    peak = to_units(F.col("peak"))
    drawdown = peak - to_units(F.col("close"))
    lookback_exprs = {
        "previous": F.lag("second").over(blocks.window()),
        "peak": blocks.trailing_max(F.col("close")),
    }
    symbol_window = Window.partitionBy("symbol").orderBy("second")
    return (
        blocks.apply(second_closes(ticks), lookback_exprs)
        .where(drawdown * 100 >= peak * min_drawdown_pct)
        .withColumn(
            "follows_calm", F.col("previous") > F.lag("second").over(symbol_window)
        )
        .withColumn("episode", F.count_if("follows_calm").over(symbol_window))
        .groupBy("symbol", "episode")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("start_ts"),
            F.timestamp_seconds(F.max("second")).alias("end_ts"),
            F.count("*").alias("n_closes"),
            F.min("close").alias("low_close"),
            F.timestamp_seconds(F.min_by("second", F.struct("close", "second"))).alias(
                "low_ts"
            ),
            F.max(drawdown / peak).alias("max_fall"),
        )
        .drop("episode")
    )


@dataclass(frozen=True)
class CircuitBreaker:
    """Trigger a halt on each price band breach unless a halt is already active.

    Values are breach times in epoch seconds. The state holds the start of the latest halt.
    """

    length_sec: int

    def events(self, state: list[int], values: list[int]) -> list[int]:
        return self._chain(self._first_free(state, values), values)

    def summarise(self, values: list[int]) -> list[int]:
        """Return flattened (first, last) halt start pairs, one for each possible first halt."""
        num_candidates = min(self._first_free(values[:1], values) + 1, len(values))
        index_pairs = [
            (first_index, self._chain(first_index, values)[-1])
            for first_index in range(num_candidates)
        ]
        return [values[index] for pair in index_pairs for index in pair]

    def skip(self, state: list[int], summary: list[int]) -> list[int]:
        first_index = self._first_free(state, summary[::2])
        return summary[1::2][first_index : first_index + 1] or state

    def _first_free(self, state: list[int], values: list[int]) -> int:
        return bisect_left(values, state[0] + self.length_sec) if state else 0

    def _chain(self, index: int, values: list[int]) -> list[int]:
        halt_indices = []
        while index < len(values):
            halt_indices.append(index)
            index = self._first_free([values[index]], values)
        return halt_indices


def circuit_breaker_halts(
    ticks: DataFrame, band_pct: int, window_sec: int, halt_sec: int
) -> DataFrame:
    """Simulate halts for closes at least ``band_pct`` percent from the preceding window's mean."""
    blocks = SlidingBlocks(["symbol"], "second", 6 * window_sec, window_sec)
    close_units = to_units(F.col("close"))
    count = F.col("count")
    total = F.col("total")
    lookback_exprs = {"count": F.lit(1), "total": close_units}
    lookback_exprs = {
        name: blocks.sum(value, -window_sec, -1)
        for name, value in lookback_exprs.items()
    }
    is_breach = (count > 0) & (
        F.abs(close_units * count - total) * 100 >= total * band_pct
    )
    mean = F.try_divide(total, count * UNITS_PER_PRICE)
    closes = blocks.apply(second_closes(ticks), lookback_exprs).select(
        "symbol",
        "second",
        "close",
        "volume",
        mean.alias("reference_price"),
        is_breach.alias("breach"),
    )
    closes = materialize(closes, "closes")

    breaches = closes.where("breach").select(
        "symbol", "second", F.col("second").alias("value")
    )
    time_bin = floor_div(F.col("second"), halt_sec)
    halts = find_trigger_points(breaches, CircuitBreaker, [halt_sec]).select(
        "symbol",
        F.col("second").alias("start"),
        F.explode(F.array(time_bin, time_bin + 1)).alias("slot"),
    )
    return (
        closes.withColumn("slot", time_bin)
        .join(halts, ["symbol", "slot"])
        .where((F.col("second") - F.col("start")).between(0, halt_sec - 1))
        .groupBy("symbol", F.timestamp_seconds("start").alias("halt_start"))
        .agg(
            F.min_by("close", "second").alias("trigger_close"),
            F.min_by("reference_price", "second").alias("reference_price"),
            F.count_if("breach").alias("breaches"),
            F.sum("volume").alias("halted_volume"),
        )
    )
