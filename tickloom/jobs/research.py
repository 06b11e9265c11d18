"""Price history jobs: indicators, crash detection, market-wide statistics and backtests."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.neighbours import build_direction_vectors, find_nearest_symbols
from tickloom.operators import backtests, crashes, indicators, market, walk_forward
from tickloom.operators.closes import (
    minute_closes,
    filter_priced_ticks,
    flag_price_spikes,
)
from tickloom.operators.walk_forward import WalkForwardConfig
from tickloom.sources.datasets import scan_table
from tickloom.sources.files import materialize

log = logging.getLogger(__name__)


def volume_bars(
    spark: SparkSession, source: str, *, bar_volume: int = 10_000
) -> DataFrame:
    """Build bars of roughly equal volume, the usual sampling method for tick-level backtests."""
    return indicators.volume_bars(scan_table(spark, source, "ticks"), bar_volume)


def price_bands(
    spark: SparkSession, source: str, *, length: int = 20, deviations: int = 2
) -> DataFrame:
    """Compute Bollinger Bands over the candles and flag closes outside the bands."""
    return indicators.price_bands(
        scan_table(spark, source, "stored_candles"), length, deviations
    )


def smoothed_indicators(
    spark: SparkSession,
    source: str,
    *,
    ema_lengths: Sequence[int] = (12, 26),
    rsi_length: int = 14,
) -> DataFrame:
    """Compute exponential moving averages and the relative strength index for each candle."""
    candles = scan_table(spark, source, "stored_candles")
    return indicators.smoothed_indicators(candles, ema_lengths, rsi_length)


def realized_volatility(
    spark: SparkSession, source: str, *, window_sec: int = 300
) -> DataFrame:
    """Compute realized volatility per symbol and window from one-second closes."""
    return indicators.realized_volatility(
        scan_table(spark, source, "ticks"), window_sec
    )


def max_drawdown(spark: SparkSession, source: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return crashes.max_drawdown(scan_table(spark, source, "stored_candles"))


def plunge_episodes(
    spark: SparkSession, source: str, *, window_sec: int = 300, min_fall_pct: int = 5
) -> DataFrame:
    """Detect crash episodes: periods in which a symbol trades far below its rolling high."""
    return crashes.plunge_episodes(
        scan_table(spark, source, "ticks"), window_sec, min_fall_pct
    )


def circuit_breaker_halts(
    spark: SparkSession,
    source: str,
    *,
    band_pct: int = 5,
    window_sec: int = 300,
    halt_sec: int = 300,
) -> DataFrame:
    """Simulate price-band trading halts per symbol and report the volume during those halts."""
    ticks = scan_table(spark, source, "ticks")
    return crashes.circuit_breaker_halts(ticks, band_pct, window_sec, halt_sec)


def top_movers(
    spark: SparkSession, source: str, *, window_sec: int = 300, places: int = 10
) -> DataFrame:
    """Return the symbols with the largest price moves, up or down, in each window."""
    return market.top_movers(
        scan_table(spark, source, "stored_candles"), window_sec, places
    )


def market_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Compute a market index and advance/decline counts, to tell broad from isolated crashes."""
    return market.market_breadth(scan_table(spark, source, "ticks"))


def market_beta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each symbol's market beta from one-minute returns."""
    return market.market_beta(scan_table(spark, source, "ticks"))


def comoving_symbols(
    spark: SparkSession, source: str, *, neighbours: int = 5, min_moves: int = 10
) -> DataFrame:
    """Find each symbol's approximate nearest neighbours by co-movement, for hedging and tracing."""
    vectors = build_direction_vectors(scan_table(spark, source, "ticks"), min_moves)
    return find_nearest_symbols(vectors, neighbours)


def backtest_crossover(
    spark: SparkSession,
    source: str,
    *,
    lengths: Sequence[tuple[int, int]] = ((5, 20), (10, 50), (20, 100)),
) -> DataFrame:
    """Backtest a moving-average crossover on the full history, for a grid of window lengths."""
    return backtests.crossover(scan_table(spark, source, "ticks"), lengths)


def backtest_trailing_stop(
    spark: SparkSession, source: str, *, stop_pcts: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Backtest trailing stops with re-entry, to compare how stop distances perform in a crash."""
    return backtests.trailing_stop(scan_table(spark, source, "ticks"), stop_pcts)


def backtest_walk_forward(
    spark: SparkSession,
    source: str,
    *,
    lookbacks_min: Sequence[int] = WalkForwardConfig.lookbacks_min,
    period_min: int = WalkForwardConfig.period_min,
    training_periods: int = WalkForwardConfig.training_periods,
    cost_bps: float = WalkForwardConfig.cost_bps,
    spike_factor: float = 5.0,
) -> DataFrame:
    """Backtest a portfolio of strategies selected on a rolling window and traded out of sample.

    Closes that differ from their neighbours by a factor of ``spike_factor`` are treated as data
    entry errors, and their count is logged. They are dropped, so the return across the gap still
    counts. Set ``spike_factor`` to 0 to keep all closes.
    """
    closes = materialize(
        minute_closes(filter_priced_ticks(scan_table(spark, source, "ticks"))), "closes"
    )
    if spike_factor:
        closes = materialize(flag_price_spikes(closes, spike_factor), "closes")
        log.info("skipping %d mistyped closes", closes.where("is_spike").count())
        closes = closes.where("NOT is_spike")
    config = WalkForwardConfig(lookbacks_min, period_min, training_periods, cost_bps)
    return walk_forward.backtest_portfolio(closes, config)
