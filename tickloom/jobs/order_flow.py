"""Order flow and liquidity analysis jobs."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY
from tickloom.jobs.defaults import HOLDOUT_START, SESSION_END
from tickloom.models import activity
from tickloom.models.regimes import cluster_flow_regimes
from tickloom.operators import fills, order_book, order_flow
from tickloom.sources.datasets import scan_table
from tickloom.sources.files import resolve_target_folder
from tickloom.sources.table import publish

log = logging.getLogger(__name__)


def order_mix_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order counts and sizes by symbol, side and order type, with all subtotals."""
    return order_flow.order_mix_cube(scan_table(spark, source, "ticks"))


def size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate size percentiles per symbol and order type, to set large-order thresholds."""
    return order_flow.size_quantiles(scan_table(spark, source, "ticks"))


def distinct_orders_and_prices(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct order id and price counts."""
    sketches = order_flow.hourly_sketches(scan_table(spark, source, "ticks"))
    root = resolve_target_folder(spark, target, "sketches") / "hourly_sketches"
    return order_flow.estimate_distinct_counts(
        publish(sketches, root, split_on="hour", split_every=DAY)
    )


def weighted_average_prices(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-minute trading benchmarks: VWAP, TWAP and day-to-date prices."""
    return order_flow.weighted_prices(scan_table(spark, source, "ticks"))


def volume_profile(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate volume by symbol and price level, flagging each symbol's highest-volume level."""
    return order_flow.volume_profile(scan_table(spark, source, "ticks"))


def order_flow_imbalance(
    spark: SparkSession, source: str, *, window_sec: int = 5
) -> DataFrame:
    """Compute order flow imbalance per symbol and window, with its running total."""
    return order_flow.flow_imbalance(scan_table(spark, source, "ticks"), window_sec)


def quoted_depth(spark: SparkSession, source: str, *, levels: int = 5) -> DataFrame:
    """Return the best bid and ask levels quoted in each minute, to show drops in liquidity."""
    return order_flow.quoted_depth(scan_table(spark, source, "ticks"), levels)


def rebuild_order_book(
    spark: SparkSession,
    source: str,
    *,
    step_sec: int = 10,
    lifetime_sec: int | None = None,
) -> DataFrame:
    """Build order book snapshots per symbol: best bid, best ask, spread and depth.

    Orders rest until they are cancelled, filled or crossed, or expire after ``lifetime_sec``.
    """
    return order_book.build_order_book(
        scan_table(spark, source, "ticks"), step_sec, lifetime_sec
    )


def derive_fills(spark: SparkSession, source: str) -> DataFrame:
    """Simulate fills by matching orders in price-time priority."""
    return fills.derive_fills(scan_table(spark, source, "ticks"))


def market_order_costs(
    spark: SparkSession, source: str, *, horizon_sec: int = 5
) -> DataFrame:
    """Compute each MARKET order's slippage against the last quote and its later price impact."""
    return order_flow.market_order_costs(
        scan_table(spark, source, "ticks"), horizon_sec
    )


def order_flow_regimes(
    spark: SparkSession, source: str, *, regimes: int = 4
) -> DataFrame:
    """Cluster symbol-minutes into regimes, such as quiet, one-sided or cancel-heavy."""
    return cluster_flow_regimes(scan_table(spark, source, "ticks"), regimes)


def activity_forecast(
    spark: SparkSession,
    source: str,
    *,
    split: datetime = HOLDOUT_START,
    feed_end: datetime = SESSION_END,
) -> DataFrame:
    """Forecast next-minute tick counts per symbol, to size the consumer and anticipate spikes.

    Forecasts run from ``split`` to the last minute whose following minute ends by ``feed_end``.
    """
    ticks = scan_table(spark, source, "ticks")
    last_minute = feed_end - timedelta(minutes=2)
    forecasts = activity.forecast_activity(ticks, split, last_minute)
    errors = activity.compute_forecast_errors(forecasts)
    log.info(
        "held-out mean absolute error: %s (repeating the last minute: %s)", *errors
    )
    return forecasts
