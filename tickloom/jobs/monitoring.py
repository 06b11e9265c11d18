"""Jobs that monitor feed health and the quality of stored data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.defaults import SESSION_END
from tickloom.operators import decode, feed_health, quality
from tickloom.sources.datasets import scan_table


def queue_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-second queue depth and message rates to show when the consumer stalled."""
    return feed_health.queue_backlog(scan_table(spark, source, "tick_messages"))


def feed_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate per-minute percentiles of the latency from event time to consumption."""
    ticks = decode.decode_ticks(scan_table(spark, source, "tick_messages"))
    return feed_health.latency_quantiles(ticks)


def late_tick_report(
    spark: SparkSession,
    source: str,
    *,
    allowances_sec: Sequence[int] = (0, 2, 10, 60, 300)
) -> DataFrame:
    """Count the ticks and candles that each lateness threshold could affect in a streaming job."""
    return feed_health.lateness_report(
        scan_table(spark, source, "ticks"), allowances_sec
    )


def feed_silences(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = SESSION_END,
    min_sec: int = 60
) -> DataFrame:
    """Find gaps in each symbol's feed, including ongoing ones."""
    return feed_health.find_feed_gaps(
        scan_table(spark, source, "ticks"), as_of, min_sec
    )


def publisher_runs(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each symbol's runs between counter resets, counting missing and duplicate ids."""
    return feed_health.publisher_runs(scan_table(spark, source, "ticks"))


def tick_domain_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit stored ticks against the publishers' value ranges, which the store does not enforce."""
    return quality.audit_ticks(scan_table(spark, source, "ticks"))


def flag_bad_prints(
    spark: SparkSession, source: str, *, max_deviation_pct: int = 20
) -> DataFrame:
    """Flag fat-finger and stub prices that would distort candles and backtests."""
    return quality.bad_prints(scan_table(spark, source, "ticks"), max_deviation_pct)


def audit_candle_store(spark: SparkSession, source: str) -> DataFrame:
    """Find stored candles that could not have been built from valid ticks."""
    return quality.audit_candles(scan_table(spark, source, "stored_candles"))


def reconcile_candle_store(spark: SparkSession, source: str) -> DataFrame:
    """Find mismatches between the candle and tick tables, which are written separately."""
    ticks = scan_table(spark, source, "ticks")
    candles = scan_table(spark, source, "stored_candles")
    return quality.reconcile_candles(ticks, candles)
