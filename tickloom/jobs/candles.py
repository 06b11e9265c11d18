"""Jobs that build, compare and resample candles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, feed_health
from tickloom.operators.decode import decode_ticks
from tickloom.sources.datasets import scan_table
from tickloom.sources.files import resolve_target_folder
from tickloom.sources.table import publish


def candles_by_event_time(
    spark: SparkSession, source: str, *, seconds: int = 1
) -> DataFrame:
    """Aggregate ticks into candles of any interval, with open and close chosen by event time."""
    return candles.candles_by_event_time(scan_table(spark, source, "ticks"), seconds)


def candles_by_arrival(
    spark: SparkSession, source: str, *, seconds: int = 1
) -> DataFrame:
    """Aggregate ticks into candles of any interval, with open and close chosen by arrival order."""
    return candles.candles_by_arrival(scan_table(spark, source, "ticks"), seconds)


def candle_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Return each candle's revision history, including updates from later batches and late ticks."""
    return candles.candle_revisions(scan_table(spark, source, "ticks"))


def late_candle_corrections(
    spark: SparkSession, source: str, *, allowance_sec: int = 10
) -> DataFrame:
    """Return corrected versions of the candles that a lateness threshold may have left incomplete."""
    return feed_health.late_revisions(scan_table(spark, source, "ticks"), allowance_sec)


def apply_late_ticks(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run the consumer and return the stored candles that the queued messages would update."""
    stored_candles = candles.to_mergeable_candles(
        scan_table(spark, source, "stored_candles")
    )
    queued_ticks = decode_ticks(scan_table(spark, source, "tick_messages"))
    merged = candles.apply_late_ticks(
        stored_candles, queued_ticks, candles.Order.BATCH_EVENT_TIME
    )
    return candles.drop_merge_columns(merged.where(candles.merge_action() == "updated"))


def candle_order_disagreements(spark: SparkSession, source: str) -> DataFrame:
    """Find candles whose open or close depends on tick ordering."""
    return candles.find_ordering_mismatches(scan_table(spark, source, "ticks"))


def rollup_candles(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    widths_sec: Sequence[int] = (5, 60, 300, 3600),
) -> DataFrame:
    """Roll candles up into coarser bars for longer charts, writing each width to separate files."""
    bars = candles.roll_up(scan_table(spark, source, "stored_candles"), widths_sec)
    root = resolve_target_folder(spark, target, "bars") / "bars"
    return publish(
        bars, root, split_on="width_sec", split_every=1, sort_by=("symbol", "bar_start")
    )


def fill_candle_gaps(
    spark: SparkSession, source: str, *, max_age_sec: int = 10
) -> DataFrame:
    """Build a regular one-second price series for backtests, forward-filling closes in short gaps."""
    return candles.forward_fill_gaps(
        scan_table(spark, source, "stored_candles"), max_age_sec
    )
