"""Jobs that replay a recorded feed through a streaming service and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.feed import REPLAY_BATCHES, replay
from tickloom.sources.files import resolve_target_folder
from tickloom.streaming.boards import (
    ActivitySessions,
    BoundedCandles,
    CancelRatios,
    HeavySymbols,
    PriceBoard,
)
from tickloom.streaming.surveillance import PayoffTrades, SizeAlerts, SpoofingAlerts


def stream_candles_bounded_lateness(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    lateness_sec: int = 10,
) -> DataFrame:
    """Build one-second candles with a watermark, which bounds state but may drop very late ticks."""
    service = BoundedCandles(
        resolve_target_folder(spark, target, "candles"), lateness_sec
    )
    service.catch_up(
        replay(spark, source, "ticks", service.root, batches, in_order=True)
    )
    return service.result()


def stream_price_board(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Track each symbol's last price, daily range, volume and change; late ticks can't revert them."""
    service = PriceBoard(resolve_target_folder(spark, target, "board"))
    service.catch_up(replay(spark, source, "ticks", service.root, batches))
    return service.result()


def stream_activity_sessions(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    gap_sec: int = 30,
) -> DataFrame:
    """Sessionize each symbol's ticks, merging sessions when a late tick bridges their gap."""
    service = ActivitySessions(
        resolve_target_folder(spark, target, "sessions"), gap_sec
    )
    service.catch_up(replay(spark, source, "ticks", service.root, batches))
    return service.result()


def stream_heavy_symbols(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    min_share: float = 0.02,
) -> DataFrame:
    """Find the heavy-hitter symbols in each five-minute window, using little memory."""
    service = HeavySymbols(
        resolve_target_folder(spark, target, "heavy"), min_share=min_share
    )
    service.catch_up(replay(spark, source, "ticks", service.root, batches))
    return service.result()


def stream_cancel_to_fill(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    window_sec: int = 5,
) -> DataFrame:
    """Compute the ratio of CANCEL to MARKET orders per symbol, in windows sliding every second."""
    service = CancelRatios(resolve_target_folder(spark, target, "ratios"), window_sec)
    service.catch_up(replay(spark, source, "ticks", service.root, batches))
    return service.result()


def stream_size_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Flag orders whose size is an outlier among the symbol's most recent orders at arrival time."""
    service = SizeAlerts(resolve_target_folder(spark, target, "sizes"))
    service.catch_up(
        replay(spark, source, "ticks", service.root, batches, in_order=True)
    )
    return service.result()


def stream_trades_before_cancels(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    within_sec: int = 5,
) -> DataFrame:
    """Detect spoofing payoff trades: MARKET orders soon followed by large opposite-side CANCELs."""
    service = PayoffTrades(resolve_target_folder(spark, target, "payoffs"), within_sec)
    service.catch_up(replay(spark, source, "ticks", service.root, batches))
    return service.result()


def stream_spoofing_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Apply both alert rules to the raw message stream, updating results as late ticks arrive."""
    service = SpoofingAlerts(resolve_target_folder(spark, target, "alerts"))
    service.catch_up(replay(spark, source, "tick_messages", service.root, batches))
    return service.result()
