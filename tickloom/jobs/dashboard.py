"""Jobs that compute the dashboard's metrics and chart series."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.defaults import LEAD_SYMBOL, SESSION_END, WATCH_LIST
from tickloom.operators import dashboard, requests
from tickloom.operators.dashboard import (
    DEFAULT_LOOKBACK,
    MAX_LOOKBACK,
    MIN_LOOKBACK,
    DashboardView,
)
from tickloom.operators.filters import as_utc, cutoff
from tickloom.sources.datasets import scan_table
from tickloom.sources.feed import REPLAY_BATCHES, replay
from tickloom.sources.files import resolve_target_folder
from tickloom.sources.store import FolderStore
from tickloom.sources.table import publish
from tickloom.streaming.consumer import ListingConsumer
from tickloom.streaming.live_dashboard import (
    DEFAULT_REFRESH,
    LiveDashboard,
    Snapshot,
    TickRecorder,
    refresh_interval,
)


def tick_stats(
    spark: SparkSession,
    source: str,
    *,
    symbols: Sequence[str] = WATCH_LIST,
    lookbacks_min: Sequence[int] = (MIN_LOOKBACK, DEFAULT_LOOKBACK, MAX_LOOKBACK),
    as_of: datetime = SESSION_END,
) -> DataFrame:
    """Compute order counts, mean price and cancel ratio per symbol and lookback; 0 if no ticks."""
    ticks = scan_table(spark, source, "ticks", cutoff(max(lookbacks_min), as_of))
    return dashboard.stats_grid(ticks, symbols, lookbacks_min, as_of)


def cancel_ratio(
    spark: SparkSession,
    source: str,
    *,
    lookback_min: int = DEFAULT_LOOKBACK,
    as_of: datetime = SESSION_END,
) -> DataFrame:
    """Return order statistics for every active symbol, sorted by descending cancel ratio."""
    view = DashboardView(as_of, lookback_min)
    stats = dashboard.tick_stats(scan_table(spark, source, "ticks", view.cutoff), view)
    return stats.orderBy(F.desc("cancel_ratio"), "symbol")


def metric_tiles(
    spark: SparkSession,
    source: str,
    *,
    lookback_min: int = MAX_LOOKBACK,
    as_of: datetime = SESSION_END,
) -> DataFrame:
    """Format the five metric tiles as display text for every symbol that has ever traded."""
    ticks = scan_table(spark, source, "ticks")
    view = DashboardView(as_of, lookback_min)
    return dashboard.format_metrics(dashboard.stats_of_known_symbols(ticks, view))


def candle_series(
    spark: SparkSession,
    source: str,
    *,
    symbol: str = LEAD_SYMBOL,
    lookback_min: int = DEFAULT_LOOKBACK,
    as_of: datetime = SESSION_END,
) -> DataFrame:
    """Return one symbol's recent candles, oldest first, for the candlestick chart."""
    view = DashboardView(as_of, lookback_min, symbol)
    candles = scan_table(spark, source, "stored_candles", view.cutoff)
    return dashboard.candle_series(candles, view).drop("symbol").orderBy("ts_bucket")


def volume_series(
    spark: SparkSession,
    source: str,
    *,
    symbol: str | None = None,
    lookback_min: int = MAX_LOOKBACK,
    as_of: datetime = SESSION_END,
) -> DataFrame:
    """Return the numbered points of the volume chart for one symbol or all symbols."""
    view = DashboardView(as_of, lookback_min, symbol)
    candles = scan_table(spark, source, "stored_candles", view.cutoff)
    return dashboard.volume_series(dashboard.candle_series(candles, view))


def dashboard_snapshot(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    symbol: str | None = None,
    lookback_min: int = DEFAULT_LOOKBACK,
    as_of: datetime = SESSION_END,
) -> DataFrame:
    """Run one full refresh: write both chart series and the tiles, and return an overview."""
    view = DashboardView(as_of, lookback_min, symbol)
    root = resolve_target_folder(spark, target, "snapshot")
    ticks = scan_table(spark, source, "ticks", view.cutoff)
    candles = scan_table(spark, source, "stored_candles", view.cutoff)

    def write_table(name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        df = df.repartitionByRange(*sort_cols) if sort_cols else df
        snapshot_df = df.withColumn("as_of", F.lit(view.as_of))
        return publish(snapshot_df, root / name, sort_by=sort_cols).drop("as_of")

    series = write_table(
        "candle_series", dashboard.candle_series(candles, view), "symbol", "point_no"
    )
    write_table("volume_series", dashboard.volume_series(series), "symbol", "point_no")
    overview = write_table("overview", dashboard.build_overview(ticks, candles, view))
    write_table("metric_tiles", dashboard.format_metrics(overview))
    return overview


def live_dashboard_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    lookback_min: int = DEFAULT_LOOKBACK,
    refresh_sec: int = DEFAULT_REFRESH,
    feed_end: datetime = SESSION_END,
    silent_refreshes: int = 4,
) -> DataFrame:
    """Replay ticks through the live dashboard and return the snapshots taken after the feed ends.

    The clock is simulated: it stays one refresh interval before ``feed_end`` while the ticks are
    ingested, then advances by ``refresh_sec`` on each trigger.
    """
    store = FolderStore(resolve_target_folder(spark, target, "live"))
    live_dashboard = LiveDashboard(store, store.root, lookback_min, keep_history=True)
    feed_end, interval = as_utc(feed_end), refresh_interval(refresh_sec)
    recorder = TickRecorder(
        store, after_batch=lambda: live_dashboard.refresh(feed_end - interval)
    )
    recorder.catch_up(replay(spark, source, "ticks", store.root, batches))
    live_dashboard.play(feed_end + i * interval for i in range(silent_refreshes))
    return Snapshot.of(live_dashboard.published.read_since(feed_end)).statistics.drop(
        "last_close"
    )


def feed_to_dashboard(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    lookback_min: int = DEFAULT_LOOKBACK,
    refresh_sec: int = DEFAULT_REFRESH,
    feed_end: datetime = SESSION_END,
    silent_refreshes: int = 2,
) -> DataFrame:
    """Run the consumer and the dashboard refresh concurrently, and return the final snapshots.

    Snapshots include every symbol that has ever traded. The simulated clock stays one refresh
    interval before ``feed_end`` until the last message is stored, then advances by ``refresh_sec``.
    """
    feed_end, interval = as_utc(feed_end), refresh_interval(refresh_sec)
    root = resolve_target_folder(spark, target, "live")
    consumer = ListingConsumer(root)
    live_dashboard = LiveDashboard(
        FolderStore(root),
        root,
        lookback_min,
        keep_history=True,
        listed=consumer.symbols,
    )
    consumer_query = consumer.start(
        replay(spark, source, "tick_messages", root, batches)
    )

    def generate_refresh_times() -> Iterator[datetime]:
        while consumer_query.isActive:
            yield feed_end - interval
        if consumer_query.exception() is None:
            yield from (feed_end + i * interval for i in range(silent_refreshes))

    try:
        live_dashboard.play(generate_refresh_times())
        consumer_query.awaitTermination()
    finally:
        consumer_query.stop()
    chart_cols = [f"statistics.{name}" for name in ("candles", "volume", "last_close")]
    snapshots = live_dashboard.published.read_since(feed_end).where(
        F.col("tiles").isNotNull()
    )
    return snapshots.select("as_of", "symbol", "tiles.*", *chart_cols)


def answer_stats_requests(spark: SparkSession, source: str) -> DataFrame:
    """Compute point-in-time order statistics for each logged dashboard request."""
    dashboard_requests = scan_table(spark, source, "dashboard_requests")
    return requests.compute_request_stats(
        dashboard_requests, scan_table(spark, source, "ticks")
    )


def answer_chart_requests(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the candle chart that each logged dashboard request would have shown."""
    dashboard_requests = scan_table(spark, source, "dashboard_requests")
    return requests.compute_request_charts(
        dashboard_requests, scan_table(spark, source, "stored_candles")
    )
