"""Dashboard tables refreshed on a timer, so the lookback window advances on an idle feed."""

import logging
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.candles import Order, build_candles
from tickloom.operators.dashboard import (
    COUNT_COLUMNS,
    DEFAULT_LOOKBACK,
    TILE_COLUMNS,
    DashboardView,
    build_overview,
    tile_texts,
)
from tickloom.schemas import CANDLE, DOUBLE, LONG, PRICE, TEXT, TIME, build_schema
from tickloom.sources.files import Location, create_work_folder
from tickloom.sources.store import FolderStore, Store
from tickloom.sources.table import Layout, LoadId, Table
from tickloom.streaming.service import Service

log = logging.getLogger(__name__)

# The range and default of the dashboard's refresh interval, in seconds.
MIN_REFRESH, DEFAULT_REFRESH, MAX_REFRESH = 1, 3, 10

_MAX_CONSECUTIVE_FAILURES = 5

_STATISTICS = build_schema(
    **dict.fromkeys(COUNT_COLUMNS, LONG),
    avg_price=DOUBLE,
    cancel_ratio=DOUBLE,
    candles=LONG,
    volume=LONG,
    last_close=PRICE,
)
_POINT = build_schema(
    **{field.name: field.dataType for field in CANDLE if field.name != "symbol"}
)
# A row holds either a symbol's statistics and tiles, or one candle of its series.
_SNAPSHOT = build_schema(
    as_of=TIME,
    symbol=TEXT,
    statistics=_STATISTICS,
    tiles=build_schema(**dict.fromkeys(TILE_COLUMNS, TEXT)),
    candle=_POINT,
)


class Snapshot(NamedTuple):
    """The dashboard's DataFrames, each with ``as_of`` and ``symbol`` columns."""

    statistics: DataFrame
    tiles: DataFrame
    series: DataFrame

    @property
    def volumes(self) -> DataFrame:
        """The data points for the volume chart."""
        return self.series.select("as_of", "symbol", "ts_bucket", "volume")

    @classmethod
    def of(cls, snapshot_df: DataFrame) -> "Snapshot":
        """Split rows of the ``live_snapshot`` table into statistics, tiles and candle series."""
        return cls._make(
            snapshot_df.where(F.col(column).isNotNull()).select(
                "as_of", "symbol", f"{column}.*"
            )
            for column in ("statistics", "tiles", "candle")
        )


def refresh_interval(seconds: int) -> timedelta:
    """Validate that the refresh interval is in the allowed range and return it as a timedelta."""
    if not MIN_REFRESH <= seconds <= MAX_REFRESH:
        raise ValueError(f"the refresh must be {MIN_REFRESH} to {MAX_REFRESH} seconds")
    return timedelta(seconds=seconds)


class LiveDashboard:
    """Publishes a store's statistics, metric tiles, candle series and volume series to ``root``.

    Each snapshot is committed atomically to one table, so readers see a consistent ``as_of``. With
    ``keep_history``, earlier snapshots are retained instead of overwritten. Symbols in the
    ``listed`` table are shown with zeros when they have no ticks in the lookback window.
    """

    def __init__(
        self,
        store: Store,
        root: Location,
        lookback_min: int = DEFAULT_LOOKBACK,
        symbol: str | None = None,
        keep_history: bool = False,
        listed: Table | None = None,
    ):
        self.store, self.listed = store, listed
        self.view = DashboardView(None, lookback_min, symbol)
        self.keep_history = keep_history
        layout = Layout(_SNAPSHOT, "as_of", 1, sort_by=("symbol", "candle.ts_bucket"))
        self.published = Table(root / "live_snapshot", layout)

    def refresh(self, as_of: datetime) -> bool:
        """Publish a snapshot. On failure, log the error, keep the previous one and return False."""
        view = DashboardView(as_of, self.view.lookback_min, self.view.symbol)
        try:
            staged = self.published.stage(self._snapshot(view))
            outdated = self.published.version().names(
                staged if self.keep_history else None
            )
            self.published.commit(staged, outdated)
        except Exception:
            log.exception(
                "the refresh as of %s failed; the next one will try again", view.as_of
            )
            return False
        return True

    def start(
        self,
        refresh_sec: int = DEFAULT_REFRESH,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ) -> StreamingQuery:
        """Refresh every ``refresh_sec`` as of ``clock()``, whether or not ticks arrive."""
        return self._timer(refresh_interval(refresh_sec), lambda: self.refresh(clock()))

    def play(self, timestamps: Iterable[datetime]) -> None:
        """Replay ``timestamps`` at the minimum refresh interval, publishing a snapshot for each."""
        timestamps = iter(timestamps)
        pending_ts, failures = next(timestamps, None), 0

        def refresh_pending() -> None:
            nonlocal pending_ts, failures
            if pending_ts and self.refresh(pending_ts):
                pending_ts, failures = next(timestamps, None), 0
            elif pending_ts:
                failures += 1

        query = self._timer(refresh_interval(MIN_REFRESH), refresh_pending)
        try:
            while (
                pending_ts and failures < _MAX_CONSECUTIVE_FAILURES and query.isActive
            ):
                query.awaitTermination(0.1)
        finally:
            query.stop()
        if pending_ts:
            raise RuntimeError(
                f"the refresh as of {pending_ts} keeps failing; see the log"
            )

    def _snapshot(self, view: DashboardView) -> DataFrame:
        # Candles are written after their ticks. Read them first so they are never ahead of ticks.
        candles = self.store.read_candles(view.cutoff)
        listed = self.listed.read() if self.listed else None
        overview = build_overview(
            self.store.read_ticks(view.cutoff), candles, view, listed
        ).select(
            "symbol",
            F.struct(*_STATISTICS.names).alias("statistics"),
            F.struct(*tile_texts()).alias("tiles"),
        )
        series = view.shown(candles, "ts_bucket")
        series = series.select("symbol", F.struct(*_POINT.names).alias("candle"))
        snapshot_df = overview.unionByName(series, allowMissingColumns=True)
        return snapshot_df.withColumn("as_of", F.lit(view.as_of))

    def _timer(
        self, interval: timedelta, callback: Callable[[], object]
    ) -> StreamingQuery:
        spark = self.published.root.spark
        reader = spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        return (
            reader.load()
            .writeStream.foreachBatch(lambda batch, batch_id: callback())
            .option("checkpointLocation", create_work_folder(spark, "timer").path)
            .trigger(processingTime=f"{interval.seconds} seconds")
            .start()
        )


class TickRecorder(Service):
    """Writes typed ticks and their candles to a store, calling ``after_batch`` after each batch."""

    name = "tick_recorder"
    rereads_batch = True

    def __init__(self, store: FolderStore, after_batch: Callable[[], object]):
        super().__init__(store.root)
        self.store = store
        self._after_batch = after_batch

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        self.store.append_ticks(batch, load_id)
        self.store.upsert_candles(build_candles(batch, Order.EVENT_TIME), load_id)
        self._after_batch()

    def has_written(self) -> bool:
        return self.store.last_load(self.name) is not None
