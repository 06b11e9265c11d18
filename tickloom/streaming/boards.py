"""Streaming services that maintain price and activity tables from a stream of ticks."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.prices import relative_change
from tickloom.functions.times import DAY, HOUR, MINUTE, time_bucket, utc_date
from tickloom.operators.candles import CANDLE_FOLD, Order, build_candles, ohlcv
from tickloom.operators.filters import exclude_cancels, is_type
from tickloom.plans.sessions import Sessionizer
from tickloom.schemas import (
    CANCEL,
    CANDLE,
    CANDLE_KEY,
    LONG,
    MARKET,
    MERGEABLE_CANDLE,
    TEXT,
    TIME,
    build_schema,
)
from tickloom.session import one_partition_per_local_core
from tickloom.sources.files import Location
from tickloom.sources.table import MergeSpec, Layout, LoadId
from tickloom.streaming.service import Service

log = logging.getLogger(__name__)

# Spark's watermark starts at the Unix epoch and would drop pre-1970 events as late. To avoid that,
# the watermark column is the event time shifted forward by exactly 2,000 years.
_CLOCK_LEAD = timedelta(days=730_485)


class BoundedCandles(Service):
    """Emits candles immediately and updates them until the ``lateness_sec`` watermark passes.

    Spark's state store holds only the open one-second windows. Ticks behind the watermark are
    dropped, and drops are logged per batch. A single far-future timestamp advances the watermark
    for all symbols, so check the lateness report first.
    """

    name = "bounded_candles"
    output_mode = "update"

    def __init__(self, root: Location, lateness_sec: int = 10):
        super().__init__(root)
        self.lateness_sec = lateness_sec
        # tick_count grows with every update, so the highest count identifies the latest version.
        latest = {
            n: f"max_by({n}, tick_count)" for n in CANDLE.names if n not in CANDLE_KEY
        }
        self.candles = self.table(
            "live_candles", Layout(CANDLE, "ts_bucket", fold=MergeSpec(latest))
        )
        self._query, self._reported = None, -1

    def start(
        self, stream: DataFrame, interval_sec: float | None = None
    ) -> StreamingQuery:
        with one_partition_per_local_core(stream.sparkSession):
            self._query = super().start(stream, interval_sec)
        return self._query

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self.report_drops()

    def report_drops(self) -> None:
        """Log the watermark drop counts for batches completed since the last report."""
        for progress in self._query.recentProgress if self._query else []:
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped and progress.batchId > self._reported:
                log.warning(
                    "batch %d: late ticks of %d candles dropped",
                    progress.batchId,
                    dropped,
                )
                self._reported = progress.batchId

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            exclude_cancels(stream)
            .withColumn("clock", F.col("ts") + _CLOCK_LEAD)
            .withWatermark("clock", f"{self.lateness_sec} seconds")
            .groupBy(F.window("clock", "1 second"), "symbol")
            .agg(*ohlcv(Order.EVENT_TIME.position()))
            .withColumn("ts_bucket", F.col("window.start") - _CLOCK_LEAD)
            .select(*CANDLE.names)
        )

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        self.report_drops()
        self.candles.append(batch, load_id)

    def result(self) -> DataFrame:
        return self.candles.read()


class PriceBoard(Service):
    """Tracks each symbol's last price, range, volume and change using daily event-time candles."""

    name = "price_board"

    def __init__(self, root: Location):
        super().__init__(root)
        layout = Layout(MERGEABLE_CANDLE, "ts_bucket", DAY, fold=CANDLE_FOLD)
        self.days = self.table("price_board", layout)

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        self.days.append(build_candles(batch, Order.EVENT_TIME, DAY), load_id)

    def result(self) -> DataFrame:
        change_ratio = F.when(
            F.col("open") > 0, relative_change(F.col("open"), F.col("close"))
        )
        return self.days.read().select(
            "symbol",
            utc_date("ts_bucket").alias("tick_date"),
            "open",
            "high",
            "low",
            F.col("close").alias("last_price"),
            F.timestamp_micros("close_key.micros").alias("last_ts"),
            "volume",
            change_ratio.alias("change_ratio"),
        )


class CancelRatios(Service):
    """Computes the CANCEL-to-MARKET ratio over ``window_sec`` windows that slide every second."""

    name = "cancel_ratios"

    def __init__(self, root: Location, window_sec: int = 5):
        super().__init__(root)
        self.window_sec = window_sec
        schema = build_schema(
            symbol=TEXT, window_start=TIME, cancels=LONG, markets=LONG
        )
        layout = Layout(
            schema, "window_start", fold=MergeSpec.summing("cancels", "markets")
        )
        self.windows = self.table("cancel_ratios", layout)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_type(CANCEL, MARKET)).select(
            "symbol", "ts", "order_type"
        )

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        window = F.window("ts", f"{self.window_sec} seconds", "1 second")
        counts = batch.groupBy("symbol", window["start"].alias("window_start")).agg(
            F.count_if(is_type(CANCEL)).alias("cancels"),
            F.count_if(is_type(MARKET)).alias("markets"),
        )
        self.windows.append(counts, load_id)

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "cancel_to_fill", F.try_divide("cancels", "markets")
        )


class ActivitySessions(Service):
    """Sessionizes ticks on gaps longer than ``gap_sec``. A late tick can merge two sessions.

    Each batch appends only its own partial sessions, which are merged on read.
    """

    name = "activity_sessions"

    def __init__(self, root: Location, gap_sec: int = 30):
        super().__init__(root)
        sum_fields = dict.fromkeys(("total_ticks", "cancels", "volume"), LONG)
        self.sessions = Sessionizer(["symbol"], gap_sec, list(sum_fields))
        schema = build_schema(
            symbol=TEXT, slot=TIME, start_ts=TIME, end_ts=TIME, **sum_fields
        )
        boundary_aggs = {"start_ts": "min(start_ts)", "end_ts": "max(end_ts)"}
        merge_spec = MergeSpec(
            boundary_aggs | MergeSpec.summing(*sum_fields).aggregates
        )
        self.pieces = self.table(
            "activity_sessions", Layout(schema, "slot", fold=merge_spec)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "symbol",
            "ts",
            F.lit(1).alias("total_ticks"),
            is_type(CANCEL).cast("int").alias("cancels"),
            F.when(is_type(CANCEL), 0).otherwise(F.col("size")).alias("volume"),
        )

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        slot = F.greatest(
            *[time_bucket("start_ts", sec) for sec in (self.sessions.gap_sec, HOUR)]
        )
        self.pieces.append(self.sessions.slots(batch).withColumn("slot", slot), load_id)

    def result(self) -> DataFrame:
        return self.sessions.across_hours(
            self.sessions.within_hours(self.pieces.read())
        )


class HeavySymbols(Service):
    """Finds symbols with at least ``min_share`` of a window's ticks using a Misra-Gries summary.

    Each window stores its exact total and at most ``num_counters`` symbols. Counts are never
    overestimated, and are underestimated by at most ``1 / (num_counters + 1)`` of the total,
    regardless of batch boundaries (Agarwal et al., "Mergeable Summaries", 2012).
    """

    name = "heavy_symbols"

    def __init__(
        self,
        root: Location,
        window_sec: int = 5 * MINUTE,
        min_share: float = 0.02,
        num_counters: int = 250,
    ):
        super().__init__(root)
        if min_share * (num_counters + 1) <= 1:
            raise ValueError("too few counters to find so small a share")
        self.window_sec = window_sec
        self.min_share = min_share
        self.counters = num_counters
        # The row with a null symbol holds the window total.
        schema = build_schema(window_start=TIME, symbol=TEXT, ticks=LONG)
        self.summaries = self.table("heavy_symbols", Layout(schema, "window_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            time_bucket("ts", self.window_sec).alias("window_start"), "symbol"
        )

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        keys = ["window_start", "symbol"]
        counts = batch.groupingSets([keys, keys[:1]], *keys).agg(
            F.count("*").alias("ticks")
        )
        self.summaries.merge(counts, self._condense, load_id)

    def result(self) -> DataFrame:
        ticks = F.col("ticks")
        is_total = F.col("symbol").isNull()
        window = Window.partitionBy("window_start")
        total = F.max(ticks).over(window)
        # Each decrement applies to at least ``self.counters + 1`` symbols, which bounds the error.
        error = F.sum(F.when(is_total, ticks).otherwise(-ticks)).over(window) / (
            self.counters + 1
        )
        return (
            self.summaries.read()
            .withColumns(
                {"window_ticks": total, "share_at_most": (ticks + error) / total}
            )
            .where(~is_total & (F.col("share_at_most") >= self.min_share))
            .select(
                "window_start", "symbol", ticks.alias("symbol_ticks"), "window_ticks"
            )
        )

    def _condense(self, stored_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
        """Merge the counts, then subtract the largest evicted count from every symbol's count."""
        ticks = F.col("ticks")
        is_total = F.col("symbol").isNull()
        window = Window.partitionBy("window_start")
        cutoff_rank = self.counters + 2
        decrement = F.max(
            F.when(F.col("place") == cutoff_rank, ticks).otherwise(0)
        ).over(window)
        return (
            MergeSpec.summing("ticks")(stored_counts.unionByName(new_counts))
            .withColumn(
                "place", F.row_number().over(window.orderBy(ticks.desc(), "symbol"))
            )
            .where(F.col("place") <= cutoff_rank)
            .withColumn("ticks", F.when(is_total, ticks).otherwise(ticks - decrement))
            .where(ticks > 0)
        )
