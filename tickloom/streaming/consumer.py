"""Streaming consumer that turns queue messages into stored ticks, candles and rejects."""

import logging
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.candles import Order, build_candles, candle_key
from tickloom.operators.decode import decode_messages, validate_ticks
from tickloom.operators.filters import exclude_cancels
from tickloom.schemas import LONG, REJECT, TEXT, TIME, build_schema
from tickloom.sources.files import Location
from tickloom.sources.store import CANDLES, TICKS, FolderStore, Store
from tickloom.sources.table import MergeSpec, Layout, LoadId
from tickloom.streaming.polls import PollSplitter
from tickloom.streaming.service import Service

log = logging.getLogger(__name__)

_POLLS_PER_PERIOD = 1000
_POLL_TOTALS = MergeSpec.summing("msgs", "rejected", "candles")


class Consumer(Service):
    """Appends every valid tick, then upserts the batch's candles into the candle table.

    Late ticks are never dropped. Rejects and checkpoints are stored under ``root``, as are ticks
    and candles unless another ``store`` is given. A micro-batch of more than ``batch_cap`` messages
    is split by queue offset into smaller batches, which are committed ``batches_per_commit`` at a
    time. ``after_write`` is called after each write to the tick or candle table.
    """

    name = "consumer"
    rereads_batch = True

    def __init__(
        self,
        root: Location,
        order: Order = Order.BATCH_EVENT_TIME,
        store: Store | None = None,
        batch_cap: int | None = None,
        batches_per_commit: int = 1,
        after_write: Callable[[str, LoadId], None] = lambda table, load_id: None,
    ):
        super().__init__(root)
        self.order = order
        self.store = store or FolderStore(root)
        if order not in self.store.orders:
            raise ValueError(
                f"this store can't keep candles in {order} order across batches"
            )
        self.rejects = self.table(
            "rejects", Layout(build_schema(REJECT, batch_id=LONG))
        )
        self._polls = PollSplitter(
            root / f"_progress/{self.name}_polls", batch_cap, batches_per_commit
        )
        self._after_write = after_write

    def start(
        self, stream: DataFrame, interval_sec: float | None = None
    ) -> StreamingQuery:
        order_file = self.root / f"_progress/{self.name}_order"
        if not order_file.exists():
            order_file.create_text(self.order)
        if (stored_order := order_file.read_text()) != self.order:
            raise ValueError(
                f"the stored candles are in {stored_order} order, not {self.order}"
            )
        return super().start(stream, interval_sec)

    def loads(self, batch: DataFrame, batch_id: int) -> Iterator[tuple[DataFrame, int]]:
        return self._polls.of(batch, batch_id)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_for_batches(stream)

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        start = time.monotonic()
        ticks, rejects = validate_ticks(batch, "batch_id")
        num_valid, num_invalid = count_messages(batch)
        if num_invalid:
            self.rejects.append(rejects, load_id)
        num_candles = 0
        if num_valid:
            self.store.append_ticks(ticks, load_id)
            self._after_write(TICKS, load_id)
            num_candles = self.store.upsert_candles(
                build_candles(ticks, self.order), load_id
            )
            self._after_write(CANDLES, load_id)
        if num_valid or num_invalid:
            stats = (
                load_id.number,
                num_valid,
                num_invalid,
                num_candles,
                time.monotonic() - start,
            )
            log.info("batch %d: %d messages, %d rejected, %d candles, %.2f s", *stats)

    def has_written(self) -> bool:
        return super().has_written() or self.store.last_load(self.name) is not None


class ListingConsumer(Consumer):
    """A consumer that also maintains a ``symbols`` table, so readers avoid a full tick scan."""

    def __init__(self, root: Location):
        super().__init__(root)
        self.symbols = self.table("symbols", Layout(build_schema(symbol=TEXT)))

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        super().write(batch, load_id)
        ticks, _ = validate_ticks(batch)
        self.symbols.append(
            ticks.select("symbol").subtract(self.symbols.read()), load_id
        )


class PollMetrics(Service):
    """Counts messages, rejects and candles per poll, regardless of micro-batch boundaries."""

    name = "poll_metrics"
    rereads_batch = True

    def __init__(self, root: Location):
        super().__init__(root)
        key_schema = build_schema(batch_id=LONG, ts_bucket=TIME, symbol=TEXT)
        metrics_schema = build_schema(
            batch_id=LONG, msgs=LONG, rejected=LONG, candles=LONG
        )
        self.counted = self.table(
            "counted_candles", Layout(key_schema, "batch_id", _POLLS_PER_PERIOD)
        )
        layout = Layout(
            metrics_schema, "batch_id", _POLLS_PER_PERIOD, fold=_POLL_TOTALS
        )
        self.metrics = self.table("poll_metrics", layout)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).select(
            "batch_id", "ts", "symbol", "order_type", "reason"
        )

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        start = time.monotonic()
        batch = batch.fillna({"batch_id": load_id.number})
        is_valid = F.col("reason").isNull()
        existing_keys = self.counted.read(self.counted.count_by_period(batch))
        batch_keys = exclude_cancels(batch.where(is_valid)).select(
            "batch_id", *candle_key()
        )
        new_keys = batch_keys.subtract(existing_keys)
        counts = batch.select(
            "batch_id",
            is_valid.cast("long").alias("msgs"),
            (~is_valid).cast("long").alias("rejected"),
            F.lit(0).alias("candles"),
        ).union(new_keys.select("batch_id", F.lit(0), F.lit(0), F.lit(1)))
        # Write the keys after the metrics, so a retried batch still treats them as new.
        self.metrics.append(_POLL_TOTALS(counts), load_id)
        self.counted.append(new_keys, load_id)
        log.info(
            "batch %d: metrics updated in %.2f s",
            load_id.number,
            time.monotonic() - start,
        )

    def result(self) -> DataFrame:
        """Return metrics for the polls with at least one valid message."""
        return self.metrics.read().where(F.col("msgs") > 0)


def decode_for_batches(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping the raw payload only for rejects to halve the cached batch size."""
    decoded = decode_messages(messages.select("seq", "batch_id", "value"))
    return decoded.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )


def count_messages(decoded: DataFrame) -> tuple[int, int]:
    """Return the counts of valid and invalid messages."""
    total, num_invalid = decoded.agg(F.count("*"), F.count("reason")).first()
    return total - num_invalid, num_invalid
