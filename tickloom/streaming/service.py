"""Base class for streaming services: micro-batch handling, checkpointing and restarts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.rows import cached
from tickloom.sources.files import Location
from tickloom.sources.table import Layout, LoadId, Table


class Service(ABC):
    """Incrementally updates the tables under ``root`` from a stream.

    Spark commits a batch only after :meth:`write` returns, and retries it otherwise. Writes are
    idempotent: each carries a load ID, so tables skip the loads they have already committed.

    Services that accept arbitrarily late ticks could never evict state from Spark's state store.
    They keep state in their tables instead and access only the time partitions a batch affects.
    """

    name: str
    output_mode = "append"
    rereads_batch = False

    def __init__(self, root: Location):
        self.root = root
        self._tables: list[Table] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def loads(self, batch: DataFrame, batch_id: int) -> Iterator[tuple[DataFrame, int]]:
        """Split a batch into numbered loads. The split must be deterministic across retries."""
        yield batch, batch_id

    @abstractmethod
    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        """Write one batch of the prepared stream."""

    def start(
        self, stream: DataFrame, interval_sec: float | None = None
    ) -> StreamingQuery:
        """Start or resume the service. Without an interval it stops once it has caught up."""
        checkpoint = self.root / f"_progress/{self.name}"
        if self.has_written() and not checkpoint.exists():
            raise RuntimeError(
                f"{self.name} has written before, but {checkpoint.path} is missing"
            )
        trigger = {"availableNow": True}
        if interval_sec is not None:
            trigger = {"processingTime": f"{round(interval_sec * 1000)} milliseconds"}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, resuming from the last checkpoint."""
        self.start(stream).awaitTermination()

    def has_written(self) -> bool:
        """Return whether a previous run committed load IDs that a fresh start would reuse."""
        return any(self.name in table.version().loads for table in self._tables)

    def table(self, name: str, layout: Layout) -> Table:
        """Register and return a table for this service, creating it if it does not exist."""
        self._tables.append(Table(self.root / name, layout))
        return self._tables[-1]

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) if self.rereads_batch else nullcontext():
            for load_df, load_number in self.loads(batch, batch_id):
                self.write(load_df, LoadId(self.name, load_number))
