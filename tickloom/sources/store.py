"""A store that holds a tick table and a one-second candle table in a single folder."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR
from tickloom.operators.candles import (
    CANDLE_FOLD,
    Order,
    to_mergeable_candles,
    with_merge_sequence,
    drop_merge_columns,
)
from tickloom.plans.rows import cached
from tickloom.schemas import ALERT, CANDLE_KEY, MERGEABLE_CANDLE, REJECT, TICK
from tickloom.sources.files import Location
from tickloom.sources.table import Layout, LoadId, Table

TICKS, CANDLES = "ticks", "candles_1s"

TICK_LAYOUT = Layout(TICK, "ts", DAY, sort_by=("symbol", "ts", "id"))
CANDLE_LAYOUT = Layout(
    MERGEABLE_CANDLE, "ts_bucket", HOUR, ("symbol", "ts_bucket"), CANDLE_FOLD
)
ALERT_LAYOUT = Layout(ALERT, "ts", HOUR, sort_by=("symbol", "ts"))
REJECT_LAYOUT = Layout(REJECT)

# Types of one-off load.
IMPORT, BULK = "import", "bulk"


class ConstraintError(ValueError):
    """A load held a null or a repeated key. None of its rows were stored."""


class Store(Protocol):
    """The storage interface used by the consumer and the dashboard."""

    orders: Collection[Order]
    """The tick orderings that the store can preserve across loads."""

    def append_ticks(self, ticks: DataFrame, load: LoadId) -> None:
        """Append ticks. Idempotent per load."""

    def upsert_candles(self, candles: DataFrame, load: LoadId) -> int:
        """Upsert candles and return their count. Idempotent per load."""

    def last_load(self, writer: str) -> int | None:
        """Return the writer's latest load number, or None if it has no committed loads."""

    def read_ticks(self, since: datetime | None = None) -> DataFrame:
        """Read all ticks, or only those at or after ``since``."""

    def read_candles(self, since: datetime | None = None) -> DataFrame:
        """Read all candles, or only those at or after ``since``."""


class FolderStore:
    """A :class:`Store` backed by Parquet tables, which are created if missing.

    A bulk load is ordered after all existing data and before all subsequent loads.
    """

    orders = tuple(Order)

    def __init__(self, root: Location):
        self.root = root
        self.ticks = Table(root / TICKS, TICK_LAYOUT)
        self.candles = Table(root / CANDLES, CANDLE_LAYOUT)

    def append_ticks(self, ticks: DataFrame, load: LoadId) -> None:
        self.ticks.append(ticks, load)

    def upsert_candles(self, candles: DataFrame, load: LoadId) -> int:
        if self.candles.skips(load):
            return 0
        with cached(candles):
            self.candles.append(with_merge_sequence(candles, self.turn_of(load)), load)
            return candles.count()

    def turn_of(self, load: LoadId) -> int:
        """Return the merge sequence number of ``load``.

        Bulk loads get odd numbers, and all batches between two bulk loads share an even number.
        """
        writers = {**self.candles.version().loads, load.writer: load.number}
        bulk_writers = [writer for writer in writers if writer.startswith(f"{BULK}-")]
        return (
            2 * bulk_writers.index(load.writer) + 1
            if load.writer in bulk_writers
            else 2 * len(bulk_writers)
        )

    def last_load(self, writer: str) -> int | None:
        return self.ticks.version().loads.get(writer)

    def read_ticks(self, since: datetime | None = None) -> DataFrame:
        return self.ticks.read_since(since) if since else self.ticks.read()

    def read_candles(self, since: datetime | None = None) -> DataFrame:
        return drop_merge_columns(
            self.candles.read_since(since) if since else self.candles.read()
        )

    def import_ticks(self, ticks: DataFrame) -> None:
        """Import external ticks idempotently, failing on any null or duplicate id."""
        _insert_checked(self.ticks, ticks, ["id"])

    def import_candles(self, candles: DataFrame) -> None:
        """Import candles from earlier runs idempotently, failing on any null or duplicate key."""
        _insert_checked(self.candles, to_mergeable_candles(candles), CANDLE_KEY)


def table_counts(store: Store) -> DataFrame:
    """Return the row counts of the tick and candle tables."""
    tick_count_df, candle_count_df = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in ((TICKS, store.read_ticks()), (CANDLES, store.read_candles()))
    )
    return tick_count_df.unionByName(candle_count_df)


def _insert_checked(table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
    load = LoadId.of(IMPORT, df) if table.version().loads else None
    if table.skips(load):
        return
    has_null = reduce(or_, [F.col(name).isNull() for name in table.layout.schema.names])
    violation = (
        df.select(*key_cols, has_null.alias("has_null"))
        .unionByName(table.read().select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("rows"), F.some("has_null").alias("has_null"))
        .where((F.col("rows") > 1) | F.col("has_null"))
        # Without a sort, first() would run successive jobs over a growing number of partitions.
        .orderBy(*key_cols)
        .first()
    )
    if violation:
        reason = "a null" if violation.has_null else "a repeated key"
        raise ConstraintError(
            f"{table.root.path}: {reason} at {[violation[k] for k in key_cols]}"
        )
    if load is None:
        table.append_first(df, IMPORT)
    else:
        table.append(table.layout.gathered(df), load)
