"""Derive fills, which the feed does not provide, by matching orders with price-time priority.

* A LIMIT matches opposite orders at its price or better, and any remainder rests on the book.
* A MARKET order matches at any price, and any remainder is discarded.
* A CANCEL removes its size from its own side and price, newest orders first.

A fill depends on all earlier orders for its symbol, and an order sequence has no compact summary.
Symbols therefore run in parallel, but a long history runs in sequential chunks (``leg``). Fills
and the remaining book are materialized between chunks, which bounds both the input per task and
the recomputation after a task failure.

Side and price are encoded as one signed ``level``: the price for a SELL, or the negated price for
a BUY. The lowest level is then the best on either side.
"""

import math
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.functions.prices import from_units, to_units
from tickloom.operators.filters import filter_valid_orders, is_side, is_type
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.legs import (
    Batches,
    to_arrow_batches,
    assign_blocks_to_chunks,
    values_of,
    map_sorted_batches,
)
from tickloom.plans.rows import broadcast_if_small, repartition_by_row_count
from tickloom.schemas import BUY, INT, LIMIT, LONG, MARKET, SELL, TEXT, build_schema
from tickloom.sources.files import materialize

ORDERS_PER_CHUNK = 5_000_000

_LIMIT, _MARKET, _CANCEL = range(3)
_ORDER_SCHEMA = build_schema(
    symbol=TEXT, last_leg=INT, kind=INT, level=LONG, size=INT, id=LONG, micros=LONG
)
_MATCHED_SCHEMA = build_schema(_ORDER_SCHEMA, maker_id=LONG, maker_micros=LONG)
# Fields buffered for each fill, following the taker's row index in its batch.
_FILL_FIELDS = ("level", "size", "maker_id", "maker_micros")


def derive_fills(
    ticks: DataFrame, orders_per_chunk: int = ORDERS_PER_CHUNK
) -> DataFrame:
    """Return one fill per matched pair of taker and maker orders, at the maker's price."""
    *earlier_chunks, (final_chunk, final_count) = _split_into_chunks(
        _prepare_orders(ticks), orders_per_chunk
    )
    is_fill = F.col("maker_id").isNotNull()
    resting_orders = final_chunk.limit(0)
    fills = []
    for leg, (orders, count) in enumerate(earlier_chunks, start=1):
        # Resting orders predate this chunk and never cross, so replaying them restores the book.
        matched = materialize(
            _match_chunk(orders.union(resting_orders), count, leg), "matched"
        )
        resting_orders = matched.where(~is_fill).select(*_ORDER_SCHEMA.names)
        fills.append(matched.where(is_fill))
    fills.append(
        _match_chunk(
            final_chunk.union(resting_orders), final_count, len(earlier_chunks) + 1
        )
    )
    return reduce(DataFrame.union, fills).select(
        F.col("id").alias("taker_id"),
        "maker_id",
        F.timestamp_micros("micros").alias("ts"),
        "symbol",
        F.when(F.col("level") > 0, BUY).otherwise(SELL).alias("side"),
        from_units(F.abs("level")).alias("price"),
        "size",
        (F.col("micros") - F.col("maker_micros")).alias("rested_us"),
    )


def _prepare_orders(ticks: DataFrame) -> DataFrame:
    kind = (
        F.when(is_type(LIMIT), _LIMIT).when(is_type(MARKET), _MARKET).otherwise(_CANCEL)
    )
    return filter_valid_orders(ticks.dropna(subset=["symbol", "ts"])).select(
        "symbol",
        kind.alias("kind"),
        (to_units(F.col("price")) * F.when(is_side(BUY), -1).otherwise(1)).alias(
            "level"
        ),
        F.col("size").cast(INT),
        F.col("id").cast(LONG),
        F.unix_micros("ts").alias("micros"),
    )


def _split_into_chunks(
    orders: DataFrame, orders_per_chunk: int
) -> list[tuple[DataFrame, int]]:
    """Return each chunk's orders and row count. Symbols that need no split go in the last chunk."""
    symbol_counts = materialize(orders.groupBy("symbol").count(), "symbols")
    is_large = F.col("count") > orders_per_chunk
    totals = symbol_counts.agg(
        F.count_if(is_large), F.sum(F.when(~is_large, F.col("count")))
    ).first()
    large_symbol_count = totals[0]
    unchunked_count = totals[1] or 0

    def as_single_chunk(df: DataFrame) -> DataFrame:
        return df.withColumn("last_leg", F.lit(1)).select(*_ORDER_SCHEMA.names)

    if not large_symbol_count:
        return [(as_single_chunk(orders), unchunked_count)]
    large_symbols = broadcast_if_small(symbol_counts.where(is_large).select("symbol"))
    chunked, unchunked = (
        orders.join(large_symbols, "symbol", how) for how in ("left_semi", "left_anti")
    )
    chunked = with_even_blocks(chunked, "block", F.col("micros"), F.col("id"))
    chunk_assignments = broadcast_if_small(
        materialize(assign_blocks_to_chunks(chunked, orders_per_chunk), "legs")
    )
    chunked = chunked.join(chunk_assignments, ["symbol", "block"]).select(
        "leg", *_ORDER_SCHEMA.names
    )
    chunked = materialize(chunked.sortWithinPartitions("leg"), "orders")
    *earlier_chunks, (final_chunk, final_count) = [
        (chunked.where(F.col("leg") == leg).drop("leg"), count)
        for leg, count in sorted(chunked.groupBy("leg").count().collect())
    ]
    return [
        *earlier_chunks,
        (final_chunk.union(as_single_chunk(unchunked)), final_count + unchunked_count),
    ]


def _match_chunk(orders: DataFrame, count: int, leg: int) -> DataFrame:
    """Match one chunk and return its fills plus the resting orders to carry over to the next.

    A fill row is the taker's order with the maker's level and the filled size. Resting orders
    have a null ``maker_id``.
    """
    match_fn = partial(_match_batches, leg, to_arrow_schema(_MATCHED_SCHEMA))
    by_symbol = repartition_by_row_count(orders, ["symbol"], count)
    return map_sorted_batches(
        by_symbol,
        ["symbol", "micros", "id"],
        _ORDER_SCHEMA.names,
        match_fn,
        _MATCHED_SCHEMA,
    )


class _OrderBook:
    """A symbol's resting orders, stored as a FIFO queue of ``(size, id, micros)`` per level."""

    def __init__(self, symbol: str | None = None, last_leg: int = 0):
        self.symbol, self._last_leg = symbol, last_leg
        self._queues: dict[int, deque[tuple[int, int, int]]] = {}
        self._bids, self._asks = [], []

    def left_after(self, leg: int) -> Iterator[tuple]:
        """Yield the resting orders to carry over if the symbol has a chunk after ``leg``."""
        if leg < self._last_leg:
            for level, queue in self._queues.items():
                for order in queue:
                    yield self.symbol, self._last_leg, _LIMIT, level, *order, None, None

    def apply(self, orders: Iterator[tuple], fill_buffer: list[int]) -> None:
        """Match ``orders`` in sequence, appending each fill's values to ``fill_buffer``."""
        queues = self._queues
        bids = self._bids
        asks = self._asks
        for row_index, kind, level, size, tick_id, micros in orders:
            if kind == _CANCEL:
                self._withdraw(level, size)
                continue
            same_side, opposite_side = (bids, asks) if level < 0 else (asks, bids)
            limit_level = -level if kind == _LIMIT else math.inf
            while (
                size
                and opposite_side
                and (best_level := opposite_side[0]) <= limit_level
            ):
                if queue := queues[best_level]:
                    fill_size, maker_id, maker_micros = queue.popleft()
                    if fill_size > size:
                        queue.appendleft((fill_size - size, maker_id, maker_micros))
                        fill_size = size
                    size -= fill_size
                    fill_buffer += (
                        row_index,
                        best_level,
                        fill_size,
                        maker_id,
                        maker_micros,
                    )
                if not queue:
                    del queues[heappop(opposite_side)]
            if size and kind == _LIMIT:
                if (queue := queues.get(level)) is None:
                    queue = queues[level] = deque()
                    heappush(same_side, level)
                queue.append((size, tick_id, micros))

    def _withdraw(self, level: int, size: int) -> None:
        queue = self._queues.get(level)
        while queue and size > 0:
            resting_size, tick_id, micros = queue.pop()
            if resting_size > size:
                queue.append((resting_size - size, tick_id, micros))
            size -= resting_size


def _match_batches(leg: int, schema: pa.Schema, batches: Batches) -> Batches:
    book = _OrderBook()
    for batch in batches:
        columns = [
            values_of(batch[name]) for name in ("kind", "level", "size", "id", "micros")
        ]
        orders = zip(range(len(batch)), *columns, strict=True)
        symbol_runs = pc.run_end_encode(batch["symbol"])
        start = 0
        fill_buffer = []
        for symbol, end in zip(
            values_of(symbol_runs.values), values_of(symbol_runs.run_ends), strict=True
        ):
            if symbol != book.symbol:
                yield from to_arrow_batches(book.left_after(leg), schema)
                book = _OrderBook(symbol, batch["last_leg"][start].as_py())
            book.apply(islice(orders, end - start), fill_buffer)
            start = end
        if fill_buffer:
            yield _build_fills_batch(batch, fill_buffer, schema)
    yield from to_arrow_batches(book.left_after(leg), schema)


def _build_fills_batch(
    orders: pa.RecordBatch, fill_buffer: list[int], schema: pa.Schema
) -> pa.RecordBatch:
    taker_indices, *fill_columns = (
        np.fromiter(fill_buffer, np.int64, len(fill_buffer))
        .reshape(-1, 1 + len(_FILL_FIELDS))
        .T
    )
    columns = dict(
        zip(orders.schema.names, orders.take(taker_indices).columns, strict=True)
    )
    columns |= {
        name: pa.array(values)
        for name, values in zip(_FILL_FIELDS, fill_columns, strict=True)
    }
    return pa.record_batch(
        [columns[f.name].cast(f.type) for f in schema], schema=schema
    )
