"""Infer the resting order book from a feed that has no fills or references between orders.

* A LIMIT rests at its price and clears any opposite orders that it locks or crosses.
* A CANCEL removes its size from its own side and price, newest orders first.
* A MARKET order clears all better opposite levels and consumes its size at its own price.
* Nothing else removes an order, unless the caller sets a lifetime.

Under these rules, any sequence of ticks reduces to a delta. The delta clears all bids at or above
one price and all asks at or below another, and updates the size q at a level to
``max(q + net, resting)``. Deltas are composable, so a long history is split into chunks (``leg``).
Applying each chunk's merged delta in order gives the opening book of the next, and every chunk is
then replayed independently from its opening book.
"""

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import from_units, to_units
from tickloom.functions.stats import sum_if
from tickloom.functions.times import period_index
from tickloom.operators.filters import filter_valid_orders, is_side, is_type
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.legs import assign_blocks_to_chunks, map_sorted_rows
from tickloom.plans.rows import join_summary
from tickloom.schemas import (
    BUY,
    CANCEL,
    LIMIT,
    LONG,
    MARKET,
    PRICE_CHANGE,
    SELL,
    TEXT,
    build_schema,
)
from tickloom.sources.files import materialize

ROWS_PER_CHUNK = 1_000_000

_SNAPSHOT_KEY = ["symbol", "step"]
_TOP_OF_BOOK_COLUMNS = [
    name
    for side in ("bid", "ask")
    for name in (f"best_{side}", f"{side}_size", f"{side}_depth", f"{side}_levels")
]


def build_order_book(
    ticks: DataFrame,
    step_sec: int,
    lifetime_sec: int | None = None,
    rows_per_leg: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Snapshot each symbol's top of book and depth after every ``step_sec`` interval with a tick.

    If ``lifetime_sec`` is set, a snapshot includes only ticks from that many seconds before
    ``as_of``, and a symbol gets a snapshot at every step for as long as it has an unexpired tick.
    """
    pieces = _merge_deltas(
        _tick_deltas(ticks, step_sec), [*_SNAPSHOT_KEY, "block"], "ts", "id"
    )
    # A piece is the merged delta for one step and block. Both are non-decreasing over time, so
    # their sum is a valid sort key.
    pieces = pieces.withColumn("piece", F.col("step") + F.col("block"))
    if lifetime_sec is None:
        snapshots = _snapshots_without_expiry(
            materialize(pieces, "pieces"), rows_per_leg
        )
    elif lifetime_sec > 0 and lifetime_sec % step_sec == 0:
        snapshots = _snapshots_with_expiry(pieces, lifetime_sec // step_sec)
    else:
        raise ValueError("the lifetime must be a whole number of steps")
    as_of = F.timestamp_seconds((F.col("step") + 1) * step_sec)
    return (
        snapshots.select("symbol", as_of.alias("as_of"), *_TOP_OF_BOOK_COLUMNS)
        .withColumn(
            "spread", from_units(F.col("best_ask") - F.col("best_bid"), PRICE_CHANGE)
        )
        .withColumns(
            {name: from_units(F.col(name)) for name in ("best_bid", "best_ask")}
        )
    )


class _LevelDelta(NamedTuple):
    """The change to one price level from a sequence of ticks, and the price ranges it clears."""

    symbol: str
    leg: int
    piece: int | None
    step: int | None
    is_bid: bool
    price: int
    net: int
    resting: int
    no_bids_from: int | None = None
    no_asks_to: int | None = None


class _BookSide:
    """Size per price level on one side of a book. The best level minimizes ``sign * price``."""

    def __init__(self, sign: int):
        self.sizes: dict[int, int] = {}
        self._sign, self._heap = sign, []
        self._depth = self._levels = 0

    def change(self, price: int, net: int, resting: int) -> None:
        if price not in self.sizes:
            heappush(self._heap, self._sign * price)
        old_size = self.sizes.get(price, 0)
        new_size = self.sizes[price] = max(old_size + net, resting)
        self._depth += new_size - old_size
        self._levels += (new_size > 0) - (old_size > 0)

    def clear_through(self, price: int | None) -> None:
        while price is not None and self._heap and self._heap[0] <= self._sign * price:
            size = self.sizes.pop(self._sign * heappop(self._heap))
            self._depth -= size
            self._levels -= size > 0

    def top(self) -> tuple[int | None, int, int, int]:
        """Return the best price, its size, the total depth and the number of price levels."""
        while self._heap:
            best_price = self._sign * self._heap[0]
            if self.sizes[best_price]:
                return best_price, self.sizes[best_price], self._depth, self._levels
            self.clear_through(best_price)
        return None, 0, 0, 0


class _OrderBook:
    def __init__(self):
        self.bids, self.asks = _BookSide(-1), _BookSide(1)

    def apply(self, deltas: Iterable[_LevelDelta]) -> None:
        for index, delta in enumerate(deltas):
            if index == 0:
                self.bids.clear_through(delta.no_bids_from)
                self.asks.clear_through(delta.no_asks_to)
            side = self.bids if delta.is_bid else self.asks
            side.change(delta.price, delta.net, delta.resting)


def _snapshots_without_expiry(pieces: DataFrame, rows_per_leg: int) -> DataFrame:
    pieces = join_summary(
        pieces, assign_blocks_to_chunks(pieces, rows_per_leg), ["symbol", "block"]
    )
    whole_legs = _merge_deltas(
        pieces.where(F.col("leg") < F.col("last_leg")), ["symbol", "leg"], "piece"
    )
    whole_legs = whole_legs.withColumns(
        dict.fromkeys(("piece", "step"), F.lit(None).cast("long"))
    )
    pieces = pieces.select(*_LevelDelta._fields)
    opening_books = map_sorted_rows(
        whole_legs, ["symbol"], ["leg"], _LevelDelta, _carry_over_books, pieces.schema
    )

    schema = build_schema(
        symbol=TEXT, step=LONG, piece=LONG, **dict.fromkeys(_TOP_OF_BOOK_COLUMNS, LONG)
    )
    return (
        map_sorted_rows(
            pieces.union(opening_books),
            ["symbol", "leg"],
            ["piece"],
            _LevelDelta,
            _replay_top_of_book,
            schema,
        )
        .groupBy(*_SNAPSHOT_KEY)
        .agg(*[F.max_by(name, "piece").alias(name) for name in _TOP_OF_BOOK_COLUMNS])
    )


def _carry_over_books(whole_legs: Iterator[_LevelDelta]) -> Iterator[_LevelDelta]:
    """Yield each chunk's closing book as deltas that sort first in the next chunk."""
    for symbol, symbol_deltas in groupby(whole_legs, attrgetter("symbol")):
        book = _OrderBook()
        for leg, deltas in groupby(symbol_deltas, attrgetter("leg")):
            book.apply(deltas)
            for is_bid, side in ((True, book.bids), (False, book.asks)):
                for price, size in side.sizes.items():
                    if size:
                        yield _LevelDelta(
                            symbol, leg + 1, None, None, is_bid, price, size, size
                        )


def _replay_top_of_book(pieces: Iterator[_LevelDelta]) -> Iterator[tuple]:
    for (symbol, _), chunk_deltas in groupby(pieces, attrgetter("symbol", "leg")):
        book = _OrderBook()
        for (step, piece), deltas in groupby(chunk_deltas, attrgetter("step", "piece")):
            book.apply(deltas)
            if piece is not None:
                yield symbol, step, piece, *book.bids.top(), *book.asks.top()


def _snapshots_with_expiry(pieces: DataFrame, lifetime_steps: int) -> DataFrame:
    """Build each snapshot by merging the deltas from its last ``lifetime_steps`` steps."""
    aggregates = []
    for on_side, best_agg, best_by_agg in (
        (F.col("is_bid"), F.max, F.max_by),
        (~F.col("is_bid"), F.min, F.min_by),
    ):
        price = F.when(on_side & (F.col("resting") > 0), F.col("price"))
        size = F.coalesce(best_by_agg("resting", price), F.lit(0))
        aggregates += [
            best_agg(price),
            size,
            sum_if(on_side, "resting"),
            F.count(price),
        ]
    active_deltas = pieces.withColumn(
        "step", F.explode(F.sequence("step", F.col("step") + lifetime_steps - 1))
    )
    levels = _merge_deltas(active_deltas, _SNAPSHOT_KEY, "piece")
    return (
        levels.groupBy(*_SNAPSHOT_KEY)
        .agg(*aggregates)
        .toDF(*_SNAPSHOT_KEY, *_TOP_OF_BOOK_COLUMNS)
    )


def _tick_deltas(ticks: DataFrame, step_sec: int) -> DataFrame:
    price = to_units(F.col("price"))
    size = F.col("size")
    keeps_own_price = is_type(MARKET).cast("int")
    clears_opposite = ~is_type(CANCEL)
    return with_even_blocks(
        filter_valid_orders(ticks), "block", F.unix_micros("ts"), F.col("id")
    ).select(
        "symbol",
        period_index("ts", step_sec).alias("step"),
        "block",
        "ts",
        "id",
        (is_side(BUY) != is_type(MARKET)).alias("is_bid"),
        price.alias("price"),
        F.when(is_type(LIMIT), size).otherwise(-size).alias("net"),
        F.when(is_type(LIMIT), size).otherwise(0).alias("resting"),
        F.when(clears_opposite & is_side(SELL), price + keeps_own_price).alias(
            "no_bids_from"
        ),
        F.when(clears_opposite & is_side(BUY), price - keeps_own_price).alias(
            "no_asks_to"
        ),
    )


def _merge_deltas(
    deltas: DataFrame, group_cols: list[str], *order_cols: str
) -> DataFrame:
    """Merge each group's deltas into one, with a row per price level that was not later cleared.

    ``order_cols`` must either define a unique ordering or be a single integer column whose value
    is shared by the rows of a previously merged delta.
    """
    level_key = [*group_cols, "is_bid", "price"]
    newest_first = Window.partitionBy(*group_cols).orderBy(*map(F.desc, order_cols))
    frame_between = (
        newest_first.rowsBetween if len(order_cols) > 1 else newest_first.rangeBetween
    )
    later_window = frame_between(Window.unboundedPreceding, -1)
    full_window = frame_between(Window.unboundedPreceding, Window.unboundedFollowing)
    price = F.col("price")
    is_cleared = F.when(
        F.col("is_bid"), price >= F.min("no_bids_from").over(later_window)
    ).otherwise(price <= F.max("no_asks_to").over(later_window))
    clear_bounds = {
        "no_bids_from": F.min("no_bids_from"),
        "no_asks_to": F.max("no_asks_to"),
    }
    return (
        deltas.withColumns(
            {"cleared": is_cleared}
            | {name: bound.over(full_window) for name, bound in clear_bounds.items()}
        )
        .where(~F.col("cleared").eqNullSafe(True))
        .withColumn(
            "since",
            F.coalesce(
                F.sum("net").over(later_window.partitionBy(*level_key)), F.lit(0)
            ),
        )
        .groupBy(*level_key)
        .agg(
            F.sum("net").alias("net"),
            F.max(F.col("resting") + F.col("since")).alias("resting"),
            *[bound.alias(name) for name, bound in clear_bounds.items()],
        )
    )
