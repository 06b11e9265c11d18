"""Bounded sliding windows, computed in linear time without confining a key to one task.

Each key is split into blocks along an integer position. Rows near a boundary are replicated to
the adjacent block, so blocks can be evaluated independently. All frames start at the block's first
row: Spark updates such a frame incrementally, whereas it recomputes a frame whose start moves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div

BLOCK = "_block"


@dataclass(frozen=True)
class SlidingBlocks:
    """Blocks of ``width`` positions, with a lookback of ``back`` and a lookahead of ``ahead``.

    :meth:`apply` adds window columns. For windows that depend on each other, call :meth:`spread`,
    add the columns in sequence, then filter on :meth:`is_own`.
    """

    keys: Sequence[str]
    position: str
    width: int
    back: int
    ahead: int = 0

    def apply(self, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add ``columns``, built from this object's window functions, to ``df``."""
        return self.spread(df).withColumns(columns).where(self.is_own())

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every block whose range, lookback or lookahead covers it."""
        pos = F.col(self.position)
        first_block = floor_div(pos - self.ahead, self.width)
        last_block = floor_div(pos + self.back, self.width)
        return df.withColumn(BLOCK, F.explode(F.sequence(first_block, last_block)))

    def is_own(self) -> Column:
        """Return a predicate that is true for a block's own rows and false for replicas."""
        return floor_div(F.col(self.position), self.width) == F.col(BLOCK)

    def window(self) -> WindowSpec:
        """Return a window partitioned by key and block, and ordered by position."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(self.position)

    def sum(self, value: Column | str, start: int, end: int = 0) -> Column:
        """Sum over offsets ``start`` to ``end`` inclusive; exact for integers and decimals."""

        def prefix_sum(offset: int) -> Column:
            return F.coalesce(F.sum(value).over(self._through(offset)), F.lit(0))

        return prefix_sum(end) - prefix_sum(start - 1)

    def last(self, value: Column | str, end: int = 0) -> Column:
        """Return the block's last non-null value at or before offset ``end``, replicas included."""
        return F.last(value, ignorenulls=True).over(self._through(end))

    def trailing_max(self, value: Column) -> Column:
        """Return the maximum over offsets ``-back`` to 0, combining own and replicated rows."""
        if self.width > self.back:
            raise ValueError("a trailing maximum needs blocks no wider than its reach")
        desc_window = Window.partitionBy(*self.keys, BLOCK).orderBy(
            F.desc(self.position)
        )
        is_lookback = F.col(self.position) < F.col(BLOCK) * self.width
        return F.greatest(
            F.max(F.when(~is_lookback, value)).over(self._through(0)),
            F.max(F.when(is_lookback, value)).over(
                desc_window.rangeBetween(Window.unboundedPreceding, self.back)
            ),
        )

    def _through(self, offset: int) -> WindowSpec:
        return self.window().rangeBetween(Window.unboundedPreceding, offset)
