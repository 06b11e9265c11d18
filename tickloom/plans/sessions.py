"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events are pre-aggregated into time slots no longer than the gap, then merged within each hour.
Only sessions near an hour boundary, at most two per hour, need a final merge per key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    period_index,
)


@dataclass(frozen=True)
class Sessionizer:
    """Build sessions per ``keys``, starting a new one when the gap exceeds ``gap_sec``.

    The output contains the keys, ``start_ts``, ``end_ts``, the sum of each column in ``sums`` and
    the minimum of each column in ``minima``.
    """

    keys: Sequence[str]
    gap_sec: int
    sums: Sequence[str] = ()
    minima: Sequence[str] = ()

    def of(self, events: DataFrame) -> DataFrame:
        """Sessionize ``events``, using ``ts`` as the event time."""
        return self.across_hours(self.within_hours(self.slots(events)))

    def slots(self, events: DataFrame) -> DataFrame:
        """Aggregate events into partial sessions per time slot, using a map-side combine."""
        intervals = events.withColumns({"start_ts": F.col("ts"), "end_ts": F.col("ts")})
        slot_cols = [
            period_index("ts", HOUR).alias("_hour"),
            period_index("ts", self.gap_sec).alias("_slot"),
        ]
        return (
            intervals.groupBy(*self.keys, *slot_cols)
            .agg(*self._totals())
            .drop("_hour", "_slot")
        )

    def within_hours(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions, which may overlap, within each hour. This is idempotent."""
        return self._join_up(partial_sessions, period_index("start_ts", HOUR))

    def across_hours(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge the output of :meth:`within_hours` into complete sessions."""
        gap_micros = self.gap_sec * MICROS_PER_SECOND
        hour_micros = HOUR * MICROS_PER_SECOND
        first_hour = floor_div(F.unix_micros("start_ts") - gap_micros, hour_micros)
        last_hour = floor_div(F.unix_micros("end_ts") + gap_micros, hour_micros)
        return self._join_up(
            partial_sessions, F.when(first_hour == last_hour, first_hour)
        )

    def _join_up(self, partial_sessions: DataFrame, group_key: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys, "_group").orderBy("start_ts")
        prev_max_end = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            micros_between(prev_max_end, "start_ts") > self.gap_sec * MICROS_PER_SECOND
        )
        return (
            partial_sessions.withColumn("_group", group_key)
            .withColumn("_opens", is_new_session)
            .withColumn("_session", F.count_if("_opens").over(window))
            .groupBy(*self.keys, "_group", "_session")
            .agg(*self._totals())
            .drop("_group", "_session")
        )

    def _totals(self) -> list[Column]:
        return [
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *[F.sum(name).alias(name) for name in self.sums],
            *[F.min(name).alias(name) for name in self.minima],
        ]
