"""Path-dependent rules over per-second series, evaluated in parallel by hour.

Whether a stop triggers depends on every earlier trade, so such a rule cannot be expressed as a
window function. Instead, each hour is summarised as a state transition, state is propagated
through those summaries, and each hour is then evaluated independently from its initial state.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, floor_div
from tickloom.plans.rows import explode_distinct
from tickloom.session import register_pickle_by_value

_HOUR_KEY = ["symbol", "setting", "hour"]


class StatefulRule(Protocol):
    """A rule whose state is a list of integers, empty before a symbol's first point."""

    def summarise(self, values: list[int]) -> list[int]:
        """Reduce consecutive ``values`` to the minimal summary that :meth:`skip` needs."""

    def skip(self, state: list[int], summary: list[int]) -> list[int]:
        """Return the state after applying ``summary`` to ``state``."""

    def events(self, state: list[int], values: list[int]) -> list[int]:
        """Return the indexes of the values that trigger the rule."""


def find_trigger_points(
    points: DataFrame,
    rule_factory: Callable[[int], StatefulRule],
    settings: Sequence[int],
) -> DataFrame:
    """Return the ``(symbol, second, value)`` points that trigger the rule for each ``setting``."""
    register_pickle_by_value()

    @F.pandas_udf("array<long>")
    def summarise(setting: pd.Series, values: pd.Series) -> pd.Series:
        rows = zip(setting.tolist(), values, strict=True)
        return pd.Series([rule_factory(s).summarise(v.tolist()) for s, v in rows])

    def propagate_state(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, state = None, []
        for batch in batches:
            initial_states = []
            for row in batch.itertuples():
                if (row.symbol, row.setting) != current_key:
                    current_key, state = (row.symbol, row.setting), []
                initial_states.append(state)
                state = rule_factory(row.setting).skip(state, row.summary.tolist())
            yield batch[_HOUR_KEY].assign(
                state=pd.Series(initial_states, index=batch.index)
            )

    @F.pandas_udf("array<int>")
    def find_trigger_indexes(
        setting: pd.Series, state: pd.Series, values: pd.Series
    ) -> pd.Series:
        rows = zip(setting.tolist(), state, values, strict=True)
        return pd.Series(
            [
                rule_factory(s).events(initial.tolist(), v.tolist())
                for s, initial, v in rows
            ]
        )

    hourly_df = (
        points.groupBy("symbol", floor_div(F.col("second"), HOUR).alias("hour"))
        .agg(F.sort_array(F.collect_list(F.struct("second", "value"))).alias("points"))
        .withColumn("setting", explode_distinct(settings))
    )
    states_df = (
        hourly_df.select(
            *_HOUR_KEY, summarise("setting", "points.value").alias("summary")
        )
        .repartition("symbol", "setting")
        .sortWithinPartitions(*_HOUR_KEY)
        .mapInPandas(
            propagate_state, "symbol string, setting int, hour long, state array<long>"
        )
    )
    triggers = F.transform(
        find_trigger_indexes("setting", "state", "points.value"),
        lambda i: F.col("points")[i],
    )
    return hourly_df.join(states_df, _HOUR_KEY).select(
        "symbol", "setting", F.inline(triggers)
    )
