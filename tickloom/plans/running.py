"""Running aggregates and lagged values that scale to any number of rows per key.

A window partitioned by key processes all rows of a key in one task. Instead, each key is split
into consecutive blocks. Blocks are aggregated in parallel, only their summaries are scanned per
key, and the value carried over from earlier blocks is prepended to each block as an extra row.

In every function, ``order_cols`` must be unique within ``keys``, and ``block_id`` must be
non-decreasing when rows are sorted by ``order_cols``.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.plans.blocks import with_even_blocks

_BLOCK = "_running_block"
_IS_ROW = "_running_row"


class _Scan(NamedTuple):
    """The stages of a prefix scan: aggregate per block, carry across blocks, scan within each."""

    value: Column
    summarise: Callable[[str], Column]
    inherit: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named cumulative sums and maxima per key, including the current row."""
    scans = {
        name: _cumulative_scan(value, F.sum) for name, value in (sums or {}).items()
    }
    scans |= {
        name: _cumulative_scan(value, F.max) for name, value in (maxima or {}).items()
    }
    return _apply_scans(df, keys, order_cols, block_id, scans)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_running_aggregates(
        df, keys, order_cols, block_id, sums={output_col: F.lit(1).cast("long")}
    )


def with_global_index(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a 0-based global row index, ordered by a numeric column."""
    bucketed_df = with_even_blocks(df, output_col, F.col(order_col))
    numbered_df = with_row_number(
        bucketed_df, [], [order_col], F.col(output_col), output_col
    )
    return numbered_df.withColumn(output_col, F.col(output_col) - 1)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    **values: Column
) -> DataFrame:
    """Add the named values lagged by one row within each key, across block boundaries."""

    def last_value(name: str) -> Column:
        return F.max_by(name, _order_key(order_cols))

    def lag_over(name: str, window: WindowSpec) -> Column:
        return F.lag(name).over(window)

    scans = {
        name: _Scan(value, last_value, lag_over, lag_over)
        for name, value in values.items()
    }
    return _apply_scans(df, keys, order_cols, block_id, scans)


def with_last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    **values: Column
) -> DataFrame:
    """Forward-fill the named values per key: an as-of lookup that includes the current row."""

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), _order_key(order_cols)))

    def forward_fill(name: str) -> Column:
        return F.last(name, ignorenulls=True)

    scans = {
        name: _cumulative_scan(v, forward_fill)._replace(summarise=last_non_null)
        for name, v in values.items()
    }
    return _apply_scans(df, keys, order_cols, block_id, scans)


def _order_key(order_cols: Sequence[str]) -> Column:
    return F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])


def _cumulative_scan(value: Column, agg_func: Callable[[str], Column]) -> _Scan:
    def aggregate_up_to(end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: agg_func(name).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    return _Scan(
        value,
        agg_func,
        inherit=aggregate_up_to(-1),
        finish=aggregate_up_to(Window.currentRow),
    )


def _apply_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_id: Column,
    scans: Mapping[str, _Scan],
) -> DataFrame:
    placeholder_cols = [
        c for c, dtype in df.dtypes if c not in {*keys, *scans} and dtype != "string"
    ]
    df = df.withColumns(
        {_BLOCK: block_id, **{name: scan.value for name, scan in scans.items()}}
    )

    # Summaries keep a placeholder for each remaining measure. Both sides of the union then read the
    # same columns, which lets Spark compute an aggregation upstream of ``df`` once and reuse it.
    summary_df = df.groupBy(*keys, _BLOCK).agg(
        *[scan.summarise(name).alias(name) for name, scan in scans.items()],
        *[F.first(name).alias(name) for name in placeholder_cols],
    )
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_df = summary_df.withColumns(
        {name: scan.inherit(name, key_window) for name, scan in scans.items()}
    )

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(_IS_ROW, *order_cols)
    return (
        df.withColumn(_IS_ROW, F.lit(True))
        .unionByName(
            carry_df.withColumn(_IS_ROW, F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: scan.finish(name, block_window) for name, scan in scans.items()}
        )
        .where(F.col(_IS_ROW))
        .drop(_BLOCK, _IS_ROW)
    )
