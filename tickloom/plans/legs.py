"""Split long histories into bounded chunks (legs) for rules that process rows sequentially."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.times import floor_div
from tickloom.session import register_pickle_by_value

_ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def assign_blocks_to_chunks(df: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Map each ``symbol`` and ``block`` to a 1-based chunk number, ``leg``.

    ``last_leg`` holds the symbol's highest chunk number.
    """
    symbol_window = Window.partitionBy("symbol")
    row_offset = F.sum("count").over(symbol_window.orderBy("block")) - F.col("count")
    return (
        df.groupBy("symbol", "block")
        .count()
        .select("symbol", "block", floor_div(row_offset, rows_per_chunk).alias("leg"))
        .withColumn("leg", F.dense_rank().over(symbol_window.orderBy("leg")))
        .withColumn("last_leg", F.max("leg").over(symbol_window))
    )


def map_sorted_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    row_type: type[tuple],
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each key's sorted rows through ``func`` as named tuples, without buffering groups."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in map(row_type, *map(values_of, batch.columns))
        )
        return to_arrow_batches(func(rows), arrow_schema)

    return map_sorted_batches(
        df.repartition(*keys),
        [*keys, *order_cols],
        row_type._fields,
        process_partition,
        schema,
    )


def map_sorted_batches(
    df: DataFrame,
    order_cols: Sequence[str],
    columns: Sequence[str],
    func: Callable[[Batches], Batches],
    schema: StructType,
) -> DataFrame:
    """Sort each partition by ``order_cols`` and stream ``columns`` to ``func`` as Arrow batches."""
    register_pickle_by_value()
    return (
        df.sortWithinPartitions(*order_cols)
        .select(*columns)
        .mapInArrow(func, schema.toNullable())
    )


def values_of(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy as a fast path for non-null integers."""
    if pa.types.is_integer(column.type) and not column.null_count:
        return column.to_numpy().tolist()
    return column.to_pylist()


def to_arrow_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Convert tuples to Arrow record batches of bounded size."""
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), schema=schema)
