"""Column expressions and Arrow helpers shared by the text operators."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import register_pickle_by_value

# Limits task memory: intermediate arrays are tens of times larger than the text chunk.
CHUNK_BYTES = 2**20

_PARTIAL_SUM_ROWS = 2**20

Batches = Iterator[pa.RecordBatch]


def or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(row_id: Column | str, *content: Column | str) -> Column:
    """Build a compact join key that identifies a row even if its id is null or duplicated."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.struct(
        row_id.alias("id"), F.xxhash64(*map(or_empty, content)).alias("content")
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Slice batches by row into chunks of about ``chunk_bytes`` of a non-null string column."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def make_text_udf(
    function: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a chunk of texts and extra columns to an array.

    Null texts are passed as empty strings.
    """

    def by_chunk(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        return pa.concat_arrays(
            [
                function(*chunk.columns)
                for chunk in chunk_batches([batch], "0", chunk_bytes)
            ]
        )

    register_pickle_by_value()
    udf = F.arrow_udf(by_chunk, result_type)
    return lambda text, *extra_cols: udf(or_empty(text), *extra_cols)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package, pickled by value."""
    register_pickle_by_value()
    return df.mapInArrow(function, schema)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def partial_sums(tables: Iterable[pa.Table], keys: Sequence[str]) -> Batches:
    """Sum the columns after ``keys`` by key within a task, using bounded memory.

    This is a partial aggregation, so the output may contain duplicate keys.
    """

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        names = parts[0].column_names
        groups = pa.concat_tables(parts).group_by(keys, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in names[len(keys) :]])
        return sums.rename_columns(names)

    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        buffered_rows += len(table)
        if buffered_rows > _PARTIAL_SUM_ROWS:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > _PARTIAL_SUM_ROWS * 2 // 3:
                yield from buffer.pop().to_batches(2**16)
            buffered_rows = sum(map(len, buffer))
    if buffer:
        yield from sum_by_key(buffer).to_batches(2**16)
