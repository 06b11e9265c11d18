"""DataFrame helpers for caching, projecting, partitioning, joining and filtering."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.files import materialize

MAX_BROADCAST_KEYS = 1_000_000
ROWS_PER_TASK = 500_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return rows.to(schema.toNullable())


def count_and_checksum(rows: DataFrame) -> list[Column]:
    """Return row count and order-independent checksum aggregates, both additive across groups."""
    row_hash = F.xxhash64(*rows.columns).cast("decimal(28,0)")
    return [F.count("*").alias("count"), F.sum(row_hash).alias("checksum")]


def parameter_grid(spark: SparkSession, **choices: Sequence) -> DataFrame:
    """Build the Cartesian product of parameter values, so reports can include empty cases."""
    grid = spark.range(1, numPartitions=1)
    for name, values in choices.items():
        grid = grid.withColumn(name, explode_distinct(values))
    return grid.select(*choices)


def explode_distinct(values: Sequence) -> Column:
    """Explode each row into one row per distinct parameter value."""
    return F.explode(F.lit(list(dict.fromkeys(values))))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], count: int, *order: Column | str
) -> DataFrame:
    """Return the top ``count`` rows per key, ranked in ``place`` and pruned before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition by ``keys``, with enough partitions for a total of roughly ``count`` rows.

    Spark sizes tasks by compressed bytes, which can leave one task sorting millions of narrow rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(count / ROWS_PER_TASK)), *keys)


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``summary_df``, which has one row per key, back to the detail ``rows``.

    Spark can neither size nor split a join with an unmaterialized aggregate. Once materialized,
    the summary is broadcast if it is small; otherwise skewed keys are split across tasks.
    """
    return rows.join(materialize(summary_df, "summary"), list(keys), how)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized, fixed-width rows if their count is within the limit."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def prefilter_by_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose integer ``key`` is not in the single-column ``keys_df`` before any shuffle.

    This uses a broadcast semi join, so it is skipped above ``MAX_BROADCAST_KEYS`` distinct keys.
    The caller's join or aggregation must not rely on this filter for correctness.
    """
    distinct_keys = keys_df.toDF("_wanted").distinct()
    if distinct_keys.count() > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(F.broadcast(distinct_keys), key == F.col("_wanted"), "left_semi")


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap ``columns`` in a generator so that a downstream filter does not re-evaluate them.

    Spark pushes a filter below a projection by duplicating the projected expressions, which is
    expensive when they parse JSON. It does not push a filter into a generator.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
