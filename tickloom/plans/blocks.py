"""Quantile-based bucketing of ordered rows, for data that time buckets cannot split evenly."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import SHUFFLE_PARTITIONS

MIN_RANGES = 64
MAX_RANGES = 16_384

_MAX_EXACT_DOUBLE_INT = 2.0**53


def with_even_blocks(df: DataFrame, output_col: str, *order_cols: Column) -> DataFrame:
    """Add a block ID that is non-decreasing when rows are sorted by the numeric ``order_cols``.

    Approximate quantiles of every column are computed in one pass, and those of the first column
    define the ranges. A value frequent enough to overflow a range is itself a quantile, and its
    rows are split further by the next column, so even ticks skewed onto one timestamp are spread
    across blocks of roughly equal size.
    """
    num_ranges = min(
        max(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), MIN_RANGES), MAX_RANGES
    )
    value_cols = {
        f"_value_{i}": column.cast("double") for i, column in enumerate(order_cols)
    }
    bucket_cols = [f"_bucket_{i}" for i in range(len(order_cols))]
    df = df.withColumns(value_cols)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    splits = [
        _bucket_splits(q)
        for q in df.approxQuantile(list(value_cols), probabilities, 0.25 / num_ranges)
    ]

    block_id, is_tied = F.lit(0), F.lit(True)
    for value_col, bucket_col, col_splits in zip(
        value_cols, bucket_cols, splits, strict=True
    ):
        bucket_index = F.col(bucket_col).cast("long")
        block_id = block_id * len(col_splits) + F.when(is_tied, bucket_index).otherwise(
            0
        )
        is_tied &= (bucket_index % 2 == 1) & (F.abs(value_col) < _MAX_EXACT_DOUBLE_INT)
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(value_cols), outputCols=bucket_cols
    )
    return (
        bucketizer.transform(df)
        .withColumn(output_col, block_id)
        .drop(*value_cols, *bucket_cols)
    )


def _bucket_splits(quantiles: list[float]) -> list[float]:
    """Return Bucketizer splits that put each distinct quantile in its own odd-indexed bucket."""
    splits = [-math.inf]
    for quantile in quantiles or [0.0]:
        if quantile > splits[-1]:
            splits += [quantile, math.nextafter(quantile, math.inf)]
    return [*splits, math.inf]
