"""Exact medians computed from value counts, without holding a whole group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's lower and upper median as ``lower_middle`` and ``upper_middle``.

    The two are equal for an odd row count. Rows are counted per distinct value of ``value_col``
    before the shuffle, and only those counts are sorted.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("count").over(running_window) - F.sum("count").over(
        full_window
    )
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("past_half", midpoint_offset)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("past_half") >= 0, F.col(value_col))).alias(
                "lower_middle"
            ),
            F.min(F.when(F.col("past_half") > 0, F.col(value_col))).alias(
                "upper_middle"
            ),
        )
    )
