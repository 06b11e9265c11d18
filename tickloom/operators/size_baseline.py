"""Estimate each symbol's baseline order size by iterative sigma clipping."""

import itertools
import math
from collections import deque
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.stats import SampleMoments
from tickloom.plans.rows import join_summary
from tickloom.session import register_pickle_by_value
from tickloom.sources.files import materialize

MAX_SIZES_PER_TASK = 100_000

_INLIER_SAMPLE = SampleMoments("kept_ticks")


def robust_baseline(
    ticks: DataFrame,
    max_deviations: float,
    max_sizes_per_task: int = MAX_SIZES_PER_TASK,
) -> DataFrame:
    """Compute size statistics per symbol after iteratively removing outliers.

    Each pass drops sizes more than ``max_deviations`` standard deviations from the mean of the
    remaining ones, working on a histogram of counts per distinct size. A symbol with more than
    ``max_sizes_per_task`` distinct sizes is clipped in distributed passes until it converges or is
    small enough; smaller histograms are clipped to convergence in a single UDF call.
    """
    if max_deviations < 1:
        raise ValueError("a limit below one deviation can drop every size")
    size_counts = materialize(ticks.groupBy("symbol", "size").count(), "sizes")
    bounds = size_counts.groupBy("symbol").agg(
        *_size_range_aggregates(),
        F.lit(0).alias("rounds"),
        F.sum("count").alias("all_ticks"),
    )
    is_small = F.col("distinct_sizes") <= max_sizes_per_task
    bounds = materialize(bounds.withColumn("needs_pass", ~is_small), "bounds")
    while not bounds.where("needs_pass").isEmpty():
        clipped = _sigma_clip_once(
            size_counts, bounds.where("needs_pass"), max_deviations
        )
        clipped = clipped.withColumn("needs_pass", F.col("needs_pass") & ~is_small)
        bounds = materialize(
            bounds.where(~F.col("needs_pass")).unionByName(clipped), "bounds"
        )

    udf_bounds = (
        _filter_within_bounds(size_counts, bounds.where(is_small))
        .groupBy("symbol", "all_ticks", "rounds")
        .agg(F.sort_array(F.collect_list(F.struct("size", "count"))).alias("histogram"))
        .withColumn(
            "end",
            _make_sigma_clipper(max_deviations)("histogram.size", "histogram.count"),
        )
        .withColumn("rounds", F.col("rounds") + F.col("end.passes"))
        .select("symbol", "all_ticks", "rounds", "end.min_size", "end.max_size")
    )
    converged_bounds = bounds.where(~is_small).select(*udf_bounds.columns)
    bounds = materialize(udf_bounds.unionByName(converged_bounds), "bounds")
    inlier_stats = (
        _filter_within_bounds(size_counts, bounds)
        .groupBy(*bounds.columns)
        .agg(*_moments())
    )
    return inlier_stats.select(
        "symbol",
        "kept_ticks",
        (F.col("all_ticks") - F.col("kept_ticks")).alias("dropped_ticks"),
        "rounds",
        _INLIER_SAMPLE.mean().alias("mean_size"),
        _INLIER_SAMPLE.stddev().alias("stddev_size"),
        "max_size",
    )


def _sigma_clip_once(
    size_counts: DataFrame, bounds: DataFrame, max_deviations: float
) -> DataFrame:
    """Run one distributed clipping pass. ``needs_pass`` stays true where outliers were dropped."""
    inliers = _filter_within_bounds(size_counts, bounds)
    size = F.col("size")
    excess = _INLIER_SAMPLE.excess(size, _INLIER_SAMPLE.zscore(size), max_deviations)
    was_clipped = F.col("distinct_sizes") < F.col("before")
    return (
        join_summary(inliers, inliers.groupBy("symbol").agg(*_moments()), ["symbol"])
        .where(F.coalesce(excess <= 0, F.lit(True)))
        .groupBy(
            "symbol", "all_ticks", "rounds", F.col("distinct_sizes").alias("before")
        )
        .agg(*_size_range_aggregates())
        .withColumns(
            {
                "rounds": F.col("rounds") + was_clipped.cast("int"),
                "needs_pass": was_clipped,
            }
        )
        .drop("before")
    )


def _make_sigma_clipper(max_deviations: float):
    """Build a pandas UDF that maps a sorted histogram to its final inlier range and pass count."""
    register_pickle_by_value()
    max_z_squared = Fraction(str(max_deviations)) ** 2

    @F.pandas_udf("min_size int, max_size int, passes int")
    def sigma_clip(sizes: pd.Series, counts: pd.Series) -> pd.DataFrame:
        histograms = zip(sizes, counts, strict=True)
        ranges = [
            _find_inlier_range(size.tolist(), count.tolist(), max_z_squared)
            for size, count in histograms
        ]
        return pd.DataFrame(ranges, columns=["min_size", "max_size", "passes"])

    return sigma_clip


def _find_inlier_range(
    sizes: list[int], counts: list[int], max_z_squared: Fraction
) -> tuple[int, int, int]:
    """Sigma-clip a sorted histogram to convergence and return ``(min_size, max_size, passes)``.

    Outliers lie in the tails, so each pass only checks the two ends.
    """
    inliers = deque(zip(sizes, counts, strict=True))
    n, total, sum_sq = (
        sum(count * size**power for size, count in inliers) for power in range(3)
    )
    for passes in itertools.count():
        threshold = math.floor(max_z_squared * n * (n * sum_sq - total**2))
        outliers = []
        for index, pop_bin in ((0, inliers.popleft), (-1, inliers.pop)):
            while (n * inliers[index][0] - total) ** 2 * (n - 1) > threshold:
                outliers.append(pop_bin())
        if not outliers:
            return inliers[0][0], inliers[-1][0], passes
        for size, count in outliers:
            n = n - count
            total = total - count * size
            sum_sq = sum_sq - count * size**2


def _filter_within_bounds(size_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    in_bounds = F.col("size").between(F.col("min_size"), F.col("max_size"))
    return size_counts.join(bounds, "symbol").where(in_bounds)


def _size_range_aggregates() -> list[Column]:
    return [
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.count("*").alias("distinct_sizes"),
    ]


def _moments() -> list[Column]:
    terms = _INLIER_SAMPLE.terms(F.col("size"))
    return [F.sum(term * F.col("count")).alias(name) for name, term in terms.items()]
