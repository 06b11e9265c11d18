"""Unsupervised anomaly detection on order-flow windows."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.stats import approx_quantiles, ratio_or_zero, sum_if
from tickloom.functions.times import time_bucket
from tickloom.operators.filters import is_type, side_sign
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.running import with_row_number
from tickloom.schemas import CANCEL, MARKET
from tickloom.sources.files import materialize

# Number of windows at which a symbol's own baseline has the same weight as the market-wide prior.
PRIOR_WINDOWS = 20

_USUAL, _HIGH = 0.5, 0.95
_MIN_SPREAD = 0.5
_SCORE_DIGITS = 6


def _feature_aggregates() -> dict[str, Column]:
    """Return the aggregate expression for each window feature. All are compared on a log scale."""
    size = F.greatest("size", F.lit(0))
    return {
        "activity": F.count("*"),
        "cancels": F.count_if(is_type(CANCEL)),
        "markets": F.count_if(is_type(MARKET)),
        "largest_order": F.max(size) / 100,
        "cancelled_size": sum_if(is_type(CANCEL), size) / 100,
        "one_sidedness": F.abs(F.coalesce(F.sum(side_sign() * size), F.lit(0))) / 100,
    }


def score_window_anomalies(ticks: DataFrame, window_sec: int) -> DataFrame:
    """Score and rank all windows by how far they exceed their symbol's baseline order flow.

    Each feature is centred on its median and scaled by the distance from the median to the 95th
    percentile, so the market abuse being detected does not inflate the baseline. Baselines of thinly
    traded symbols are shrunk towards the market's. ``score`` is the L2 norm of the positive
    deviations, ``main_trait`` names the feature with the largest one, and ``rank`` is 1 for the most
    anomalous window overall.
    """
    features = _feature_aggregates()
    windows = ticks.groupBy(
        "symbol", time_bucket("ts", window_sec).alias("window_start")
    ).agg(
        F.count("*").alias("total_ticks"),
        *[F.log1p(value).alias(name) for name, value in features.items()],
    )
    top_feature = F.greatest(
        *[F.struct(F.col(c).alias("by"), F.lit(c).alias("trait")) for c in features]
    )
    scored = _robust_scale_features(
        materialize(windows, "windows"), list(features)
    ).select(
        "symbol",
        "window_start",
        "total_ticks",
        F.round(
            F.sqrt(sum(F.col(c) * F.col(c) for c in features)), _SCORE_DIGITS
        ).alias("score"),
        F.when(top_feature["by"] > 0, top_feature["trait"]).alias("main_trait"),
    )
    return _rank_by_score(materialize(scored, "scores"))


def _robust_scale_features(windows: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Centre and scale each feature by its symbol's median and spread, clipping negatives to 0."""
    window_count = F.col("windows")
    quantiles = {"usual": _USUAL, "high": _HIGH}
    quantile_aggs = [
        approx_quantiles(
            F.col(c), **{f"{c}_{suffix}": q for suffix, q in quantiles.items()}
        )
        for c in feature_cols
    ]
    baselines = windows.groupBy("symbol").agg(
        F.count("*").alias("windows"), *chain(*quantile_aggs)
    )
    baselines = materialize(baselines, "profiles")
    quantile_cols = baselines.drop("symbol", "windows").columns
    weighted_means = [
        ratio_or_zero(F.sum(F.col(name) * window_count), F.sum(window_count)).alias(
            name
        )
        for name in quantile_cols
    ]
    market_prior = baselines.agg(*weighted_means).first()

    def shrink_to_prior(name: str) -> Column:
        return (F.col(name) * window_count + market_prior[name] * PRIOR_WINDOWS) / (
            window_count + PRIOR_WINDOWS
        )

    def scale_feature(feature: str) -> Column:
        median = shrink_to_prior(f"{feature}_usual")
        p95 = shrink_to_prior(f"{feature}_high")
        spread = F.greatest(p95 - median, F.lit(_MIN_SPREAD))
        return F.greatest((F.col(feature) - median) / spread, F.lit(0.0))

    return windows.join(baselines, "symbol").withColumns(
        {c: scale_feature(c) for c in feature_cols}
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    scored = scored.withColumn("calm", -F.col("score"))
    scored = with_even_blocks(
        scored, "block", F.col("calm"), F.unix_micros("window_start")
    )
    ranked = with_row_number(
        scored, [], ["calm", "window_start", "symbol"], F.col("block"), "rank"
    )
    return ranked.drop("calm", "block")
