"""Forecast each symbol's tick count for the next minute.

A single linear model is shared by all symbols. Its features are rates in ticks per minute: the last
seconds of the current minute, longer rolling means, and those means scaled by the market-wide
change in activity. Bursts make the errors heavy-tailed, so the fit minimises absolute rather than
squared error. A ridge penalty shrinks the model towards the naive forecast (the current minute's
count), which matters only when there is little training data.
"""

import logging
from datetime import datetime
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, period_index
from tickloom.operators.filters import as_utc
from tickloom.plans.sliding import SlidingBlocks
from tickloom.sources.files import materialize

log = logging.getLogger(__name__)

_TAIL_WINDOWS_SEC = (5, 15, 30)
_ROLLING_WINDOWS_MIN = (3, 10, 30)
_FEATURE_COLUMNS = (
    "total_ticks",
    *[f"last_{seconds}" for seconds in _TAIL_WINDOWS_SEC],
    *[
        f"{prefix}_{minutes}"
        for prefix in ("mean", "scaled")
        for minutes in _ROLLING_WINDOWS_MIN
    ],
    "constant",
)
_MINUTES_PER_BLOCK = 720
_RIDGE = 1.0
_IRLS_ITERATIONS = 5


def build_activity_features(ticks: DataFrame) -> DataFrame:
    """Build features and the ``next_ticks`` target per symbol and epoch ``minute`` with ticks."""
    second = F.pmod(period_index("ts", 1), F.lit(MINUTE))
    tail_rates = [
        (F.count_if(second >= MINUTE - n) * MINUTE / n).alias(f"last_{n}")
        for n in _TAIL_WINDOWS_SEC
    ]
    by_minute = ticks.groupBy("symbol", period_index("ts", MINUTE).alias("minute"))
    by_minute = materialize(
        by_minute.agg(F.count("*").alias("total_ticks"), *tail_rates), "minutes"
    )

    market = _with_rolling_means_and_target(
        by_minute.groupBy("minute").agg(F.sum("total_ticks").alias("total_ticks"))
    )
    surge_ratios = [
        (F.col("total_ticks") / F.col(f"mean_{n}")).alias(f"surge_{n}")
        for n in _ROLLING_WINDOWS_MIN
    ]
    scaled_means = {
        f"scaled_{n}": F.col(f"mean_{n}") * F.col(f"surge_{n}")
        for n in _ROLLING_WINDOWS_MIN
    }
    return (
        _with_rolling_means_and_target(by_minute, "symbol")
        .join(market.select("minute", *surge_ratios), "minute")
        .withColumns(scaled_means | {"constant": F.lit(1.0)})
        .select("symbol", "minute", "next_ticks", *_FEATURE_COLUMNS)
    )


def forecast_activity(ticks: DataFrame, split: datetime, until: datetime) -> DataFrame:
    """Train on ticks before ``split``, then forecast from each minute from ``split`` to ``until``."""
    start_minute, end_minute = (
        as_utc(dt).timestamp() // MINUTE for dt in (split, until)
    )
    features = materialize(build_activity_features(ticks), "activity")
    forecast = _fit_lad_regression(features.where(F.col("minute") + 1 < start_minute))
    return features.where(F.col("minute").between(start_minute, end_minute)).select(
        "symbol",
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
        "total_ticks",
        "next_ticks",
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """Return the mean absolute errors of the forecast and of the naive (current count) baseline."""
    errors = [
        F.abs(F.col(name) - F.col("next_ticks")) for name in ("forecast", "total_ticks")
    ]
    return tuple(forecasts.agg(*map(F.avg, errors)).first())


def _with_rolling_means_and_target(minute_counts: DataFrame, *keys: str) -> DataFrame:
    """Add the trailing means of ``total_ticks`` and its value in the next minute."""
    blocks = SlidingBlocks(
        keys, "minute", _MINUTES_PER_BLOCK, max(_ROLLING_WINDOWS_MIN), ahead=1
    )
    columns = {
        f"mean_{n}": blocks.sum("total_ticks", 1 - n) / n for n in _ROLLING_WINDOWS_MIN
    }
    columns["next_ticks"] = blocks.sum("total_ticks", 1, 1)
    return blocks.apply(minute_counts, columns)


def _fit_lad_regression(train_df: DataFrame) -> Column:
    """Fit least absolute deviations by iteratively reweighted least squares; return the forecast."""
    if train_df.isEmpty():
        log.warning(
            "there are no minutes to learn from, so the forecast repeats the current one"
        )
    baseline = F.col("total_ticks").cast("double")
    terms = [*map(F.col, _FEATURE_COLUMNS), F.col("next_ticks") - baseline]
    exploded = train_df.select(
        "*", F.posexplode(F.array(*_FEATURE_COLUMNS)).alias("input", "value")
    )
    residual = F.sqrt(baseline)
    for _ in range(_IRLS_ITERATIONS):
        weighted = exploded.withColumn(
            "value", F.col("value") / F.greatest(residual, F.lit(0.5))
        )
        products = weighted.groupBy("input").agg(
            *[F.sum(F.col("value") * term) for term in terms]
        )
        normal_eqs = np.zeros((len(_FEATURE_COLUMNS), len(terms)))
        for feature_index, *row in products.collect():
            normal_eqs[feature_index] = row
        coefficients = np.linalg.solve(
            normal_eqs[:, :-1] + _RIDGE * np.eye(len(_FEATURE_COLUMNS)),
            normal_eqs[:, -1],
        )
        forecast = sum(map(mul, terms, coefficients.tolist()), baseline)
        residual = F.abs(forecast - F.col("next_ticks"))
    return forecast
