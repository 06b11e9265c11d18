"""Cluster per-symbol, per-minute order flow into regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, time_bucket
from tickloom.operators.filters import is_side, is_type
from tickloom.schemas import BUY, CANCEL, MARKET
from tickloom.sources.files import materialize

_SHARE_COLUMNS = ("cancel_share", "market_share", "buy_share")
_NUM_ATTEMPTS = 5


def aggregate_flow_by_minute(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and the CANCEL, MARKET and BUY shares per symbol and minute."""
    conditions = zip(
        _SHARE_COLUMNS, (is_type(CANCEL), is_type(MARKET), is_side(BUY)), strict=True
    )
    return ticks.groupBy("symbol", time_bucket("ts", MINUTE).alias("minute_start")).agg(
        F.count("*").alias("total_ticks"),
        *[
            (F.count_if(condition) / F.count("*")).alias(name)
            for name, condition in conditions
        ],
    )


def cluster_flow_regimes(
    ticks: DataFrame, num_regimes: int, seed: int = 1
) -> DataFrame:
    """Label each symbol-minute by k-means on standardised features; regime 0 is the least active."""
    minute_flow = materialize(aggregate_flow_by_minute(ticks), "minutes")
    features = _standardise_features(
        minute_flow, [F.log("total_ticks"), *map(F.col, _SHARE_COLUMNS)]
    )
    weighted_points = minute_flow.groupBy(features.alias("point")).agg(
        F.count("*").alias("weight")
    )
    centroids = sorted(
        _fit_centroids(materialize(weighted_points, "points"), num_regimes, seed)
    )
    regime = _nearest_centroid(centroids) if centroids else F.lit(0)
    return (
        minute_flow.withColumn("point", features)
        .withColumn("regime", regime)
        .drop("point")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    stddevs = [F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in features]
    means, stddevs = df.agg(F.array(*map(F.avg, features)), F.array(*stddevs)).first()
    stats = zip(features, means, stddevs, strict=True)
    return F.array(
        *[
            (col - mean) / stddev if stddev else F.lit(0.0)
            for col, mean, stddev in stats
        ]
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit up to ``k`` centroids, retrying with a new seed if any cluster is empty."""
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [row.point for row in first_rows]
    vectors = points.withColumn("features", array_to_vector("point"))
    for attempt in range(_NUM_ATTEMPTS):
        kmeans = KMeans(
            k=k, weightCol="weight", maxIter=100, tol=5e-3, seed=seed + attempt
        )
        centroids = [
            centroid.tolist() for centroid in kmeans.fit(vectors).clusterCenters()
        ]
        if points.select(_nearest_centroid(centroids)).distinct().count() == k:
            return centroids
    raise RuntimeError(
        f"k-means left a regime empty in each of {_NUM_ATTEMPTS} attempts"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum((F.col("point")[i] - coord) ** 2 for i, coord in enumerate(centroid))

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
