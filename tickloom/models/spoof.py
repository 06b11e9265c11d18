"""A tick-level spoofing classifier trained on analyst labels."""

import logging
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.stats import ratio_or_zero
from tickloom.functions.times import MINUTE, period_index
from tickloom.operators.alerts import resolve_tick_labels
from tickloom.operators.filters import as_utc, is_side, is_type
from tickloom.plans.sliding import SlidingBlocks
from tickloom.schemas import BUY, CANCEL, LARGE_SIZE, LIMIT, MARKET, SELL
from tickloom.sources.files import materialize

log = logging.getLogger(__name__)

# Window bounds are whole-second offsets from a tick's second. The widest stays within a minute of
# the tick.
_CONTEXT_RADIUS_SEC = 59
_FEATURE_WINDOWS = {"before": (-5, 0), "after": (0, 5), "near": (-15, 15)}
_LARGE_ORDERS = [
    (order_type, side) for order_type in (LIMIT, CANCEL) for side in (BUY, SELL)
]
_LOG_SCALE_FACTOR = 1000
_ROWS_PER_TRAINING_TASK = 500_000
_MIN_TRAINING_TASKS = 4


def build_tick_features(ticks: DataFrame, target_ticks: DataFrame) -> DataFrame:
    """Add ``features`` to ``target_ticks`` from their attributes and the surrounding order flow."""
    blocks = SlidingBlocks(
        ["symbol"], "second", 20 * MINUTE, _CONTEXT_RADIUS_SEC, _CONTEXT_RADIUS_SEC
    )
    is_large = F.col("size") >= LARGE_SIZE
    log_size = F.log1p(F.greatest("size", F.lit(0)))
    by_second = ticks.groupBy("symbol", period_index("ts", 1).alias("second")).agg(
        F.count("*").alias("ticks"),
        F.count_if(is_type(CANCEL)).alias("cancels"),
        F.sum((log_size * _LOG_SCALE_FACTOR).cast("long")).alias("log_sizes"),
        *[
            F.count_if(is_large & is_type(order_type) & is_side(side)).alias(
                f"{order_type}_{side}"
            )
            for order_type, side in _LARGE_ORDERS
        ],
    )
    count_cols = [
        "ticks",
        "cancels",
        *[f"{order_type}_{side}" for order_type, side in _LARGE_ORDERS],
    ]
    window_sums = {
        f"{c}_{window}": blocks.sum(c, *bounds)
        for c in count_cols
        for window, bounds in _FEATURE_WINDOWS.items()
    }
    window_sums |= {
        f"{c}_wide": blocks.sum(c, -_CONTEXT_RADIUS_SEC, _CONTEXT_RADIUS_SEC)
        for c in ("ticks", "log_sizes")
    }
    context = blocks.apply(by_second, window_sums)

    def count_large_orders(order_type: str, window: str, same_side: bool) -> Column:
        buys, sells = (F.col(f"{order_type}_{side}_{window}") for side in (BUY, SELL))
        return F.when(is_side(BUY) == same_side, buys).otherwise(sells)

    mean_log_size = F.col("log_sizes_wide") / F.col("ticks_wide") / _LOG_SCALE_FACTOR
    features = [
        log_size,
        log_size - mean_log_size,
        *map(is_type, (LIMIT, MARKET, CANCEL)),
    ]
    for window in _FEATURE_WINDOWS:
        placed, cancelled = (
            count_large_orders(order_type, window, True)
            for order_type in (LIMIT, CANCEL)
        )
        features += [placed, cancelled, ratio_or_zero(cancelled, placed + cancelled)]
        features += [
            count_large_orders(order_type, window, False)
            for order_type in (LIMIT, CANCEL)
        ]
        features += [F.col(f"cancels_{window}") / F.col(f"ticks_{window}")]
        features += [F.col(f"ticks_{window}") / F.col("ticks_wide")]
    return (
        target_ticks.withColumn("second", period_index("ts", 1))
        .join(context, ["symbol", "second"])
        .select(
            *target_ticks.columns,
            F.array(*[f.cast("double") for f in features]).alias("features"),
        )
    )


def predict_spoof_scores(
    ticks: DataFrame, labels: DataFrame, split: datetime, seed: int = 1
) -> DataFrame:
    """Train on the labelled ticks before ``split`` and score every tick at or after it.

    The result includes ``is_spoof`` for :func:`held_out_auc`. These held-out labels are never used
    in training.
    """
    is_holdout = F.col("ts") >= F.lit(as_utc(split))
    target_ticks = ticks.join(resolve_tick_labels(labels), "id", "left")
    target_ticks = target_ticks.where(is_holdout | F.col("is_spoof").isNotNull())
    features_df = build_tick_features(ticks, target_ticks).select(
        "id", "ts", "symbol", "size", "is_spoof", "features"
    )
    features_df = materialize(features_df, "features").withColumn(
        "features", array_to_vector("features")
    )
    train_df = features_df.where(~is_holdout).withColumn(
        "label", F.col("is_spoof").cast("double")
    )

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("is_spoof")
    ).first()
    if 0 < num_positives < num_examples:
        # Partition and sort deterministically so the forest's sampling depends only on the training rows.
        num_partitions = max(
            num_examples // _ROWS_PER_TRAINING_TASK, _MIN_TRAINING_TASKS
        )
        forest = RandomForestClassifier(
            numTrees=40, maxDepth=7, minInstancesPerNode=3, seed=seed
        )
        model = forest.fit(
            train_df.repartition(num_partitions, "id").sortWithinPartitions("id")
        )
        scored = (
            model.setPredictionCol("")
            .setRawPredictionCol("")
            .transform(features_df.where(is_holdout))
        )
        score = vector_to_array("probability")[1]
    else:
        log.warning("the labels before %s lack a class; ranking by size instead", split)
        size = F.greatest("size", F.lit(0)).cast("double")
        scored = features_df.where(is_holdout)
        score = size / (size + LARGE_SIZE)
    return scored.select("id", "symbol", score.alias("score"), "size", "is_spoof")


def held_out_auc(scores: DataFrame, score_col: str = "score") -> float | None:
    """Return the ROC AUC of a :func:`predict_spoof_scores` column, or None if a class is missing."""
    labelled = scores.where(F.col("is_spoof").isNotNull()).select(
        F.col(score_col).cast("double").alias("rawPrediction"),
        F.col("is_spoof").cast("double").alias("label"),
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator().evaluate(labelled)
