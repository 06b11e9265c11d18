"""Spoofing alerts: the cancel-to-fill rule, the order-size rule and reports built on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.stats import SampleMoments
from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.operators.candles import Order, candle_key, ohlcv
from tickloom.operators.filters import is_type
from tickloom.plans.rows import explode_distinct, pushdown_barrier, parameter_grid
from tickloom.plans.sessions import Sessionizer
from tickloom.plans.trailing import TrailingSum, with_trailing_sums
from tickloom.schemas import CANCEL, MARKET

RATIO_RULE = "cancel_to_fill"
SIZE_RULE = "size_zscore"

_BASELINE = SampleMoments("baseline_ticks")


@dataclass(frozen=True)
class AlertRules:
    """Window lengths and thresholds for the two alert rules.

    The feed has no fills, so MARKET orders are used as a proxy. In a window without MARKET orders,
    the ratio rule fires at ``min_cancels``.
    """

    min_ratio: float = 2.0
    min_cancels: int = 3
    min_zscore: float = 3.0
    ratio_window_sec: int = 5
    size_window_sec: int = 60

    @property
    def reach_sec(self) -> int:
        """The longest lookback window, which bounds how long a tick affects later scores."""
        return max(self.ratio_window_sec, self.size_window_sec)


DEFAULT_RULES = AlertRules()


def score_ticks(ticks: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Add both rules' scores and their inputs, using a single sort of the ticks.

    The ratio covers ``(ts - window, ts]``, and the size baseline ``[ts - window, ts)``.
    """
    ratio_terms = {
        "cancels": is_type(CANCEL).cast("int"),
        "markets": is_type(MARKET).cast("int"),
    }
    baseline_terms = _BASELINE.terms(F.col("size"))
    sums = {
        n: TrailingSum(v, 1 - rules.ratio_window_sec * MICROS_PER_SECOND, 0)
        for n, v in ratio_terms.items()
    }
    sums |= {
        n: TrailingSum(v, -rules.size_window_sec * MICROS_PER_SECOND, -1)
        for n, v in baseline_terms.items()
    }
    return with_trailing_sums(ticks, ["symbol"], sums).withColumns(
        {
            RATIO_RULE: F.try_divide("cancels", "markets"),
            SIZE_RULE: _BASELINE.zscore(F.col("size")),
        }
    )


def flag_alerts(ticks: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Add the scores and the ``ratio_alerts`` and ``size_alerts`` flags (1 if fired, else 0)."""
    ratio_alert = F.coalesce(
        F.col(RATIO_RULE) >= rules.min_ratio, F.col("cancels") >= rules.min_cancels
    )
    size_alert = _size_zscore_at_least(rules.min_zscore)
    alert_flags = pushdown_barrier(
        ratio_alerts=ratio_alert.cast("int"), size_alerts=size_alert.cast("int")
    )
    return score_ticks(ticks, rules).select("*", alert_flags)


def cancel_to_fill(
    ticks: DataFrame, window_sec: int = AlertRules.ratio_window_sec
) -> DataFrame:
    """Compute the trailing CANCEL-to-MARKET ratio at each tick; null if there are no MARKETs."""
    rules = AlertRules(ratio_window_sec=window_sec, size_window_sec=window_sec)
    return score_ticks(ticks, rules).select(
        "id", "ts", "symbol", "cancels", "markets", RATIO_RULE
    )


def size_zscore(
    ticks: DataFrame, window_sec: int = AlertRules.size_window_sec
) -> DataFrame:
    """Compute each tick's size z-score against the preceding window.

    The score is null unless the window contains at least two distinct sizes.
    """
    scored = score_ticks(ticks, AlertRules(size_window_sec=window_sec))
    return scored.select("id", "ts", "symbol", "size", "baseline_ticks", SIZE_RULE)


def alerts(ticks: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per tick and triggered rule.

    If the window has no MARKET orders, the ratio score falls back to the CANCEL count.
    """
    ratio_score = F.when(F.col("ratio_alerts") > 0, F.coalesce(RATIO_RULE, "cancels"))
    size_score = F.when(F.col("size_alerts") > 0, F.col(SIZE_RULE))
    return (
        flag_alerts(ticks, rules)
        .select(
            "id",
            "ts",
            "symbol",
            _unpivot_by_rule(ratio_score, size_score).alias("rule", "score"),
        )
        .where(F.col("score").isNotNull())
    )


def candles_with_alerts(
    ticks: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Build candles with alert counts. A CANCEL-only second with alerts has null prices."""
    return (
        flag_alerts(ticks, rules)
        .groupBy(*candle_key())
        .agg(
            *ohlcv(Order.EVENT_TIME.position(), counted=~is_type(CANCEL)),
            F.sum(F.col("ratio_alerts") + F.col("size_alerts")).alias("alert_count"),
        )
        .where(F.col("tick_count").isNotNull() | (F.col("alert_count") > 0))
    )


def alert_episodes(
    ticks: DataFrame, gap_sec: int, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Group each symbol's alerts into sessions, split at gaps longer than ``gap_sec``."""
    alert_cols = ["ratio_alerts", "size_alerts"]
    ticks_with_flags = flag_alerts(ticks, rules).withColumn(
        "flagged_ticks", F.greatest(*alert_cols)
    )
    sessionizer = Sessionizer(["symbol"], gap_sec, sums=[*alert_cols, "flagged_ticks"])
    return sessionizer.of(ticks_with_flags.where(F.col("flagged_ticks") > 0))


def resolve_tick_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled tick; ``is_spoof`` is true if its maximum non-null label is 1."""
    return (
        labels.where(F.col("spoof").isNotNull())
        .groupBy(F.col("tick_id").alias("id"))
        .agg((F.max("spoof") == 1).alias("is_spoof"))
    )


def sweep_thresholds(
    ticks: DataFrame, labels: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute precision and recall on the labelled ticks for each rule and threshold."""
    labelled_ticks = score_ticks(ticks).join(resolve_tick_labels(labels), "id")
    threshold = F.col("threshold")
    is_flagged = F.col("flagged")
    is_spoof = F.col("is_spoof")
    ratio_alert = F.coalesce(F.col(RATIO_RULE) >= threshold, F.lit(False))
    size_alert = _size_zscore_at_least(threshold)
    confusion_counts = (
        labelled_ticks.withColumn("threshold", explode_distinct(thresholds))
        .select(
            "threshold",
            "is_spoof",
            _unpivot_by_rule(ratio_alert, size_alert).alias("rule", "flagged"),
        )
        .groupBy("rule", "threshold")
        .agg(
            F.count_if(is_flagged & is_spoof).alias("true_pos"),
            F.count_if(is_flagged & ~is_spoof).alias("false_pos"),
            F.count_if(~is_flagged & is_spoof).alias("false_neg"),
        )
    )
    true_pos = F.col("true_pos")
    return (
        parameter_grid(
            ticks.sparkSession, rule=[RATIO_RULE, SIZE_RULE], threshold=thresholds
        )
        .join(confusion_counts, ["rule", "threshold"], "left")
        .fillna(0)
        .withColumn("precision", F.try_divide(true_pos, true_pos + F.col("false_pos")))
        .withColumn("recall", F.try_divide(true_pos, true_pos + F.col("false_neg")))
    )


def _size_zscore_at_least(threshold: Column | float) -> Column:
    """Check whether a scored tick's absolute size z-score is defined and at least ``threshold``."""
    return F.coalesce(
        _BASELINE.excess(F.col("size"), F.col(SIZE_RULE), threshold) >= 0, F.lit(False)
    )


def _unpivot_by_rule(ratio_value: Column, size_value: Column) -> Column:
    return F.stack(
        F.lit(2), F.lit(RATIO_RULE), ratio_value, F.lit(SIZE_RULE), size_value
    )
