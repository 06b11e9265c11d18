"""Jobs that detect spoofing in the stored ticks."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.defaults import HOLDOUT_START
from tickloom.models import spoof, unusual
from tickloom.operators import alerts, coordination, size_baseline, spoofing
from tickloom.operators.alerts import AlertRules
from tickloom.sources.datasets import scan_table
from tickloom.sources.files import materialize, resolve_target_folder
from tickloom.sources.store import ALERT_LAYOUT
from tickloom.sources.table import Table

log = logging.getLogger(__name__)


def cancel_to_fill(
    spark: SparkSession, source: str, *, seconds: int = AlertRules.ratio_window_sec
) -> DataFrame:
    """Compute the rolling ratio of CANCELs to MARKETs at each tick."""
    return alerts.cancel_to_fill(scan_table(spark, source, "ticks"), seconds)


def size_zscore(
    spark: SparkSession, source: str, *, seconds: int = AlertRules.size_window_sec
) -> DataFrame:
    """Compute the z-score of each order's size over a rolling window per symbol."""
    return alerts.size_zscore(scan_table(spark, source, "ticks"), seconds)


def spoofing_alerts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    min_ratio: float = AlertRules.min_ratio,
    min_cancels: int = AlertRules.min_cancels,
    min_zscore: float = AlertRules.min_zscore,
) -> DataFrame:
    """Write ticks flagged by either rule to the alerts table and return that table.

    Existing alerts for the input ticks are replaced. Alerts for other ticks are preserved.
    """
    table = Table(
        resolve_target_folder(spark, target, "alerts") / "alerts", ALERT_LAYOUT
    )
    ticks = scan_table(spark, source, "ticks")
    alert_rows = alerts.alerts(ticks, AlertRules(min_ratio, min_cancels, min_zscore))
    hours = None
    if not table.is_empty():
        hours = table.count_by_period(ticks)
        retained_alerts = table.read(hours).join(
            ticks, ["id", "ts", "symbol"], "left_anti"
        )
        alert_rows = alert_rows.unionByName(retained_alerts)
    table.replace(alert_rows, periods=hours)
    return table.read()


def candles_with_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Build one-second candles with alert counts for chart markers."""
    return alerts.candles_with_alerts(scan_table(spark, source, "ticks"))


def alert_episodes(spark: SparkSession, source: str, *, gap_sec: int = 30) -> DataFrame:
    """Sessionize alerts into episodes for analyst review."""
    return alerts.alert_episodes(scan_table(spark, source, "ticks"), gap_sec)


def alert_threshold_sweep(
    spark: SparkSession, source: str, *, thresholds: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Compute precision and recall for each rule and threshold against analyst labels."""
    ticks = scan_table(spark, source, "ticks")
    labels = scan_table(spark, source, "spoof_labels")
    return alerts.sweep_thresholds(ticks, labels, thresholds)


def match_cancels_to_limits(
    spark: SparkSession, source: str, *, max_rest_sec: int = 5
) -> DataFrame:
    """Match each CANCEL to its most likely LIMIT, which its own order id does not identify."""
    return spoofing.match_cancels(scan_table(spark, source, "ticks"), max_rest_sec)


def spoofing_bursts(
    spark: SparkSession, source: str, *, gap_sec: int = 5, min_orders: int = 3
) -> DataFrame:
    """Detect spoofing bursts: large LIMITs followed by rapid CANCELs."""
    return spoofing.spoofing_bursts(
        scan_table(spark, source, "ticks"), gap_sec, min_orders
    )


def robust_size_baseline(
    spark: SparkSession, source: str, *, max_deviations: float = 3.0
) -> DataFrame:
    """Compute each symbol's baseline order size, excluding outliers so bursts can't inflate it."""
    return size_baseline.robust_baseline(
        scan_table(spark, source, "ticks"), max_deviations
    )


def coordinated_symbol_groups(
    spark: SparkSession,
    source: str,
    *,
    window_sec: int = 5,
    min_shared: int = 3,
    min_shared_pct: int = 25,
) -> DataFrame:
    """Find groups of symbols with simultaneous large CANCELs, which suggest a single actor."""
    ticks = scan_table(spark, source, "ticks")
    return coordination.find_coordinated_groups(
        ticks, window_sec, min_shared, min_shared_pct
    )


def spoof_classifier(
    spark: SparkSession, source: str, *, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a spoofing classifier on labels before ``split`` and score later ticks from 0 to 1."""
    ticks = scan_table(spark, source, "ticks")
    labels = scan_table(spark, source, "spoof_labels")
    scores = materialize(spoof.predict_spoof_scores(ticks, labels, split), "scores")
    auc_values = [
        spoof.held_out_auc(scores, score_col) for score_col in ("score", "size")
    ]
    log.info("held-out area under the ROC curve: %s (by size alone: %s)", *auc_values)
    return scores.select("id", "symbol", "score")


def unusual_window_scores(
    spark: SparkSession, source: str, *, window_sec: int = 5
) -> DataFrame:
    """Rank windows by deviation from their symbol's normal flow, to find anomalies rules miss."""
    return unusual.score_window_anomalies(
        scan_table(spark, source, "ticks"), window_sec
    )
