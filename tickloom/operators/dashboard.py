"""Dashboard metrics and chart series over a lookback window."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.stats import ratio_or_zero
from tickloom.operators.filters import (
    as_utc,
    cutoff,
    filter_by_symbol,
    is_type,
    filter_by_lookback,
)
from tickloom.plans.rows import parameter_grid
from tickloom.schemas import CANCEL, LIMIT, MARKET

# The range and default of the dashboard's lookback control, in minutes.
MIN_LOOKBACK = 1
DEFAULT_LOOKBACK = 5
MAX_LOOKBACK = 30

TYPE_COUNTS = {"cancels": CANCEL, "limits": LIMIT, "markets": MARKET}
COUNT_COLUMNS = ("total_ticks", *TYPE_COUNTS)
TILE_COLUMNS = (
    "ticks_text",
    "limits_text",
    "markets_text",
    "cancels_text",
    "cancel_pct_text",
)


@dataclass(frozen=True)
class DashboardView:
    """Filter settings for one dashboard refresh. ``symbol=None`` selects all symbols.

    ``as_of`` defaults to the time of construction, so all outputs of a view share the same cutoff.
    """

    as_of: datetime | None = None
    lookback_min: int = DEFAULT_LOOKBACK
    symbol: str | None = None

    def __post_init__(self):
        if not MIN_LOOKBACK <= self.lookback_min <= MAX_LOOKBACK:
            raise ValueError(
                f"the lookback must be {MIN_LOOKBACK} to {MAX_LOOKBACK} minutes"
            )
        object.__setattr__(self, "as_of", as_utc(self.as_of))

    @property
    def cutoff(self) -> datetime:
        return cutoff(self.lookback_min, self.as_of)

    def shown(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter rows by this view's symbol and lookback window."""
        return filter_by_lookback(
            filter_by_symbol(df, self.symbol), time_col, self.lookback_min, self.as_of
        )


def order_totals(condition: Column | None = None) -> list[Column]:
    """Return additive aggregates over ticks, optionally filtered by ``condition``."""
    condition = F.lit(True) if condition is None else condition
    return [
        F.count_if(condition).alias("total_ticks"),
        *[
            F.count_if(condition & is_type(order_type)).alias(name)
            for name, order_type in TYPE_COUNTS.items()
        ],
        F.sum(F.when(condition, F.col("price"))).alias("price_sum"),
    ]


def fill_missing_totals(totals: DataFrame) -> DataFrame:
    """Fill null counts with 0 and replace ``price_sum`` with ``avg_price`` (0 if no ticks)."""
    return (
        totals.fillna(0, list(COUNT_COLUMNS))
        .withColumn(
            "price_sum", ratio_or_zero(F.col("price_sum"), F.col("total_ticks"))
        )
        .withColumnRenamed("price_sum", "avg_price")
    )


def with_cancel_ratio(stats: DataFrame) -> DataFrame:
    """Add the ratio of CANCELs to all ticks, or 0 if there are no ticks."""
    return stats.withColumn(
        "cancel_ratio", ratio_or_zero(F.col("cancels"), F.col("total_ticks"))
    )


def finalize_stats(totals: DataFrame) -> DataFrame:
    """Derive the six dashboard statistics from :func:`order_totals`."""
    return with_cancel_ratio(fill_missing_totals(totals))


def tick_stats(ticks: DataFrame, view: DashboardView) -> DataFrame:
    """Compute statistics per symbol with ticks in the view. A selected symbol always has a row."""
    filtered_ticks = view.shown(ticks, "ts")
    if view.symbol is None:
        return finalize_stats(filtered_ticks.groupBy("symbol").agg(*order_totals()))
    return finalize_stats(
        filtered_ticks.agg(F.lit(view.symbol).alias("symbol"), *order_totals())
    )


def stats_of_known_symbols(ticks: DataFrame, view: DashboardView) -> DataFrame:
    """Like :func:`tick_stats`, with zeros for symbols that only traded before the lookback."""
    in_lookback = F.col("ts") >= F.lit(view.cutoff)
    return finalize_stats(
        filter_by_symbol(ticks, view.symbol)
        .groupBy("symbol")
        .agg(*order_totals(in_lookback))
    )


def stats_grid(
    ticks: DataFrame,
    symbols: Sequence[str],
    lookbacks_min: Sequence[int],
    as_of: datetime,
) -> DataFrame:
    """Compute statistics for every combination of symbol and lookback in a single scan."""
    lookbacks_min = sorted(set(lookbacks_min))
    matching_lookbacks = [
        F.when(F.col("ts") >= F.lit(cutoff(n, as_of)), n) for n in lookbacks_min
    ]
    totals = (
        filter_by_lookback(
            ticks.where(F.col("symbol").isin(*symbols)), "ts", lookbacks_min[-1], as_of
        )
        .withColumn("lookback_min", F.explode(F.array(*matching_lookbacks)))
        .groupBy("symbol", "lookback_min")
        .agg(*order_totals())
    )
    grid = parameter_grid(
        ticks.sparkSession, symbol=symbols, lookback_min=lookbacks_min
    )
    return finalize_stats(grid.join(totals, ["symbol", "lookback_min"], "left"))


def tile_texts() -> list[Column]:
    """Format the five metric tiles as text. ``format_number`` rounds ties to even in any locale."""
    counts = [
        F.format_number(name, 0)
        for name in ("total_ticks", "limits", "markets", "cancels")
    ]
    percent = F.concat(F.format_number(F.col("cancel_ratio") * 100, 1), F.lit("%"))
    return [
        text.alias(tile)
        for tile, text in zip(TILE_COLUMNS, [*counts, percent], strict=True)
    ]


def format_metrics(stats: DataFrame) -> DataFrame:
    """Return the :func:`tile_texts` columns for each symbol."""
    return stats.select("symbol", *tile_texts())


def candle_series(candles: DataFrame, view: DashboardView) -> DataFrame:
    """Return the candles in the view, numbered chronologically per symbol.

    Partitioning by symbol is safe: even a hot symbol has only about one candle per second in view.
    """
    point_no = F.row_number().over(Window.partitionBy("symbol").orderBy("ts_bucket"))
    points = view.shown(candles, "ts_bucket").withColumn(
        "point_no", point_no.cast("long")
    )
    return points.withColumn("tick_count", F.col("tick_count").cast("long")).select(
        "symbol",
        "point_no",
        "ts_bucket",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "tick_count",
    )


def volume_series(series: DataFrame) -> DataFrame:
    """Select the volume chart points from a :func:`candle_series`."""
    return series.select("symbol", "point_no", "ts_bucket", "volume")


def build_overview(
    ticks: DataFrame,
    candles: DataFrame,
    view: DashboardView,
    listed_symbols: DataFrame | None = None,
) -> DataFrame:
    """Build statistics and a chart summary for each symbol in the view or in ``listed_symbols``."""
    chart_summaries = (
        view.shown(candles, "ts_bucket")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("candles"),
            F.sum("volume").alias("volume"),
            F.max("ts_bucket").alias("last_bucket"),
            F.max_by("close", "ts_bucket").alias("last_close"),
        )
    )
    overview = tick_stats(ticks, view).join(chart_summaries, "symbol", "full")
    if listed_symbols is not None:
        overview = overview.join(
            filter_by_symbol(listed_symbols, view.symbol), "symbol", "full"
        )
    return overview.fillna(
        0, [*COUNT_COLUMNS, "avg_price", "cancel_ratio", "candles", "volume"]
    )
