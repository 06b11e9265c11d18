"""Market-wide analytics: top movers, market breadth and per-symbol beta."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import relative_change
from tickloom.functions.times import DAY, MINUTE, floor_div, time_bucket
from tickloom.operators.candles import combined_ohlcv
from tickloom.operators.closes import minute_returns
from tickloom.operators.filters import filter_positive
from tickloom.plans.median import middle_values
from tickloom.plans.rows import top_n_per_key
from tickloom.plans.running import with_running_aggregates
from tickloom.sources.files import materialize

INDEX_BASE = 100


def top_movers(candles: DataFrame, window_sec: int, top_n: int) -> DataFrame:
    """Return the ``top_n`` symbols with the largest absolute relative change in each window."""
    grouped_candles = candles.groupBy(
        time_bucket("ts_bucket", window_sec).alias("window_start"), "symbol"
    )
    bars = filter_positive(grouped_candles.agg(*combined_ohlcv()), "open", "close")
    bars = bars.withColumn(
        "change_ratio", relative_change(F.col("open"), F.col("close"))
    )
    ranked = top_n_per_key(
        bars, ["window_start"], top_n, F.abs("change_ratio").desc(), "symbol"
    )
    return ranked.select(
        "window_start", "place", "symbol", "open", "close", "change_ratio", "volume"
    )


def market_breadth(ticks: DataFrame) -> DataFrame:
    """Count advancers and decliners per minute and compound the median return into an index."""
    returns = materialize(minute_returns(ticks).drop("symbol"), "returns")
    counts = returns.groupBy("minute").agg(
        F.count("*").alias("symbols"),
        F.count_if(F.col("change") > 0).alias("advancers"),
        F.count_if(F.col("change") < 0).alias("decliners"),
    )
    minute_stats = with_running_aggregates(
        counts.join(_median_returns(returns), "minute"),
        [],
        ["minute"],
        floor_div(F.col("minute"), DAY // MINUTE),
        sums={"growth": F.log1p("median_return")},
    )
    return minute_stats.select(
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
        "symbols",
        "advancers",
        "decliners",
        "median_return",
        (INDEX_BASE * F.exp("growth")).alias("index_level"),
    )


def market_beta(ticks: DataFrame) -> DataFrame:
    """Compute beta and correlation of each symbol's minute returns against the market median."""

    def nonzero_variance(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.var_pop(name))

    returns = materialize(minute_returns(ticks), "returns")
    covariance = F.covar_pop("change", "median_return")
    market_variance = nonzero_variance("median_return")
    symbol_variance = nonzero_variance("change")
    return (
        returns.join(_median_returns(returns), "minute")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_minutes"),
            F.try_divide(covariance, market_variance).alias("beta"),
            F.try_divide(covariance, F.sqrt(market_variance * symbol_variance)).alias(
                "correlation"
            ),
        )
    )


def _median_returns(returns: DataFrame) -> DataFrame:
    median = (F.col("lower_middle") + F.col("upper_middle")) / 2
    median_bounds = middle_values(returns, ["minute"], "change")
    return median_bounds.select("minute", median.alias("median_return"))
