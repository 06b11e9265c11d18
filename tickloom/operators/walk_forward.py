"""Walk-forward backtest: select each symbol's strategy on past data, then trade it out of sample.

Every symbol gets an equal allocation, which compounds independently. Trades execute at minute
closes, and positions are held through minutes without ticks, so every price change is included.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import relative_change
from tickloom.functions.times import MINUTE, floor_div
from tickloom.plans.rows import explode_distinct
from tickloom.plans.running import with_lag, with_row_number, with_running_aggregates
from tickloom.plans.sliding import SlidingBlocks
from tickloom.sources.files import materialize

FOLLOW, FADE = 1, -1

_BLOCK_WIDTH = 1024
# Log return used when a short position loses the entire allocation. Its exponential underflows to 0.
_RUIN_LOG_RETURN = -1000.0


@dataclass(frozen=True)
class WalkForwardConfig:
    """Candidate strategies, selection schedule and transaction costs for the backtest.

    A strategy follows or fades the trend of the last ``lookback`` minutes with ticks, holding from
    one close to the next. Each unit of turnover costs ``cost_bps`` basis points.
    """

    lookbacks_min: Sequence[int] = (1, 3, 10)
    period_min: int = 10
    training_periods: int = 3
    cost_bps: float = 0.5


def close_to_close_returns(closes: DataFrame, config: WalkForwardConfig) -> DataFrame:
    """Compute each minute's ``change`` from the previous close and the ``trends`` as of that close."""
    closes = with_row_number(
        closes, ["symbol"], ["minute"], _block("minute"), "close_no"
    )
    max_lag = max(config.lookbacks_min) + 1
    blocks = SlidingBlocks(["symbol"], "close_no", 20 * max_lag, max_lag)

    def lag_close(offset: int) -> Column:
        return F.lag("close", offset).over(blocks.window())

    lookbacks = sorted(set(config.lookbacks_min))
    trends = F.array(
        *[F.signum(lag_close(1) - lag_close(1 + lookback)) for lookback in lookbacks]
    )
    columns = {
        "period": floor_div(F.col("minute"), config.period_min),
        "change": relative_change(lag_close(1), F.col("close")),
        "trends": F.map_from_arrays(F.lit(lookbacks), trends),
    }
    return blocks.apply(closes, columns).select("symbol", "minute", *columns).dropna()


def strategy_period_returns(returns: DataFrame, config: WalkForwardConfig) -> DataFrame:
    """Sum each strategy's net returns per symbol and period, assuming it runs continuously."""
    candidates = returns.withColumn(
        "lookback_min", explode_distinct(config.lookbacks_min)
    )
    candidates = candidates.withColumn("style", explode_distinct([FOLLOW, FADE]))
    return (
        _with_net_returns(
            candidates, ["symbol", "lookback_min", "style"], config
        ).groupBy("symbol", "period", "lookback_min", "style")
        # Sum as decimals so that tie-breaking between strategies does not depend on row order.
        .agg(F.sum(F.col("net").cast("decimal(26,12)")).alias("net"))
    )


def select_best_strategies(
    strategy_returns: DataFrame, config: WalkForwardConfig
) -> DataFrame:
    """Select the strategy with the best training return per symbol and period, if it is positive."""
    test_periods = F.sequence(
        F.col("period") + 1, F.col("period") + config.training_periods
    )
    return (
        strategy_returns.withColumn("period", F.explode(test_periods))
        .groupBy("symbol", "period", "lookback_min", "style")
        .agg(F.sum("net").alias("trained"))
        .where(F.col("trained") > 0)
        .groupBy("symbol", "period")
        .agg(F.max(F.struct("trained", "lookback_min", "style")).alias("best"))
        .select("symbol", "period", "best.*")
    )


def backtest_portfolio(closes: DataFrame, config: WalkForwardConfig) -> DataFrame:
    """Compute period returns and equity for equal allocations, with a buy-and-hold benchmark.

    ``closes`` must have a positive ``close`` per ``symbol`` and epoch ``minute``. Both portfolios
    start after a symbol's first period. Switching strategies and moving to cash also incur costs.
    """
    returns = materialize(close_to_close_returns(closes, config), "moves")
    best_strategies = select_best_strategies(
        strategy_period_returns(returns, config), config
    )
    symbol_returns = _symbol_period_returns(
        materialize(returns.join(best_strategies, ["symbol", "period"], "left")), config
    )
    weight = 1 / max(returns.select("symbol").distinct().count(), 1)
    periods = symbol_returns.groupBy("period").agg(
        F.count("*").alias("symbols"),
        F.count_if(F.col("style") == FOLLOW).alias("following"),
        F.count_if(F.col("style") == FADE).alias("fading"),
        F.sum("turnover").cast("long").alias("turnover"),
        (F.sum(F.zeroifnull("trained")).cast("double") * weight).alias(
            "training_return"
        ),
        *[(F.sum(name) * weight).alias(name) for name in ("gain", "holding_gain")],
    )
    totals = {"equity": F.col("gain"), "holding_equity": F.col("holding_gain")}
    equity_curve = with_running_aggregates(
        materialize(periods), [], ["period"], _block("period"), sums=totals
    )
    equity_curve = equity_curve.withColumns({name: 1 + F.col(name) for name in totals})
    equity_curve = with_running_aggregates(
        equity_curve, [], ["period"], _block("period"), maxima={"peak": F.col("equity")}
    )

    def simple_return(gain_col: str, equity_col: str) -> Column:
        return F.try_divide(gain_col, F.col(equity_col) - F.col(gain_col))

    return equity_curve.select(
        F.timestamp_seconds(F.col("period") * config.period_min * MINUTE).alias(
            "period_start"
        ),
        *periods.drop("period", "gain", "holding_gain").columns,
        simple_return("gain", "equity").alias("period_return"),
        simple_return("holding_gain", "holding_equity").alias("holding_return"),
        *totals,
        (1 - F.col("equity") / F.greatest("peak", F.lit(1.0))).alias("drawdown"),
    )


def _with_net_returns(
    returns: DataFrame, partition_cols: Sequence[str], config: WalkForwardConfig
) -> DataFrame:
    """Add ``turnover`` and ``net`` return for each row's strategy; rows without one hold cash."""
    position = F.zeroifnull(F.col("style") * F.try_element_at("trends", "lookback_min"))
    positions = returns.withColumn("position", position).drop("trends")
    positions = with_lag(
        positions,
        partition_cols,
        ["minute"],
        _block("minute"),
        before=F.col("position"),
    )
    turnover = F.abs(F.col("position") - F.zeroifnull("before"))
    net_return = F.col("position") * F.col("change") - turnover * config.cost_bps / 1e4
    return positions.withColumns({"turnover": turnover, "net": net_return})


def _symbol_period_returns(returns: DataFrame, config: WalkForwardConfig) -> DataFrame:
    """Compute strategy and buy-and-hold P&L per symbol and period for an initial allocation of 1."""

    def sum_log_returns(return_col: str) -> Column:
        return F.sum(F.coalesce(F.log1p(return_col), F.lit(_RUIN_LOG_RETURN)))

    periods = _with_net_returns(returns, ["symbol"], config).groupBy("symbol", "period")
    periods = periods.agg(
        *[F.max(name).alias(name) for name in ("style", "trained")],
        F.sum("turnover").alias("turnover"),
        sum_log_returns("net").alias("traded"),
        sum_log_returns("change").alias("held"),
    )
    periods = materialize(periods, "periods")
    first_periods = periods.groupBy("symbol").agg(F.min("period").alias("period"))
    periods = periods.join(first_periods, ["symbol", "period"], "left_anti")
    log_returns = {"gain": F.col("traded"), "holding_gain": F.col("held")}
    cumulative = with_running_aggregates(
        periods, ["symbol"], ["period"], _block("period"), sums=log_returns
    )
    gains = {
        name: F.exp(name) - F.exp(F.col(name) - log_return)
        for name, log_return in log_returns.items()
    }
    return cumulative.withColumns(gains)


def _block(order_col: str) -> Column:
    return floor_div(F.col(order_col), _BLOCK_WIDTH)
