"""Order flow analytics: order mix, price and size distributions, and execution costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import to_units
from tickloom.functions.stats import approx_quantiles, ratio_or_zero, sum_if
from tickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    time_bucket,
    utc_date,
)
from tickloom.operators.filters import (
    exclude_cancels,
    is_side,
    is_type,
    filter_positive,
    side_sign,
)
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.rows import join_summary
from tickloom.plans.running import with_last_non_null, with_running_aggregates
from tickloom.schemas import BUY, CANCEL, LIMIT, MARKET, PRICE, PRICE_CHANGE, SELL
from tickloom.sources.files import materialize

# 2**14 registers keep a HyperLogLog sketch near 16 KB, with a standard error below 1%.
SKETCH_BITS = 14


def order_mix_cube(ticks: DataFrame) -> DataFrame:
    """Aggregate counts and sizes over a cube of symbol, side and order type; null means all values."""
    dimensions = ["symbol", "side", "order_type"]
    base_totals = ticks.groupBy(*dimensions).agg(
        F.count("*").alias("ticks"),
        F.sum("size").alias("size"),
        F.sum("price").alias("price"),
    )
    totals = base_totals.cube(*dimensions).agg(
        F.sum("ticks").alias("total_ticks"),
        F.sum("size").alias("total_size"),
        ratio_or_zero(F.sum("price"), F.sum("ticks")).alias("avg_price"),
    )
    return totals.withColumn(
        "tick_share", F.col("total_ticks") / ticks.agg(F.count("*")).scalar()
    )


def size_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate size percentiles per symbol and order type."""
    return ticks.groupBy("symbol", "order_type").agg(
        F.count("*").alias("total_ticks"),
        *approx_quantiles(F.col("size"), p50=0.5, p90=0.9, p99=0.99),
        F.max("size").alias("max_size"),
    )


def hourly_sketches(ticks: DataFrame) -> DataFrame:
    """Build bounded-size, mergeable HLL sketches of order ids and prices per symbol and hour."""
    # Order ids are hashed first because the sketch would skip an empty string.
    return ticks.groupBy("symbol", time_bucket("ts", HOUR).alias("hour")).agg(
        F.count("*").alias("total_ticks"),
        F.hll_sketch_agg(F.xxhash64("order_id"), SKETCH_BITS).alias("order_ids"),
        F.hll_sketch_agg(to_units(F.col("price")), SKETCH_BITS).alias("prices"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each symbol's distinct counts from the sketches, per hour and overall (``all``)."""
    periods = F.array(F.date_format("hour", "yyyy-MM-dd'T'HH"), F.lit("all"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("order_ids", "prices")
    ]
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("symbol", "period")
        .agg(F.sum("total_ticks").alias("total_ticks"), *estimates)
    )


def weighted_prices(ticks: DataFrame) -> DataFrame:
    """Compute VWAP and TWAP per symbol and minute, plus the running daily VWAP.

    Each tick starts as a zero-length time segment. Segments are merged within each block, then
    across the blocks of each minute, so that even the busiest minute is spread over many tasks.
    """
    minute_key = ["symbol", "minute_start"]
    day_window = Window.partitionBy("symbol", utc_date("minute_start")).orderBy(
        "minute_start"
    )
    ts_us = F.unix_micros("ts")
    segments = with_even_blocks(
        _filter_positive_price_and_size(ticks), "block", ts_us, F.col("id")
    ).withColumns(
        {
            "minute_start": time_bucket("ts", MINUTE),
            "start": ts_us,
            "end": ts_us,
            "volume": F.col("size"),
            "value": F.col("price") * F.col("size"),
            "area": F.lit(0.0),
        }
    )
    segments = _merge_segments(
        _merge_segments(segments, [*minute_key, "block"], "start", "id"),
        minute_key,
        "block",
    )
    minute_end = F.unix_micros("minute_start") + MINUTE * MICROS_PER_SECOND
    per_minute = segments.withColumn(
        "twap", _price_time_integral(minute_end) / (minute_end - F.col("start"))
    )
    return per_minute.select(
        "symbol",
        "minute_start",
        "volume",
        ratio_or_zero(F.col("value"), F.col("volume")).alias("vwap"),
        "twap",
        ratio_or_zero(
            F.sum("value").over(day_window), F.sum("volume").over(day_window)
        ).alias("day_vwap"),
    )


def _merge_segments(
    segments: DataFrame, keys: list[str], *order_cols: str
) -> DataFrame:
    """Merge each key's consecutive segments, carrying each price forward to the next segment."""
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        segments.withColumn("next", F.lead("start").over(window))
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max(F.when(F.col("next").isNull(), F.col("price"))).alias("price"),
            F.sum("volume").alias("volume"),
            F.sum("value").alias("value"),
            F.sum(_price_time_integral(F.coalesce("next", "end"))).alias("area"),
        )
    )


def _price_time_integral(until_us: Column) -> Column:
    """Integrate price over time, in microseconds, from a segment's start to ``until_us``."""
    return F.col("area") + F.col("price").cast("double") * (until_us - F.col("end"))


def volume_profile(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's volume per one-cent price level and flag the highest-volume level."""
    level = F.col("price_level")
    levels = materialize(
        _filter_positive_price_and_size(ticks)
        .groupBy("symbol", F.floor("price", 2).cast(PRICE).alias("price_level"))
        .agg(
            F.sum("size").alias("volume"),
            sum_if(is_side(BUY), "size").alias("buy_volume"),
            sum_if(is_side(SELL), "size").alias("sell_volume"),
        ),
        "levels",
    )
    symbol_stats = levels.groupBy("symbol").agg(
        F.sum("volume").alias("whole"),
        F.max_by(level, F.struct("volume", -level)).alias("peak"),
    )
    levels = with_running_aggregates(
        levels,
        ["symbol"],
        ["price_level"],
        F.floor(level),
        sums={"so_far": F.col("volume")},
    )
    return (
        join_summary(levels, symbol_stats, ["symbol"])
        .withColumn("cumulative_share", F.col("so_far") / F.col("whole"))
        .withColumn("is_peak", level == F.col("peak"))
        .drop("so_far", "whole", "peak")
    )


def flow_imbalance(ticks: DataFrame, window_sec: int) -> DataFrame:
    """Compute buy minus sell size per window, net of CANCELs, and its running total."""
    signed_size = F.when(is_type(CANCEL), -side_sign()).otherwise(side_sign()) * F.col(
        "size"
    )
    window_totals = (
        filter_positive(ticks.where(is_side(BUY, SELL)), "size")
        .groupBy("symbol", time_bucket("ts", window_sec).alias("window_start"))
        .agg(F.sum(signed_size).alias("net_flow"), F.sum("size").alias("gross_size"))
        .withColumn("imbalance", F.col("net_flow") / F.col("gross_size"))
    )
    block = period_index("window_start", HOUR)
    return with_running_aggregates(
        window_totals,
        ["symbol"],
        ["window_start"],
        block,
        sums={"running_flow": F.col("net_flow")},
    )


def quoted_depth(ticks: DataFrame, max_levels: int) -> DataFrame:
    """Return the best quoted price levels per symbol, minute and side, net of cancellations."""
    side_key = ["symbol", "minute_start", "side"]
    rank_window = Window.partitionBy(*side_key).orderBy(F.desc("keenness"))
    signed_size = F.when(is_type(LIMIT), F.col("size")).otherwise(-F.col("size"))
    return (
        filter_positive(
            ticks.where(is_type(LIMIT, CANCEL) & is_side(BUY, SELL)), "price", "size"
        )
        .withColumn("minute_start", time_bucket("ts", MINUTE))
        .groupBy(*side_key, "price")
        .agg(F.sum(signed_size).alias("net_size"))
        .where(F.col("net_size") > 0)
        .withColumn("keenness", side_sign() * to_units(F.col("price")))
        .withColumn("level_no", F.row_number().over(rank_window))
        .where(F.col("level_no") <= max_levels)
        .withColumn("depth", F.sum("net_size").over(rank_window))
        .select(*side_key, "level_no", "price", "net_size", "depth")
    )


def market_order_costs(ticks: DataFrame, horizon_sec: int) -> DataFrame:
    """Compute slippage and markout for each MARKET order.

    Slippage uses the last opposite-side quote before the order, and markout the last price within
    the horizon after it. Each order adds two probe rows to the ticks, one sorted just before its
    timestamp (``probe`` -1) and one just after the horizon (1), so a single sorted pass resolves
    both as-of lookups.
    """
    horizon_us = horizon_sec * MICROS_PER_SECOND
    ts_us = F.col("at")
    probe = F.col("probe")
    is_trade = is_type(MARKET) & is_side(BUY, SELL)
    events = (
        exclude_cancels(ticks)
        .withColumn(
            "probe",
            F.explode(F.when(is_trade, F.lit([-1, 0, 1])).otherwise(F.lit([0]))),
        )
        .select(
            "symbol",
            (F.unix_micros("ts") + F.when(probe > 0, horizon_us).otherwise(0)).alias(
                "at"
            ),
            "probe",
            "id",
            "price",
            side_sign().alias("sign"),
            is_type(LIMIT).alias("is_quote"),
        )
    )
    order_cols = ["at", "probe", "id"]
    sign = F.col("sign")
    price_point = F.struct("at", "price")
    forward_filled = with_last_non_null(
        with_even_blocks(events, "block", *map(F.col, order_cols)),
        ["symbol"],
        order_cols,
        F.col("block"),
        bid=F.when(F.col("is_quote") & (sign > 0), price_point),
        ask=F.when(F.col("is_quote") & (sign < 0), price_point),
        last=F.when(probe == 0, price_point),
    )

    quote = F.when(sign > 0, F.col("ask")).otherwise(F.col("bid"))
    last_tick = F.col("last")
    quote_price = F.when(
        (probe < 0) & (quote["at"] >= ts_us - horizon_us), quote["price"]
    )
    later_price = F.when(
        (probe > 0) & (last_tick["at"] > ts_us - horizon_us), last_tick["price"]
    )
    return (
        forward_filled.where(probe != 0)
        .groupBy("id", "symbol")
        .agg(
            F.max(quote_price).alias("quote_price"),
            F.max(later_price).alias("later_price"),
            F.max((sign * (F.col("price") - quote_price)).cast(PRICE_CHANGE)).alias(
                "slippage"
            ),
            F.max((sign * (later_price - F.col("price"))).cast(PRICE_CHANGE)).alias(
                "markout"
            ),
        )
    )


def _filter_positive_price_and_size(ticks: DataFrame) -> DataFrame:
    return filter_positive(exclude_cancels(ticks), "price", "size")
