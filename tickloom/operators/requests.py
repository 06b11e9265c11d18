"""Compute point-in-time results for a log of dashboard requests.

Popular symbols have both the most requests and the most ticks, so requests are never range-joined
to the rows they cover. Each result is assembled from a fixed number of partial aggregates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND, MINUTE, floor_div
from tickloom.operators.dashboard import (
    COUNT_COLUMNS,
    DEFAULT_LOOKBACK,
    MAX_LOOKBACK,
    MIN_LOOKBACK,
    finalize_stats,
    order_totals,
)
from tickloom.plans.rows import MAX_BROADCAST_KEYS
from tickloom.plans.running import with_running_aggregates
from tickloom.sources.files import materialize

_MINUTE_US = MINUTE * MICROS_PER_SECOND
_REQUEST_COLUMNS = ("request_id", "lookback_min")


def compute_request_stats(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute order stats per request as running totals at its end minus those before its start."""
    boundaries = _explode_boundaries(_normalise_requests(requests)).withColumn(
        "at", F.col("at") - (~_is_end()).cast("int")
    )
    boundaries = materialize(boundaries, "edges")
    sums = {name: F.col(name) for name in (*COUNT_COLUMNS, "price_sum")}
    totals = with_running_aggregates(
        _aggregate_covered_ticks(boundaries, ticks),
        ["symbol"],
        ["at"],
        _minute("at"),
        sums,
    )
    return finalize_stats(
        boundaries.join(totals.where("is_edge"), ["symbol", "at"], "left")
        .groupBy(*_REQUEST_COLUMNS)
        .agg(
            *[
                F.sum(F.when(_is_end(), F.col(name)).otherwise(-F.col(name))).alias(
                    name
                )
                for name in sums
            ]
        )
    )


def _aggregate_covered_ticks(boundaries: DataFrame, ticks: DataFrame) -> DataFrame:
    """Aggregate ticks in the requested time range per second, or per timestamp near a boundary."""
    min_us, max_us, boundary_count = (
        boundaries.agg(F.min("at"), F.max("at"), F.count("*")).fillna(0).first()
    )
    time_range = [F.timestamp_micros(F.lit(bound)) for bound in (min_us, max_us)]
    ticks = ticks.where(F.col("ts").between(*time_range)).withColumn(
        "at", F.unix_micros("ts")
    )
    if boundary_count <= MAX_BROADCAST_KEYS:
        second_start = floor_div(F.col("at"), MICROS_PER_SECOND) * MICROS_PER_SECOND
        symbol_hash = F.xxhash64("symbol")
        bucket_hash = F.xxhash64("symbol", second_start)
        symbol_keys, bucket_keys = (
            F.broadcast(boundaries.select(k.alias("key")).distinct())
            for k in (symbol_hash, bucket_hash)
        )
        ticks = (
            ticks.join(symbol_keys, symbol_hash == F.col("key"), "left_semi")
            .join(bucket_keys, bucket_hash == F.col("key"), "left")
            .withColumn(
                "at", F.when(F.col("key").isNull(), second_start).otherwise(F.col("at"))
            )
        )
    boundary_rows = boundaries.select("symbol", "at", F.lit(True).alias("is_edge"))
    events = ticks.withColumn("is_edge", F.lit(False)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return (
        events.groupBy("symbol", "at")
        .agg(F.some("is_edge").alias("is_edge"), *order_totals(~F.col("is_edge")))
        .withColumn("price_sum", F.zeroifnull("price_sum"))
    )


def compute_request_charts(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute an OHLCV summary per request from its two partial minutes and the full ones between."""
    ranges = _normalise_requests(requests)
    boundaries = _explode_boundaries(ranges)
    candles = candles.select(
        "symbol",
        F.unix_micros("ts_bucket").alias("at"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    ).withColumn("candles", F.lit(1))

    minute_candles = candles.groupBy("symbol", _minute("at").alias("minute")).agg(
        *_chart_aggregates("at")
    )
    interior_minutes = ranges.where(F.col("lookback_min") > 1).select(
        *_REQUEST_COLUMNS,
        "symbol",
        F.explode(F.sequence(_minute("start") + 1, _minute("end") - 1)).alias("minute"),
    )
    partial_ohlcv = F.when(_is_end(), F.col("until")).otherwise(F.col("since"))
    boundary_minutes = (
        boundaries.join(_partial_minutes(boundaries, candles), ["symbol", "at"], "left")
        .withColumn("part", partial_ohlcv)
        .select(*_REQUEST_COLUMNS, _minute("at").alias("minute"), "part.*")
    )
    return (
        interior_minutes.join(minute_candles, ["symbol", "minute"])
        .drop("symbol")
        .unionByName(boundary_minutes)
        .withColumn("minute", F.when(F.col("candles") > 0, F.col("minute")))
        .groupBy(*_REQUEST_COLUMNS)
        .agg(*_chart_aggregates("minute"))
        .fillna(0, ["candles", "volume"])
    )


def _partial_minutes(boundaries: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute OHLCV for each boundary's minute ``until`` and ``since`` its timestamp, inclusive."""
    minute_window = Window.partitionBy("symbol", "minute")

    def running_ohlcv(window: WindowSpec, open_agg, close_agg) -> Column:
        return F.struct(
            F.sum("candles").over(window).alias("candles"),
            open_agg("open", ignorenulls=True).over(window).alias("open"),
            F.max("high").over(window).alias("high"),
            F.min("low").over(window).alias("low"),
            close_agg("close", ignorenulls=True).over(window).alias("close"),
            F.sum("volume").over(window).alias("volume"),
        )

    return (
        candles.unionByName(
            boundaries.select("symbol", "at").distinct(), allowMissingColumns=True
        )
        .withColumn("minute", _minute("at"))
        .withColumn(
            "until", running_ohlcv(minute_window.orderBy("at"), F.first, F.last)
        )
        .withColumn(
            "since", running_ohlcv(minute_window.orderBy(F.desc("at")), F.last, F.first)
        )
        .where(F.col("candles").isNull())
        .select("symbol", "at", "until", "since")
    )


def _chart_aggregates(order: str) -> list[Column]:
    return [
        F.sum("candles").alias("candles"),
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def _normalise_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and clamp each lookback to the range the dashboard allows."""
    requested_lookback = F.coalesce("lookback_min", F.lit(DEFAULT_LOOKBACK))
    lookback_min = F.least(
        F.greatest(requested_lookback, F.lit(MIN_LOOKBACK)), F.lit(MAX_LOOKBACK)
    )
    end_us = F.unix_micros("as_of")
    return requests.distinct().select(
        "request_id",
        lookback_min.alias("lookback_min"),
        "symbol",
        (end_us - lookback_min.cast("long") * _MINUTE_US).alias("start"),
        end_us.alias("end"),
    )


def _explode_boundaries(ranges: DataFrame) -> DataFrame:
    """Return two rows per request, with ``edge`` set to -1 for its start and 1 for its end."""
    stacked = F.stack(F.lit(2), F.lit(-1), "start", F.lit(1), "end")
    return ranges.select(*_REQUEST_COLUMNS, "symbol", stacked.alias("edge", "at"))


def _is_end() -> Column:
    return F.col("edge") > 0


def _minute(micros: str) -> Column:
    return floor_div(F.col(micros), _MINUTE_US)
