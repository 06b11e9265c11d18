"""Feed health reports: queue backlog, latency, late data, gaps and publisher counter runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.stats import approx_quantiles, ratio_or_zero, sum_if
from tickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    micros_between,
    period_index,
    time_bucket,
)
from tickloom.functions.wire import is_regular_order_id, parse_order_counter
from tickloom.operators.candles import Order, candle_key, ohlcv
from tickloom.operators.filters import as_utc, exclude_cancels, is_type
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.rows import (
    repartition_by_row_count,
    explode_distinct,
    parameter_grid,
    join_summary,
)
from tickloom.plans.running import with_lag, with_running_aggregates
from tickloom.schemas import CANCEL, CANDLE_KEY
from tickloom.sources.files import materialize

_WORD_BITS = 64


def batch_report(ticks: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count the valid and rejected messages and the affected and new candles per stored batch."""
    message_counts = (
        ticks.select("batch_id", F.col("id").alias("seq"), F.lit(True).alias("valid"))
        .union(rejects.select("batch_id", "seq", F.lit(False)))
        .groupBy("batch_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_if("valid").alias("msgs"),
            F.count_if(~F.col("valid")).alias("rejected"),
        )
    )
    revision = F.row_number().over(Window.partitionBy(*CANDLE_KEY).orderBy("batch_id"))
    candle_counts = (
        exclude_cancels(ticks)
        .select(*candle_key(), "batch_id")
        .distinct()
        .withColumn("is_new", revision == 1)
        .groupBy("batch_id")
        .agg(F.count("*").alias("candles"), F.count_if("is_new").alias("new_candles"))
    )
    return message_counts.join(candle_counts, "batch_id", "left").fillna(
        0, ["candles", "new_candles"]
    )


def queue_backlog(messages: DataFrame) -> DataFrame:
    """Count messages enqueued and received per second and compute the running queue depth."""
    queue_events = F.stack(
        F.lit(2), F.lit(True), "enqueued_at", F.lit(False), "received_at"
    )
    counts_per_second = (
        messages.where(F.col("enqueued_at").isNotNull())
        .select(queue_events.alias("enters", "at"))
        .groupBy(time_bucket("at").alias("ts_bucket"))
        .agg(
            F.count_if("enters").alias("enqueued"),
            F.count_if(~F.col("enters")).alias("received"),
        )
    )
    depth_delta = F.col("enqueued") - F.col("received")
    block = period_index("ts_bucket", HOUR)
    return with_running_aggregates(
        counts_per_second, [], ["ts_bucket"], block, sums={"depth": depth_delta}
    )


def latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate per-minute percentiles of the latency from event time to receipt."""
    latency = micros_between("ts", "received_at")
    return ticks.groupBy(time_bucket("received_at", MINUTE).alias("minute_start")).agg(
        F.count("*").alias("messages"),
        *approx_quantiles(latency, p50_us=0.5, p95_us=0.95, p99_us=0.99),
        F.max(latency).alias("max_us"),
    )


def with_lateness(ticks: DataFrame) -> DataFrame:
    """Add ``lateness_us``: a tick's lag behind the running maximum event time across symbols."""
    arrivals = with_even_blocks(ticks, "block", F.col("id"))
    arrivals = with_running_aggregates(
        arrivals, [], ["id"], F.col("block"), maxima={"newest": F.col("ts")}
    )
    return arrivals.select(
        *ticks.columns, micros_between("ts", "newest").alias("lateness_us")
    )


def late_revisions(ticks: DataFrame, allowed_lateness_sec: int) -> DataFrame:
    """Recompute full candles for the seconds where a streaming job may have dropped late ticks."""
    late_count = F.count_if(
        F.col("lateness_us") > allowed_lateness_sec * MICROS_PER_SECOND
    ).alias("late_ticks")
    ticks_by_candle = exclude_cancels(with_lateness(ticks)).groupBy(*candle_key())
    return ticks_by_candle.agg(*ohlcv(Order.EVENT_TIME.position()), late_count).where(
        F.col("late_ticks") > 0
    )


def lateness_report(ticks: DataFrame, thresholds_sec: Sequence[int]) -> DataFrame:
    """Summarize late ticks and affected candles for each allowed-lateness threshold."""
    lateness = F.col("lateness_us")
    arrivals = with_lateness(ticks.withColumn("priced", ~is_type(CANCEL)))
    late_stats = (
        arrivals.where(lateness > min(thresholds_sec) * MICROS_PER_SECOND)
        .withColumn("allowance_sec", explode_distinct(thresholds_sec))
        .where(lateness > F.col("allowance_sec").cast("long") * MICROS_PER_SECOND)
        .groupBy("allowance_sec", *candle_key())
        .agg(
            F.count("*").alias("ticks"),
            sum_if(F.col("priced"), "size").alias("volume"),
            F.some("priced").alias("has_candle"),
        )
        .groupBy("allowance_sec")
        .agg(
            F.sum("ticks").alias("late_ticks"),
            F.sum("volume").alias("late_volume"),
            F.count_if("has_candle").alias("affected_candles"),
        )
    )
    late_share = ratio_or_zero(F.col("late_ticks"), ticks.agg(F.count("*")).scalar())
    return (
        parameter_grid(ticks.sparkSession, allowance_sec=thresholds_sec)
        .join(late_stats, "allowance_sec", "left")
        .fillna(0)
        .withColumn("late_share", late_share)
        .select(
            "allowance_sec",
            "late_ticks",
            "late_share",
            "late_volume",
            "affected_candles",
        )
    )


def find_feed_gaps(ticks: DataFrame, as_of: datetime, min_gap_sec: int) -> DataFrame:
    """Find gaps longer than ``min_gap_sec`` per symbol, including those still open at ``as_of``."""
    end_ts = F.lit(as_utc(as_of))
    # A qualifying gap is longer than a bucket, so only each bucket's min and max timestamps matter.
    buckets = (
        ticks.where(F.col("ts") <= end_ts)
        .groupBy("symbol", period_index("ts", min_gap_sec))
        .agg(F.min("ts").alias("resumed_at"), F.max("ts").alias("last_ts"))
        .select("symbol", "resumed_at", "last_ts")
    )
    block = period_index("resumed_at", HOUR)
    closed_gaps = with_lag(
        buckets, ["symbol"], ["resumed_at"], block, silent_from=F.col("last_ts")
    )
    open_gaps = buckets.groupBy("symbol").agg(
        F.max_by("last_ts", "resumed_at").alias("silent_from")
    )
    return (
        closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
        .withColumn(
            "silent_us", micros_between("silent_from", F.coalesce("resumed_at", end_ts))
        )
        .where(F.col("silent_us") > min_gap_sec * MICROS_PER_SECOND)
        .select("symbol", "silent_from", "resumed_at", "silent_us")
    )


def publisher_runs(ticks: DataFrame) -> DataFrame:
    """Split each symbol's ticks into runs at order counter resets and summarize each run.

    A reset is a counter below half of the previous one. Ticks are shuffled once, by block.
    Counters are then packed into 64-bit bitmaps, which give an exact distinct count per run
    without needing one row per counter.
    """
    orders = ticks.where(is_regular_order_id(F.col("order_id"))).select(
        "symbol", "ts", parse_order_counter(F.col("order_id")).alias("counter"), "id"
    )
    orders = with_even_blocks(
        orders, "block", F.unix_micros("ts"), F.col("counter"), F.col("id")
    )
    # Ticks with the same time and counter are interchangeable, so a block needs no id tiebreaker.
    orders = repartition_by_row_count(
        orders.drop("id"), ["symbol", "block"], ticks.count()
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct("symbol", "block").alias("place")
    bitmaps = materialize(_build_counter_bitmaps(orders), "counter_words")
    first_runs = _first_run_per_block(bitmaps).select(join_key, "first_run")
    run_bitmaps = join_summary(bitmaps.select("*", join_key), first_runs, ["place"])
    run_bitmaps = run_bitmaps.withColumn(
        "run_no", F.col("first_run") + F.col("restarts")
    )

    word_key = ["symbol", "run_no", "word"]
    distinct_count = F.sum(F.bit_count("bits"))
    aggregates = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.min("min_counter").alias("min_counter"),
        F.max("max_counter").alias("max_counter"),
        F.sum("total_ticks").alias("total_ticks"),
    ]
    return (
        repartition_by_row_count(run_bitmaps, word_key, bitmaps.count())
        .groupBy(*word_key)
        .agg(*aggregates, F.bit_or("bits").alias("bits"))
        .groupBy("symbol", "run_no")
        .agg(
            *aggregates,
            (F.max("max_counter") - F.min("min_counter") + 1 - distinct_count).alias(
                "missing"
            ),
            (F.sum("total_ticks") - distinct_count).alias("repeats"),
        )
    )


def _is_counter_reset(counter: Column, previous: Column) -> Column:
    return 2 * counter < previous


def _build_counter_bitmaps(orders: DataFrame) -> DataFrame:
    """Aggregate counters by symbol, block, running reset count (``restarts``) and bitmap ``word``.

    ``head`` and ``tail`` are the block's first and last counter, set only on rows containing them.
    """
    counter = F.col("counter")
    previous = F.col("previous")
    block_window = Window.partitionBy("symbol", "block").orderBy("ts", "counter")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjacent_counters = {
        "previous": F.lag(counter).over(block_window),
        "next": F.lead(counter).over(block_window),
    }
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (counter % _WORD_BITS).cast("int")
    )
    return (
        orders.withColumns(adjacent_counters)
        .withColumn(
            "restarts",
            F.count_if(_is_counter_reset(counter, previous)).over(running_window),
        )
        .groupBy(
            "symbol", "block", "restarts", floor_div(counter, _WORD_BITS).alias("word")
        )
        .agg(
            F.bit_or(bit_mask).alias("bits"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.min(counter).alias("min_counter"),
            F.max(counter).alias("max_counter"),
            F.count("*").alias("total_ticks"),
            F.max(F.when(previous.isNull(), counter)).alias("head"),
            F.max(F.when(F.col("next").isNull(), counter)).alias("tail"),
        )
    )


def _first_run_per_block(bitmaps: DataFrame) -> DataFrame:
    """Compute the run number of the first tick for each symbol and block."""
    symbol_window = Window.partitionBy("symbol").orderBy("block")
    starts_new_run = F.coalesce(
        _is_counter_reset(F.col("head"), F.lag("tail").over(symbol_window)), F.lit(True)
    )
    last_run = F.sum(F.col("opens") + F.col("restarts")).over(symbol_window)
    return (
        bitmaps.groupBy("symbol", "block")
        .agg(*[F.max(name).alias(name) for name in ("head", "tail", "restarts")])
        .withColumn("opens", starts_new_run.cast("long"))
        .withColumn("first_run", last_run - F.col("restarts"))
    )
