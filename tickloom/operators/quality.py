"""Data quality checks for stored ticks and candles, and deduplication of redelivered ticks."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import to_units
from tickloom.functions.times import MINUTE, period_index, time_bucket
from tickloom.functions.wire import is_regular_order_id
from tickloom.operators.candles import Order, candle_key, ohlcv
from tickloom.operators.filters import (
    exclude_cancels,
    is_side,
    is_type,
    filter_positive,
)
from tickloom.plans.median import middle_values
from tickloom.plans.rows import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    count_and_checksum,
    repartition_by_row_count,
    join_summary,
)
from tickloom.schemas import (
    BUY,
    CANCEL,
    CANDLE_KEY,
    LIMIT,
    MARKET,
    MAX_SIZE,
    MIN_SIZE,
    PRICE_FLOOR,
    SELL,
    TICK,
    WIRE_FIELDS,
)
from tickloom.sources.files import materialize

REMOVAL_STAGES = COPIES, OUT_OF_DOMAIN, BAD_PRINTS = (
    "copies",
    "out_of_domain",
    "bad_prints",
)

MAX_SORTED_TICKS_PER_MINUTE = 1_000_000

_MINUTE_KEY = ["symbol", "minute"]


def audit_ticks(ticks: DataFrame) -> DataFrame:
    """Count the ticks that violate each field's validation rule, per symbol."""
    violations = {
        "side": ~is_side(BUY, SELL),
        "order_type": ~is_type(LIMIT, MARKET, CANCEL),
        "price": F.col("price") < PRICE_FLOOR,
        "size": ~F.col("size").between(MIN_SIZE, MAX_SIZE),
        "order_id": ~is_regular_order_id(F.col("order_id")),
    }
    findings = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_violated).alias("bad_ticks"),
            (F.count_if(is_violated) / F.count("*")).alias("bad_share"),
            F.min(F.when(is_violated, F.col("id"))).alias("first_id"),
        )
        for rule, is_violated in violations.items()
    ]
    return (
        ticks.groupBy("symbol")
        .agg(F.array(*findings).alias("findings"))
        .select("symbol", F.inline("findings"))
        .where(F.col("bad_ticks") > 0)
    )


def audit_candles(candles: DataFrame) -> DataFrame:
    """Check candle invariants and return one row per candle and violation."""

    def is_out_of_range(name: str) -> Column:
        return ~F.col(name).between(F.col("low"), F.col("high"))

    violations = {
        "off_second": F.col("ts_bucket") != time_bucket("ts_bucket"),
        "high_below_low": F.col("high") < F.col("low"),
        "open_outside": is_out_of_range("open"),
        "close_outside": is_out_of_range("close"),
        "price_below_floor": F.least("open", "high", "low", "close") < PRICE_FLOOR,
        "no_ticks": F.col("tick_count") < 1,
        "volume_too_small": F.col("volume") < F.col("tick_count"),
    }
    failed_rules = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in violations.items()]
    )
    return candles.select(*CANDLE_KEY, F.explode(failed_rules).alias("fault")).dropna(
        subset="fault"
    )


def reconcile_candles(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Reconcile stored candles with the ticks by tick count, summarised per symbol and status."""
    tick_sizes = exclude_cancels(ticks).select(*candle_key(), "size")
    stored_count = F.max("tick_count")
    actual_count = F.count("size")
    status = (
        F.when(actual_count == 0, "only_stored")
        .when(stored_count.isNull(), "only_ticks")
        .when(stored_count > actual_count, "overcounted")
        .when(stored_count < actual_count, "undercounted")
        .otherwise("same_count")
    )
    return (
        tick_sizes.unionByName(candles, allowMissingColumns=True)
        .groupBy(*CANDLE_KEY)
        .agg(
            status.alias("status"),
            F.sum("volume").alias("volume"),
            F.sum("size").alias("size"),
        )
        .fillna(0, ["volume", "size"])
        .groupBy("symbol", "status")
        .agg(
            F.count("*").alias("candles"),
            F.sum("volume").alias("stored_volume"),
            F.sum("size").alias("tick_volume"),
            F.min("ts_bucket").alias("first_bucket"),
            F.max("ts_bucket").alias("last_bucket"),
        )
    )


def bad_prints(ticks: DataFrame, max_deviation_pct: int) -> DataFrame:
    """Return prints whose price is not positive or is too far from the symbol's per-minute median."""
    prints = exclude_cancels(ticks).withColumn("minute", period_index("ts", MINUTE))
    medians = middle_values(
        filter_positive(prints, "price"), ["symbol", "minute"], "price"
    )
    reason = F.when(F.col("price") <= 0, "not_positive").when(
        _is_price_outlier(F.col("median_price"), max_deviation_pct), "far_from_median"
    )
    return (
        join_summary(prints, medians, ["symbol", "minute"], "left")
        .withColumnRenamed("lower_middle", "median_price")
        .select("id", "ts", "symbol", "price", "median_price", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def first_copies(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate ticks on all wire fields, keeping the first stored row and a ``copies`` count.

    The order id alone is not a unique key, because counters restart. ``extra_aggs`` are additional
    aggregates to compute for each group.
    """
    deduplicated = ticks.groupBy(*WIRE_FIELDS).agg(
        F.min("id").alias("id"),
        F.min_by("batch_id", "id").alias("batch_id"),
        F.count("*").alias("copies"),
        *extra_aggs,
    )
    return deduplicated.select(
        *TICK.names, *[name for name in deduplicated.columns if name not in TICK.names]
    )


class TickSummary(NamedTuple):
    """Row count, checksum and maximum row count per symbol and minute of a tick dataset."""

    ticks: int
    checksum: int
    largest_minute: int

    @classmethod
    def of(cls, ticks: DataFrame) -> Self:
        """Compute the summary in a single scan."""
        per_minute = ticks.groupBy("symbol", period_index("ts", MINUTE)).agg(
            *count_and_checksum(ticks)
        )
        totals = per_minute.agg(
            F.sum("count"), F.sum("checksum"), F.max("count")
        ).first()
        return cls(*[int(total or 0) for total in totals])


def with_removal_stage(
    ticks: DataFrame,
    max_deviation_pct: int,
    max_sorted_minute: int = MAX_SORTED_TICKS_PER_MINUTE,
    census: TickSummary | None = None,
) -> DataFrame:
    """Add ``stage``: the first of the :data:`REMOVAL_STAGES` that rejects a tick, or null if clean.

    Each stage applies only to ticks that passed the earlier ones. Large sizes are real orders and
    are kept.

    Every stage works within a symbol and minute, so all three share one shuffle and one sort.
    Skewed minutes with more than ``max_sorted_minute`` ticks are spread over many tasks instead.
    Pass a precomputed :class:`TickSummary` of these ticks as ``census`` to save a scan.
    """
    census = census or TickSummary.of(ticks)
    ticks = ticks.select(*TICK.names, period_index("ts", MINUTE).alias("minute"))
    if census.largest_minute <= max_sorted_minute:
        return _flag_ticks_by_sort(ticks, census.ticks, max_deviation_pct)
    minute_counts = ticks.groupBy(*_MINUTE_KEY).count()
    skewed_keys = materialize(
        minute_counts.where(F.col("count") > max_sorted_minute), "crowded_minutes"
    )
    skewed_keys = broadcast_if_small(skewed_keys)
    regular, skewed = (
        ticks.join(skewed_keys, _MINUTE_KEY, how) for how in ("left_anti", "left_semi")
    )
    return _flag_ticks_by_sort(regular, census.ticks, max_deviation_pct).unionByName(
        _flag_ticks_by_join(skewed.select(*TICK.names), max_deviation_pct)
    )


def _flag_ticks_by_sort(
    ticks: DataFrame, count: int, max_deviation_pct: int
) -> DataFrame:
    # This sort order puts duplicates right after their original and the median at the middle print.
    order_cols = [
        "price",
        *[name for name in WIRE_FIELDS if name not in ("symbol", "price")],
    ]
    price_window = Window.partitionBy(*_MINUTE_KEY).orderBy(*order_cols, "id")
    running_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    dedup_key = F.struct(*order_cols)
    is_duplicate = F.col("is_copy")
    is_print = F.col("is_print")
    is_price_forming = _in_domain() & ~is_type(CANCEL) & F.col("symbol").isNotNull()
    in_upper_half = 2 * F.count_if(is_print).over(running_window) >= F.count_if(
        is_print
    ).over(full_window)
    median = F.min(F.when(is_print & F.col("past_half"), F.col("price"))).over(
        full_window
    )
    stage = (
        F.when(is_duplicate, COPIES)
        .when(~_in_domain(), OUT_OF_DOMAIN)
        .when(
            is_print & _is_price_outlier(F.col("median"), max_deviation_pct), BAD_PRINTS
        )
    )
    return (
        repartition_by_row_count(ticks, _MINUTE_KEY, count)
        .withColumn(
            "is_copy", dedup_key.eqNullSafe(F.lag(dedup_key).over(price_window))
        )
        .withColumn("is_print", ~is_duplicate & is_price_forming)
        .withColumn("past_half", in_upper_half)
        .withColumn("median", median)
        .select(*TICK.names, stage.alias("stage"))
    )


def _flag_ticks_by_join(ticks: DataFrame, max_deviation_pct: int) -> DataFrame:
    deduplicated = materialize(first_copies(ticks).select(*TICK.names), "first_copies")
    duplicates = ticks.join(deduplicated, "id", "left_anti").withColumn(
        "stage", F.lit(COPIES)
    )
    outliers = bad_prints(deduplicated.where(_in_domain()), max_deviation_pct).select(
        "id", "reason"
    )
    stage = F.when(~_in_domain(), OUT_OF_DOMAIN).when(
        F.col("reason").isNotNull(), BAD_PRINTS
    )
    flagged = join_summary(deduplicated, outliers, ["id"], "left").select(
        *TICK.names, stage.alias("stage")
    )
    return flagged.unionByName(duplicates)


def _in_domain() -> Column:
    has_valid_enums = is_side(BUY, SELL) & is_type(LIMIT, MARKET, CANCEL)
    return (
        has_valid_enums & (F.col("price") >= PRICE_FLOOR) & (F.col("size") >= MIN_SIZE)
    )


def _is_price_outlier(median_price: Column, max_deviation_pct: int) -> Column:
    price = to_units(F.col("price"))
    median = to_units(median_price)
    return F.abs(price - median) * 100 > median * max_deviation_pct


def rebuild_deduplicated_candles(ticks: DataFrame) -> DataFrame:
    """Build mergeable replacements for the candles that included duplicate ticks."""
    position = Order.BATCH_EVENT_TIME.stored_position()
    duplicate_count = F.col("copies") - 1
    candidates = _find_duplicate_candidates(exclude_cancels(ticks))
    return (
        first_copies(candidates, F.max(position).alias("last_copy"))
        .groupBy(*candle_key())
        .agg(
            *ohlcv(position),
            F.sum(duplicate_count).alias("removed_ticks"),
            F.sum(duplicate_count * F.col("size")).alias("removed_volume"),
            F.max_by("price", "last_copy").alias("old_close"),
            F.min(position).alias("open_key"),
            F.max(position).alias("close_key"),
        )
        .where(F.col("removed_ticks") > 0)
    )


def _find_duplicate_candidates(ticks: DataFrame) -> DataFrame:
    """Return all ticks of the candles in which at least two ticks share a wire field hash.

    Duplicates always share a hash, and a collision only adds a harmless false positive.
    """
    repeated_hashes = (
        ticks.groupBy(*candle_key(), F.hash(*WIRE_FIELDS))
        .count()
        .where(F.col("count") > 1)
    )
    keys = repeated_hashes.select(F.xxhash64(*CANDLE_KEY).alias("suspect"))
    candidate_keys = materialize(keys.distinct(), "suspects")
    join_strategy = (
        "broadcast" if candidate_keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    is_candidate = F.xxhash64(*candle_key()) == F.col("suspect")
    # Neither join strategy sorts the ticks, and skewed candles are rebalanced before any later sort.
    return ticks.join(
        candidate_keys.hint(join_strategy), is_candidate, "left_semi"
    ).hint("rebalance", "id")
