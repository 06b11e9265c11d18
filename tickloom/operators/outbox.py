"""Validate and encode publisher outbox records, and reconcile them with stored ticks."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import round_price
from tickloom.functions.times import period_index
from tickloom.functions.wire import format_order_id, format_ts, to_wire_json
from tickloom.operators.decode import BAD_TYPE, MISSING_FIELD
from tickloom.plans.rows import prefilter_by_keys
from tickloom.schemas import OUTBOX_RECORD, WIRE_FIELDS

STATUS_OK = "ok"


def conform_records(outbox: DataFrame) -> DataFrame:
    """Convert price and order id to their stored format, add a ``status`` and deduplicate."""
    has_missing_field = reduce(
        or_, [F.col(name).isNull() for name in OUTBOX_RECORD.names]
    )
    price = round_price(F.col("price"))
    order_id = format_order_id(F.col("order_seq"))
    status = F.when(has_missing_field, MISSING_FIELD).when(
        price.isNull() | order_id.isNull(), BAD_TYPE
    )
    return (
        outbox.withColumns(
            {
                "price": price,
                "order_id": order_id,
                "status": status.otherwise(STATUS_OK),
            }
        )
        .select("record_id", *WIRE_FIELDS, "status")
        .distinct()
    )


def split_valid_records(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conformed records into valid and rejected records; the latter get a ``reason``."""
    is_valid = F.col("status") == STATUS_OK
    return (
        conformed.where(is_valid).drop("status"),
        conformed.where(~is_valid).withColumnRenamed("status", "reason"),
    )


def format_wire_fields(ticks: DataFrame) -> DataFrame:
    """Add each tick's ``wire_ts`` and its message ``body``."""
    return ticks.withColumns({"wire_ts": format_ts("ts"), "body": to_wire_json()})


def with_stored_matches(records: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the count and lowest id of the stored ticks that match each record on all wire fields.

    The outbox usually covers a small part of the history, so ticks are prefiltered to the seconds
    it covers before the shuffle. Duplicates are aggregated before the join to prevent fan-out.
    """
    epoch_second = period_index("ts", 1)
    stored_counts = (
        prefilter_by_keys(ticks, epoch_second, records.select(epoch_second))
        .groupBy(*WIRE_FIELDS)
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    )
    return records.join(stored_counts, list(WIRE_FIELDS), "left").fillna({"copies": 0})


def reconcile_records(records: DataFrame, ticks: DataFrame) -> DataFrame:
    """Classify each valid record as lost, stored once or stored more than once."""
    match_count = F.col("copies")
    status = (
        F.when(match_count == 0, "lost")
        .when(match_count == 1, "stored")
        .otherwise("repeated")
    )
    return with_stored_matches(records, ticks).select(
        "record_id", "symbol", "copies", "first_id", status.alias("status")
    )
