"""Test data builders for ticks, candles and messages."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import TICK, WIRE_FIELDS

MIDNIGHT = datetime(2024, 3, 5, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def price(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def make_tick(
    tick_id,
    seconds,
    value=100,
    size=10,
    kind="LIMIT",
    side="BUY",
    symbol="AAA",
    batch=0,
):
    return {
        "id": tick_id,
        "ts": at(seconds),
        "symbol": symbol,
        "side": side,
        "price": price(value),
        "size": size,
        "order_type": kind,
        "order_id": f"O{abs(tick_id):010d}",
        "batch_id": batch,
    }


def make_candle(seconds, close, symbol="AAA", volume=10, tick_count=1, **prices):
    ohlc = {
        name: price(prices.get(name, close))
        for name in ("open", "high", "low", "close")
    }
    return dict(
        ohlc, ts_bucket=at(seconds), symbol=symbol, volume=volume, tick_count=tick_count
    )


def make_message_body(row: dict, **overrides: str | None) -> bytes:
    """Serialize a tick in the publishers' wire format.

    Each override sets a field to raw JSON text, or omits the field if ``None``.
    """
    fields = {
        name: json.dumps(row[name], ensure_ascii=False, default=str)
        for name in WIRE_FIELDS
    }
    fields |= {
        "ts": f'"{row["ts"]:%Y-%m-%dT%H:%M:%S.%f}0Z"',
        "price": str(row["price"]),
    } | overrides
    text = ",".join(
        f'"{name}":{value}' for name, value in fields.items() if value is not None
    )
    return f"{{{text}}}".encode()


def message(row: dict) -> dict:
    return {
        "seq": row["id"],
        "batch_id": row["batch_id"],
        "value": make_message_body(row),
    }


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = TICK
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as a sorted list of tuples."""
    df = df.select(*columns or df.columns)
    return [tuple(row.values()) for row in records(df.coalesce(1).orderBy(*df.columns))]
