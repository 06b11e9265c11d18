"""Schemas, column types and constants for the feed and the store."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sides and order types that publishers send. String comparisons are always exact.
BUY, SELL = "BUY", "SELL"
LIMIT = "LIMIT"
MARKET = "MARKET"
CANCEL = "CANCEL"

# Expected value ranges for a typical tick. The store accepts anything that fits the column types.
PRICE_FLOOR = 1
MIN_SIZE, MAX_SIZE = 1, 499
LARGE_SIZE = MAX_SIZE + 1

BYTES = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()
PRICE = DecimalType(12, 4)
PRICE_CHANGE = DecimalType(13, 4)


def build_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``fields``."""
    new_fields = [StructField(name, dtype) for name, dtype in fields.items()]
    return StructType([*(base or []), *new_fields])


WIRE_TICK = build_schema(
    ts=TIME,
    symbol=TEXT,
    side=TEXT,
    price=PRICE,
    size=INT,
    order_type=TEXT,
    order_id=TEXT,
)
WIRE_FIELDS = tuple(WIRE_TICK.names)

TICK = StructType([StructField("id", LONG), *WIRE_TICK, StructField("batch_id", LONG)])

MESSAGE = build_schema(
    seq=LONG, batch_id=LONG, enqueued_at=TIME, received_at=TIME, value=BYTES
)
REJECT = build_schema(seq=LONG, value=BYTES, reason=TEXT)

CANDLE_KEY = ("ts_bucket", "symbol")
_CANDLE_PRICES = build_schema(
    ts_bucket=TIME, symbol=TEXT, open=PRICE, high=PRICE, low=PRICE, close=PRICE
)
STORED_CANDLE = build_schema(_CANDLE_PRICES, volume=LONG, tick_count=INT)
CANDLE = build_schema(_CANDLE_PRICES, volume=LONG, tick_count=LONG)

# Storing the sort keys of the open and close ticks lets candles be merged in any order.
TICK_POSITION = build_schema(turn=LONG, batch=LONG, micros=LONG, id=LONG)
MERGEABLE_CANDLE = build_schema(CANDLE, open_key=TICK_POSITION, close_key=TICK_POSITION)

OUTBOX_RECORD = build_schema(
    record_id=LONG,
    ts=TIME,
    symbol=TEXT,
    side=TEXT,
    price=DOUBLE,
    size=INT,
    order_type=TEXT,
    order_seq=LONG,
)
DASHBOARD_REQUEST = build_schema(
    request_id=LONG, as_of=TIME, symbol=TEXT, lookback_min=INT
)
SPOOF_LABEL = build_schema(tick_id=LONG, spoof=INT)
ALERT = build_schema(id=LONG, ts=TIME, symbol=TEXT, rule=TEXT, score=DOUBLE)
