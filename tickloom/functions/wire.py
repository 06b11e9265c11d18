"""Strict parsing and serialization of the publishers' JSON wire format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import WIRE_FIELDS

# Publishers write UTC timestamps with seven fractional digits, and order ids as "O" plus ten digits.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'0Z'"
ORDER_ID_PREFIX = "O"
ORDER_ID_DIGITS = 10

_HOURS_MINUTES = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOURS_MINUTES}:[0-5]\d(\.\d+)?(Z|[+-]{_HOURS_MINUTES})?\z"


def parse_ts(text: Column) -> Column:
    """Parse a wire timestamp, truncating to microseconds; null if invalid.

    Spark's cast alone would accept a bare year and reject UTC offsets beyond 18 hours.
    """
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.concat(sign, F.substring(text, pos, 2)).try_cast("int") for pos in (-5, -2)
    )
    local_ts = F.left(text, F.length(text) - 6).try_cast("timestamp")
    fallback_ts = F.when(
        sign.isin("+", "-"), local_ts - F.make_dt_interval(hours=hours, mins=minutes)
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.coalesce(text.try_cast("timestamp"), fallback_ts),
    )


def format_ts(ts: Column | str) -> Column:
    """Format a timestamp in the publishers' wire format."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def format_order_id(counter: Column) -> Column:
    """Format a counter as an order id, zero-padded but never truncated; null if negative."""
    digits = counter.cast("string")
    padded = F.lpad(
        digits, F.greatest(F.length(digits), F.lit(ORDER_ID_DIGITS)), F.lit("0")
    )
    return F.when(counter >= 0, F.concat(F.lit(ORDER_ID_PREFIX), padded))


def is_regular_order_id(order_id: Column) -> Column:
    """Check whether an order id is the prefix followed by exactly ten ASCII digits."""
    return order_id.rlike(rf"\A{ORDER_ID_PREFIX}[0-9]{{{ORDER_ID_DIGITS}}}\z")


def parse_order_counter(order_id: Column) -> Column:
    """Extract the counter from a well-formed order id."""
    return F.substring(order_id, len(ORDER_ID_PREFIX) + 1, ORDER_ID_DIGITS).try_cast(
        "long"
    )


def to_wire_json() -> Column:
    """Serialize the row's seven wire fields as one line of JSON."""
    fields = [
        format_ts(name).alias(name) if name == "ts" else name for name in WIRE_FIELDS
    ]
    return F.to_json(F.struct(*fields))


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse ``text`` as the first element of a JSON array, with its hash appended as a sentinel.

    Spark's parser stops after one value and ignores trailing content. The sentinel is the second
    element only if the text is exactly one value. Pass the result to :func:`extract_strict_json`.
    """
    sentinel = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )


def extract_strict_json(parsed: Column, text: Column) -> Column:
    """Return ``text`` as a variant if it is exactly one strict JSON value, otherwise null."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text)
    return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", "variant"))


def variant_type(value: Column) -> Column:
    """Return the Spark name of a variant's top-level type.

    ``schema_of_variant`` is only applied to scalars, as deeply nested values overflow the stack.
    """
    return (
        F.when(
            F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), "OBJECT"
        )
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def json_type(spark_type: Column) -> Column:
    """Map a :func:`variant_type` result to its JSON type name."""
    return (
        F.when(
            spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(spark_type)
        )
        .when(spark_type == "VOID", "null")
        .when(spark_type.isNotNull(), "number")
    )
