"""Decode raw queue messages into typed ticks, with a rejection reason for invalid messages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.wire import (
    json_type,
    parse_json_with_sentinel,
    parse_ts,
    extract_strict_json,
    variant_type,
)
from tickloom.plans.rows import pushdown_barrier
from tickloom.schemas import PRICE, REJECT, WIRE_FIELDS, WIRE_TICK, build_schema

# Rejection reasons, in order of precedence.
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
BAD_TYPE = "bad_type"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

NUMBER_FIELDS = ("price", "size")
JSON_TYPES = {
    name: "number" if name in NUMBER_FIELDS else "string" for name in WIRE_FIELDS
}

# Fast path: nearly all messages use the canonical publisher format (ordered keys, no whitespace,
# no escapes). Splitting those on quotes is several times faster than parsing them.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_NUMBER_PATTERNS = {
    "price": r"-?(0|[1-9]\d{0,6})(\.\d{1,12})?",
    "size": r"-?(0|[1-9]\d{0,8})",
}
_CANONICAL_FIELDS_PATTERN = ",".join(
    f'"{n}":{_SIMPLE_NUMBER_PATTERNS.get(n, _SIMPLE_STRING_PATTERN)}'
    for n in WIRE_FIELDS
)
_CANONICAL_JSON_PATTERN = rf"\A\{{{_CANONICAL_FIELDS_PATTERN}\}}\z"
# Token index of each field's value after splitting on quotes.
_FIELD_TOKEN_INDEX = dict(zip(WIRE_FIELDS, (3, 7, 11, 14, 16, 19, 23), strict=True))

_HUGE_EXPONENT_PATTERN = r"(?<=\d[eE][+-]?)0*+\d{5,}"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the seven typed wire fields and ``reason``, which is null for a valid message.

    Each body is parsed once, in the JVM, and malformed input never raises an error. Supports
    streaming DataFrames.
    """
    text = F.col("text")
    parsed = (
        messages.withColumn("text", _decode_utf8())
        .withColumn(
            "pieces", F.when(text.rlike(_CANONICAL_JSON_PATTERN), F.split(text, '"'))
        )
        .transform(_with_parsed_body, F.when(F.col("pieces").isNull(), text))
        .withColumns(
            {n: F.try_variant_get("body", f"$.{n}", "variant") for n in WIRE_FIELDS}
        )
        .withColumns({f"{n}_type": variant_type(F.col(n)) for n in WIRE_FIELDS})
        .withColumns(
            {
                n: F.coalesce(_field_from_tokens(n), _field_from_variant(n))
                for n in WIRE_FIELDS
            }
        )
        .withColumn("instant", parse_ts(F.col("ts")))
    )
    missing_fields = [F.col(name).isNull() for name in WIRE_FIELDS]
    type_mismatches = [
        F.col(name).isNull() & (F.col(f"{name}_type") != "VOID") for name in WIRE_FIELDS
    ]
    reason = (
        F.when(F.col("value").isNotNull() & text.isNull(), BAD_UTF8)
        .when(F.col("pieces").isNull() & F.col("body").isNull(), BAD_JSON)
        .when(~_is_json_object() | reduce(or_, type_mismatches), BAD_TYPE)
        .when(reduce(or_, missing_fields), MISSING_FIELD)
        .when(F.col("instant").isNull(), BAD_TIMESTAMP)
    )
    tick_columns = {
        name: F.col("instant" if name == "ts" else name) for name in WIRE_FIELDS
    }
    return parsed.select(
        *messages.columns, pushdown_barrier(**tick_columns, reason=reason)
    )


def assign_tick_ids(decoded: DataFrame) -> DataFrame:
    """Use the queue sequence number as the tick id, so ids are stable across batch replays."""
    return decoded.withColumnRenamed("seq", "id")


def validate_ticks(
    decoded: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into valid ticks and rejects, keeping ``extra_columns`` on rejects."""
    is_valid = F.col("reason").isNull()
    ticks = assign_tick_ids(decoded.where(is_valid)).drop("value", "reason")
    return ticks, decoded.where(~is_valid).select(*REJECT.names, *extra_columns)


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode valid messages into ticks, preserving any additional columns."""
    return validate_ticks(decode_messages(messages))[0]


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count the top-level keys of all JSON objects by the JSON type of their value."""
    fields = F.when(
        _is_json_object(), F.try_variant_get("body", "$", "map<string,variant>")
    )
    parsed_types = F.transform_values(
        fields, lambda key, value: json_type(variant_type(value))
    )
    expected_types = F.map_from_arrays(
        F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values()))
    )
    field_types = F.when(F.col("is_usual"), expected_types).otherwise(parsed_types)
    return (
        messages.withColumn("text", _decode_utf8())
        .withColumn("is_usual", F.col("text").rlike(_CANONICAL_JSON_PATTERN))
        .transform(_with_parsed_body, F.when(~F.col("is_usual"), F.col("text")))
        .select("seq", F.explode(field_types).alias("field_name", "json_type"))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn(
            "expected",
            expected_types[F.col("field_name")].eqNullSafe(F.col("json_type")),
        )
    )


def _decode_utf8() -> Column:
    return F.try_validate_utf8(F.col("value").cast("string"))


def _with_parsed_body(messages: DataFrame, text: Column) -> DataFrame:
    """Add the variant ``body``, which is null unless ``text`` is exactly one strict JSON value."""
    parsed = messages.withColumn("body", parse_json_with_sentinel(text))
    return parsed.withColumn("body", extract_strict_json(F.col("body"), text))


def _is_json_object() -> Column:
    return F.col("text").startswith("{") | F.col("text").rlike(r"\A\s*\{")


def _field_from_tokens(name: str) -> Column:
    """Extract a field from a canonical message, stripping the colon and comma around numbers."""
    token = F.get("pieces", _FIELD_TOKEN_INDEX[name])
    if name in NUMBER_FIELDS:
        return F.substring(token, 2, F.length(token) - 2).cast(WIRE_TICK[name].dataType)
    return token


def _field_from_variant(name: str) -> Column:
    """Return a field's value, or null if it has the wrong JSON type or does not fit its column."""
    spark_type = F.col(f"{name}_type")
    if name == "size":
        return F.when(spark_type == "BIGINT", F.try_variant_get(name, "$", "int"))
    if name != "price":
        return F.when(spark_type == "STRING", F.try_variant_get(name, "$", "string"))

    rounded = F.try_variant_get(name, "$", PRICE.simpleString())
    # Variants store scientific notation and very long fractions as doubles, which can round the
    # wrong way near a tie, so reparse those rare prices as decimals. An in-range price has no huge
    # exponent, but an earlier duplicate key may have one, which would expand to millions of digits.
    magnitude = F.abs(F.try_variant_get(name, "$", "double"))
    in_range = (magnitude > 0) & (magnitude < 10 ** (PRICE.precision - PRICE.scale))
    sanitized_json = F.regexp_replace("text", _HUGE_EXPONENT_PATTERN, "0000")
    reparsed = F.when(
        in_range, F.from_json(sanitized_json, build_schema(price=PRICE))[name]
    )
    return F.when(spark_type == "DOUBLE", F.coalesce(reparsed, rounded)).when(
        json_type(spark_type) == "number", rounded
    )
