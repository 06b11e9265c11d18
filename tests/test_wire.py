"""Tests for wire format decoding and encoding. The corrupt message bodies are synthetic."""

import json
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests import awkward
from tests.builders import (
    at,
    make_message_body,
    make_dataframe,
    price,
    records,
    make_tick,
    collect_sorted_tuples,
)
from tickloom.jobs.publishing import publish_tick_feed
from tickloom.operators.decode import decode_messages, decode_ticks, profile_json_fields
from tickloom.operators.outbox import conform_records, split_valid_records
from tickloom.schemas import MESSAGE, OUTBOX_RECORD, WIRE_FIELDS
from tickloom.sources.archive import export_ticks, read_archive
from tickloom.sources.datasets import scan_table
from tickloom.sources.feed import from_kafka
from tickloom.sources.table import Table

SAMPLE_TICK = make_tick(1, 0.25, 100.0123)
VALID_BODY = make_message_body(SAMPLE_TICK)
DEEPLY_NESTED_JSON = '{"a":' * 990 + "1" + "}" * 990

ACCEPTED = [
    (VALID_BODY, {}),
    (b" \r\n" + VALID_BODY + b"\n", {}),
    (make_message_body(SAMPLE_TICK, venue='{"price":1,"symbol":"X"}'), {}),
    (b'{"size":"many",' + VALID_BODY[1:], {}),
    (VALID_BODY[:-1] + b',"size":7}', {"size": 7}),
    (VALID_BODY.replace(b'"side"', b'"\\u0073ide"'), {}),
    (
        make_message_body(SAMPLE_TICK, symbol='"\\ud83d\\udcc8 \\"\\n"'),
        {"symbol": '\U0001f4c8 "\n'},
    ),
    (
        make_message_body(SAMPLE_TICK, symbol='""', order_type='"cancel"'),
        {"symbol": "", "order_type": "cancel"},
    ),
    (make_message_body(SAMPLE_TICK, size="-2147483648"), {"size": -(2**31)}),
    (make_message_body(SAMPLE_TICK, size="-0"), {"size": 0}),
    (make_message_body(SAMPLE_TICK, price="100"), {"price": price(100)}),
    (make_message_body(SAMPLE_TICK, price="100.00005"), {"price": price(100.0001)}),
    (make_message_body(SAMPLE_TICK, price="-100.00005"), {"price": price(-100.0001)}),
    (make_message_body(SAMPLE_TICK, price="1.0000005E2"), {"price": price(100.0001)}),
    (make_message_body(SAMPLE_TICK, price="1.00004" + "9" * 50), {"price": price(1)}),
    (
        make_message_body(
            SAMPLE_TICK,
            symbol='"1e1234"',
            price="100.00004" + "9" * 40,
            order_id='"\\u1e12345"',
        ),
        {"symbol": "1e1234", "price": price(100), "order_id": "\u1e12345"},
    ),
    (make_message_body(SAMPLE_TICK, price="1e-999999999"), {"price": price(0)}),
    (
        b'{"price":1e99999999,' + make_message_body(SAMPLE_TICK, price="1e2")[1:],
        {"price": price(100)},
    ),
    (
        make_message_body(SAMPLE_TICK, price="99999999.99994"),
        {"price": price("99999999.9999")},
    ),
    (
        make_message_body(SAMPLE_TICK, ts='"2024-03-05T00:00:00.9999999Z"'),
        {"ts": at(0.999999)},
    ),
    (
        make_message_body(SAMPLE_TICK, ts='"2024-03-05T00:00:00.' + "9" * 40 + '"'),
        {"ts": at(0.999999)},
    ),
    (make_message_body(SAMPLE_TICK, ts='"2024-03-05 00:00:07"'), {"ts": at(7)}),
    (
        make_message_body(SAMPLE_TICK, ts='"2024-03-05T02:00:00.5+02:00"'),
        {"ts": at(0.5)},
    ),
    (
        make_message_body(SAMPLE_TICK, ts='"2024-03-04T00:01:00.5-23:59"'),
        {"ts": at(0.5)},
    ),
    (
        make_message_body(SAMPLE_TICK, ts='"1500-02-28T01:00:00Z"'),
        {"ts": datetime(1500, 2, 28, 1, tzinfo=UTC)},
    ),
]
REJECTED = {
    "bad_utf8": [
        b"\xff\xfe",
        VALID_BODY.replace(b"A", b"\xe9"),
        VALID_BODY.replace(b"A", b"\xed\xa0\x80"),
    ],
    "bad_json": [
        None,
        b"",
        b" ",
        b"keepalive",
        b"1,2",
        VALID_BODY[:-1],
        VALID_BODY * 2,
        VALID_BODY + b" ack",
        VALID_BODY + b"]",
        VALID_BODY + b",0]",
        VALID_BODY.replace(b'"', b"'"),
        VALID_BODY.replace(b"AAA", b"A\tA"),
        b"\xef\xbb\xbf" + VALID_BODY,
        make_message_body(SAMPLE_TICK, price="NaN"),
        make_message_body(SAMPLE_TICK, price="1."),
        make_message_body(SAMPLE_TICK, size="010"),
    ],
    "bad_type": [
        b"null",
        b'"{}"',
        b"[" + VALID_BODY + b"]",
        make_message_body(SAMPLE_TICK, size='"10"'),
        make_message_body(SAMPLE_TICK, size="10.0"),
        make_message_body(SAMPLE_TICK, size="1e1"),
        make_message_body(SAMPLE_TICK, size="2147483648"),
        make_message_body(SAMPLE_TICK, size="true", side=None),
        make_message_body(SAMPLE_TICK, price='"1.5"'),
        make_message_body(SAMPLE_TICK, price="true"),
        make_message_body(SAMPLE_TICK, price="99999999.99995"),
        make_message_body(SAMPLE_TICK, price="1e999999999"),
        VALID_BODY[:-1] + b',"price":1e9}',
        make_message_body(SAMPLE_TICK, symbol="4071"),
        make_message_body(SAMPLE_TICK, ts="1709595079746"),
    ],
    "missing_field": [
        b"{}",
        make_message_body(SAMPLE_TICK, price=None),
        make_message_body(SAMPLE_TICK, symbol="null", ts='"soon"'),
        VALID_BODY.replace(b'"ts"', b'"Ts"'),
        VALID_BODY[:-1] + b',"side":null}',
    ],
    "bad_timestamp": [
        make_message_body(SAMPLE_TICK, ts=json.dumps(text))
        for text in (
            "",
            "2024",
            "2024-03-05",
            "2023-02-29T00:00:00Z",
            "2023-02-29T00:00:00+20:00",
            "0000-01-01T00:00:00Z",
            "2024-03-05T24:00:00Z",
            "2024-03-05T23:59:60Z",
            "2024-03-05T00:00:00.Z",
            "2024-03-05T00:00:00+0200",
            "2024-03-05T00:00:00Z\n",
        )
    ],
}
REJECTED_CASES = [
    (value, reason) for reason, values in REJECTED.items() for value in values
]


def decode_all(spark, bodies) -> list[dict]:
    messages = [{"seq": seq, "value": body} for seq, body in enumerate(bodies)]
    return records(
        decode_messages(make_dataframe(spark, messages, MESSAGE)).orderBy("seq")
    )


@pytest.fixture(scope="module")
def decoded(spark):
    rows = decode_all(spark, [value for value, _ in ACCEPTED + REJECTED_CASES])
    return {row["value"]: row for row in rows}


@pytest.mark.parametrize(("value", "changes"), ACCEPTED)
def test_accepted_message(decoded, value, changes):
    assert decoded[value]["reason"] is None
    assert [decoded[value][f] for f in WIRE_FIELDS] == [
        (SAMPLE_TICK | changes)[f] for f in WIRE_FIELDS
    ]


@pytest.mark.parametrize(("value", "reason"), REJECTED_CASES)
def test_rejected_message(decoded, value, reason):
    assert decoded[value]["reason"] == reason


def test_deeply_nested_json_does_not_crash_job(spark):
    bodies = [
        make_message_body(SAMPLE_TICK, extra=DEEPLY_NESTED_JSON),
        make_message_body(SAMPLE_TICK, symbol=DEEPLY_NESTED_JSON),
        make_message_body(SAMPLE_TICK, extra="[" * 100_000),
    ]
    assert [row["reason"] for row in decode_all(spark, bodies)] == [
        None,
        "bad_type",
        "bad_json",
    ]
    profile_df = profile_json_fields(
        make_dataframe(spark, [{"seq": 1, "value": bodies[0]}], MESSAGE)
    )
    assert collect_sorted_tuples(
        profile_df.where("NOT expected"), "field_name", "json_type"
    ) == [("extra", "object")]


def test_fast_path_matches_full_parser_on_mutated_bodies(spark):
    rng = random.Random(1)
    bodies = []
    for _ in range(5000):
        offset = rng.randrange(len(VALID_BODY))
        inserted_bytes = bytes(
            rng.choices(b'0159.-+eE"\\,:{}[] Z\n\xc3\xa9', k=rng.randint(0, 2))
        )
        bodies.append(
            VALID_BODY[:offset]
            + inserted_bytes
            + VALID_BODY[offset + rng.randint(0, 2) :]
        )
    # A leading space forces the full parser.
    full_parser_rows = decode_all(spark, [b" " + body for body in bodies])
    for body, fast_path_row, full_parser_row in zip(
        bodies, decode_all(spark, bodies), full_parser_rows, strict=True
    ):
        assert fast_path_row | {"value": None} == full_parser_row | {"value": None}
        try:
            json.loads(body.decode())
        except ValueError:
            assert fast_path_row["reason"] in ("bad_utf8", "bad_json"), body
        else:
            assert fast_path_row["reason"] not in ("bad_utf8", "bad_json"), body


def test_decoder_matches_python_json_on_reordered_duplicate_and_nested_keys(spark):
    rng = random.Random(4)
    keys = [*WIRE_FIELDS, "", "TS", "ts ", "\uffff", "\U0001f4c8", *map(str, range(60))]

    def generate_value(depth: int) -> str:
        if depth and rng.random() < 0.3:
            return rng.choice(["{%s}", "[{%s}]"]) % ",".join(
                generate_members(rng.randint(0, 3), depth - 1)
            )
        return rng.choice(["null", "true", "7", "-1.25", '"x"', json.dumps("é" * 300)])

    def generate_members(count: int, depth: int) -> list[str]:
        return [
            f"{json.dumps(key)} : {generate_value(depth)}"
            for key in rng.choices(keys, k=count)
        ]

    bodies = []
    for _ in range(2000):
        json_members = VALID_BODY.decode()[1:-1].split(",") + generate_members(
            rng.choice([1, 5, 70]), depth=3
        )
        bodies.append(
            ("{" + ",".join(rng.sample(json_members, len(json_members))) + "}").encode()
        )

    allowed_types = dict.fromkeys(WIRE_FIELDS, [str]) | {
        "price": [int, Decimal],
        "size": [int],
    }
    for body, row in zip(bodies, decode_all(spark, bodies), strict=True):
        expected_fields = {
            f: v
            for f, v in json.loads(body, parse_float=Decimal).items()
            if f in allowed_types
        }
        if any(
            v is not None and type(v) not in allowed_types[f]
            for f, v in expected_fields.items()
        ):
            assert row["reason"] == "bad_type"
        elif None in expected_fields.values():
            assert row["reason"] == "missing_field"
        elif not expected_fields["ts"].endswith("Z"):
            assert row["reason"] == "bad_timestamp"
        else:
            assert row == row | expected_fields | {
                "ts": SAMPLE_TICK["ts"],
                "reason": None,
            }


def test_outbox_prices_round_from_shortest_decimal_representation(spark):
    rng = random.Random(2)
    ties = [
        (2 * rng.randrange(10 ** rng.randint(1, 11)) + 1) / 20000 for _ in range(3000)
    ]
    values = [
        tie * factor for tie in ties for factor in (1, -1, 1 + 2**-52, 1 - 2**-52)
    ]
    rows = [
        {"record_id": record_id, "price": value}
        for record_id, value in enumerate(values)
    ]
    expected = [
        Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for v in values
    ]
    conformed_df = conform_records(make_dataframe(spark, rows, OUTBOX_RECORD))
    assert collect_sorted_tuples(conformed_df, "record_id", "price") == list(
        enumerate(expected)
    )


def test_publish_feed_round_trips_valid_records_and_is_idempotent(
    spark, awkward_tables, root
):
    for _ in range(2):
        publish_tick_feed(spark, awkward_tables, target=root.path)
    valid_df, invalid_df = split_valid_records(
        conform_records(scan_table(spark, awkward_tables, "outbox_ticks"))
    )
    received_df = decode_ticks(spark.read.schema(MESSAGE).parquet((root / "feed").path))
    assert collect_sorted_tuples(
        received_df, "id", *WIRE_FIELDS
    ) == collect_sorted_tuples(valid_df)
    assert collect_sorted_tuples(
        Table.open(root / "unusable_records").read()
    ) == collect_sorted_tuples(invalid_df)


def test_archive_is_partitioned_by_date_and_read_fails_on_corrupt_line(spark, root):
    rows = awkward.ticks(random.Random(3), 200)
    export_ticks(make_dataframe(spark, rows), root / "archive")
    partition_dirs = sorted(Path(root.path, "archive").glob("tick_date=*"))
    assert {path.name for path in partition_dirs} == {
        f"tick_date={r['ts'].date()}" for r in rows
    }

    (partition_dirs[0] / "cut-off.txt").write_bytes(VALID_BODY[:-5])
    with pytest.raises(SparkRuntimeException, match="bad_json in .*cut-off.txt"):
        read_archive(root / "archive").count()


def test_kafka_sequence_numbers_are_unique_and_preserve_partition_order(spark):
    rows = [
        (offset, partition, at(0), VALID_BODY)
        for partition in (0, 1)
        for offset in (5, 6)
    ]
    schema = "offset long, partition int, timestamp timestamp, value binary"
    messages_df = from_kafka(spark.createDataFrame(rows, schema))
    first, second, third, fourth = [row["seq"] for row in records(messages_df)]
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert first < third < second < fourth
