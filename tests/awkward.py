"""Generators for small input tables with a high density of edge cases.

All data is synthetic: timestamps fall on or near window boundaries, prices hit thresholds exactly,
a third of the ticks are duplicates of a single tick, and some message bodies are corrupted.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    make_message_body,
    make_candle,
    make_tick,
)
from tickloom.sources.datasets import SCHEMAS

SYMBOLS = ["QVORNX", "QYRRAX", "QVORNX ", "qvornx", "", "Ｚ", "\U0001f4c8", 'A,"B"\\\n']
_SYMBOL_WEIGHTS = [12, 5, 2, 2, 2, 2, 2, 1]

_PRICES = [
    80,
    90,
    90.25,
    95,
    98,
    99,
    99.75,
    99.99,
    100,
    100,
    100,
    100.0001,
    101,
    102,
    105,
    120,
]
_EXTREME_PRICES = [0, -5, 0.0001, 0.9999, 99999999.9999, -99999999.9999]
_SIZES = [100, 100, 100, 200, 300, 499, 500, 500, 1000]
_EXTREME_SIZES = [0, -7, 9999, 10000, 2**31 - 1, -(2**31)]
_ORDER_TYPES = ["LIMIT"] * 9 + ["CANCEL"] * 6 + ["MARKET"] * 3 + ["cancel", "CANCEL "]
_SIDES = ["BUY"] * 8 + ["SELL"] * 8 + ["buy", ""]

# Offsets from midnight, in seconds, where timestamps cluster: hour, day and lookback boundaries.
_TIME_CENTRES_SEC = [
    -86400 * 2,
    -3600,
    -600,
    -300,
    -120,
    -60,
    0,
    0,
    60,
    120,
    300,
    1500,
    1740,
    1800,
]
_EPOCH_OFFSET_SEC = -at(0).timestamp()


def generate_tables(seed: int, size: int = 2000) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    stored_ticks = ticks(rng, size)
    return {
        "ticks": stored_ticks,
        "tick_messages": [_random_message(rng, row) for row in ticks(rng, size // 2)],
        "stored_candles": _random_candles(rng, size),
        "outbox_ticks": _random_outbox_rows(
            rng, rng.sample(stored_ticks, size // 10) + ticks(rng, size // 10)
        ),
        "dashboard_requests": _random_requests(rng, size // 5),
        "spoof_labels": [
            {
                "tick_id": rng.choice(stored_ticks)["id"] + id_offset,
                "spoof": rng.choice([0, 0, 1, None]),
            }
            for id_offset in rng.choices([0, 0, 0, 1], k=size // 2)
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def ticks(rng: random.Random, n_distinct: int) -> list[dict]:
    rows = [_random_tick(rng) for _ in range(n_distinct)]
    rows += rng.sample(rows, n_distinct // 20)
    rows += [make_tick(77, 0.5, size=500, symbol=SYMBOLS[0])] * (len(rows) // 2)
    rows.sort(
        key=lambda row: row["ts"] + timedelta(seconds=rng.choice([0, 0, 2, 10, 400]))
    )
    ids = sorted(rng.sample(range(-(10**6), 10**6), len(rows) - 1)) + [2**62]
    return [
        row | {"id": tick_id, "batch_id": index // 25 + rng.choice([0, 0, 0, -3, 2])}
        for index, (tick_id, row) in enumerate(zip(ids, rows, strict=True))
    ]


def _random_offset_sec(rng: random.Random) -> float:
    centre = _EPOCH_OFFSET_SEC if rng.random() < 0.01 else rng.choice(_TIME_CENTRES_SEC)
    step = rng.choice([0.5, 1, 5, 5, 30])
    return centre + step * rng.randint(-6, 6) + rng.choice([0, 0, 0, 1e-6, -1e-6])


def _choose_with_outliers(rng: random.Random, typical_values: list, outliers: list):
    return rng.choice(outliers if rng.random() < 0.02 else typical_values)


def _random_symbol(rng: random.Random) -> str:
    return rng.choices(SYMBOLS, _SYMBOL_WEIGHTS)[0]


def _random_tick(rng: random.Random) -> dict:
    price = _choose_with_outliers(rng, _PRICES, _EXTREME_PRICES)
    size = _choose_with_outliers(rng, _SIZES, _EXTREME_SIZES)
    order_type = rng.choice(_ORDER_TYPES)
    side = rng.choice(_SIDES)
    row = make_tick(
        rng.randint(0, 40),
        _random_offset_sec(rng),
        price,
        size,
        order_type,
        side,
        _random_symbol(rng),
    )
    malformed_ids = ["", "O123", "o0000000001", "O0000000001\n", "O" + "٣" * 10]
    return row | {
        "order_id": _choose_with_outliers(rng, [row["order_id"]], malformed_ids)
    }


def _random_message(rng: random.Random, row: dict) -> dict:
    valid_body = make_message_body(row)
    edge_case_bodies = [
        None,
        b"",
        b"\xff\xfe",
        b"null",
        b"[1,2]",
        valid_body[:-9],
        valid_body + b" ack",
        valid_body + b"]",
        valid_body[:-1] + b",}",
        b" \n" + valid_body + b"\t",
        b'{"price":"x","size":null,' + valid_body[1:],
        valid_body[:-1] + b',"symbol":null}',
        make_message_body(row, side=None),
        make_message_body(row, size="1.0"),
        make_message_body(row, size="2147483648"),
        make_message_body(row, price="NaN"),
        make_message_body(row, price="1e2"),
        make_message_body(row, price="-100.00005"),
        make_message_body(row, price="99999999.99995"),
        make_message_body(row, ts='"2024-02-30T00:00:00Z"'),
        make_message_body(row, ts='"2024-03-05 23:30:00+23:30"'),
        make_message_body(row, ts='"2024-03-04T23:29:59.99999999999-00:30"'),
        make_message_body(row, venue='{"price":[1,{"size":true}]}', Size="false"),
    ]
    received_at = at(row["batch_id"] * 2)
    return {
        "seq": row["id"],
        "batch_id": row["batch_id"],
        "enqueued_at": rng.choice(
            [None, row["ts"], received_at, received_at - timedelta(seconds=2.5)]
        ),
        "received_at": received_at,
        "value": rng.choice(edge_case_bodies) if rng.random() < 0.15 else valid_body,
    }


def _random_candles(rng: random.Random, count: int) -> list[dict]:
    candles_by_key = {}
    for _ in range(count):
        offset_sec = (
            _random_offset_sec(rng)
            if rng.random() < 0.1
            else round(_random_offset_sec(rng))
        )
        prices = {
            name: _choose_with_outliers(rng, _PRICES, _EXTREME_PRICES)
            for name in ("open", "high", "low", "close")
        }
        volume = rng.choice([0, 3, 500, 2**40])
        tick_count = rng.choice([0, 1, 4, 2**31 - 1])
        row = make_candle(
            offset_sec,
            symbol=_random_symbol(rng),
            volume=volume,
            tick_count=tick_count,
            **prices,
        )
        candles_by_key[row["ts_bucket"], row["symbol"]] = row
    return list(candles_by_key.values())


def _random_outbox_rows(rng: random.Random, source_ticks: list[dict]) -> list[dict]:
    edge_case_prices = [
        float("nan"),
        float("inf"),
        1e8,
        99999999.99995,
        100.00005,
        -1.00005,
        4e-5,
    ]
    overrides = [
        {name: None} for name in ("ts", "symbol", "side", "price", "size", "order_type")
    ]
    overrides += [{"price": value} for value in edge_case_prices]
    overrides += [{"order_seq": value} for value in (None, -1, 0, 10**10, 2**63 - 1)]
    rows = []
    for index, row in enumerate(source_ticks, start=-5):
        order_seq = int(row["order_id"][1:] or 0)
        record = row | {
            "record_id": index * 3,
            "price": float(row["price"]),
            "order_seq": order_seq,
        }
        rows.append(record | (rng.choice(overrides) if rng.random() < 0.2 else {}))
    return rows + rng.sample(rows, len(rows) // 10)


def _random_requests(rng: random.Random, count: int) -> list[dict]:
    lookbacks = [None, -(2**31), 0, 1, 1, 2, 5, 29, 30, 31, 2**31 - 1]
    rows = [
        {
            "request_id": request_id,
            "as_of": at(_random_offset_sec(rng)),
            "symbol": rng.choice([_random_symbol(rng)] * 8 + [None, "UNLISTED"]),
            "lookback_min": rng.choice(lookbacks),
        }
        for request_id in range(count)
    ]
    return rows + rng.sample(rows, count // 10)
