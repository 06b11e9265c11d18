"""Compare path-dependent results with sequential references on histories spanning many blocks."""

import logging
import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward
from tests.builders import (
    make_candle,
    make_dataframe,
    price,
    records,
    make_tick,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tickloom.jobs import all_jobs, research, sql
from tickloom.operators import fills as matching
from tickloom.operators.backtests import TrailingStop
from tickloom.operators.closes import minute_closes, filter_priced_ticks
from tickloom.operators.crashes import CircuitBreaker
from tickloom.operators.fills import derive_fills
from tickloom.operators.order_book import build_order_book
from tickloom.operators.walk_forward import (
    WalkForwardConfig,
    close_to_close_returns,
    backtest_portfolio,
    strategy_period_returns,
)
from tickloom.sources.datasets import scan_table


@pytest.fixture(scope="module")
def long_tables(tmp_path_factory) -> str:
    """Write hours of low- and high-volatility prices with drift, spikes, flat periods and gaps."""
    rng = random.Random(21)
    ticks, candles = [], []
    for symbol, step in (("CALM", 0.05), ("WILD", 1.0)):
        second, value = -9000, 100.0
        for i in range(9000):
            second += rng.choices([1, 2, 299, 300, 4000], [900, 90, 2, 2, 0.3])[0]
            if not 3000 < i < 4700:
                value = max(
                    value + step * rng.randint(-3, 3) - (value > 150) + (value < 50), 1
                )
            ticks.append(make_tick(len(ticks), second, round(value, 2), symbol=symbol))
            candles.append(
                make_candle(second, 99999999 if i == 700 else round(value, 2), symbol)
            )
    tables = {"ticks": ticks, "stored_candles": candles}
    return awkward.write_tables(tmp_path_factory.mktemp("long"), tables)


@pytest.fixture(params=["long_tables", "awkward_tables", "sample_tables"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name",
    [
        "backtest_crossover",
        "circuit_breaker_halts",
        "market_breadth",
        "max_drawdown",
        "plunge_episodes",
        "price_bands",
    ],
)
def test_long_histories_match_sql(spark, long_tables, name):
    assert_matches_sql(
        all_jobs()[name](spark, long_tables), long_tables, sql.load_sql(name)
    )


def reference_ema(values: list[float], alpha: float) -> list[float]:
    return list(
        accumulate(values, lambda ema, value: alpha * value + (1 - alpha) * ema)
    )


def test_smoothed_indicators_match_reference_ema_and_rsi(spark, source):
    candles = scan_table(spark, source, "stored_candles").where("close > 0")
    expected = []
    for _, rows in groupby(
        collect_sorted_tuples(candles, "symbol", "ts_bucket", "close"),
        lambda row: row[0],
    ):
        symbols, timestamps, closes = zip(*rows, strict=True)
        deltas = [
            float(curr - prev) for prev, curr in zip(closes, closes[1:], strict=False)
        ]
        gains, losses = (
            reference_ema([max(sign * delta, 0.0) for delta in deltas], 1 / 14)
            for sign in (1, -1)
        )
        rsi = [
            100 * gain / (gain + loss) if gain + loss else None
            for gain, loss in zip(gains, losses, strict=True)
        ]
        emas = [
            reference_ema(list(map(float, closes)), alpha) for alpha in (2 / 13, 2 / 27)
        ]
        expected += zip(symbols, timestamps, *emas, [None, *rsi], strict=True)
    assert_same_rows(
        collect_sorted_tuples(research.smoothed_indicators(spark, source)), expected
    )


def reference_trailing_stop_trades(closes: list[tuple], pct: int):
    entry, extreme = closes[0], closes[0][1]
    for ts, close in closes:
        extreme = max(extreme, close) if entry else min(extreme, close)
        if entry and close * 100 <= extreme * (100 - pct):
            yield *entry, ts, close, close - entry[1]
            entry, extreme = None, close
        elif not entry and close * 100 >= extreme * (100 + pct):
            entry, extreme = (ts, close), close
    if entry:
        yield *entry, None, None, closes[-1][1] - entry[1]


def test_trailing_stop_trades_match_reference(spark, source):
    closes = defaultdict(list)
    sorted_closes = connect_duckdb(source).sql(sql.load_sql("second_closes")).order("t")
    for row in sorted_closes.to_arrow_table().to_pylist():
        closes[row["symbol"]].append((row["t"], row["close"]))
    assert collect_sorted_tuples(research.backtest_trailing_stop(spark, source)) == [
        (symbol, pct, *trade)
        for symbol in sorted(closes)
        for pct in (1, 2, 5)
        for trade in reference_trailing_stop_trades(closes[symbol], pct)
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    state=st.tuples(st.sampled_from([1, -1]), st.integers(10, 30)).map(list)
    | st.just([]),
    prices=st.lists(st.integers(10, 30), min_size=1, max_size=14),
    pct=st.sampled_from([5, 20, 40]),
)
def test_price_summary_preserves_final_trailing_stop_state(state, prices, pct):
    rule = TrailingStop(pct)
    assert rule.skip(state, rule.summarise(prices)) == rule.skip(state, prices)


@settings(max_examples=500, deadline=None, database=None)
@given(
    state=st.lists(st.integers(-12, -1), max_size=1),
    breaches=st.sets(st.integers(0, 60), min_size=1).map(sorted),
)
def test_breach_summary_preserves_last_halt(state, breaches):
    rule = CircuitBreaker(10)
    halt_starts = state + [breaches[index] for index in rule.events(state, breaches)]
    assert rule.skip(state, rule.summarise(breaches)) == halt_starts[-1:]


def reference_top_of_book(ticks: list[dict]) -> tuple:
    book = {"BUY": defaultdict(int), "SELL": defaultdict(int)}
    for row in ticks:
        order_side, opposite_side, sign = (("SELL", "BUY", -1), ("BUY", "SELL", 1))[
            row["side"] == "BUY"
        ]
        order_type, level = row["order_type"], row["price"]
        for resting_price in book[opposite_side] if order_type != "CANCEL" else ():
            if sign * resting_price < sign * level or (
                resting_price == level and order_type == "LIMIT"
            ):
                book[opposite_side][resting_price] = 0
        side = book[opposite_side if order_type == "MARKET" else order_side]
        side[level] = max(
            side[level] + (row["size"] if order_type == "LIMIT" else -row["size"]), 0
        )

    top = []
    for side, select_best in (("BUY", max), ("SELL", min)):
        levels = {level: size for level, size in book[side].items() if size}
        best_price = select_best(levels, default=None)
        top += [
            best_price,
            levels.get(best_price, 0),
            sum(levels.values()),
            len(levels),
        ]
    return *top, top[0] and top[4] and top[4] - top[0]


def ordered_book_ticks(rows: list[dict]):
    """Yield valid order book ticks in (ts, id) order, each with its 10-second bucket start."""
    for row in sorted(rows, key=lambda row: (row["ts"], row["id"])):
        is_valid_type = row["order_type"] in ("LIMIT", "MARKET", "CANCEL")
        if (
            is_valid_type
            and row["side"] in ("BUY", "SELL")
            and min(row["price"], row["size"]) > 0
        ):
            yield row, row["ts"].replace(
                second=row["ts"].second // 10 * 10, microsecond=0
            )


def test_order_book_matches_sequential_replay(spark):
    rows = awkward.ticks(random.Random(4), 1200)
    ticks_by_snapshot = defaultdict(list)
    for (row, bucket_start), step in product(ordered_book_ticks(rows), range(1, 7)):
        ticks_by_snapshot[
            row["symbol"], bucket_start + timedelta(seconds=10 * step)
        ].append(row)

    books = collect_sorted_tuples(
        build_order_book(make_dataframe(spark, rows), step_sec=10, lifetime_sec=60)
    )
    assert books == [
        (*snapshot, *reference_top_of_book(ticks_by_snapshot[snapshot]))
        for snapshot in sorted(ticks_by_snapshot)
    ]
    assert all(spread is None or spread > 0 for *_, spread in books)


@pytest.mark.parametrize("rows_per_leg", [5, 10**6])
def test_order_book_without_expiry_matches_full_history_replay(spark, rows_per_leg):
    rows = awkward.ticks(random.Random(4), 1200)
    history = defaultdict(list)
    ticks_by_snapshot = {}
    for row, bucket_start in ordered_book_ticks(rows):
        history[row["symbol"]].append(row)
        ticks_by_snapshot[row["symbol"], bucket_start + timedelta(seconds=10)] = list(
            history[row["symbol"]]
        )
    books = collect_sorted_tuples(
        build_order_book(
            make_dataframe(spark, rows), step_sec=10, rows_per_leg=rows_per_leg
        )
    )
    assert books == [
        (*snapshot, *reference_top_of_book(ticks_by_snapshot[snapshot]))
        for snapshot in sorted(ticks_by_snapshot)
    ]


def test_resting_orders_do_not_expire_by_default(spark, tmp_path):
    rows = [
        make_tick(1, 0, 99),
        make_tick(2, 1, 101, side="SELL"),
        make_tick(3, 5 * 3600, 90),
    ]
    source = awkward.write_tables(tmp_path, {"ticks": rows})
    books = all_jobs()["rebuild_order_book"](spark, source)
    assert collect_sorted_tuples(books, "bid_depth", "best_bid", "best_ask") == [
        (10, 99, 101),
        (20, 99, 101),
    ]


def test_order_book_applies_limit_orders_cancels_fills_and_expiry(spark):
    rows = [
        make_tick(1, 0, 99, 10),
        make_tick(2, 1, 98, 20),
        make_tick(3, 2, 101, 30, side="SELL"),
        make_tick(4, 3, 102, 40, side="SELL"),
        make_tick(5, 10, 99, 10, "CANCEL"),
        make_tick(6, 11, 102, 15, "MARKET"),
    ]
    books = build_order_book(make_dataframe(spark, rows), step_sec=10, lifetime_sec=20)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            books, "as_of", "best_bid", "best_ask", "ask_depth"
        )
    ] == [
        (price(99), price(101), 70),
        (price(98), price(102), 25),
        (None, None, 0),
    ]


def reference_fills(rows: list[dict]):
    books = defaultdict(list)
    for row, _ in ordered_book_ticks(rows):
        book, remaining, sign = (
            books[row["symbol"]],
            row["size"],
            1 if row["side"] == "BUY" else -1,
        )
        order_type, level_key = row["order_type"], (row["side"], row["price"])
        if order_type == "CANCEL":
            matches = [
                order
                for order in book[::-1]
                if (order["side"], order["price"]) == level_key
            ]
        else:
            limit = sign * row["price"] if order_type == "LIMIT" else math.inf
            matches = [
                o
                for o in book
                if o["side"] != row["side"] and sign * o["price"] <= limit
            ]
            matches.sort(key=lambda order: sign * order["price"])
        for order in matches:
            size = min(remaining, order["size"])
            remaining, order["size"] = remaining - size, order["size"] - size
            if size and order_type != "CANCEL":
                yield row["id"], order["id"], order["price"], size
        if order_type == "LIMIT":
            book.append(row | {"size": remaining})


@pytest.mark.parametrize("orders_per_leg", [300, 10**6])
def test_fills_match_sequential_reference(spark, orders_per_leg):
    rows = awkward.ticks(random.Random(4), 1200)
    fills = derive_fills(make_dataframe(spark, rows), orders_per_leg)
    expected = sorted(reference_fills(rows))
    assert (
        collect_sorted_tuples(fills, "taker_id", "maker_id", "price", "size")
        == expected
    )


def test_only_long_histories_are_materialized_between_chunks(spark, monkeypatch):
    materialized_symbols = set()
    original_materialize = matching.materialize

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        if "size" in materialized_df.columns:
            materialized_symbols.update(
                collect_sorted_tuples(materialized_df, "symbol")
            )
        return materialized_df

    monkeypatch.setattr(matching, "materialize", materialize_spy)
    rows = [
        make_tick(
            n, n, side=("BUY", "BUY", "SELL")[n % 3], symbol="BUSY" if n % 5 else "THIN"
        )
        for n in range(100)
    ]
    fills = collect_sorted_tuples(
        derive_fills(make_dataframe(spark, rows), 30),
        "taker_id",
        "maker_id",
        "price",
        "size",
    )
    assert fills == sorted(reference_fills(rows))
    assert materialized_symbols == {("BUSY",)}


def test_order_book_state_persists_across_arrow_batches(spark):
    rows = awkward.ticks(random.Random(5), 600)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        fills = collect_sorted_tuples(
            derive_fills(make_dataframe(spark, rows)),
            "taker_id",
            "maker_id",
            "price",
            "size",
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert fills == sorted(reference_fills(rows))


def test_fills_use_price_priority_and_cancels_are_lifo(spark):
    asks = [
        make_tick(n, n, value, side="SELL") for n, value in enumerate([101, 100, 100])
    ]
    rows = [
        *asks,
        make_tick(3, 3, 100, 4, "CANCEL", "SELL"),
        make_tick(4, 4, 1, 99, "MARKET"),
    ]
    fills = collect_sorted_tuples(
        derive_fills(make_dataframe(spark, rows)),
        "maker_id",
        "price",
        "size",
        "rested_us",
    )
    assert fills == [
        (0, 101, 10, 4_000_000),
        (1, 100, 10, 3_000_000),
        (2, 100, 6, 2_000_000),
    ]


def make_minute_ticks(symbol: str, returns: list[float]) -> list[dict]:
    prices = accumulate(returns, lambda value, ret: value * (1 + ret), initial=10**6)
    return [
        make_tick(n, (n - 1) * 60, value, symbol=symbol)
        for n, value in enumerate(prices)
    ]


def collect_portfolio_periods(
    spark, rows: list[dict], config: WalkForwardConfig
) -> list[dict]:
    return records(
        backtest_portfolio(minute_closes(make_dataframe(spark, rows)), config).orderBy(
            "period_start"
        )
    )


def test_walk_forward_selects_momentum_or_mean_reversion_and_deducts_costs(spark):
    rows = make_minute_ticks("TREND", [0.01] * 30) + make_minute_ticks(
        "ZIGZAG", [0.02, -0.02] * 15
    )
    rows += make_minute_ticks("FLAT", [0.0] * 30)
    config = WalkForwardConfig(lookbacks_min=[1], training_periods=1, cost_bps=10)
    first, second = collect_portfolio_periods(spark, rows, config)

    def expected_equity(minutes: int) -> float:
        """Return equity net of 10 bps per entry (TREND, ZIGZAG) and 20 bps per ZIGZAG reversal."""
        return (1.009 * 1.01 ** (minutes - 1) + 1.019 * 1.018 ** (minutes - 1) + 1) / 3

    assert (first["symbols"], first["following"], first["fading"]) == (3, 1, 1)
    assert first["period_return"] == pytest.approx(expected_equity(10) - 1)
    assert second["period_return"] == pytest.approx(
        expected_equity(20) / expected_equity(10) - 1
    )
    assert second["equity"] == pytest.approx(expected_equity(20))
    assert second["holding_equity"] == pytest.approx(
        (1.01**20 + (1.02 * 0.98) ** 10 + 1) / 3
    )


def test_closing_position_incurs_transaction_cost(spark):
    rows = make_minute_ticks("AAA", [0.01] * 3 + [0.001, -0.001, 0.001] + [0.05] * 3)
    config = WalkForwardConfig(
        lookbacks_min=[1], period_min=3, training_periods=1, cost_bps=10
    )
    momentum_period, cash_period = collect_portfolio_periods(spark, rows, config)
    assert (momentum_period["following"], momentum_period["turnover"]) == (1, 3)
    assert (
        cash_period["following"],
        cash_period["fading"],
        cash_period["turnover"],
    ) == (0, 0, 1)
    assert cash_period["period_return"] == pytest.approx(-0.001)


def test_walk_forward_includes_crash_across_gap_but_skips_bad_tick(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tickloom")
    closes = (
        dict.fromkeys(range(25), 100) | {19: 1000} | dict.fromkeys(range(300, 305), 50)
    )
    rows = [make_tick(minute, 60 * minute, close) for minute, close in closes.items()]
    periods = research.backtest_walk_forward(
        spark, awkward.write_tables(tmp_path, {"ticks": rows})
    )
    holding_equity = [
        equity
        for _, equity in collect_sorted_tuples(
            periods, "period_start", "holding_equity"
        )
    ]
    assert holding_equity == pytest.approx([1, 1, 0.5])
    assert "skipping 1 mistyped closes" in caplog.text


def test_strategy_returns_match_sequential_reference(spark, awkward_tables):
    config = WalkForwardConfig()
    closes = minute_closes(
        filter_priced_ticks(scan_table(spark, awkward_tables, "ticks"))
    )
    expected = defaultdict(float)
    for symbol, rows in groupby(collect_sorted_tuples(closes), lambda row: row[0]):
        _, minutes, prices = zip(*rows, strict=True)
        for lookback, style in product(config.lookbacks_min, (1, -1)):
            position = 0
            for i in range(1, len(prices)):
                trend = prices[i - 1] - prices[i - 1 - lookback] if i > lookback else 0
                prev_position = position
                position = style * math.copysign(bool(trend), trend)
                gross_return = position * float(prices[i] / prices[i - 1] - 1)
                cost = abs(position - prev_position) * config.cost_bps / 1e4
                expected[symbol, minutes[i] // config.period_min, lookback, style] += (
                    gross_return - cost
                )

    results = collect_sorted_tuples(
        strategy_period_returns(close_to_close_returns(closes, config), config)
    )
    assert {row[:4]: float(row[4]) for row in results} == pytest.approx(
        expected, 1e-12, 1e-9
    )


def test_walk_forward_has_no_lookahead_bias(spark):
    rng = random.Random(8)
    past_returns = {
        symbol: [rng.gauss(0, 0.01) for _ in range(40)] for symbol in "ABCDEFGH"
    }

    def run_backtest() -> list[dict]:
        rows = []
        for symbol, returns in past_returns.items():
            rows += make_minute_ticks(
                symbol, returns + [rng.gauss(0, 0.03) for _ in range(10)]
            )
        return collect_portfolio_periods(spark, rows, WalkForwardConfig())

    first_run = run_backtest()
    second_run = run_backtest()
    assert first_run[:3] == second_run[:3]
    assert first_run[3]["period_return"] != second_run[3]["period_return"]
    for selection_column in ("following", "fading", "training_return"):
        assert first_run[3][selection_column] == second_run[3][selection_column]
