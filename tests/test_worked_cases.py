"""Small test cases with hand-computed expected results, independent of the SQL."""

import pytest

from tests import awkward
from tests.builders import at, make_candle, price, make_tick, collect_sorted_tuples
from tickloom.jobs import all_jobs
from tickloom.operators import requests


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        name: str, ticks=(), candles=(), request_rows=(), **options
    ) -> list[tuple]:
        tables = {
            "ticks": ticks,
            "stored_candles": candles,
            "dashboard_requests": request_rows,
        }
        return collect_sorted_tuples(
            all_jobs()[name](spark, awkward.write_tables(tmp_path, tables), **options)
        )

    return run_job


def make_request(
    request_id: int,
    seconds: float,
    lookback_min: int | None = 1,
    symbol: str | None = "AAA",
) -> dict:
    return {
        "request_id": request_id,
        "as_of": at(seconds),
        "symbol": symbol,
        "lookback_min": lookback_min,
    }


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_stats_request_window_bounds_are_inclusive(run, monkeypatch, broadcast_keys):
    monkeypatch.setattr(requests, "MAX_BROADCAST_KEYS", broadcast_keys)
    ticks = [
        make_tick(1, 0.499999, 1),
        make_tick(2, 0.5, 10, kind="CANCEL"),
        make_tick(3, 30, 20),
        make_tick(4, 30.9, 30),
        make_tick(5, 60.5, 40, kind="MARKET"),
        make_tick(6, 60.500001, 1000),
        make_tick(7, 30, 7, symbol="BBB"),
    ]
    request_rows = [
        make_request(1, 60.5),
        make_request(1, 60.5),
        make_request(2, 0.499999, None),
        make_request(3, 60, 99, symbol=None),
    ]
    assert run("answer_stats_requests", ticks, request_rows=request_rows) == [
        (1, 1, 4, 1, 2, 1, 25.0, 0.25),
        (2, 5, 1, 0, 1, 0, 1.0, 0.0),
        (3, 30, 0, 0, 0, 0, 0.0, 0.0),
    ]


def test_mid_second_chart_request_excludes_partial_first_candle(run):
    candles = [
        make_candle(0, 5, high=50),
        make_candle(1, 7, open=6, low=2),
        make_candle(60, 9),
        make_candle(61, 99),
    ]
    request_rows = [make_request(1, 60), make_request(2, 60.5), make_request(3, -1)]
    assert run("answer_chart_requests", candles=candles, request_rows=request_rows) == [
        (1, 1, 3, 5, 50, 2, 9, 30),
        (2, 1, 2, 6, 9, 2, 9, 20),
        (3, 1, 0, None, None, None, None, 0),
    ]


def test_alerts_in_cancel_only_second_produce_row_with_null_prices(run):
    ticks = [make_tick(n, n / 10, kind="CANCEL") for n in range(4)] + [
        make_tick(4, 2, 8),
        make_tick(5, 9, 9),
    ]
    assert run("candles_with_alerts", ticks) == [
        (at(0), "AAA", None, None, None, None, None, None, 2),
        (at(2), "AAA", 8, 8, 8, 8, 10, 1, 1),
        (at(9), "AAA", 9, 9, 9, 9, 10, 1, 0),
    ]


def test_alert_episode_spans_gap_of_exactly_thirty_seconds(run):
    seconds = [0] * 3 + [30] * 3 + [60.000001] * 3
    ticks = [make_tick(n, second, kind="CANCEL") for n, second in enumerate(seconds)]
    assert run("alert_episodes", ticks) == [
        ("AAA", at(0), at(30), 6, 0, 6),
        ("AAA", at(60.000001), at(60.000001), 3, 0, 3),
    ]


def test_spoofing_burst_must_start_with_limit_order(run):
    order_types = ["LIMIT"] * 3 + ["CANCEL"] * 3
    ticks = [
        make_tick(n, 5 * n, size=500 + n, kind=order_type)
        for n, order_type in enumerate(order_types)
    ]
    ticks += [
        make_tick(10 + n, 31 + n, size=900, kind=order_type)
        for n, order_type in enumerate(order_types[::-1])
    ]
    ticks.append(make_tick(20, 28, size=499))
    assert run("spoofing_bursts", ticks) == [
        ("AAA", "BUY", at(0), at(25), 3, 3, 1503, 1512)
    ]


def test_cancel_matches_latest_equivalent_limit_within_five_seconds(run):
    ticks = [
        make_tick(1, 0),
        make_tick(2, 1),
        make_tick(3, 2, size=11),
        make_tick(4, 3, side="SELL"),
    ]
    ticks += [
        make_tick(5, 6, kind="CANCEL"),
        make_tick(6, 6.000001, kind="CANCEL"),
        make_tick(7, 6.000001),
    ]
    matches = run("match_cancels_to_limits", ticks)
    assert matches == [(5, "AAA", 2, 5 * 10**6), (6, "AAA", None, None)]


def test_slippage_and_markout_sign_depends_on_side(run):
    ticks = [
        make_tick(1, 0, 100, side="SELL"),
        make_tick(2, 5, 101, kind="MARKET"),
        make_tick(3, 9, 99),
        make_tick(4, 10, 98.5, kind="MARKET", side="SELL"),
    ]
    assert run("market_order_costs", ticks) == [
        (2, "AAA", 100, price(98.5), 1, price(-2.5)),
        (4, "AAA", 99, None, price(0.5), None),
    ]


def test_counter_reset_detected_only_below_half_of_previous_value(run):
    counters = [100, 103, 103, 52, 25, 26]
    ticks = [
        make_tick(n, n) | {"order_id": f"O{counter:010d}"}
        for n, counter in enumerate(counters)
    ]
    assert run("publisher_runs", ticks) == [
        ("AAA", 1, at(0), at(3), 52, 103, 4, 49, 1),
        ("AAA", 2, at(4), at(5), 25, 26, 2, 0, 0),
    ]


def test_computes_vwap_twap_and_cumulative_daily_vwap(run):
    ticks = [
        make_tick(1, -30, 7),
        make_tick(2, 20, 10, 30),
        make_tick(3, 30, 20, 10),
        make_tick(4, 60, 25, 10),
    ]
    assert run("weighted_average_prices", ticks) == [
        ("AAA", at(-60), 10, 7.0, 7.0, 7.0),
        ("AAA", at(0), 40, 12.5, 17.5, 12.5),
        ("AAA", at(60), 10, 25.0, 25.0, 15.0),
    ]


def test_crossover_pnl_uses_price_change_after_each_signal(run):
    # The positions after these closes are 0, 1, 1, -1, 0 and -1.
    ticks = [make_tick(n, n, close) for n, close in enumerate([10, 12, 15, 11, 11, 8])]
    assert run("backtest_crossover", ticks, lengths=[(1, 2)]) == [
        ("AAA", 1, 2, 4, -1, 4)
    ]
