"""Tests for candle aggregation, incremental merges and dashboard queries."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import awkward
from tests.builders import (
    at,
    make_dataframe,
    price,
    records,
    make_tick,
    collect_sorted_tuples,
)
from tickloom.operators.candles import (
    Order,
    apply_late_ticks,
    build_candles,
    candles_by_event_time,
    drop_merge_columns,
)
from tickloom.operators.dashboard import (
    DashboardView,
    with_cancel_ratio,
    candle_series,
    format_metrics,
    tick_stats,
)
from tickloom.schemas import LONG, TEXT, build_schema

# Two batches covering a late tick, a timestamp tie, a bucket boundary, a CANCEL with an
# outlier price and a CANCEL-only second.
TWO_BATCH_TICKS = [
    make_tick(1, 0.5, 100.02, 10),
    make_tick(2, 0.9, 100.05, 20, "MARKET"),
    make_tick(3, 0.2, 100.01, 30),
    make_tick(4, 0.6, 250, 400, "CANCEL"),
    make_tick(5, 0.999999, 50, 5, symbol="BBB"),
    make_tick(6, 1, 50.1, 6, symbol="BBB"),
    make_tick(7, 0.7, 99.98, 40, batch=1),
    make_tick(8, 0.1, 100, 50, batch=1),
    make_tick(9, 1, 50.2, 7, "MARKET", symbol="BBB", batch=1),
    make_tick(10, 1.3, 100.03, 60, "CANCEL", batch=1),
    make_tick(11, 3, 99.9, 70, "MARKET", batch=1),
]


@pytest.mark.parametrize(
    ("order", "first", "last"),
    [
        (Order.EVENT_TIME, 100, 100.05),
        (Order.ARRIVAL, 100.02, 100),
        (Order.BATCH_EVENT_TIME, 100.01, 99.98),
    ],
)
def test_tick_ordering_affects_only_open_and_close(spark, order, first, last):
    assert collect_sorted_tuples(
        drop_merge_columns(build_candles(make_dataframe(spark, TWO_BATCH_TICKS), order))
    ) == [
        (at(0), "AAA", *map(price, (first, 100.05, 99.98, last)), 150, 5),
        (at(0), "BBB", *map(price, (50, 50, 50, 50)), 5, 1),
        (at(1), "BBB", *map(price, (50.1, 50.2, 50.1, 50.2)), 13, 2),
        (at(3), "AAA", *map(price, (99.9, 99.9, 99.9, 99.9)), 70, 1),
    ]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(seed=st.integers(), cut=st.integers(0, 300), order=st.sampled_from(Order))
def test_incremental_merge_matches_full_rebuild_for_any_split(spark, seed, cut, order):
    rng = random.Random(seed)
    rows = awkward.ticks(rng, 200)
    rng.shuffle(rows)
    initial_candles_df = build_candles(make_dataframe(spark, rows[:cut]), order)
    merged_df = apply_late_ticks(
        initial_candles_df, make_dataframe(spark, rows[cut:]).repartition(3), order
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        build_candles(make_dataframe(spark, rows), order)
    )


@pytest.mark.parametrize(
    ("symbol", "as_of", "counts", "mean", "seconds"),
    [
        pytest.param(
            "AAA", 60, (8, 2, 4, 2), 118.74875, [0, 3], id="CANCELs enter the mean"
        ),
        pytest.param(
            "AAA", 60.5, (6, 2, 2, 2), 124.996667, [3], id="cutoff in mid-second"
        ),
        pytest.param("AAA", 0, (8, 2, 4, 2), 118.74875, [0, 3], id="no upper bound"),
        pytest.param("BBB", 60, (3, 0, 2, 1), 50.1, [0, 1], id="another symbol"),
        pytest.param("AAA ", 60, (0, 0, 0, 0), 0, [], id="unknown symbol gives zeros"),
    ],
)
def test_lookback_window_boundaries(spark, symbol, as_of, counts, mean, seconds):
    ticks_df = make_dataframe(spark, TWO_BATCH_TICKS)
    view = DashboardView(at(as_of), 1, symbol)
    cancel_ratio = counts[1] / max(counts[0], 1)
    assert collect_sorted_tuples(tick_stats(ticks_df, view)) == [
        (symbol, *counts, pytest.approx(mean), cancel_ratio)
    ]
    series_df = candle_series(candles_by_event_time(ticks_df), view)
    assert collect_sorted_tuples(series_df, "point_no", "ts_bucket") == list(
        enumerate(map(at, seconds), start=1)
    )


@pytest.mark.parametrize("minutes", [0, 31])
def test_rejects_out_of_range_lookback(minutes):
    with pytest.raises(ValueError, match="1 to 30"):
        DashboardView(lookback_min=minutes)


def test_metric_tiles_match_python_formatting(spark):
    pairs = [(c, total) for total in (16, 80, 2000, 4000) for c in range(total + 1)]
    pairs += [(0, 0), (1, 1234567)]
    schema = build_schema(
        symbol=TEXT, total_ticks=LONG, cancels=LONG, limits=LONG, markets=LONG
    )
    rows = [
        {"symbol": f"{n:05}", "cancels": c, "total_ticks": t}
        for n, (c, t) in enumerate(pairs)
    ]
    tiles = records(
        format_metrics(with_cancel_ratio(make_dataframe(spark, rows, schema))).orderBy(
            "symbol"
        )
    )
    assert [(tile["ticks_text"], tile["cancel_pct_text"]) for tile in tiles] == [
        (f"{total:,}", f"{cancels / max(total, 1) * 100:.1f}%")
        for cancels, total in pairs
    ]
