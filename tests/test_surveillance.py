"""Tests for alert rule edge cases and the iterative surveillance jobs."""

import random

import pytest

from tests import awkward
from tests.builders import make_dataframe, make_tick, collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tickloom.jobs import sql
from tickloom.jobs.surveillance import coordinated_symbol_groups
from tickloom.operators import coordination
from tickloom.operators.alerts import AlertRules, alerts, cancel_to_fill, size_zscore
from tickloom.operators.size_baseline import robust_baseline
from tickloom.sources.datasets import scan_table


def test_ratio_window_includes_tied_timestamps_and_excludes_lower_bound(spark):
    rows = [
        make_tick(1, 0, kind="CANCEL"),
        make_tick(2, 0.000001, kind="CANCEL"),
        make_tick(3, 5),
        make_tick(4, 5, kind="MARKET"),
    ]
    ratios = collect_sorted_tuples(
        cancel_to_fill(make_dataframe(spark, rows)), "id", "cancels", "cancel_to_fill"
    )
    assert ratios == [(1, 1, None), (2, 2, None), (3, 1, 1.0), (4, 1, 1.0)]


@pytest.mark.parametrize(
    ("base", "step"), [(100, 100), (2**31 - 9, 1), (7, 123_456_789)]
)
def test_size_alert_fires_at_zscore_threshold_but_not_below(spark, base, step):
    rows = [make_tick(n, 0, size=base + n * step) for n in range(3)]
    rows += [
        make_tick(3, 1, size=base + 4 * step),
        make_tick(4, 1, size=base + 4 * step - 1),
    ]
    assert collect_sorted_tuples(
        alerts(make_dataframe(spark, rows)), "id", "score"
    ) == [(3, pytest.approx(3))]


def test_outlier_does_not_affect_zscore_after_leaving_baseline_window(spark):
    rows = [
        make_tick(1, 0, size=2**31 - 1),
        make_tick(2, 10),
        make_tick(3, 20),
        make_tick(4, 60, size=10),
    ]
    rows += [make_tick(5, 60.000001, size=14), make_tick(6, 61, size=13)]
    scores = collect_sorted_tuples(
        size_zscore(make_dataframe(spark, rows)), "id", "baseline_ticks", "size_zscore"
    )
    assert scores[3:] == [(4, 3, pytest.approx(-(3**-0.5))), (5, 3, None), (6, 4, 1.0)]


def test_alert_thresholds_are_configurable(spark):
    ticks_df = make_dataframe(
        spark,
        [
            make_tick(1, 0, size=1, kind="CANCEL"),
            make_tick(2, 8, size=3),
            make_tick(3, 9, size=4),
        ],
    )
    assert alerts(ticks_df).isEmpty()
    fired_alerts = collect_sorted_tuples(
        alerts(ticks_df, AlertRules(min_cancels=1, min_zscore=1.41421)), "id", "rule"
    )
    assert fired_alerts == [(1, "cancel_to_fill"), (3, "size_zscore")]


@pytest.mark.parametrize("sizes_per_task", [0, 8])
def test_distributed_outlier_removal_matches_reference_sql(
    spark, awkward_tables, sizes_per_task
):
    result_df = robust_baseline(
        scan_table(spark, awkward_tables, "ticks"), 3.0, sizes_per_task
    )
    assert_matches_sql(result_df, awkward_tables, sql.load_sql("robust_size_baseline"))


def test_grouping_handles_chains_identical_patterns_and_market_wide_bursts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(coordination, "PATTERNS_PER_TILE", 4)
    rng = random.Random(9)
    windows_by_symbol = {
        f"chain{rng.random()}": range(3 * n, 3 * n + 6) for n in range(40)
    }
    windows_by_symbol |= {f"twin{n}": range(200, 204) for n in range(5)}
    windows_by_symbol |= {f"pair{n}": range(300, 302) for n in range(2)}
    for i, shared_windows in enumerate([range(200, 204)] * 3 + [range(310, 313)] * 3):
        unshared_windows = range(1000 + 10 * i, 1008 + 10 * i)
        windows_by_symbol[f"unlinked_twin{i}"] = [*shared_windows, *unshared_windows]
    for i in range(150):
        random_windows = rng.sample(range(400, 460), rng.randint(0, 14))
        windows_by_symbol[f"bystander{i}"] = [*random_windows, 500, 501]
    symbol_windows = [
        (symbol, window)
        for symbol, windows in windows_by_symbol.items()
        for window in windows
    ]
    rows = [
        make_tick(n, 5 * w, size=500, kind="CANCEL", symbol=s)
        for n, (s, w) in enumerate(symbol_windows)
    ]
    source = awkward.write_tables(tmp_path, {"ticks": rows})

    groups_df = coordinated_symbol_groups(spark, source)
    assert_matches_sql(groups_df, source, sql.load_sql("coordinated_symbol_groups"))
    assert {(1,), (8,), (40,)} <= set(collect_sorted_tuples(groups_df, "group_size"))


def test_symbols_differing_only_in_unshared_windows_are_grouped_without_edges(
    spark, monkeypatch
):
    original_smallest_connected = coordination.smallest_connected
    edge_counts = []

    def spy_smallest_connected(edges_df):
        edge_counts.append(edges_df.count())
        return original_smallest_connected(edges_df)

    monkeypatch.setattr(coordination, "smallest_connected", spy_smallest_connected)
    symbol_windows = [
        (f"S{n:05}", window) for n in range(20_000) for window in (0, 1, 2, n + 3)
    ]
    rows = [
        make_tick(0, 5 * window, size=500, kind="CANCEL", symbol=s)
        for s, window in symbol_windows
    ]
    groups_df = coordination.find_coordinated_groups(
        make_dataframe(spark, rows), 5, 3, 25
    )
    summary_df = groups_df.groupBy(*groups_df.columns[1:]).count()
    assert collect_sorted_tuples(summary_df) == [(4, 19_999, "S00000", 20_000, 20_000)]
    assert edge_counts == [0]
