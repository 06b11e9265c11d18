"""Validate approximate aggregations and models against exact results or holdout data."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import at, make_dataframe, records, make_tick, collect_sorted_tuples
from tests.comparison import connect_duckdb
from tickloom.jobs import live, monitoring, order_flow, research, sql, surveillance
from tickloom.jobs.defaults import HOLDOUT_START, SESSION_END
from tickloom.models.activity import forecast_activity, compute_forecast_errors
from tickloom.models.neighbours import build_direction_vectors, find_nearest_symbols
from tickloom.models.regimes import cluster_flow_regimes
from tickloom.models.spoof import held_out_auc, predict_spoof_scores
from tickloom.models.unusual import score_window_anomalies
from tickloom.schemas import SPOOF_LABEL
from tickloom.sources.datasets import scan_table


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    estimates: list[tuple], observations: list[tuple], probabilities: list[float]
):
    groups = defaultdict(list)
    for *key, value in observations:
        groups[tuple(key)].append(value)
    assert len(estimates) == len(groups)
    for *key, count, low, middle, high, max_value in estimates:
        values = np.array(groups[tuple(key)])
        assert (count, max_value) == (len(values), values.max())
        for probability, estimate in zip(
            probabilities, (low, middle, high), strict=True
        ):
            assert estimate in values
            assert np.mean(values < estimate) - 0.005 <= probability
            assert np.mean(values <= estimate) + 0.005 >= probability


def test_size_quantiles(spark, source):
    sizes = (
        connect_duckdb(source)
        .sql("SELECT symbol, order_type, size FROM ticks")
        .fetchall()
    )
    assert_quantiles(
        collect_sorted_tuples(order_flow.size_quantiles(spark, source)),
        sizes,
        [0.5, 0.9, 0.99],
    )


def test_latency_quantiles(spark, source):
    ticks = connect_duckdb(source).sql(sql.load_sql("message_ticks"))
    latencies = ticks.select(
        "date_trunc('minute', received_at), epoch_us(received_at) - epoch_us(ts)"
    )
    estimates = collect_sorted_tuples(monitoring.feed_latency_quantiles(spark, source))
    assert_quantiles(estimates, latencies.fetchall(), [0.5, 0.95, 0.99])


def test_distinct_counts(spark, source):
    exact_sql = """
        SELECT symbol, period, count(*), count(DISTINCT order_id), count(DISTINCT price)
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%dT%H'), 'all']) AS period FROM ticks)
        GROUP BY ALL ORDER BY ALL
    """
    estimates = collect_sorted_tuples(
        order_flow.distinct_orders_and_prices(spark, source)
    )
    for estimate, expected in zip(
        estimates, connect_duckdb(source).sql(exact_sql).fetchall(), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, sample_tables):
    exact_sql = """
        SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS start, symbol, count(*) AS own,
               sum(own) OVER (PARTITION BY start) AS total
        FROM ticks GROUP BY 1, 2 QUALIFY own * 50 >= total ORDER BY ALL
    """
    expected = connect_duckdb(sample_tables).sql(exact_sql).fetchall()
    assert (
        collect_sorted_tuples(live.stream_heavy_symbols(spark, sample_tables))
        == expected
    )


def neighbour_recall(neighbours: list[tuple], directions: pd.DataFrame) -> float:
    """Validate neighbour counts and cosine similarities, and return recall@5, allowing ties."""
    directions = directions[(directions != 0).sum(axis=1) >= 10]
    unit_vectors = directions.to_numpy() / np.linalg.norm(
        directions, axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T
    symbol_index = {symbol: n for n, symbol in enumerate(directions.index)}
    np.fill_diagonal(cosines, -2)
    k = min(5, len(symbol_index) - 1)
    assert [symbol for symbol, _, _ in sorted(set(neighbours))] == sorted(
        [*symbol_index] * k
    )
    assert [s for _, _, s in neighbours] == pytest.approx(
        [cosines[symbol_index[a], symbol_index[b]] for a, b, _ in neighbours]
    )
    thresholds = np.sort(cosines, axis=1)[:, -k] - 1e-9
    return np.mean(
        [
            similarity >= thresholds[symbol_index[symbol]]
            for symbol, _, similarity in neighbours
        ]
    )


def test_comoving_symbols(spark, source):
    directions_sql = """
        WITH closes AS (
            SELECT symbol, date_trunc('minute', ts) AS t, last(price ORDER BY ts, id) AS close
            FROM ticks WHERE order_type <> 'CANCEL' GROUP BY ALL)
        SELECT c.symbol, c.t, sign(c.close - p.close)::DOUBLE AS move
        FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.t = c.t - INTERVAL 1 MINUTE
    """
    directions = (
        connect_duckdb(source)
        .sql(directions_sql)
        .df()
        .pivot(index="symbol", columns="t")
        .fillna(0)
    )
    assert (
        neighbour_recall(
            collect_sorted_tuples(research.comoving_symbols(spark, source)), directions
        )
        >= 0.9
    )


def test_neighbour_recall_with_sparse_weakly_correlated_and_duplicate_vectors(spark):
    rng, shape = np.random.default_rng(3), (1500, 120)
    sector_factors = rng.normal(size=(25, shape[1]))[rng.integers(25, size=shape[0])]
    moves = np.sign(0.2 * sector_factors + rng.normal(size=shape)) * (
        rng.random(shape) < 0.4
    )
    moves[:200] = moves[0]
    prices = 500 + np.pad(moves, ((0, 0), (1, 0))).cumsum(axis=1)
    rows = [
        make_tick(0, 60 * m, p, symbol=f"S{s}") for (s, m), p in np.ndenumerate(prices)
    ]
    neighbours = find_nearest_symbols(
        build_direction_vectors(make_dataframe(spark, rows), 10), 5
    )
    directions = pd.DataFrame(moves, index=[f"S{s}" for s in range(len(moves))])
    assert neighbour_recall(collect_sorted_tuples(neighbours), directions) >= 0.85


def test_neighbours_without_common_trading_days_have_zero_similarity(spark):
    rows = [
        make_tick(0, 86400 * (s // 3) + 60 * minute, 100 + minute, symbol=f"S{s}")
        for s in range(6)
        for minute in range(16)
    ]
    neighbours = collect_sorted_tuples(
        find_nearest_symbols(
            build_direction_vectors(make_dataframe(spark, rows), 10), 5
        )
    )
    pairs = [(a, b) for a in range(6) for b in range(6) if a != b]
    assert neighbours == [(f"S{a}", f"S{b}", float(a // 3 == b // 3)) for a, b in pairs]


def test_classifier_beats_size_baseline_without_label_leakage(spark, sample_tables):
    ticks, labels = (
        scan_table(spark, sample_tables, name) for name in ("ticks", "spoof_labels")
    )
    holdout_ids = ticks.where(F.col("ts") >= HOLDOUT_START).select(
        F.col("id").alias("tick_id")
    )
    scores = predict_spoof_scores(ticks, labels, HOLDOUT_START)
    assert collect_sorted_tuples(scores, "id") == collect_sorted_tuples(holdout_ids)
    assert scores.where("score BETWEEN 0 AND 1").count() == holdout_ids.count()
    assert held_out_auc(scores) > max(0.9, held_out_auc(scores, "size"))

    scores_without_holdout_labels = predict_spoof_scores(
        ticks, labels.join(holdout_ids, "tick_id", "left_anti"), HOLDOUT_START
    )
    assert collect_sorted_tuples(
        scores_without_holdout_labels, "id", "score"
    ) == collect_sorted_tuples(scores, "id", "score")


def test_classifier_separates_spoofing_from_larger_legitimate_bursts(spark):
    rng = random.Random(6)
    rows = awkward.ticks(rng, 100)
    labels = [{"tick_id": 5, "spoof": None}]
    for burst in range(-60, 60):
        is_spoof = burst % 2
        side = rng.choice(["BUY", "SELL"])
        for step, order_type in enumerate(["LIMIT"] * 3 + ["CANCEL"] * 3 * is_spoof):
            size = rng.randint(500, 900) + 200 * (1 - is_spoof)
            rows.append(
                make_tick(
                    10**7 + len(rows), burst * 40 + step, 100, size, order_type, side
                )
            )
            labels.append({"tick_id": rows[-1]["id"], "spoof": is_spoof})
    scores = predict_spoof_scores(
        make_dataframe(spark, rows),
        make_dataframe(spark, labels, SPOOF_LABEL),
        HOLDOUT_START,
    )
    assert held_out_auc(scores, "size") < 0.5
    assert held_out_auc(scores) > 0.99


def test_classifier_falls_back_to_size_with_single_class_labels(spark):
    rows = [
        make_tick(n, n - 1, size=size)
        for n, size in enumerate([10, -5, 100, 2**31 - 1])
    ]
    labels = make_dataframe(spark, [{"tick_id": 0, "spoof": 1}], SPOOF_LABEL)
    scores = predict_spoof_scores(make_dataframe(spark, rows), labels, HOLDOUT_START)
    low, middle, high = [
        score for _, score in collect_sorted_tuples(scores, "id", "score")
    ]
    assert 0 <= low < middle < high <= 1
    assert held_out_auc(scores) is None


def test_forecast_learns_per_symbol_tick_rate_despite_noise_and_bursts(spark):
    rng = np.random.default_rng(2)
    rows = awkward.ticks(random.Random(2), 100)
    for rate in range(2, 14):
        counts = rng.poisson(rate, 120) + 60 * (rng.random(120) < 0.02)
        for minute, count in enumerate(counts, start=-90):
            rows += [
                make_tick(0, 60 * (minute + rng.random()), symbol=str(rate))
                for _ in range(count)
            ]
    forecasts = forecast_activity(
        make_dataframe(spark, rows), HOLDOUT_START, at(28 * 60)
    )
    model_error, persistence_error = compute_forecast_errors(forecasts)
    assert model_error < 0.8 * persistence_error
    assert forecasts.where("NOT forecast BETWEEN 0 AND 1000").isEmpty()


def test_forecast_fits_short_history_and_warns_without_training_data(spark, caplog):
    rows = [
        make_tick(0, 60 * minute)
        for minute in range(-30, 10)
        for _ in range(2 + minute % 2 * 30)
    ]
    model_error, persistence_error = compute_forecast_errors(
        forecast_activity(make_dataframe(spark, rows), at(0), at(8 * 60))
    )
    assert model_error < 0.5 * persistence_error
    assert not caplog.records

    fallback_forecasts = forecast_activity(
        make_dataframe(spark, rows), at(-30 * 60), at(0)
    )
    assert fallback_forecasts.where("forecast <> total_ticks").isEmpty()
    assert "no minutes to learn from" in caplog.text


def test_forecast_beats_persistence_baseline_without_lookahead(spark, sample_tables):
    counts_sql = """
        WITH minutes AS (
            SELECT symbol, date_trunc('minute', ts) AS t, count(*) AS n FROM ticks GROUP BY ALL)
        SELECT a.symbol, a.t, a.n, coalesce(b.n, 0)
        FROM minutes a LEFT JOIN minutes b ON b.symbol = a.symbol AND b.t = a.t + INTERVAL 1 MINUTE
        WHERE a.t BETWEEN '2024-03-05 00:00' AND '2024-03-05 00:28' ORDER BY ALL
    """
    forecasts = order_flow.activity_forecast(spark, sample_tables)
    assert (
        collect_sorted_tuples(forecasts.drop("forecast"))
        == connect_duckdb(sample_tables).sql(counts_sql).fetchall()
    )
    model_error, persistence_error = compute_forecast_errors(forecasts)
    assert model_error < 0.95 * persistence_error

    truncated_ticks = scan_table(spark, sample_tables, "ticks").where(
        F.col("ts") < at(60)
    )
    actual = collect_sorted_tuples(
        forecast_activity(truncated_ticks, HOLDOUT_START, SESSION_END),
        "symbol",
        "forecast",
    )
    expected = collect_sorted_tuples(
        forecasts.where(F.col("minute_start") == at(0)), "symbol", "forecast"
    )
    assert dict(actual) == pytest.approx(dict(expected))


def test_minutes_are_assigned_to_nearest_regime_centroid(spark, source):
    minutes = order_flow.order_flow_regimes(spark, source).toArrow().to_pandas()
    features = minutes[["cancel_share", "market_share", "buy_share"]].assign(
        activity=np.log(minutes.total_ticks)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(minutes.regime).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == minutes.regime) >= 0.97
    assert minutes.total_ticks.sum() == scan_table(spark, source, "ticks").count()


def test_k_distinct_feature_vectors_form_k_regimes(spark):
    rows = [
        make_tick(0, 60 * minute)
        for minute, n in enumerate([1, 1, 1, 2, 3, 90])
        for _ in range(n)
    ]
    regimes = collect_sorted_tuples(
        cluster_flow_regimes(make_dataframe(spark, rows), 4), "minute_start", "regime"
    )
    assert [regime for _, regime in regimes] == [0, 0, 0, 1, 2, 3]


def test_anomaly_scores_use_per_symbol_baseline(spark):
    rows = [make_tick(0, 5 * window, size=100, symbol="CALM") for window in range(200)]
    for window, symbol in [(77, "CALM"), *((n, "BUSY") for n in range(200))]:
        rows += [make_tick(0, 5 * window, size=5000, kind="CANCEL", symbol=symbol)] * 12
    first, second, *_ = records(
        score_window_anomalies(make_dataframe(spark, rows), 5).orderBy("rank")
    )
    assert (first["symbol"], first["window_start"]) == ("CALM", at(5 * 77))
    assert first["main_trait"] == "cancelled_size"
    assert first["score"] > 5 * second["score"]


def test_unsupervised_anomaly_scores_detect_labelled_spoofing(spark, sample_tables):
    windows = (
        surveillance.unusual_window_scores(spark, sample_tables)
        .orderBy("rank")
        .toArrow()
    )
    assert windows["rank"].to_pylist() == list(range(1, len(windows) + 1))
    assert np.all(np.diff(windows["score"]) <= 0)
    connection = connect_duckdb(sample_tables)
    connection.register("windows", windows)
    median_rank_sql = """
        SELECT median(rank) FROM spoof_labels JOIN ticks t ON id = tick_id AND spoof = 1
        JOIN windows w ON w.symbol = t.symbol AND window_start = time_bucket(INTERVAL 5 SECOND, ts)
    """
    assert connection.sql(median_rank_sql).fetchall()[0][0] < 0.03 * len(windows)
