"""Tests for streaming services with late ticks, replayed batches and restarts."""

import itertools
import logging
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import (
    make_arrow_table,
    at,
    make_dataframe,
    message,
    price,
    records,
    make_tick,
    collect_sorted_tuples,
)
from tickloom.jobs import all_jobs, live, sql
from tickloom.operators.candles import Order, build_candles
from tickloom.schemas import MESSAGE, TICK
from tickloom.sources import table
from tickloom.sources.database import DatabaseStore, configured_database
from tickloom.sources.datasets import scan_table
from tickloom.sources.feed import replay, stream_folder
from tickloom.sources.store import FolderStore
from tickloom.sources.table import LoadId, Table
from tickloom.streaming.boards import (
    ActivitySessions,
    BoundedCandles,
    CancelRatios,
    HeavySymbols,
    PriceBoard,
)
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.live_dashboard import LiveDashboard, Snapshot
from tickloom.streaming.surveillance import PayoffTrades, SizeAlerts, SpoofingAlerts


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a feed file and runs a service on all available input."""
    feed_dir = tmp_path / "feed"
    file_ids = itertools.count()
    feed_dir.mkdir()

    def write_and_process(service, rows, schema=TICK):
        pq.write_table(
            make_arrow_table(rows, schema), feed_dir / f"{next(file_ids)}.parquet"
        )
        query = service.start(stream_folder(spark, str(feed_dir), schema))
        query.awaitTermination()
        return query

    return write_and_process


def test_consumer_accepts_late_ticks_and_continues_after_corrupt_message(
    root, deliver, caplog
):
    caplog.set_level(logging.INFO, "tickloom")
    deliver(
        Consumer(root),
        [message(make_tick(1, 0.5, 10)), message(make_tick(2, 86400))],
        MESSAGE,
    )
    late_message = message(make_tick(4, 0.1, 12, size=60, batch=None))
    consumer = Consumer(root)
    # The two invalid UTF-8 bytes simulate a corrupt message.
    deliver(consumer, [{"seq": 3, "value": b"\xff\xfe"}, late_message], MESSAGE)

    assert collect_sorted_tuples(consumer.store.read_ticks(), "id", "batch_id") == [
        (1, 0),
        (2, 0),
        (4, 1),
    ]
    assert collect_sorted_tuples(consumer.rejects.read()) == [
        (3, b"\xff\xfe", "bad_utf8", 1)
    ]
    expected_candle = (at(0), "AAA", *map(price, (10, 12, 10, 12)), 70, 2)
    assert collect_sorted_tuples(consumer.store.read_candles())[0] == expected_candle
    assert "batch 1: 1 messages, 1 rejected, 1 candles" in caplog.text


def test_consumer_without_checkpoint_rejects_previously_written_store(root, deliver):
    first_consumer = Consumer(root / "first")
    deliver(first_consumer, [message(make_tick(1, 0))], MESSAGE)
    with pytest.raises(RuntimeError, match="has written before"):
        deliver(Consumer(root / "second", store=first_consumer.store), [], MESSAGE)


def test_consumer_rejects_tick_ordering_incompatible_with_store(spark, root, deliver):
    deliver(Consumer(root, Order.ARRIVAL), [message(make_tick(1, 0))], MESSAGE)
    with pytest.raises(ValueError, match="in arrival order, not event_time"):
        deliver(Consumer(root, Order.EVENT_TIME), [], MESSAGE)
    with configured_database(spark) as database, pytest.raises(
        ValueError, match="can't keep"
    ):
        Consumer(root, Order.EVENT_TIME, DatabaseStore(database))


def test_large_file_keeps_batch_boundaries_after_restart_with_new_cap(root, deliver):
    def fail_on_second_batch(written: str, load_id: LoadId) -> None:
        if load_id.number == 1:
            raise InterruptedError

    backlog = [message(make_tick(7 * n, 0, n + 1, batch=None)) for n in range(11)]
    with pytest.raises(StreamingQueryException):
        deliver(
            Consumer(root, batch_cap=3, after_write=fail_on_second_batch),
            backlog[:8],
            MESSAGE,
        )
    consumer = Consumer(root, batch_cap=2)
    deliver(consumer, backlog[8:], MESSAGE)

    batch_ids = [
        batch_id
        for _, batch_id in collect_sorted_tuples(
            consumer.store.read_ticks(), "id", "batch_id"
        )
    ]
    assert batch_ids == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4]
    assert collect_sorted_tuples(
        consumer.store.read_candles(), "open", "close", "tick_count"
    ) == [(1, 11, 11)]


@pytest.mark.parametrize("batches_per_commit", [1, 2])
def test_backlog_is_batched_by_sequence_regardless_of_file_layout(
    spark, root, batches_per_commit
):
    backlog = [
        message(make_tick(seq, second, batch=99))
        for seq, second in ((1, 0), (2, 1), (7, 1))
    ]
    backlog += [{"seq": 4, "value": None}, {"seq": 5, "value": b""}]
    feed_dir = Path(root.path, "tick_messages.parquet")
    feed_dir.mkdir()
    for file_id in range(2):
        pq.write_table(
            make_arrow_table(backlog[file_id::2], MESSAGE),
            feed_dir / f"{file_id}.parquet",
        )
    options = {
        "target": root.path,
        "batch_cap": 2,
        "batches_per_commit": batches_per_commit,
    }
    assert collect_sorted_tuples(
        all_jobs()["drain_waiting_queue"](spark, root.path, **options)
    ) == [
        (1, 1, 2, 2, 0, 2, 2),
        (2, 4, 5, 0, 2, 0, 0),
        (3, 7, 7, 1, 0, 1, 0),
    ]


def test_feed_to_dashboard_includes_idle_symbols_and_advances_lookback(spark, tmp_path):
    rows = [
        make_tick(1, -9999, symbol="IDLE"),
        make_tick(2, -299, 7),
        make_tick(3, 0, kind="CANCEL"),
    ]
    source = awkward.write_tables(tmp_path, {"tick_messages": list(map(message, rows))})
    snapshots_df = all_jobs()["feed_to_dashboard"](
        spark, source, batches=1, feed_end=at(0)
    )
    idle_row = ("IDLE", "0", "0", "0", "0", "0.0%", 0, 0, None)
    assert collect_sorted_tuples(snapshots_df) == [
        (at(0), "AAA", "2", "1", "0", "1", "50.0%", 1, 10, price(7)),
        (at(0), *idle_row),
        (at(3), "AAA", "1", "0", "0", "1", "100.0%", 0, 0, None),
        (at(3), *idle_row),
    ]


def count_rows_on_disk(target_table: Table) -> int:
    files = Path(target_table.root.path).rglob("*.parquet")
    return sum(pq.ParquetFile(file).metadata.num_rows for file in files)


def test_candle_upsert_write_volume_is_independent_of_partition_size(
    spark, root, monkeypatch
):
    monkeypatch.setattr(table, "APPENDS_PER_PACK", 10)
    store, row_counts = FolderStore(root), [0]
    for batch_id in range(30):
        ticks_df = make_dataframe(
            spark,
            [make_tick(2 * batch_id, 0), make_tick(2 * batch_id + 1, batch_id + 1)],
        )
        store.upsert_candles(build_candles(ticks_df), LoadId("feed", batch_id))
        row_counts.append(count_rows_on_disk(store.candles))
    rows_written = [after - before for before, after in itertools.pairwise(row_counts)]
    assert rows_written == ([2] * 9 + [2 + 11]) * 3
    assert collect_sorted_tuples(store.read_candles(), "tick_count") == [(1,)] * 30 + [
        (30,)
    ]


def test_batch_writes_only_changed_windows_and_findings(spark, root):
    ratios = CancelRatios(root)
    payoffs = PayoffTrades(root)
    for batch_id in range(4):
        trade = make_tick(2 * batch_id, 7 * batch_id, kind="MARKET")
        batch_df = make_dataframe(
            spark,
            [
                trade,
                make_tick(2 * batch_id + 1, 7 * batch_id, 100, 500, "CANCEL", "SELL"),
            ],
        )
        batch_df = batch_df.withColumn(
            "ts", F.col("ts") + F.make_dt_interval(secs=F.col("id") % 2)
        )
        for service in (ratios, payoffs):
            service.write(service.prepare(batch_df), LoadId(service.name, batch_id))
    assert count_rows_on_disk(ratios.windows) == ratios.result().count() == 4 * 6
    assert (
        count_rows_on_disk(payoffs.revision.findings) == payoffs.result().count() == 4
    )


def test_resumed_ingest_stores_each_message_exactly_once(
    spark, awkward_tables, root, monkeypatch
):
    original_write = Consumer.write
    attempted_batch_ids = []

    def spy_write(consumer, batch_df, load_id):
        attempted_batch_ids.append(load_id.number)
        original_write(consumer, batch_df, load_id)

    monkeypatch.setattr(Consumer, "write", spy_write)
    all_jobs()["resume_ingest_after_stop"](spark, awkward_tables, target=root.path)
    assert attempted_batch_ids == [0, 1, 1, 1, 2]
    consumer = Consumer(root)
    stored_ids_df = (
        consumer.store.read_ticks()
        .select("id")
        .union(consumer.rejects.read().select("seq"))
    )
    assert collect_sorted_tuples(stored_ids_df) == collect_sorted_tuples(
        scan_table(spark, awkward_tables, "tick_messages"), "seq"
    )


def test_ordered_replay_delivers_consecutive_id_ranges(spark, awkward_tables, root):
    batches = []
    writer = replay(
        spark, awkward_tables, "ticks", root, batches=7, in_order=True
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: batches.append(collect_sorted_tuples(batch_df, "id"))
    )
    checkpoint_path = (root / "progress").path
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()
    assert len(batches) == 7
    assert len(set(map(len, batches[:-1]))) == 1
    assert sum(batches, []) == collect_sorted_tuples(
        scan_table(spark, awkward_tables, "ticks"), "id"
    )


def test_replay_rejects_folder_used_by_different_source(
    spark, awkward_tables, empty_tables, root
):
    replay(spark, awkward_tables, "ticks", root)
    with pytest.raises(ValueError, match="another source"):
        replay(spark, empty_tables, "ticks", root)


def test_watermarked_candles_emit_immediately_and_update_until_state_eviction(
    root, deliver, caplog
):
    service = BoundedCandles(root)
    deliver(service, [make_tick(1, 0.5, size=10)])
    assert collect_sorted_tuples(service.result(), "ts_bucket", "volume") == [
        (at(0), 10)
    ]
    deliver(service, [make_tick(2, 10.1, size=20)])
    deliver(service, [make_tick(3, 0.1, size=30), make_tick(4, 60, size=40)])
    query = deliver(service, [make_tick(5, 0.9, size=50)])
    expected = [(at(0), 40), (at(10), 20), (at(60), 40)]
    assert collect_sorted_tuples(service.result(), "ts_bucket", "volume") == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    service.report_drops()
    assert "late ticks of 1 candles dropped" in caplog.text


def test_late_tick_does_not_overwrite_last_price(root, deliver):
    board = PriceBoard(root)
    deliver(board, [make_tick(1, 50, 110)])
    deliver(board, [make_tick(2, 10, 100)])
    actual = collect_sorted_tuples(
        board.result(), "open", "last_price", "last_ts", "change_ratio"
    )
    assert actual == [(price(100), price(110), at(50), 0.1)]


def test_late_tick_merges_two_sessions_across_midnight(root, deliver):
    service = ActivitySessions(root)
    deliver(service, [make_tick(1, -40), make_tick(2, 20), make_tick(3, 50.000001)])
    assert service.result().count() == 3
    deliver(service, [make_tick(4, -10)])
    assert collect_sorted_tuples(
        service.result(), "start_ts", "end_ts", "total_ticks"
    ) == [
        (at(-40), at(20), 3),
        (at(50.000001), at(50.000001), 1),
    ]
    assert count_rows_on_disk(service.pieces) == 4


def test_late_ticks_update_then_retract_alerts(root, deliver):
    service = SpoofingAlerts(root)
    deliver(
        service, [message(make_tick(n, 1, kind="CANCEL")) for n in (1, 2, 3)], MESSAGE
    )
    assert collect_sorted_tuples(service.result(), "id", "score") == [
        (1, 3.0),
        (2, 3.0),
        (3, 3.0),
    ]
    deliver(service, [message(make_tick(4, -1, kind="CANCEL"))], MESSAGE)
    assert collect_sorted_tuples(service.result(), "id", "score") == [
        (1, 4.0),
        (2, 4.0),
        (3, 4.0),
    ]
    deliver(
        service, [message(make_tick(n, -2, kind="MARKET")) for n in (5, 6, 7)], MESSAGE
    )
    assert service.result().isEmpty()


def test_replayed_batch_is_excluded_from_its_own_size_baseline(spark, root):
    service = SizeAlerts(root, baseline=10, min_baseline=4)
    batch_df = make_dataframe(
        spark, [make_tick(n, n, size=size) for n, size in enumerate([10, 11, 12, 900])]
    )
    for _ in range(2):
        service.write(batch_df, LoadId(service.name))
    assert service.result().isEmpty()


def test_size_alerts_reject_out_of_order_ids_per_symbol(spark, root):
    service = SizeAlerts(root)
    for batch_id, row in enumerate([make_tick(5, 0), make_tick(4, 0, symbol="BBB")]):
        service.write(make_dataframe(spark, [row]), LoadId(service.name, batch_id))
    with pytest.raises(ValueError, match="id 3 of 'AAA' arrived after id 5"):
        service.write(make_dataframe(spark, [make_tick(3, 0)]), LoadId(service.name, 2))


@pytest.mark.parametrize("step", [1, -1])
def test_payoff_trade_is_detected_regardless_of_arrival_order(root, deliver, step):
    service = PayoffTrades(root)
    for row in [
        make_tick(1, -2, kind="MARKET"),
        make_tick(2, 3, 100, 500, "CANCEL", "SELL"),
    ][::step]:
        deliver(service, [row])
    assert collect_sorted_tuples(service.result()) == [
        (1, at(-2), "AAA", "BUY", 1, 500, at(3))
    ]


def test_heavy_hitters_are_detected_among_rare_symbols_with_bounded_state(
    root, deliver
):
    service = HeavySymbols(root)
    exact_counts = Counter()
    for batch_id in range(3):
        symbols = ["BIG"] * 300 + ["EDGE"] * 40 + ["SMALL"] * 29
        symbols += [f"rare-{batch_id}-{n // 4}" for n in range(2000 - len(symbols))]
        exact_counts.update(symbols)
        deliver(service, [make_tick(0, batch_id, symbol=symbol) for symbol in symbols])
        assert service.summaries.read().count() <= service.counters + 1
    heavy_hitters = records(service.result())
    assert {row["symbol"] for row in heavy_hitters} == {"BIG", "EDGE"}
    for row in heavy_hitters:
        assert row["window_ticks"] == exact_counts.total()
        assert (
            0
            <= exact_counts[row["symbol"]] - row["symbol_ticks"]
            <= 0.005 * exact_counts.total()
        )


@pytest.fixture
def dashboard(spark, root) -> LiveDashboard:
    store = FolderStore(root)
    ticks_df = make_dataframe(spark, [make_tick(1, 0), make_tick(2, 30)])
    store.append_ticks(ticks_df, LoadId("test"))
    store.upsert_candles(build_candles(ticks_df), LoadId("test"))
    return LiveDashboard(store, root, lookback_min=1)


def test_refresh_timer_advances_lookback_without_new_ticks_and_recovers_from_failure(
    dashboard, monkeypatch, caplog
):
    original_read_ticks = dashboard.store.read_ticks

    def fail_once(since):
        monkeypatch.setattr(dashboard.store, "read_ticks", original_read_ticks)
        raise ConnectionError("the store is unreachable")

    monkeypatch.setattr(dashboard.store, "read_ticks", fail_once)
    timestamps = itertools.chain([at(59), at(60)], itertools.repeat(at(61)))
    timer = dashboard.start(refresh_sec=1, clock=lambda: next(timestamps))
    while timer.isActive and len(timer.recentProgress) < 3:
        time.sleep(0.1)
    timer.stop()

    assert "the store is unreachable" in caplog.text
    snapshot = Snapshot.of(dashboard.published.read())
    assert collect_sorted_tuples(snapshot.statistics, "as_of", "total_ticks") == [
        (at(61), 1)
    ]
    assert collect_sorted_tuples(snapshot.tiles) == [
        (at(61), "AAA", "1", "1", "0", "0", "0.0%")
    ]
    assert collect_sorted_tuples(snapshot.series, "as_of", "ts_bucket") == [
        (at(61), at(30))
    ]


def test_failed_refresh_commit_preserves_previous_snapshot(dashboard, monkeypatch):
    assert dashboard.refresh(at(60))
    monkeypatch.setattr(dashboard.published, "commit", None)
    assert not dashboard.refresh(at(61))
    snapshot = Snapshot.of(dashboard.published.read())
    assert [set(collect_sorted_tuples(df, "as_of")) for df in snapshot] == [
        {(at(60),)}
    ] * 3


def test_dashboard_is_empty_when_all_ticks_are_outside_lookback(dashboard):
    assert dashboard.refresh(at(60)) and dashboard.refresh(at(91))
    assert dashboard.published.is_empty()
    with pytest.raises(ValueError, match="1 to 10"):
        dashboard.start(refresh_sec=11)
