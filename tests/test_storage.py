"""Tests for tables, the folder and database stores, and table maintenance."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import (
    at,
    make_candle,
    make_dataframe,
    price,
    records,
    make_tick,
    collect_sorted_tuples,
)
from tickloom.jobs.candles import candles_by_event_time, rollup_candles
from tickloom.jobs.publishing import feed_file_round_trip
from tickloom.jobs.surveillance import spoofing_alerts
from tickloom.operators.candles import Order, build_candles, drop_merge_columns
from tickloom.schemas import LONG, STORED_CANDLE, TICK, TIME, build_schema
from tickloom.sources import files, history, table, upkeep
from tickloom.sources.database import DatabaseStore, configured_database
from tickloom.sources.datasets import read_table, scan_table
from tickloom.sources.store import (
    CANDLE_LAYOUT,
    ConstraintError,
    FolderStore,
    table_counts,
)
from tickloom.sources.table import MergeSpec, Layout, LoadId, Table, upsert_by

HOURLY_LAYOUT = Layout(TICK, "ts")


def ids(ticks: Table) -> list[int]:
    return [tick_id for (tick_id,) in collect_sorted_tuples(ticks.read(), "id")]


@pytest.fixture
def database(spark):
    with configured_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture(params=["folder", "database"])
def open_store(request, root):
    if request.param == "folder":
        return lambda: FolderStore(root)
    return lambda: DatabaseStore(request.getfixturevalue("database"))


def test_failed_write_leaves_table_unchanged(spark, root):
    ticks = Table(root, HOURLY_LAYOUT)
    ticks.append(make_dataframe(spark, [make_tick(1, 0)]))
    failing_df = ticks.read().withColumn(
        "side", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        ticks.replace(failing_df, LoadId("job"))
    assert ids(ticks) == [1]
    assert not ticks.has(LoadId("job"))


def test_merge_rewrites_only_affected_partitions(spark, root):
    ticks = Table(root, HOURLY_LAYOUT)
    ticks.append(
        make_dataframe(spark, [make_tick(1, -1), make_tick(2, 0), make_tick(3, 3600)])
    )
    files_before = set(ticks.read().inputFiles())
    assert (
        ticks.merge(
            make_dataframe(spark, [make_tick(2, 0, size=99), make_tick(4, 5)]),
            upsert_by("id"),
        )
        == 2
    )
    assert collect_sorted_tuples(ticks.read(), "id", "size") == [
        (1, 10),
        (2, 99),
        (3, 10),
        (4, 10),
    ]
    assert len(files_before - set(ticks.read().inputFiles())) == 1
    assert len(ticks.read_since(at(3600)).inputFiles()) == 1


def test_retention_deletes_only_files_written_by_current_run(spark, root):
    Table(root, HOURLY_LAYOUT).append(make_dataframe(spark, [make_tick(1, 0)]))
    ticks = Table(root, HOURLY_LAYOUT, retention_sec=0)
    for tick_id in (2, 3, 4):
        ticks.replace(make_dataframe(spark, [make_tick(tick_id, 0)]))
    ids_on_disk = [
        pq.ParquetFile(file).read()["id"] for file in Path(root.path).rglob("*.parquet")
    ]
    assert sorted(column[0].as_py() for column in ids_on_disk) == [1, 4]
    assert ids(Table.open(root)) == [4]


def test_retention_deletes_only_superseded_partitions(spark, root):
    ticks = Table(root, HOURLY_LAYOUT, retention_sec=0)
    ticks.append(make_dataframe(spark, [make_tick(1, 0), make_tick(2, 3600)]))
    ticks.merge(make_dataframe(spark, [make_tick(3, 3600)]), upsert_by("id"))
    assert ids(ticks) == [1, 2, 3]
    assert len(list(Path(root.path).rglob("*.parquet"))) == len(
        ticks.read().inputFiles()
    )


def test_frequent_appends_are_auto_compacted(spark, root, monkeypatch):
    monkeypatch.setattr(table, "APPENDS_PER_PACK", 3)
    ticks = Table(root, HOURLY_LAYOUT)
    for batch_id in range(7):
        ticks.append(
            make_dataframe(spark, [make_tick(batch_id, batch_id)]),
            LoadId("feed", batch_id),
        )
    assert ids(ticks) == list(range(7))
    assert len(ticks.version().names()) == 3


def test_merge_spec_aggregates_appends_on_read_and_compaction(spark, root, monkeypatch):
    monkeypatch.setattr(table, "APPENDS_PER_PACK", 2)
    layout = Layout(
        build_schema(ts=TIME, n=LONG),
        "ts",
        fold=MergeSpec({"n": "sum(n)"}, keep="n <> 0"),
    )
    counters = Table(root, layout)
    for deltas in [{0: 5, 1: 1, 3600: 9}, {0: 2}, {1: -1}, {0: 1}, {2: 4}]:
        rows = [{"ts": at(second), "n": n} for second, n in deltas.items()]
        counters.append(make_dataframe(spark, rows, layout.schema))
    expected = [(at(0), 8), (at(2), 4), (at(3600), 9)]
    assert collect_sorted_tuples(read_table(spark, root.path)) == expected
    upkeep.compact(counters)
    assert (
        collect_sorted_tuples(counters.read_folders(counters.version().names()))
        == expected
    )


def test_read_around_pushes_down_timestamp_predicate(spark, root, capsys):
    ticks = Table(root, HOURLY_LAYOUT)
    ticks.append(
        make_dataframe(
            spark, [make_tick(s, s) for s in (-6, -3, 2, 8, 900, 7200, 86400)]
        )
    )
    nearby_df = ticks.read_around(
        make_dataframe(spark, [make_tick(0, 2), make_tick(0, 86405)]), reach_sec=5
    )
    assert collect_sorted_tuples(nearby_df, "id") == [(-3,), (2,), (86400,)]
    nearby_df.explain("formatted")
    assert "GreaterThanOrEqual(ts," in capsys.readouterr().out


def test_table_rejects_folder_with_different_layout(root):
    Table(root, HOURLY_LAYOUT)
    with pytest.raises(ValueError, match="different table"):
        Table(root, CANDLE_LAYOUT)


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(files, "SHARED_FOLDER_SETTING", "spark.tickloom.unset")
    monkeypatch.setattr(files, "runs_in_one_process", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        files.create_work_folder(spark, "stage")


def test_loads_are_idempotent_and_keep_padded_symbols_distinct(spark, open_store):
    first_batch = [make_tick(1, 0.5, 100, 10), make_tick(2, 0.5, 7, 1, symbol="AAA ")]
    second_batch = [
        make_tick(3, 0.1, 90, 20, batch=1),
        make_tick(4, 0.2, 95, 30, batch=1),
    ]
    for batch_id, rows in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (0, first_batch),
        (2, []),
    ]:
        store = open_store()
        ticks_df = make_dataframe(spark, rows)
        load_id = LoadId("feed", batch_id)
        store.append_ticks(ticks_df, load_id)
        store.upsert_candles(build_candles(ticks_df, Order.BATCH_EVENT_TIME), load_id)

    assert records(store.read_ticks().orderBy("id")) == first_batch + second_batch
    assert collect_sorted_tuples(store.read_candles()) == [
        (at(0), "AAA", *map(price, (100, 100, 90, 95)), 60, 3),
        (at(0), "AAA ", *map(price, (7, 7, 7, 7)), 1, 1),
    ]
    assert collect_sorted_tuples(table_counts(store)) == [
        ("candles_1s", 2),
        ("ticks", 4),
    ]
    assert collect_sorted_tuples(store.read_ticks(at(0.2)), "id") == [(1,), (2,), (4,)]
    assert collect_sorted_tuples(store.read_ticks().where("symbol = 'AAA '"), "id") == [
        (2,)
    ]
    assert collect_sorted_tuples(store.read_ticks().where("symbol <> 'AAA'"), "id") == [
        (2,)
    ]
    assert store.last_load("feed") == 1


def test_retry_completes_partial_database_load(spark, database):
    rows = [make_tick(tick_id, tick_id) for tick_id in range(40)]
    store = DatabaseStore(database)
    store.append_ticks(make_dataframe(spark, rows[10:25]), LoadId("feed"))
    store.append_ticks(make_dataframe(spark, rows).repartition(4), LoadId("feed"))
    assert records(scan_table(spark, database.url, "ticks").orderBy("id")) == rows


def test_database_rejects_different_tick_with_existing_id(spark, database):
    store = DatabaseStore(database)
    store.append_ticks(make_dataframe(spark, [make_tick(1, 0, 10)]), LoadId("first"))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        store.append_ticks(
            make_dataframe(spark, [make_tick(1, 0, 20)]), LoadId("second")
        )


def test_database_rejects_nulls(spark, database):
    with pytest.raises(Py4JJavaError, match="NULL"):
        DatabaseStore(database).append_ticks(
            make_dataframe(spark, [make_tick(1, 0, size=None)]), LoadId("feed")
        )


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([make_tick(2, 0), make_tick(3, 0, side=None)], "a null"),
        ([make_tick(2, 0), make_tick(2, 86400)], "a repeated key"),
        ([make_tick(1, 86400)], "a repeated key"),
    ],
)
def test_constraint_violation_rejects_entire_import(spark, root, rows, problem):
    store = FolderStore(root)
    store.import_ticks(make_dataframe(spark, [make_tick(1, 0)]))
    with pytest.raises(ConstraintError, match=problem):
        store.import_ticks(make_dataframe(spark, rows))
    assert ids(store.ticks) == [1]


def test_import_rejects_duplicate_candle_key(spark, root):
    with pytest.raises(ConstraintError, match="a repeated key"):
        FolderStore(root).import_candles(
            make_dataframe(spark, [make_candle(0, 1), make_candle(0, 2)], STORED_CANDLE)
        )


def test_initial_import_scans_source_twice_and_reimport_once(spark, root, metered):
    rows = [make_candle(1800 * n, n) for n in range(10)]
    store, (candles_df, rows_read) = FolderStore(root), metered(
        make_dataframe(spark, rows, STORED_CANDLE)
    )
    store.import_candles(candles_df)
    assert rows_read.value == 20
    version = store.candles.version()
    store.import_candles(candles_df)
    assert (rows_read.value, store.candles.version()) == (30, version)
    assert records(store.read_candles().orderBy("ts_bucket")) == rows


def test_invalid_or_empty_initial_import_leaves_store_unchanged(spark, root):
    store = FolderStore(root)
    version = store.candles.version()
    # Synthetic candles that violate the store's constraints.
    invalid_cases = {
        "a null": [make_candle(0, 1, symbol=None)],
        "a repeated key": [make_candle(0, 1)] * 2,
    }
    for problem, rows in invalid_cases.items():
        with pytest.raises(ConstraintError, match=problem):
            store.import_candles(make_dataframe(spark, rows, STORED_CANDLE))
    store.import_candles(make_dataframe(spark, [], STORED_CANDLE))
    assert (store.candles.version(), store.candles.root.names()) == (
        version,
        ["_versions"],
    )


@pytest.mark.parametrize(
    "job",
    [spoofing_alerts],
)
def test_job_is_idempotent(spark, awkward_tables, root, job):
    first_result = collect_sorted_tuples(job(spark, awkward_tables, target=root.path))
    assert (
        collect_sorted_tuples(job(spark, awkward_tables, target=root.path))
        == first_result
    )


@pytest.fixture
def two_loads(tmp_path_factory) -> list[str]:
    """Write two loads sharing a 1s bucket, where the second load's tick sorts first by batch, time and id."""
    loads = [make_tick(8, 0.9, 10, batch=5), make_tick(9, 1, 11, batch=5)], [
        make_tick(1, 0.1, 20),
        make_tick(2, 2, 21),
    ]
    datasets = [
        {"ticks": ticks, "stored_candles": [make_candle(-1, 7)]} for ticks in loads
    ]
    return [
        awkward.write_tables(tmp_path_factory.mktemp("load"), tables)
        for tables in datasets
    ]


def test_alerts_are_replaced_only_for_scored_ticks(spark, root, tmp_path_factory):
    daily_sources = []
    for day in (0, 1):
        cancels = [make_tick(3 * day + n, 86400 * day, kind="CANCEL") for n in range(3)]
        daily_sources.append(
            awkward.write_tables(tmp_path_factory.mktemp("day"), {"ticks": cancels})
        )
    assert [
        spoofing_alerts(spark, source, target=root.path).count()
        for source in daily_sources
    ] == [3, 6]
    rescored_df = spoofing_alerts(
        spark, daily_sources[1], target=root.path, min_cancels=4
    )
    assert collect_sorted_tuples(rescored_df, "id") == [(0,), (1,), (2,)]


def test_target_supports_multiple_archives(spark, root, two_loads):
    archives = [
        feed_file_round_trip(spark, source, target=root.path) for source in two_loads
    ]
    assert [collect_sorted_tuples(df, "price") for df in archives] == [
        [(10,), (11,)],
        [(20,), (21,)],
    ]


def test_bars_can_be_read_by_width_partition(spark, awkward_tables, root):
    bars_df = rollup_candles(spark, awkward_tables, target=root.path)
    assert collect_sorted_tuples(
        Table.open(root / "bars").read([60])
    ) == collect_sorted_tuples(bars_df.where("width_sec = 60"))


def test_curation_reconciles_row_counts_and_skips_unchanged_rebuild(
    spark, root, monkeypatch
):
    # Without deduplication, the mistyped price would be the median.
    bad_prints = [make_tick(4, 4, 1000) | {"id": tick_id} for tick_id in range(4, 9)]
    prints = [
        make_tick(0, 0, 100),
        make_tick(1, 1, 100),
        make_tick(2, 2, 120),
        make_tick(3, 3, side="buy"),
        *bad_prints,
    ]
    raw_df = make_dataframe(spark, [*prints, make_tick(9, -1, kind="CANCEL")])
    curated = history.CuratedHistory(root)
    curated.rebuild(raw_df, 20)
    assert [row[2:] for row in collect_sorted_tuples(curated.summary())] == [
        (0, 0, 0, 1, None, None, None, None, None),
        (4, 1, 1, 3, 100, 120, 100, 120, 30),
    ]
    assert collect_sorted_tuples(curated.rejects.read(), "id", "stage")[:3] == [
        (3, "out_of_domain"),
        (4, "bad_prints"),
        (5, "copies"),
    ]
    assert collect_sorted_tuples(
        scan_table(spark, root.path, "ticks", since=at(0)), "id"
    ) == [(0,), (1,), (2,)]

    version = curated.ticks.version()
    original_with_removal_stage = history.with_removal_stage
    curated.rebuild(raw_df, 20)
    monkeypatch.setattr(
        history,
        "with_removal_stage",
        lambda *args: original_with_removal_stage(*args).where("id > 0"),
    )
    with pytest.raises(RuntimeError, match="9 ticks were written of 10"):
        curated.rebuild(raw_df, 10)
    assert curated.ticks.version() == version


def test_backfill_inserts_missing_ticks_once_with_unused_ids(spark, root):
    store = FolderStore(root)
    store.import_ticks(make_dataframe(spark, [make_tick(50, 0.5, 10)]))
    sent_ticks = [
        make_tick(50, 0.5, 10),
        make_tick(7, 0.5, 12),
        make_tick(3, 0.5, 11),
        make_tick(8, 9, kind="CANCEL"),
    ]
    outbox_df = (
        make_dataframe(spark, sent_ticks)
        .withColumnRenamed("id", "record_id")
        .drop("batch_id")
    )

    expected_candle = (at(0), "AAA", *map(price, (10, 12, 10, 12)), 30, 3)
    assert collect_sorted_tuples(upkeep.backfill(store, outbox_df)) == [
        (*expected_candle, 2)
    ]
    assert upkeep.backfill(store, outbox_df).isEmpty()
    assert ids(store.ticks) == [50, *(upkeep.FIRST_RESTORED_ID + n for n in range(3))]
    assert collect_sorted_tuples(store.read_candles()) == [expected_candle]


@pytest.fixture
def fragmented(spark, root) -> Table:
    ticks = FolderStore(root).ticks
    rows = [make_tick(n, n % 3 * 86400 + 60 - n, symbol="AB"[n % 2]) for n in range(60)]
    ticks.append(make_dataframe(spark, rows).repartition(5))
    return ticks


def test_interrupted_compaction_resumes_without_data_loss(fragmented, monkeypatch):
    commits = iter([fragmented.commit])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(fragmented, "commit", lambda *args: next(commits)(*args))
        upkeep.compact(fragmented, periods_per_step=1)
    assert ids(fragmented) == list(range(60))

    report = upkeep.compact(fragmented)
    assert (report.periods, report.files_after) == (2, 2)
    assert ids(fragmented) == list(range(60))
    assert upkeep.compact(fragmented).periods == 0
    for file in fragmented.read().inputFiles():
        sort_keys = [
            (row["symbol"], row["ts"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    original_stage = fragmented.stage
    monkeypatch.setattr(
        fragmented, "stage", lambda df, label: original_stage(df.where("id > 0"), label)
    )
    with pytest.raises(RuntimeError, match="row counts"):
        upkeep.compact(fragmented)
    assert ids(fragmented) == list(range(60))
