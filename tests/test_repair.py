"""Test detecting and rebuilding candles affected by duplicate ticks."""

from pyspark.sql import functions as F

from tests.builders import at, make_dataframe, make_tick, collect_sorted_tuples
from tickloom.operators import quality
from tickloom.operators.quality import rebuild_deduplicated_candles, first_copies

REPORT_COLUMNS = (
    "ts_bucket",
    "symbol",
    "close",
    "tick_count",
    "removed_ticks",
    "old_close",
)

# Synthetic test data.
TICKS_WITH_DUPLICATE = [
    make_tick(1, 0.1, 10),
    make_tick(2, 0.2, 11),
    make_tick(1, 0.1, 10, batch=1) | {"id": 3},
]
UNAFFECTED_TICKS = [
    make_tick(4, 0.1, symbol="BBB"),
    make_tick(5, 1),
    make_tick(6, 1),
    *[make_tick(7, 1, kind="CANCEL")] * 2,
]


def test_deduplicates_only_ticks_of_affected_candles(spark, monkeypatch):
    compared_ids = []

    def first_copies_spy(ticks, *args):
        compared_ids.extend(collect_sorted_tuples(ticks, "id"))
        return first_copies(ticks, *args)

    monkeypatch.setattr(quality, "first_copies", first_copies_spy)
    repaired = rebuild_deduplicated_candles(
        make_dataframe(spark, TICKS_WITH_DUPLICATE + UNAFFECTED_TICKS)
    )
    assert collect_sorted_tuples(repaired, *REPORT_COLUMNS) == [
        (at(0), "AAA", 11, 2, 1, 10)
    ]
    assert compared_ids == [(1,), (2,), (3,)]


def test_uses_shuffled_hash_join_when_candidates_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_KEYS", 0)
    repaired = rebuild_deduplicated_candles(
        make_dataframe(spark, TICKS_WITH_DUPLICATE + UNAFFECTED_TICKS)
    )
    repaired.explain()
    plan_before_repartition = capsys.readouterr().out.partition("hashpartitioning(id")[
        2
    ]
    assert (
        "ShuffledHashJoin" in plan_before_repartition
        and "Sort" not in plan_before_repartition
    )
    assert collect_sorted_tuples(repaired, *REPORT_COLUMNS) == [
        (at(0), "AAA", 11, 2, 1, 10)
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "hash", lambda *columns: F.length("symbol"))
    repaired = rebuild_deduplicated_candles(
        make_dataframe(spark, TICKS_WITH_DUPLICATE + UNAFFECTED_TICKS)
    )
    assert collect_sorted_tuples(repaired, *REPORT_COLUMNS) == [
        (at(0), "AAA", 11, 2, 1, 10)
    ]


def test_detects_duplicates_with_nulls_or_repeated_ids(spark):
    rows_with_nulls = [
        make_tick(n, n) | {column: None}
        for n, column in enumerate(["ts", "symbol", "price", "side"])
    ]
    assert collect_sorted_tuples(
        rebuild_deduplicated_candles(make_dataframe(spark, rows_with_nulls * 2)),
        *REPORT_COLUMNS
    ) == [
        (None, "AAA", 100, 1, 1, 100),
        (at(1), None, 100, 1, 1, 100),
        (at(2), "AAA", None, 1, 1, None),
        (at(3), "AAA", 100, 1, 1, 100),
    ]


def test_returns_no_repairs_without_duplicates(spark):
    assert all(
        rebuild_deduplicated_candles(make_dataframe(spark, rows)).isEmpty()
        for rows in ([], UNAFFECTED_TICKS)
    )
