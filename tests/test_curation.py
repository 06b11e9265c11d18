"""Tests for the data quality stages that filter ticks out of the curated history."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.builders import at, make_dataframe, make_tick, collect_sorted_tuples
from tickloom.operators.quality import REMOVAL_STAGES, TickSummary, with_removal_stage
from tickloom.schemas import TICK
from tickloom.sources import upkeep
from tickloom.sources.history import CuratedHistory
from tickloom.sources.table import LoadId


def test_all_stages_share_one_shuffle_and_one_sort(spark, capsys):
    with_removal_stage(
        make_dataframe(spark, [make_tick(n, n) for n in range(100)]), 20
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize("max_sorted_minute", [0, 5])
def test_skewed_minutes_get_same_removal_stages(spark, max_sorted_minute):
    # With an even number of prices, the median is the lower of the two middle values.
    even_count_ticks = [
        make_tick(10**9 + n, n, value, symbol="EVEN")
        for n, value in enumerate([80, 100, 121, 130])
    ]
    ticks_df = make_dataframe(
        spark, [*awkward.ticks(random.Random(6), 800), *even_count_ticks]
    )
    baseline_rows = collect_sorted_tuples(with_removal_stage(ticks_df, 20))
    assert {row[-1] for row in baseline_rows} == {None, *REMOVAL_STAGES}
    assert [row[-1] for row in baseline_rows if row[2] == "EVEN"] == [
        None,
        None,
        *["bad_prints"] * 2,
    ]
    assert (
        collect_sorted_tuples(with_removal_stage(ticks_df, 20, max_sorted_minute))
        == baseline_rows
    )


def test_rebuild_scans_raw_ticks_twice_initially_and_once_on_rerun(
    spark, root, metered
):
    raw_df, rows_read = metered(
        make_dataframe(spark, [make_tick(n, n) for n in range(10)])
    )
    CuratedHistory(root).rebuild(raw_df, 20)
    assert rows_read.value == 20
    CuratedHistory(root).rebuild(raw_df, 20)
    assert rows_read.value == 30


def test_load_id_from_summary_matches_load_id_from_scan(spark):
    ticks_df = make_dataframe(
        spark,
        [
            make_tick(1, 0),
            make_tick(1, 0),
            make_tick(2, 60),
            make_tick(3, 0, symbol=None),
        ],
    )
    count, checksum, max_ticks_per_minute = TickSummary.of(ticks_df)
    assert (count, max_ticks_per_minute) == (4, 2)
    assert LoadId.of("raw", ticks_df, (count, checksum)) == LoadId.of("raw", ticks_df)


def test_summary_accounts_for_nulls_and_duplicate_ids(spark, root):
    # Synthetic malformed ticks that would not occur in a real store.
    malformed_ticks = [
        make_tick(1, 0),
        make_tick(1, 0),
        make_tick(1, 1),
        make_tick(2, 2, side=None),
        make_tick(3, 3, symbol=None),
    ]
    curated = CuratedHistory(root)
    curated.rebuild(make_dataframe(spark, malformed_ticks), 20)
    counts = collect_sorted_tuples(
        curated.summary(), "symbol", *REMOVAL_STAGES, "kept_ticks", "volume"
    )
    assert counts == [(None, 0, 0, 0, 1, None), ("AAA", 1, 0, 0, 3, 30)]


def test_history_is_empty_when_all_ticks_are_rejected(spark, root):
    curated = CuratedHistory(root)
    curated.rebuild(make_dataframe(spark, [make_tick(1, 0, size=0)]), 20)
    assert curated.ticks.is_empty()
    assert collect_sorted_tuples(curated.rejects.read(), "id", "stage") == [
        (1, "out_of_domain")
    ]


def test_valid_ticks_are_stored_as_regular_sorted_table_without_rejects(spark, root):
    rows = [
        make_tick(n, n % 2 * 86400 + 60 - n, size=n % 5, symbol="ABC"[n % 3])
        for n in range(60)
    ]
    curated = CuratedHistory(root)
    curated.rebuild(make_dataframe(spark, rows), 20)
    arrow_tables = [
        pq.ParquetFile(path).read()
        for path in Path(curated.ticks.root.path).rglob("*.parquet")
    ]
    assert sum(map(len, arrow_tables)) == 48
    for arrow_table in arrow_tables:
        sort_keys = [(row["symbol"], row["ts"]) for row in arrow_table.to_pylist()]
        assert (arrow_table.column_names, sort_keys) == (TICK.names, sorted(sort_keys))

    curated.ticks.append(make_dataframe(spark, [make_tick(60, 86400)]))
    assert curated.read_ticks(at(86400)).count() == 25
    upkeep.compact(curated.ticks)
    assert curated.read_ticks().count() == 49
