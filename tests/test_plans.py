"""Check that block-partitioned operations match a single window over each key."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tickloom.functions.times import MICROS_PER_SECOND, period_index
from tickloom.jobs import all_jobs, sql
from tickloom.plans import rows as row_helpers
from tickloom.plans import trailing
from tickloom.plans.blocks import MIN_RANGES, with_even_blocks
from tickloom.plans.components import smallest_connected
from tickloom.plans.median import middle_values
from tickloom.plans.running import with_last_non_null, with_lag, with_running_aggregates
from tickloom.plans.sliding import SlidingBlocks
from tickloom.schemas import LONG, build_schema

ROWS = awkward.ticks(random.Random(11), 1500)
SORT_COLUMNS = ["ts", "id"]


@pytest.fixture(scope="module")
def ticks(spark):
    return make_dataframe(spark, ROWS).withColumn("at", F.unix_micros("ts"))


@pytest.mark.parametrize("keys", [["symbol"], []])
def test_running_values_span_block_boundaries(ticks, keys):
    block, size = period_index("ts", 7), F.col("size")
    sparse_price = F.when(size == 300, F.col("price"))
    result = with_running_aggregates(
        ticks, keys, SORT_COLUMNS, block, sums={"a": size}, maxima={"b": sparse_price}
    )
    result = with_lag(result, keys, SORT_COLUMNS, block, c=sparse_price)
    result = with_last_non_null(result, keys, SORT_COLUMNS, block, d=sparse_price)
    window = Window.partitionBy(*keys).orderBy(*SORT_COLUMNS)
    window_exprs = {
        "a": F.sum(size),
        "b": F.max(sparse_price),
        "c": F.lag(sparse_price),
        "d": F.last(sparse_price, True),
    }
    expected = ticks.withColumns(
        {name: column.over(window) for name, column in window_exprs.items()}
    )
    assert collect_sorted_tuples(result, "id", *window_exprs) == collect_sorted_tuples(
        expected, "id", *window_exprs
    )


def test_sliding_windows_span_block_boundaries(ticks):
    lookback_us = 30 * MICROS_PER_SECOND
    lookahead_us = 5 * MICROS_PER_SECOND
    blocks = SlidingBlocks(
        ["symbol"], "at", 20 * MICROS_PER_SECOND, lookback_us, lookahead_us
    )
    columns = {
        "a": blocks.sum("size", -lookback_us, lookahead_us),
        "b": blocks.trailing_max(F.col("price")),
    }
    result = blocks.apply(ticks, columns)
    window = Window.partitionBy("symbol").orderBy("at")
    expected = ticks.select(
        "id",
        F.sum("size").over(window.rangeBetween(-lookback_us, lookahead_us)).alias("a"),
        F.max("price").over(window.rangeBetween(-lookback_us, 0)).alias("b"),
    )
    assert collect_sorted_tuples(result, "id", "a", "b") == collect_sorted_tuples(
        expected
    )


def test_even_blocks_are_ordered_and_balanced_despite_timestamp_skew(ticks):
    ticks_with_blocks = with_even_blocks(ticks, "block", F.col("at"), F.col("id"))
    blocks = [
        block
        for _, _, block in collect_sorted_tuples(ticks_with_blocks, "at", "id", "block")
    ]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < 2 * len(ROWS) / MIN_RANGES


@pytest.mark.parametrize(
    ("name", "listed_keys"),
    [("cancel_to_fill", 10), ("size_zscore", 10), ("spoofing_alerts", 0)],
)
def test_scores_for_skewed_blocks_match_sql(
    spark, awkward_tables, monkeypatch, name, listed_keys
):
    monkeypatch.setattr(trailing, "MAX_CROWD", 50)
    monkeypatch.setattr(trailing, "MAX_LISTED_KEYS", listed_keys)
    result = all_jobs()[name](spark, awkward_tables)
    assert_matches_sql(result, awkward_tables, sql.load_sql(name))


def test_reconcile_outbox_matches_sql_without_broadcast(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_KEYS", 3)
    result = all_jobs()["reconcile_outbox"](spark, awkward_tables)
    assert_matches_sql(result, awkward_tables, sql.load_sql("reconcile_outbox"))


def test_middle_values_match_low_and_high_medians(ticks):
    sizes_by_batch = {}
    for row in ROWS:
        sizes_by_batch.setdefault(row["batch_id"], []).append(row["size"])
    assert collect_sorted_tuples(middle_values(ticks, ["batch_id"], "size")) == [
        (batch_id, statistics.median_low(values), statistics.median_high(values))
        for batch_id, values in sorted(sizes_by_batch.items())
    ]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = list(range(400))
    random.Random(5).shuffle(nodes)
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (star[0], leaf) for leaf in star
    ]
    edges += zip(ring, ring[1:] + ring[:1], strict=True)
    graph = make_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=LONG, b=LONG)
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_tuples(smallest_connected(graph)) == sorted(expected)
