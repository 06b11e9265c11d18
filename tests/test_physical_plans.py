"""Check physical plan properties that affect job scalability."""

import inspect
import re

import pytest

from tickloom.jobs import all_jobs

_ITERATIVE_JOBS = (
    "activity_forecast",
    "comoving_symbols",
    "coordinated_symbol_groups",
    "order_flow_regimes",
    "spoof_classifier",
)
READ_ONLY_JOBS = [
    name
    for name, job in all_jobs().items()
    if "target" not in inspect.signature(job).parameters and name not in _ITERATIVE_JOBS
]


@pytest.fixture
def plan(spark, awkward_tables, capsys):
    def explain(job_name: str) -> str:
        all_jobs()[job_name](spark, awkward_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_joins_or_row_at_a_time_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_ticks", 0),
        ("audit_candle_store", 0),
        ("candles_by_event_time", 1),
        ("cancel_to_fill", 1),
        ("size_zscore", 1),
        ("fill_candle_gaps", 1),
        ("metric_tiles", 1),
        ("volume_series", 1),
        ("tick_domain_audit", 1),
        ("plunge_episodes", 3),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan(name), re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    ("name", "filters"),
    [
        ("candle_series", ["EqualTo(symbol,", "GreaterThanOrEqual(ts_bucket,"]),
        ("tick_stats", ["In(symbol,", "GreaterThanOrEqual(ts,"]),
        ("spoofing_bursts", ["In(order_type,", "GreaterThanOrEqual(size,500)"]),
    ],
)
def test_all_scans_use_predicate_pushdown_and_column_pruning(plan, name, filters):
    plan_text = plan(name)
    scans = re.findall(r"^PushedFilters: .*", plan_text, re.MULTILINE)
    assert scans
    assert all(predicate in scan for scan in scans for predicate in filters)
    assert "order_id" not in plan_text


@pytest.mark.parametrize("name", ["candle_series", "volume_series"])
def test_chart_series_scans_candles_once(plan, name):
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(name), re.MULTILINE)) == 1


def test_candles_by_arrival_uses_hash_aggregate_without_sort(plan):
    plan_text = plan("candles_by_arrival")
    assert "HashAggregate" in plan_text and "Sort" not in plan_text


@pytest.mark.parametrize("name", ["ingest_into_existing_store", "apply_late_ticks"])
def test_stored_candles_are_repartitioned_before_sorting(
    spark, awkward_tables, capsys, name
):
    all_jobs()[name](spark, awkward_tables).explain()
    after_last_shuffle = capsys.readouterr().out.partition("Exchange")[0]
    assert "partial_min_by(open" in after_last_shuffle


def test_request_time_range_is_pushed_down_to_all_tick_scans(plan):
    scans = re.findall(
        r"ticks.parquet\]\nPushedFilters: (.*)", plan("answer_stats_requests")
    )
    assert scans
    assert all(
        "GreaterThanOrEqual(ts," in s and "LessThanOrEqual(ts," in s for s in scans
    )


def test_validity_filter_does_not_reparse_json(plan):
    assert plan("decode_ticks").count("parseJson") == 1
