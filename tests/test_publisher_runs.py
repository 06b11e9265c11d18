"""Compare publisher counter runs with a Python reference and check task scaling."""

import random
from itertools import pairwise

from tests.builders import at, make_dataframe, make_tick, collect_sorted_tuples
from tickloom.operators.feed_health import publisher_runs
from tickloom.plans import rows as row_plans


def counted(tick_id: int, seconds: int, counter: int) -> dict:
    return make_tick(tick_id, seconds) | {"order_id": f"O{counter:010d}"}


def reference_runs(rows: list[dict]):
    events = sorted((row["ts"], int(row["order_id"][1:])) for row in rows)
    restart_indices = [
        n
        for n, (prev, curr) in enumerate(pairwise(events), start=1)
        if 2 * curr[1] < prev[1]
    ]
    for run_number, (start, end) in enumerate(
        pairwise([0, *restart_indices, len(events)]), start=1
    ):
        timestamps, counters = zip(*events[start:end], strict=True)
        low = min(counters)
        high = max(counters)
        total = end - start
        distinct = len(set(counters))
        counts = total, high - low + 1 - distinct, total - distinct
        yield "AAA", run_number, timestamps[0], timestamps[-1], low, high, *counts


def test_detects_restarts_and_duplicates_within_and_across_blocks(spark):
    rng, counter, rows = random.Random(8), 0, []
    for tick_id in range(3000):
        counter = max(0, counter + rng.randint(-40, 45))
        if rng.random() < 0.02:
            counter = rng.choice([0, 63, 64, 5000, 9_000_000_000])
        rows.append(counted(tick_id, tick_id // 3, counter))
    rows += [counted(3000 + n, 500, 127) for n in range(1000)]
    assert collect_sorted_tuples(publisher_runs(make_dataframe(spark, rows))) == list(
        reference_runs(rows)
    )


def test_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(row_plans, "ROWS_PER_TASK", 10)
    rows = [counted(n, n, n + 1) for n in range(500)]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "runs")
    try:
        runs = collect_sorted_tuples(publisher_runs(make_dataframe(spark, rows)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert runs == [("AAA", 1, at(0), at(499), 1, 500, 500, 0, 0)]

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("runs"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 50
