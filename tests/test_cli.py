"""Tests for CLI argument parsing and end-to-end runs from the outbox to the dashboard."""

import pytest

from tests.builders import at, records, collect_sorted_tuples
from tickloom.cli import build_parser, main
from tickloom.jobs import sql
from tickloom.operators.candles import Order, candles_by_arrival
from tickloom.sources.database import configured_database
from tickloom.sources.datasets import open_store, read_table


def parse_command_line(line: str):
    return build_parser().parse_args(line.split())


def test_options_are_derived_from_job_parameters():
    assert parse_command_line("backtest_crossover in --lengths 2,8 3,9").lengths == [
        (2, 8),
        (3, 9),
    ]
    assert parse_command_line("tick_stats in --as-of 2024-03-05T00:04").as_of == at(240)
    assert parse_command_line("tick_stats in --as-of now").as_of > at(240)
    assert parse_command_line("spoofing_alerts in --min-zscore 2.5").min_zscore == 2.5
    assert parse_command_line("ingest_feed in --order arrival").order is Order.ARRIVAL
    consumer_args = parse_command_line("consume in --target out")
    assert (
        consumer_args.batch_cap,
        consumer_args.interval_sec,
        consumer_args.once,
    ) == (1000, 2.0, False)


@pytest.mark.parametrize(
    "line", ["consume in", "watch in --target out --service x", "nothing in"]
)
def test_rejects_invalid_commands(line):
    with pytest.raises(SystemExit):
        parse_command_line(line)


@pytest.mark.parametrize("in_database", [False, True])
def test_outbox_to_dashboard_end_to_end(spark, awkward_tables, root, in_database):
    feed_path = (root / "feed").path
    target_dir = root.path
    output_path = (root / "result").path
    main(["publish_tick_feed", awkward_tables, "--target", target_dir])
    with configured_database(spark) as database:
        store_location = database.url if in_database else target_dir
        database_args = ["--database", store_location] if in_database else []
        main(
            [
                "consume",
                feed_path,
                "--target",
                target_dir,
                "--order",
                "arrival",
                "--once",
                *database_args,
            ]
        )
        view_args = [
            "--symbol",
            "QVORNX",
            "--as-of",
            "2024-03-05T00:10",
            "--lookback-min",
            "30",
        ]
        main(
            [
                "dashboard_snapshot",
                store_location,
                "--target",
                target_dir,
                "--output",
                output_path,
                *view_args,
            ]
        )

        store = open_store(spark, store_location)
        ticks_df = store.read_ticks()
        candles_df = store.read_candles()
        assert ticks_df.count() == spark.read.parquet(feed_path).count()
        assert collect_sorted_tuples(candles_df) == collect_sorted_tuples(
            candles_by_arrival(ticks_df)
        )

    (overview,) = records(spark.read.parquet(output_path))
    (tiles,) = records(read_table(spark, f"{target_dir}/metric_tiles"))
    volumes = records(read_table(spark, f"{target_dir}/volume_series"))
    assert tiles["ticks_text"] == str(overview["total_ticks"])
    assert [point["point_no"] for point in volumes] == list(
        range(1, overview["candles"] + 1)
    )
    assert sum(point["volume"] for point in volumes) == overview["volume"]


def test_watch_populates_price_board_from_message_feed(spark, awkward_tables, root):
    main(["publish_tick_feed", awkward_tables, "--target", root.path])
    feed_path = (root / "feed").path
    main(
        [
            "watch",
            feed_path,
            "--target",
            root.path,
            "--service",
            "price_board",
            "--once",
        ]
    )
    assert not read_table(spark, f"{root.path}/price_board").isEmpty()
