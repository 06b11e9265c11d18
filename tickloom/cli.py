"""Command-line interface: one subcommand per job, plus three for the long-running services."""

import argparse
import inspect
import logging
import time
import types
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs import all_jobs
from tickloom.jobs.defaults import BATCH_CAP, BATCH_INTERVAL_SEC
from tickloom.operators.candles import Order
from tickloom.operators.dashboard import DEFAULT_LOOKBACK
from tickloom.operators.decode import decode_ticks
from tickloom.operators.filters import as_utc
from tickloom.session import build_session
from tickloom.sources.datasets import open_store
from tickloom.sources.feed import KAFKA_SCHEME, read_tick_stream
from tickloom.sources.files import Location
from tickloom.streaming import boards, surveillance
from tickloom.streaming.consumer import Consumer, PollMetrics
from tickloom.streaming.live_dashboard import DEFAULT_REFRESH, LiveDashboard
from tickloom.streaming.redelivery import FirstDeliveries

_MESSAGE_SERVICES = (PollMetrics, FirstDeliveries, surveillance.SpoofingAlerts)
_TICK_SERVICES = (
    boards.BoundedCandles,
    boards.PriceBoard,
    boards.CancelRatios,
    boards.ActivitySessions,
    boards.HeavySymbols,
    surveillance.PayoffTrades,
    surveillance.SizeAlerts,
)
_SERVICES = {service.name: service for service in _MESSAGE_SERVICES + _TICK_SERVICES}


def consume(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    database: str | None = None,
    order: Order = Order.BATCH_EVENT_TIME,
    batch_cap: int = BATCH_CAP,
    batches_per_commit: int = 1,
    interval_sec: float = BATCH_INTERVAL_SEC,
    once: bool = False,
) -> StreamingQuery:
    """Ingest ticks from a live feed and upsert their candles.

    The source is a feed folder or kafka://servers/topic. Checkpoints and rejects are written to the
    target folder, as are ticks and candles unless a JDBC database is given. The batch cap limits
    messages per batch regardless of input file size. More batches per commit drain a backlog
    faster. With --once, the consumer stops when it has caught up.
    """
    store = open_store(spark, database or target)
    consumer = Consumer(
        Location(spark, target), order, store, batch_cap, batches_per_commit
    )
    # Files in a folder may not be in queue order, so read all pending files in one trigger.
    max_per_trigger = (
        batch_cap * batches_per_commit if source.startswith(KAFKA_SCHEME) else None
    )
    feed = read_tick_stream(spark, source, max_per_trigger)
    return consumer.start(feed, None if once else interval_sec)


def watch(
    spark: SparkSession,
    source: str,
    *,
    service: typing.Literal[tuple(_SERVICES)],
    target: str,
    batch_cap: int = BATCH_CAP,
    interval_sec: float = BATCH_INTERVAL_SEC,
    once: bool = False,
) -> StreamingQuery:
    """Run the selected streaming service on a feed folder or kafka://servers/topic.

    The batch cap limits files per trigger for a folder, or messages per trigger for a topic.
    """
    service_cls = _SERVICES[service]
    feed = read_tick_stream(spark, source, batch_cap)
    stream = feed if service_cls in _MESSAGE_SERVICES else decode_ticks(feed)
    return service_cls(Location(spark, target)).start(
        stream, None if once else interval_sec
    )


def refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    symbol: str | None = None,
    lookback_min: int = DEFAULT_LOOKBACK,
    refresh_sec: int = DEFAULT_REFRESH,
    clock_start: datetime | None = None,
) -> StreamingQuery:
    """Periodically refresh the dashboard tables from a store folder or JDBC URL.

    Uses wall-clock time, or --clock-start plus the elapsed time if that option is given.
    """
    start_time = as_utc(clock_start)
    monotonic_start = time.monotonic()
    live_dashboard = LiveDashboard(
        open_store(spark, source), Location(spark, target), lookback_min, symbol
    )
    return live_dashboard.start(
        refresh_sec,
        lambda: start_time + timedelta(seconds=time.monotonic() - monotonic_start),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the services and all tick jobs."""
    functions = (consume, watch, refresh, *all_jobs().values())
    return build_command_parser(
        functions, "tickloom", "Market tick analytics on Spark."
    )


def build_command_parser(
    functions: Iterable[Callable], prog: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions:
        name = function.__name__
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(function=function)
        subparser.add_argument("source", help="where to read from")
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new Parquet folder; without it, print some rows"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run the parsed command, then await its streaming query or write or print its DataFrame."""
    options = vars(args)
    function = options.pop("function")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = function(build_session(), options.pop("source"), **options)
    if not isinstance(result, DataFrame):
        result.awaitTermination()
    elif output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kwargs = _argparse_kwargs(parameter.annotation)
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        return _argparse_kwargs(type_args[0])
    if origin is Sequence:
        return _argparse_kwargs(type_args[0]) | {"nargs": "+"}
    if origin is tuple:
        return {
            "type": lambda text: tuple(map(type_args[0], text.split(","))),
            "metavar": "A,B",
        }
    if origin is typing.Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    if issubclass(annotation, Enum):
        return {"type": annotation, "choices": list(annotation)}
    return (
        {"type": _moment, "metavar": "ISO_TIME|now"}
        if annotation is datetime
        else {"type": annotation}
    )


def _moment(text: str) -> datetime:
    return as_utc(None if text == "now" else datetime.fromisoformat(text))
