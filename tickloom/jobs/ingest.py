"""Jobs that ingest messages from the queue into the store."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.defaults import BATCH_CAP
from tickloom.operators import decode
from tickloom.operators.candles import Order, candle_key
from tickloom.operators.feed_health import batch_report
from tickloom.schemas import CANDLE_KEY, WIRE_FIELDS
from tickloom.sources.datasets import scan_table, table_location
from tickloom.sources.feed import REPLAY_BATCHES, read_tick_stream, replay
from tickloom.sources.files import resolve_target_folder
from tickloom.sources.store import CANDLES, TICKS, FolderStore
from tickloom.sources.table import LoadId, publish
from tickloom.streaming.consumer import Consumer, PollMetrics
from tickloom.streaming.redelivery import FirstDeliveries


def ingest_feed(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
    order: Order = Order.BATCH_EVENT_TIME,
) -> DataFrame:
    """Run the consumer over the recorded messages and return the resulting candle table.

    By default a later poll keeps a candle's open and replaces its close.
    """
    consumer = Consumer(resolve_target_folder(spark, target, "store"), order)
    consumer.catch_up(replay(spark, source, "tick_messages", consumer.root, batches))
    return consumer.store.read_candles()


def ingest_feed_arrival_order(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Run the consumer with each candle's open and close determined only by arrival order."""
    return ingest_feed(
        spark, source, target=target, batches=batches, order=Order.ARRIVAL
    )


def ingest_into_existing_store(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Import candles from earlier runs, then run the consumer to upsert into that table."""
    store = FolderStore(resolve_target_folder(spark, target, "store"))
    store.import_candles(scan_table(spark, source, "stored_candles"))
    return ingest_feed(spark, source, target=store.root.path, batches=batches)


def resume_ingest_after_stop(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Test recovery by failing and restarting the consumer after a tick write and a candle write.

    Returns each second's stored tick count joined to its candle. Both are read from the final
    tables to expose any lost or duplicated batch.
    """
    root = resolve_target_folder(spark, target, "store")
    feed = replay(spark, source, "tick_messages", root, batches)
    pending_failures = [TICKS, CANDLES]

    def inject_failure(table: str, load_id: LoadId) -> None:
        """Fail once per table, skipping the first of several batches to leave progress to resume."""
        if table in pending_failures and (load_id.number > 0 or batches == 1):
            pending_failures.remove(table)
            raise InterruptedError(
                f"drill: stopping after the {table} of batch {load_id.number}"
            )

    while True:
        pending_before = len(pending_failures)
        consumer = Consumer(root, after_write=inject_failure)
        try:
            consumer.catch_up(feed)
            break
        except StreamingQueryException:
            if len(pending_failures) == pending_before:
                raise

    grouped_ticks = consumer.store.read_ticks().groupBy(*candle_key())
    tick_counts = grouped_ticks.agg(F.count("*").alias("stored_ticks"))
    return tick_counts.join(consumer.store.read_candles(), list(CANDLE_KEY), "left")


def drain_waiting_queue(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batch_cap: int = BATCH_CAP,
    batches_per_commit: int = 100_000,
) -> DataFrame:
    """Drain a backlog in size-limited batches and report per-batch metrics from the store.

    Batches follow queue order, regardless of file layout or recorded poll boundaries.
    """
    root = resolve_target_folder(spark, target, "store")
    consumer = Consumer(
        root, batch_cap=batch_cap, batches_per_commit=batches_per_commit
    )
    backlog = read_tick_stream(
        spark, table_location(spark, source, "tick_messages").path
    )
    consumer.catch_up(backlog.withColumn("batch_id", F.lit(None).cast("long")))
    report = batch_report(consumer.store.read_ticks(), consumer.rejects.read())
    return report.select((F.col("batch_id") + 1).alias("batch_no"), "*").drop(
        "batch_id"
    )


def decode_ticks(spark: SparkSession, source: str) -> DataFrame:
    """Decode valid messages into typed ticks, using their queue position as the id."""
    ticks = decode.decode_ticks(scan_table(spark, source, "tick_messages"))
    return ticks.select("id", *WIRE_FIELDS)


def quarantine_bad_messages(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write invalid messages to a quarantine table and return their rejection reasons."""
    decoded = decode.decode_messages(scan_table(spark, source, "tick_messages"))
    _, rejects = decode.validate_ticks(decoded)
    quarantined = publish(
        rejects, resolve_target_folder(spark, target, "quarantine") / "quarantine"
    )
    return quarantined.select("seq", F.octet_length("value").alias("n_bytes"), "reason")


def message_field_census(spark: SparkSession, source: str) -> DataFrame:
    """Profile message keys, their JSON types and when they first appeared, to detect schema drift."""
    return decode.profile_json_fields(scan_table(spark, source, "tick_messages"))


def batch_metrics(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return the consumer's message, reject and candle counts for each poll."""
    service = PollMetrics(resolve_target_folder(spark, target, "metrics"))
    service.catch_up(replay(spark, source, "tick_messages", service.root, batches))
    return service.result()


def stream_drop_redelivered(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Deduplicate ticks in the message stream, regardless of how far apart duplicates arrive."""
    service = FirstDeliveries(resolve_target_folder(spark, target, "deliveries"))
    service.catch_up(replay(spark, source, "tick_messages", service.root, batches))
    return service.result()
