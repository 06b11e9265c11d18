"""Jobs for the producer side of the queue and the wire-format archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import outbox
from tickloom.operators.filters import as_utc
from tickloom.sources.archive import export_ticks, read_archive
from tickloom.sources.datasets import scan_table
from tickloom.sources.feed import append_to_feed, send_to_kafka
from tickloom.sources.files import materialize, resolve_target_folder
from tickloom.sources.table import publish


def conform_outbox_ticks(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Conform outbox records to the storage schema and write valid and invalid rows separately."""
    root = resolve_target_folder(spark, target, "outbox")
    records = materialize(
        outbox.conform_records(scan_table(spark, source, "outbox_ticks"))
    )
    valid_records, invalid_records = outbox.split_valid_records(records)
    publish(valid_records, root / "usable_records")
    publish(invalid_records, root / "unusable_records")
    return records


def publish_tick_feed(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish valid outbox records as messages to ``target/feed`` for the consumer.

    A record's id is its sequence number in the feed, and already published records are skipped.
    With a ``topic`` like ``kafka://servers/ticks``, all valid records are sent to Kafka instead.
    """
    root = resolve_target_folder(spark, target, "publisher")
    records = materialize(
        outbox.conform_records(scan_table(spark, source, "outbox_ticks"))
    )
    valid_records, invalid_records = outbox.split_valid_records(records)
    publish(invalid_records, root / "unusable_records")
    messages = outbox.format_wire_fields(valid_records).withColumn(
        "value", F.encode("body", "UTF-8")
    )
    if topic:
        send_to_kafka(messages, topic)
    else:
        append_to_feed(messages.withColumnRenamed("record_id", "seq"), root / "feed")
    return messages.select("record_id", "wire_ts", "order_id", "body")


def reconcile_outbox(spark: SparkSession, source: str) -> DataFrame:
    """Classify each sent record as lost, stored once or duplicated."""
    records = outbox.conform_records(scan_table(spark, source, "outbox_ticks"))
    valid_records, _ = outbox.split_valid_records(records)
    return outbox.reconcile_records(valid_records, scan_table(spark, source, "ticks"))


def feed_file_round_trip(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Archive the stored ticks as JSON Lines and read the archive back.

    Each run writes a new archive under ``target`` and leaves earlier archives unchanged.
    """
    archive = resolve_target_folder(spark, target, "archive").new_folder(
        f"archive-{as_utc(None):%Y%m%d}"
    )
    export_ticks(scan_table(spark, source, "ticks"), archive)
    return read_archive(archive)
