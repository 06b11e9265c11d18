"""Read and write message feeds, and replay stored tables as streams."""

import hashlib
import math
import time

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import floor_div
from tickloom.plans.rows import conform_to_schema
from tickloom.plans.running import with_global_index
from tickloom.schemas import MESSAGE
from tickloom.session import configure
from tickloom.sources.datasets import is_store, scan_table, table_location
from tickloom.sources.files import Location, estimate_file_count

KAFKA_SCHEME = "kafka://"
REPLAY_BATCHES = 3

_ARRIVAL_ORDER = {"ticks": "id", "tick_messages": "seq"}
_KAFKA_PARTITIONS = 2**16
_MAX_FILES_PER_CORE = 4
_ROWS_PER_ORDERED_FILE = 4_000_000


def read_tick_stream(
    spark: SparkSession, source: str, max_per_trigger: int | None = None
) -> DataFrame:
    """Stream messages from a feed folder or file, or from ``kafka://servers/topic``.

    ``max_per_trigger`` limits the number of files or Kafka messages in each micro-batch.
    """
    configure(spark)
    if not source.startswith(KAFKA_SCHEME):
        # Spark can only stream a single file if its path is a glob pattern.
        path = (
            f"{source[:-1]}[{source[-1]}]"
            if Location(spark, source).is_file()
            else source
        )
        return stream_folder(spark, path, MESSAGE, max_per_trigger)
    servers, topic = _servers_and_topic(source)
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    return from_kafka(reader.load(subscribe=topic, startingOffsets="earliest"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Key the topic by symbol to preserve per-symbol order."""
    return records.select(
        (F.col("offset") * _KAFKA_PARTITIONS + F.col("partition")).alias("seq"),
        F.lit(None).cast("long").alias("batch_id"),
        F.col("timestamp").alias("enqueued_at"),
        F.current_timestamp().alias("received_at"),
        "value",
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, with effectively no file age limit."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def append_to_feed(messages: DataFrame, feed: Location) -> None:
    """Append ``(seq, value)`` messages to a feed folder, skipping any ``seq`` already present."""
    if feed.exists():
        existing_df = feed.spark.read.schema(MESSAGE).parquet(feed.path)
        messages = messages.join(existing_df, "seq", "left_anti")
    timestamped_df = messages.select(
        "seq", "value", F.current_timestamp().alias("enqueued_at")
    )
    sorted_df = (
        conform_to_schema(timestamped_df, MESSAGE)
        .repartitionByRange("seq")
        .sortWithinPartitions("seq")
    )
    sorted_df.write.mode("append").parquet(feed.path)


def send_to_kafka(messages: DataFrame, url: str) -> None:
    """Send ``(symbol, value)`` messages to ``kafka://servers/topic``, at least once."""
    servers, topic = _servers_and_topic(url)
    writer = messages.select(F.col("symbol").alias("key"), "value").write.format(
        "kafka"
    )
    writer.option("kafka.bootstrap.servers", servers).save(topic=topic)


def replay(
    spark: SparkSession,
    source: str,
    name: str,
    root: Location,
    batches: int = REPLAY_BATCHES,
    in_order: bool = False,
) -> DataFrame:
    """Replay a stored tick or message table as a stream of about ``batches`` micro-batches.

    More batches are used if one would exceed the cluster's cache capacity. A table with enough
    files is streamed in place. Otherwise its rows are first staged as sequential files under
    ``root``. With ``in_order``, batches follow arrival order and are split by row count, so batch
    boundaries are independent of the table's file layout and the cluster size.
    """
    df = scan_table(spark, source, name)
    cores = spark.sparkContext.defaultParallelism
    folder, num_files = table_location(spark, source, name), len(df.inputFiles())
    staging_dir = root / f"replayed_{name}"
    order_col = _ARRIVAL_ORDER[name]
    if in_order:
        rows_per_batch = math.ceil(max(df.count(), 1) / batches)
        return _replay_in_order(df, order_col, rows_per_batch, staging_dir, source)
    in_store = name == "ticks" and is_store(spark, source)
    if in_store or num_files < max(batches, 2):
        num_files = batches * (
            cores if in_store else estimate_file_count(spark, folder.size() // batches)
        )
        folder = _write_if_absent(
            df.repartitionByRange(num_files, order_col).write, staging_dir, source
        )
        parts = sorted(folder.names("part-*"), key=lambda file: int(file.split("-")[1]))
        _set_sequential_mtimes([folder / part for part in parts])
    files_per_batch = min(math.ceil(num_files / batches), cores * _MAX_FILES_PER_CORE)
    return stream_folder(spark, folder.path, df.schema, files_per_batch)


def _replay_in_order(
    df: DataFrame,
    order_col: str,
    rows_per_batch: int,
    staging_dir: Location,
    source: str,
) -> DataFrame:
    files_per_batch = math.ceil(rows_per_batch / _ROWS_PER_ORDERED_FILE)
    file_index = floor_div(F.col("file") * files_per_batch, rows_per_batch)
    partitioned_df = (
        with_global_index(df, order_col, "file")
        .withColumn("file", file_index)
        .repartition("file")
    )
    folder = _write_if_absent(
        partitioned_df.write.partitionBy("file"), staging_dir, source
    )
    parts = [folder / f"file={n}" for n in range(len(folder.names("file=*")))]
    if not _set_sequential_mtimes([part / part.last_name("part-*") for part in parts]):
        raise OSError(
            f"an ordered replay needs to set modification times in {folder.path}"
        )
    return stream_folder(
        staging_dir.spark, (folder / "*/part-*").path, df.schema, files_per_batch
    )


def _servers_and_topic(url: str) -> list[str]:
    return url.removeprefix(KAFKA_SCHEME).split("/", 1)


def _write_if_absent(
    writer: DataFrameWriter, parent: Location, source: str
) -> Location:
    """Write the replay files unless they already exist, and return their folder.

    Reusing the files lets a restarted service skip those it has already processed.
    """
    ready_marker = parent / "ready"
    fingerprint = hashlib.sha256(source.encode()).hexdigest()
    if not ready_marker.exists():
        folder = parent.new_folder("files")
        writer.parquet(folder.path)
        ready_marker.create_text(f"{folder.name} {fingerprint}")
    folder_name, stored_fingerprint = ready_marker.read_text().split()
    if stored_fingerprint != fingerprint:
        raise ValueError(f"{parent.path} holds the replay of another source")
    return parent / folder_name


def _set_sequential_mtimes(files: list[Location]) -> bool:
    """Set increasing modification times, because a file stream reads the oldest file first."""
    now = int(time.time())
    return all(
        file.stamp((now - age) * 1000) for age, file in enumerate(reversed(files))
    )
