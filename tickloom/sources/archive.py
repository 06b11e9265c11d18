"""A tick archive stored as wire-format JSON lines, partitioned by UTC date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.functions.wire import to_wire_json
from tickloom.operators.decode import decode_messages
from tickloom.schemas import WIRE_FIELDS
from tickloom.sources.files import Location


def export_ticks(
    ticks: DataFrame, archive: Location, compression: str = "none"
) -> None:
    """Write each tick as one JSON line. The output directory must not already exist."""
    lines = ticks.select(
        to_wire_json().alias("value"), utc_date("ts").alias("tick_date")
    )
    # Rebalance to avoid writing one small file per task per date. Spark splits large partitions.
    rebalanced_df = lines.hint("rebalance", "tick_date")
    rebalanced_df.write.partitionBy("tick_date").text(
        archive.path, compression, lineSep="\n"
    )


def read_archive(archive: Location) -> DataFrame:
    """Read archived ticks using the wire schema.

    Each line is validated like a live message. A corrupt line fails the read to prevent silent
    data loss.
    """
    lines = archive.spark.read.text(archive.path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file")
    )
    error_message = F.concat_ws(
        " ", F.lit("damaged line:"), "reason", F.lit("in"), "file"
    )
    is_valid = F.assert_true(F.col("reason").isNull(), error_message).isNull()
    return decode_messages(lines).where(is_valid).select(*WIRE_FIELDS)
