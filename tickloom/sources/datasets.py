"""Readers that load the input tables with their declared schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.session import configure
from tickloom.sources.database import Database, DatabaseStore
from tickloom.sources.files import Location
from tickloom.sources.store import TICKS, FolderStore, Store
from tickloom.sources.table import Table

SCHEMAS = {
    "ticks": schemas.TICK,
    "tick_messages": schemas.MESSAGE,
    "stored_candles": schemas.STORED_CANDLE,
    "outbox_ticks": schemas.OUTBOX_RECORD,
    "dashboard_requests": schemas.DASHBOARD_REQUEST,
    "spoof_labels": schemas.SPOOF_LABEL,
}


def table_location(spark: SparkSession, source: str, name: str) -> Location:
    """Return the location of an input table's Parquet file or folder under ``source``."""
    return Location(spark, source) / f"{name}.parquet"


def scan_table(
    spark: SparkSession, source: str, name: str, since: datetime | None = None
) -> DataFrame:
    """Read an input table from ``source``: a folder of Parquet tables, a store, or a JDBC URL.

    ``since`` lets a store prune earlier partitions without listing their files.
    """
    configure(spark)
    if name in ("ticks", "stored_candles") and is_store(spark, source):
        store = open_store(spark, source)
        return store.read_ticks(since) if name == "ticks" else store.read_candles(since)
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_location(spark, source, name).path
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of any table written by a job or service."""
    return Table.open(Location(configure(spark), path)).read()


def open_store(spark: SparkSession, target: str) -> Store:
    """Open the store in a folder or at a JDBC URL, creating any missing tables."""
    configure(spark)
    if _is_jdbc_url(target):
        return DatabaseStore(Database.at(spark, target))
    return FolderStore(Location(spark, target))


def is_store(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a store rather than a folder of plain Parquet tables."""
    return _is_jdbc_url(source) or Table.exists(Location(spark, source) / TICKS)


def _is_jdbc_url(uri: str) -> bool:
    return uri.startswith("jdbc:")
