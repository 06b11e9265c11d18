"""A store backed by tick and candle tables that executors read and write over JDBC.

The driver issues only DDL, load tracking and the final ``MERGE``. Everything is standard SQL.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.candles import Order
from tickloom.plans.rows import cached, conform_to_schema
from tickloom.schemas import CANDLE, TICK
from tickloom.session import runs_in_one_process
from tickloom.sources.store import CANDLES, TICKS
from tickloom.sources.table import LoadId

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tickloom.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"

_MAX_WRITE_ATTEMPTS = 3
_ROWS_PER_REQUEST = "5000"

_INCOMING = "incoming_candles"
_LOADS = "applied_loads"

# Some databases ignore trailing spaces when comparing strings, so the length is part of the key.
_CANDLE_KEY = ("ts_bucket", "symbol", "symbol_length")
_CANDLE_COLUMNS = {
    "ts_bucket": "{time}",
    "symbol": "{text}",
    "symbol_length": "INTEGER",
    **dict.fromkeys(("open", "high", "low", "close"), "DECIMAL(12,4)"),
    **dict.fromkeys(("volume", "tick_count"), "BIGINT"),
}
_TICK_COLUMNS = {
    "id": "BIGINT",
    "ts": "{time}",
    "symbol": "{text}",
    "side": "{text}",
    "price": "DECIMAL(12,4)",
    "size": "INTEGER",
    "order_type": "{text}",
    "order_id": "{text}",
    "batch_id": "BIGINT",
}
_TABLES = {
    TICKS: (_TICK_COLUMNS, ("id",)),
    CANDLES: (_CANDLE_COLUMNS, _CANDLE_KEY),
    _INCOMING: (_CANDLE_COLUMNS, _CANDLE_KEY),
    _LOADS: ({"writer": "VARCHAR(200)", "number": "BIGINT"}, ("writer",)),
}
_DERBY_TYPES = {"time": "TIMESTAMP", "text": "VARCHAR(32672)"}
_DEFAULT_TYPES = {"time": "TIMESTAMP WITH TIME ZONE", "text": "TEXT"}

# Stop embedded Derby from writing a log file to the working directory, and tune it for bulk loads.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "16000",
    "derby.storage.checkpointInterval": "128000000",
    "derby.storage.logSwitchInterval": "128000000",
}

_MERGE_SQL = f"""
    MERGE INTO {CANDLES} kept USING {_INCOMING} sent
    ON {" AND ".join(f'kept."{name}" = sent."{name}"' for name in _CANDLE_KEY)}
    WHEN MATCHED THEN UPDATE SET
        "high" = CASE WHEN sent."high" > kept."high" THEN sent."high" ELSE kept."high" END,
        "low" = CASE WHEN sent."low" < kept."low" THEN sent."low" ELSE kept."low" END,
        "close" = sent."close",
        "volume" = kept."volume" + sent."volume",
        "tick_count" = kept."tick_count" + sent."tick_count"
    WHEN NOT MATCHED THEN INSERT VALUES ({", ".join(f'sent."{n}"' for n in _CANDLE_COLUMNS)})
"""


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties and concurrent connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> "Database":
        """Create an instance for ``url`` with the session's credentials and connection limit."""
        credentials = {
            key: spark.conf.get(SETTINGS_PREFIX + key, None)
            for key in ("user", "password")
        }
        max_connections = spark.conf.get(
            f"{SETTINGS_PREFIX}connections", str(cls.connections)
        )
        return cls(
            spark,
            url,
            {k: v for k, v in credentials.items() if v is not None},
            int(max_connections),
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def read(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table, in parallel over ranges of ``partition_col`` if given."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url,
            dbtable=table,
            fetchsize=_ROWS_PER_REQUEST,
            # Derby ignores trailing spaces when comparing strings, so filters must run in Spark.
            pushDownPredicate=not self.is_derby,
            **self.properties,
        )
        if partition_col:
            bound_queries = [
                f'(SELECT {agg}("{partition_col}") FROM {table})'
                for agg in ("MIN", "MAX")
            ]
            bounds = self.read(
                f"(VALUES ({', '.join(bound_queries)})) bounds (low, high)"
            )
            lower_bound, upper_bound = bounds.select(
                [F.col(c).cast("string") for c in bounds.columns]
            ).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_col,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load()

    def insert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Idempotently insert the rows whose key is not already in the table.

        A task can be lost after committing, or a whole load can be replayed. In both cases the
        primary key rejects the duplicates, and the write is retried with only the missing rows.
        """
        pending_df = df
        for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
            writer = pending_df.write.options(
                batchsize=_ROWS_PER_REQUEST, numPartitions=self.connections
            )
            try:
                return writer.jdbc(self.url, table, "append", dict(self.properties))
            except Py4JJavaError:
                if not attempts_left:
                    raise
                log.warning(
                    "writing to %s failed; sending the rows that are missing", table
                )
            min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
            existing_df = self.read(table, keys[0]).where(
                F.col(keys[0]).between(min_key, max_key)
            )
            pending_df = df.join(existing_df, list(keys), "left_anti")


class DatabaseStore:
    """A JDBC-backed store. Missing tables are created with primary keys and NOT NULL columns.

    Upserting an existing candle keeps its open and overwrites its close, so loads must be applied
    in tick order.
    """

    orders = (Order.ARRIVAL, Order.BATCH_EVENT_TIME)

    def __init__(self, database: Database):
        self.database = database
        dialect_types = _DERBY_TYPES if database.is_derby else _DEFAULT_TYPES
        with database.transaction() as connection:
            for table, (columns, primary_key) in _TABLES.items():
                if not _table_exists(connection, table):
                    definitions = [
                        f'"{name}" {sql_type} NOT NULL'
                        for name, sql_type in columns.items()
                    ]
                    definitions.append(
                        'PRIMARY KEY ("' + '", "'.join(primary_key) + '")'
                    )
                    _execute_statement(
                        connection,
                        f"CREATE TABLE {table} ({', '.join(definitions)})".format(
                            **dialect_types
                        ),
                    )
                    if table == TICKS and not database.is_derby:
                        _execute_statement(
                            connection,
                            f'CREATE INDEX recent_ticks ON {TICKS} ("ts", "symbol")',
                        )

    def append_ticks(self, ticks: DataFrame, load_id: LoadId) -> None:
        # Deduplicate on all columns, so a different tick with an existing id fails the load.
        self.database.insert(conform_to_schema(ticks, TICK), TICKS, TICK.names)

    def import_candles(self, candles: DataFrame) -> None:
        """Insert candles from earlier runs, skipping keys that already exist."""
        self.database.insert(_with_candle_key(candles), CANDLES, _CANDLE_KEY)

    def upsert_candles(self, candles: DataFrame, load_id: LoadId) -> int:
        last_applied = self.last_load(load_id.writer)
        if last_applied is not None and last_applied >= load_id.number:
            log.warning(
                "%s already has load %d of %s", CANDLES, load_id.number, load_id.writer
            )
            return 0
        with cached(candles):
            row_count = candles.count()
            if not row_count:
                return 0
            with self.database.transaction() as connection:
                _execute_statement(connection, f"TRUNCATE TABLE {_INCOMING}")
            self.database.insert(_with_candle_key(candles), _INCOMING, _CANDLE_KEY)
        with self.database.transaction() as connection:
            _execute_statement(connection, _MERGE_SQL)
            _execute_statement(
                connection, f'DELETE FROM {_LOADS} WHERE "writer" = ?', load_id.writer
            )
            _execute_statement(
                connection, f"INSERT INTO {_LOADS} VALUES (?, ?)", *load_id
            )
        return row_count

    def last_load(self, writer: str) -> int | None:
        with self.database.transaction() as connection:
            query = f'SELECT "number" FROM {_LOADS} WHERE "writer" = ?'
            result_set = _execute_statement(connection, query, writer).getResultSet()
            return result_set.getLong(1) if result_set.next() else None

    def read_ticks(self, since: datetime | None = None) -> DataFrame:
        return _filter_since(self.database.read(TICKS, "id"), TICK, "ts", since)

    def read_candles(self, since: datetime | None = None) -> DataFrame:
        return _filter_since(
            self.database.read(CANDLES, "ts_bucket"), CANDLE, "ts_bucket", since
        )


@contextmanager
def configured_database(
    spark: SparkSession, url: str | None = None
) -> Iterator[Database]:
    """Yield the database at ``url`` or the configured URL, or else a temporary embedded one.

    The embedded database runs in the driver JVM, so executors can only reach it in local mode.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        yield Database.at(spark, url)
        return
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    jvm = spark._jvm
    for name, value in _EMBEDDED_SETTINGS.items():
        jvm.System.getProperties().putIfAbsent(name, value)
    url = f"jdbc:derby:memory:tickloom{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop by raising an error.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _with_candle_key(candles: DataFrame) -> DataFrame:
    keyed_df = conform_to_schema(candles, CANDLE).withColumn(
        "symbol_length", F.length("symbol")
    )
    return keyed_df.sortWithinPartitions(*_CANDLE_KEY)


def _filter_since(
    df: DataFrame, schema, time_col: str, since: datetime | None
) -> DataFrame:
    df = df.where(F.col(time_col) >= F.lit(since)) if since else df
    return conform_to_schema(df, schema)


def _execute_statement(connection, sql: str, *parameters):
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(parameters, start=1):
        statement.setObject(index, value)
    statement.execute()
    return statement


def _table_exists(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    table_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    return metadata.getTables(None, connection.getSchema(), table_name, None).next()
