"""Versioned Parquet tables with atomic appends and merges.

Plain Parquet has no upsert, and overwriting a folder can lose rows if the job fails midway. Each
write therefore goes to a new folder and is committed through a small version file that lists the
table's folders. Readers never see a partial write. The version file also records each writer's
last load, which makes loads idempotent.

Tables updated by small batches use a :class:`MergeSpec` for merge-on-read. Each batch only appends
its own rows, and rows with the same key are aggregated on read or during compaction.

A table supports one writer at a time and any number of readers.
"""

import json
import logging
import time
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import HOUR, MICROS_PER_SECOND, floor_div, period_index
from tickloom.plans.rows import cached, conform_to_schema, count_and_checksum
from tickloom.schemas import BYTES, DOUBLE, TIME
from tickloom.sources.files import Location, OwnPath

log = logging.getLogger(__name__)

PERIOD = "_period"
APPENDS_PER_PACK = 100

_FOLDER_PREFIX = f"{PERIOD}="
# Spark's placeholder for a null partition value in a folder name.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_APPENDED = "appended"
_PERIODS_PER_TASK = 12
# Minimum number of tasks per period. Spark adds more for large periods.
_TASKS_PER_PERIOD = 4
# Maximum number of time ranges pushed down to a scan. Above this, they are merged into one.
_MAX_RANGES = 32

Folders = dict[int, list[str]]
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class LoadId(NamedTuple):
    """The idempotency key of a write. Each writer numbers its loads in increasing order."""

    writer: str
    number: int = 0

    @classmethod
    def of(
        cls, kind: str, df: DataFrame, totals: tuple[int, int] | None = None
    ) -> Self:
        """Build a content-based ID for a one-off load, so identical rows get the same ID.

        Pass the :func:`count_and_checksum` values as ``totals`` to avoid scanning ``df``.
        """
        count, checksum = totals or df.agg(*count_and_checksum(df)).first()
        return cls(f"{kind}-{count}-{int(checksum or 0) % 2**64:016x}")


class MergeSpec(NamedTuple):
    """Rules for merging rows with the same key: one SQL aggregate per non-key column.

    The aggregates must remain correct when reapplied to their own results. Merged rows are
    filtered by the SQL predicate ``keep``.
    """

    aggregates: Mapping[str, str]
    keep: str = "true"

    @classmethod
    def summing(cls, *counters: str) -> Self:
        return cls({name: f"sum({name})" for name in counters})

    def __call__(self, df: DataFrame) -> DataFrame:
        agg_exprs = [F.expr(expr).alias(name) for name, expr in self.aggregates.items()]
        return (
            df.groupBy(*self._key(df))
            .agg(*agg_exprs)
            .where(self.keep)
            .select(*df.columns)
        )

    def merged(self, df: DataFrame) -> DataFrame:
        """Merge a union of partial results, each of which has unique keys.

        Map-side aggregation saves little on such rows and can make a task sort an entire split of
        compressed files, so the rows are repartitioned by key first.
        """
        key_cols = self._key(df)
        return self(df.repartition(*key_cols) if key_cols else df)

    def _key(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.aggregates]


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order within files.

    Rows are partitioned into periods of ``split_every`` seconds, or units for an integer column.
    """

    schema: StructType
    split_on: str | None = None
    split_every: int = HOUR
    sort_by: Sequence[str] = ()
    fold: MergeSpec | None = None

    def period(self) -> Column:
        if self.split_on is None:
            return F.lit(0)
        if self.schema[self.split_on].dataType == TIME:
            return period_index(self.split_on, self.split_every)
        return floor_div(F.col(self.split_on), self.split_every)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by period and salt, so tasks don't each write a small file to every period."""
        if self.split_on is None:
            return df
        # Doubles and sketches can differ on task retry, so they must not affect partitioning.
        hash_cols = [
            field.name for field in self.schema if field.dataType not in (DOUBLE, BYTES)
        ]
        salt = F.pmod(F.hash(*hash_cols), F.lit(_TASKS_PER_PERIOD))
        rebalance_cols = {PERIOD: self.period(), "_lane": salt}
        return df.withColumns(rebalance_cols).hint("rebalance", *rebalance_cols)

    def describe(self) -> dict:
        return {
            "schema": self.schema.simpleString(),
            "split_on": self.split_on,
            "split_every": self.split_every,
            "sort_by": list(self.sort_by),
            **({"fold": list(self.fold)} if self.fold else {}),
        }


class Version(NamedTuple):
    """The contents of a version file."""

    number: int
    layout: dict
    folders: Folders
    loads: dict[str, int]

    def names(self, periods: Collection[int] | None = None) -> list[str]:
        """Return the folder names for ``periods``, or for the whole table by default."""
        periods = self.folders if periods is None else periods
        return [name for period in periods for name in self.folders.get(period, [])]


class Table:
    """A versioned table in the folder ``root``, created if it does not exist.

    Files that this instance wrote and later superseded are deleted after ``retention_sec``, so
    they do not accumulate in a long-running job. Files from earlier runs are never deleted.
    """

    def __init__(self, root: Location, layout: Layout, retention_sec: float = HOUR):
        self.root = root
        self.layout = layout
        self._retention_sec = retention_sec
        self._written: dict[str, OwnPath] = {}
        self._superseded: deque[tuple[float, OwnPath]] = deque()
        self._version = _latest_version(root)
        if self._version is None:
            self._record(Version(0, layout.describe(), {}, {}))
        elif self._version.layout != layout.describe():
            raise ValueError(
                f"{root.path} holds a different table: {self._version.layout}"
            )

    @staticmethod
    def exists(root: Location) -> bool:
        return _latest_version(root) is not None

    @classmethod
    def open(cls, root: Location) -> Self:
        """Open an existing table using its stored layout."""
        version = _latest_version(root)
        if version is None:
            raise FileNotFoundError(f"no table in {root.path}")
        schema = StructType.fromDDL(version.layout["schema"])
        merge_spec = (
            MergeSpec(*version.layout["fold"]) if "fold" in version.layout else None
        )
        return cls(
            root, Layout(**{**version.layout, "schema": schema, "fold": merge_spec})
        )

    def version(self) -> Version:
        self._version = _latest_version(self.root, self._version)
        return self._version

    def is_empty(self) -> bool:
        return not self.version().folders

    def has(self, load: LoadId | None) -> bool:
        """Return whether ``load`` has already been committed."""
        return (
            load is not None
            and self.version().loads.get(load.writer, -1) >= load.number
        )

    def skips(self, load: LoadId | None) -> bool:
        """Like :meth:`has`, but log a warning for a duplicate load that the caller will skip."""
        if is_duplicate := self.has(load):
            log.warning(
                "%s already has load %d of %s", self.root.path, load.number, load.writer
            )
        return is_duplicate

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the latest version, scanning only ``periods`` if given."""
        version = self.version()
        periods = set(version.folders if periods is None else periods)
        unmerged_periods = {
            period for period in periods if len(version.names([period])) > 1
        }
        if not (self.layout.fold and unmerged_periods):
            return self.read_folders(version.names(periods))
        merged_df = self.read_folders(version.names(periods - unmerged_periods))
        return merged_df.union(self.read_folded(version.names(unmerged_periods)))

    def read_since(self, start: datetime) -> DataFrame:
        """Read the rows at or after ``start``, pruning earlier partitions."""
        first_period = start.timestamp() // self.layout.split_every
        periods = [
            period for period in self.version().folders if period >= first_period
        ]
        return self.read(periods).where(F.col(self.layout.split_on) >= F.lit(start))

    def read_around(self, df: DataFrame, reach_sec: int = 0) -> DataFrame:
        """Read a superset of the stored rows within ``reach_sec`` of any row in ``df``, pushing
        down one time range predicate per period."""
        micros = F.unix_micros(self.layout.split_on)
        margin = reach_sec * MICROS_PER_SECOND
        bounds = (
            df.groupBy(self.layout.period()).agg(F.min(micros), F.max(micros)).collect()
        )
        spans = sorted((lower - margin, upper + margin) for _, lower, upper in bounds)
        width = self.layout.split_every * MICROS_PER_SECOND
        periods = {
            p
            for lower, upper in spans
            for p in range(lower // width, upper // width + 1)
        }
        if len(spans) > _MAX_RANGES:
            spans = [(spans[0][0], spans[-1][1])]
        ts = F.col(self.layout.split_on)
        predicates = [
            ts.between(*[F.timestamp_micros(F.lit(bound)) for bound in span])
            for span in spans
        ]
        return self.read(periods).where(reduce(or_, predicates, F.lit(False)))

    def read_folded(self, names: Collection[str]) -> DataFrame:
        """Read the given folders, merging rows by key if the table has a merge spec."""
        df = self.read_folders(names)
        return self.layout.fold.merged(df) if self.layout.fold else df

    def read_folders(self, names: Collection[str]) -> DataFrame:
        """Read the given folders, whether committed or only staged."""
        paths = [(self.root / name).path for name in names]
        if paths:
            return self.root.spark.read.schema(self.layout.schema).parquet(*paths)
        columns = [
            F.lit(None).cast(f.dataType).alias(f.name) for f in self.layout.schema
        ]
        return self.root.spark.range(1).limit(0).select(*columns)

    def count_by_period(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per period, using this table's partitioning."""
        return dict(df.groupBy(self.layout.period().alias(PERIOD)).count().collect())

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append ``df`` without a shuffle, periodically compacting the accumulated appends.

        If the table has a merge spec, the keys in ``df`` must be unique.
        """
        if self.skips(load):
            return
        staged = self.stage(df, _APPENDED)
        folders = self.commit(staged, load=load).folders
        for period in staged:
            uncompacted = [
                name for name in folders[period] if name.startswith(_APPENDED)
            ]
            if len(uncompacted) >= APPENDS_PER_PACK:
                self.commit(
                    self.stage(self.read_folded(uncompacted), "packed"), uncompacted
                )

    def append_first(self, df: DataFrame, kind: str) -> None:
        """Rebalance and append a one-off load of type ``kind`` to a table with no prior loads.

        It can't be a duplicate, so its ID is computed during the write to avoid an extra scan.
        """
        observation = Observation()
        observed_df = self.layout.gathered(df).observe(
            observation, *count_and_checksum(df)
        )
        if staged := self.stage(observed_df, _APPENDED):
            totals = observation.get
            self.commit(
                staged, load=LoadId.of(kind, df, (totals["count"], totals["checksum"]))
            )

    def replace(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        periods: Collection[int] | None = None,
    ) -> None:
        """Overwrite ``periods``, or the whole table by default, with ``df``."""
        if self.skips(load):
            return
        if periods is None or len(periods) > _PERIODS_PER_TASK:
            df = self.layout.gathered(df)
        self.commit(self.stage(df), self.version().names(periods), load)

    def merge(
        self, df: DataFrame, merge_fn: Combine, load: LoadId | None = None
    ) -> int:
        """Overwrite the periods affected by ``df`` with ``merge_fn(existing_df, df)``.

        Returns the number of incoming rows merged.
        """
        if self.skips(load):
            return 0
        with cached(df):
            period_counts = self.count_by_period(df)
            if period_counts:
                self.replace(
                    merge_fn(self.read(period_counts), df), load, period_counts
                )
        return sum(period_counts.values())

    def stage(self, df: DataFrame, label: str = "written") -> dict[int, str]:
        """Write ``df`` to one folder per period, invisible to readers until :meth:`commit`."""
        folder = self.root.new_folder(label)
        (
            conform_to_schema(df, self.layout.schema)
            .withColumn(PERIOD, self.layout.period())
            .sortWithinPartitions(PERIOD, *self.layout.sort_by)
            .write.partitionBy(PERIOD)
            .parquet(folder.path)
        )
        staged = {
            int(entry.removeprefix(_FOLDER_PREFIX)): f"{folder.name}/{entry}"
            for entry in folder.names(f"{_FOLDER_PREFIX}*")
        }
        if staged:
            self._written[folder.name] = folder
            self._written |= {
                name: folder / name.partition("/")[2] for name in staged.values()
            }
        else:
            folder.remove()
        return staged

    def stage_apart(
        self, df: DataFrame, reason: str, reject_table: Self
    ) -> dict[Self, dict[int, str]]:
        """Stage rows with a null ``reason`` column in this table and the rest in ``reject_table``.

        ``df`` has the columns of ``reject_table`` and is evaluated once; only rejected rows are
        read back. Returns the staged folders of both tables.
        """
        folder = self.root.new_folder("written")
        valid_partition = f"{reason}={_NULL_FOLDER}"
        (
            conform_to_schema(df, reject_table.layout.schema)
            .withColumn(PERIOD, self.layout.period())
            .sortWithinPartitions(reason, PERIOD, *self.layout.sort_by)
            .write.partitionBy(reason, PERIOD)
            .parquet(folder.path)
        )
        written_df = self.root.spark.read.schema(reject_table.layout.schema).parquet(
            folder.path
        )
        staged_rejects = reject_table.stage(
            reject_table.layout.gathered(written_df.where(F.col(reason).isNotNull()))
        )
        for entry in set(folder.names(f"{reason}=*")) - {valid_partition}:
            (folder / entry).remove()
        staged = {
            int(
                entry.removeprefix(_FOLDER_PREFIX)
            ): f"{folder.name}/{valid_partition}/{entry}"
            for entry in (folder / valid_partition).names(f"{_FOLDER_PREFIX}*")
        }
        if staged:
            self._written[folder.name] = folder
            self._written |= {
                name: folder / name.partition("/")[2] for name in staged.values()
            }
        else:
            folder.remove()
        return {self: staged, reject_table: staged_rejects}

    def commit(
        self,
        staged: dict[int, str],
        removed: Collection[str] = (),
        load: LoadId | None = None,
    ) -> Version:
        """Atomically add the ``staged`` folders to the table and drop the ``removed`` folders."""
        current_version, removed = self.version(), set(removed)
        if not staged and not removed:
            return current_version
        folders = {}
        for period in current_version.folders.keys() | staged.keys():
            names = [
                name for name in current_version.names([period]) if name not in removed
            ]
            if period in staged:
                names.append(staged[period])
            if names:
                folders[period] = names
        loads = (
            {**current_version.loads, load.writer: load.number}
            if load
            else current_version.loads
        )
        new_version = Version(
            current_version.number + 1, current_version.layout, folders, loads
        )
        self._record(new_version)
        unreferenced = set(map(_parent_write_folder, removed)) - set(
            map(_parent_write_folder, new_version.names())
        )
        self._expire({*removed, *unreferenced, _version_file(current_version.number)})
        return new_version

    def _record(self, version: Version) -> None:
        name = _version_file(version.number)
        self._written[name] = (self.root / name).create_text(
            json.dumps(version._asdict())
        )
        self._version = version

    def _expire(self, superseded: set[str]) -> None:
        now = time.monotonic()
        owned_paths = [
            self._written.pop(name) for name in superseded if name in self._written
        ]
        self._superseded.extend(
            (now + self._retention_sec, path) for path in owned_paths
        )
        while self._superseded and self._superseded[0][0] <= now:
            self._superseded.popleft()[1].remove()


def publish(df: DataFrame, root: Location, **layout) -> DataFrame:
    """Overwrite the result table at ``root`` with ``df`` and return the written rows."""
    table = Table(root, Layout(df.schema, **layout))
    table.replace(df)
    return table.read()


def upsert_by(*key: str) -> Combine:
    """Return a merge function that upserts: incoming rows replace stored rows with the same key."""
    return lambda existing_df, df: existing_df.join(
        df, list(key), "left_anti"
    ).unionByName(df)


def _parent_write_folder(folder: str) -> str:
    """Return the top-level write folder that contains a partition folder."""
    return folder.partition("/")[0]


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _latest_version(
    root: Location, cached_version: Version | None = None
) -> Version | None:
    folder = root / "_versions"
    name = folder.last_name("*.json")
    if name is None:
        return None
    if cached_version and _version_file(cached_version.number).endswith(name):
        return cached_version
    version = Version(**json.loads((folder / name).read_text()))
    return version._replace(
        folders={int(p): names for p, names in version.folders.items()}
    )
