"""Store maintenance: compaction, repair and backfill. Run these while no consumer is writing."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.candles import (
    Order,
    build_candles,
    candle_key,
    drop_merge_columns,
)
from tickloom.operators.filters import exclude_cancels
from tickloom.operators.outbox import with_stored_matches
from tickloom.operators.quality import rebuild_deduplicated_candles
from tickloom.plans.running import with_global_index
from tickloom.schemas import CANDLE_KEY, MERGEABLE_CANDLE, TICK
from tickloom.sources.files import estimate_file_count, materialize
from tickloom.sources.store import FolderStore
from tickloom.sources.table import Table, upsert_by

log = logging.getLogger(__name__)

# Restored ticks get ids above any queue offset, so a consumer can keep using the store.
FIRST_RESTORED_ID = 2**62

_COMPACTED = "compacted"


class CompactionResult(NamedTuple):
    """Period and file counts from one run of :func:`compact`."""

    periods: int
    files_before: int
    files_after: int


def compact(table: Table, periods_per_step: int = 30) -> CompactionResult:
    """Compact every period with new appends into a few range-partitioned, sorted files.

    Each step commits only after its row counts are validated. The old files stay readable
    throughout, and the next run resumes where an interrupted one stopped.
    """
    version = table.version()
    pending = sorted(
        p
        for p, names in version.folders.items()
        if not names[-1].startswith(_COMPACTED)
    )
    files_before = files_after = 0
    for start in range(0, len(pending), periods_per_step):
        folders = version.names(pending[start : start + periods_per_step])
        source_df = table.read_folded(folders)
        size_bytes = sum((table.root / name).size() for name in folders)
        num_files = estimate_file_count(table.root.spark, size_bytes)
        partitioned_df = source_df.repartitionByRange(
            num_files, table.layout.period(), *table.layout.sort_by
        )
        staged = table.stage(partitioned_df, _COMPACTED)
        compacted_df = table.read_folders(staged.values())
        if table.count_by_period(compacted_df) != table.count_by_period(source_df):
            raise RuntimeError(
                f"compacting {table.root.path} changed row counts; nothing replaced"
            )
        table.commit(staged, folders)
        files_before += len(source_df.inputFiles())
        files_after += len(compacted_df.inputFiles())
    log.info(
        "compacted %d periods from %d files to %d",
        len(pending),
        files_before,
        files_after,
    )
    return CompactionResult(len(pending), files_before, files_after)


def repair_candles(candles: Table, ticks: DataFrame) -> DataFrame:
    """Replace candles that still count redelivered ticks, and return the repaired candles."""
    stored_df = candles.read().select(
        *CANDLE_KEY, F.col("tick_count").alias("stored_count")
    )
    repaired_df = materialize(
        rebuild_deduplicated_candles(ticks).join(stored_df, list(CANDLE_KEY))
        # Any other count means the candle is already repaired or includes orders not in the ticks.
        .where(
            F.col("stored_count") == F.col("tick_count") + F.col("removed_ticks")
        ).drop("stored_count"),
        "repaired",
    )
    candles.merge(repaired_df.select(*MERGEABLE_CANDLE.names), upsert_by(*CANDLE_KEY))
    return repaired_df.drop("open_key", "close_key")


def backfill(store: FolderStore, records: DataFrame) -> DataFrame:
    """Insert valid outbox ``records`` missing from the store and rebuild the affected candles.

    Returns those candles with a ``restored_ticks`` count. Candles are written before ticks: if the
    job fails between the writes, the records are still missing and the next run reprocesses them.
    """
    ticks = store.read_ticks()
    missing_df = materialize(
        with_stored_matches(records, ticks).where(F.col("copies") == 0), "lost"
    )
    restored_df = materialize(_as_new_ticks(missing_df, ticks), "restored")
    restored_counts = exclude_cancels(restored_df).groupBy(*candle_key()).count()
    affected_ticks = (
        ticks.unionByName(restored_df)
        .withColumn("ts_bucket", candle_key()[0])
        .join(restored_counts, list(CANDLE_KEY), "left_semi")
    )
    rebuilt_df = materialize(build_candles(affected_ticks, Order.EVENT_TIME), "rebuilt")
    store.candles.merge(rebuilt_df, upsert_by(*CANDLE_KEY))
    store.ticks.append(restored_df)
    result_df = drop_merge_columns(rebuilt_df).join(restored_counts, list(CANDLE_KEY))
    return result_df.withColumnRenamed("count", "restored_ticks")


def _as_new_ticks(records: DataFrame, ticks: DataFrame) -> DataFrame:
    """Convert records to one new tick batch, with ids in record order above all stored ids."""
    max_id, max_batch_id = ticks.agg(F.max("id"), F.max("batch_id")).first()
    return (
        with_global_index(records, "record_id", "id")
        .withColumn("id", F.col("id") + max((max_id or 0) + 1, FIRST_RESTORED_ID))
        .withColumn("batch_id", F.lit((max_batch_id or 0) + 1).cast("long"))
        .select(*TICK.names)
    )
