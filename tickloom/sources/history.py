"""Cleaned tick history for backtests, with an audit trail of every rejected tick."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, utc_date
from tickloom.operators.candles import Order, build_candles, candle_key, roll_up
from tickloom.operators.quality import (
    MAX_SORTED_TICKS_PER_MINUTE,
    REMOVAL_STAGES,
    TickSummary,
    with_removal_stage,
)
from tickloom.schemas import CANDLE, CANDLE_KEY, LONG, TEXT, TICK, TIME, build_schema
from tickloom.sources.files import Location, materialize
from tickloom.sources.store import FolderStore
from tickloom.sources.table import Layout, LoadId, Table

log = logging.getLogger(__name__)

_KEPT = "kept_ticks"
_OUTCOMES = (*REMOVAL_STAGES, _KEPT)
_AUDIT_SCHEMA = build_schema(
    ts_bucket=TIME, symbol=TEXT, **dict.fromkeys(_OUTCOMES, LONG), curated_from=TEXT
)


class CuratedHistory(FolderStore):
    """A store of cleaned ticks and candles that any job can use as its source."""

    def __init__(self, root: Location):
        super().__init__(root)
        self.rejects = Table(
            root / "rejected_ticks", Layout(build_schema(TICK, stage=TEXT), "ts", DAY)
        )
        self.daily_bars = Table(root / "daily_bars", Layout(CANDLE))
        self._account = Table(root / "daily_account", Layout(_AUDIT_SCHEMA))

    def rebuild(self, raw_df: DataFrame, max_deviation_pct: int) -> None:
        """Rebuild all tables from the ticks in ``raw_df``, unless they are already up to date."""
        stats = TickSummary.of(raw_df)
        fingerprint = LoadId.of(
            f"within-{max_deviation_pct}", raw_df, (stats.ticks, stats.checksum)
        ).writer
        if (
            not self._account.read()
            .where(F.col("curated_from") == fingerprint)
            .isEmpty()
        ):
            log.warning("%s is already curated from these ticks", self.root.path)
            return
        # Clear the audit table first and write it last, so an interrupted rebuild runs again.
        self._account.commit({}, self._account.version().names())
        classified_df = with_removal_stage(
            raw_df, max_deviation_pct, MAX_SORTED_TICKS_PER_MINUTE, stats
        )
        audit_df = self._split(classified_df, stats.ticks)
        self.candles.replace(build_candles(self.read_ticks(), Order.EVENT_TIME))
        bars = roll_up(self.read_candles(), [DAY])
        self.daily_bars.replace(bars.withColumnRenamed("bar_start", "ts_bucket"))
        self._account.replace(audit_df.withColumn("curated_from", F.lit(fingerprint)))

    def summary(self) -> DataFrame:
        """Return tick counts by outcome and the daily bar of valid ticks, per date and symbol."""
        daily_df = self._account.read().join(
            self.daily_bars.read(), list(CANDLE_KEY), "left"
        )
        ohlcv = ("open", "high", "low", "close", "volume")
        return daily_df.select(
            utc_date("ts_bucket").alias("tick_date"), "symbol", *_OUTCOMES, *ohlcv
        )

    def _split(self, classified_df: DataFrame, expected_count: int) -> DataFrame:
        """Overwrite the tick and reject tables only if the staged rows total ``expected_count``.

        Returns the audit counts used for this check, computed from the written files.
        """
        staged = self.ticks.stage_apart(
            self.ticks.layout.gathered(classified_df), "stage", self.rejects
        )
        valid_df, rejected_df = (
            table.read_folders(paths.values()) for table, paths in staged.items()
        )
        audit_df = materialize(self._counted(valid_df, rejected_df), "account")
        written_count = audit_df.agg(F.sum(sum(map(F.col, _OUTCOMES)))).first()[0] or 0
        if written_count != expected_count:
            raise RuntimeError(
                f"{written_count} ticks were written of {expected_count}; nothing replaced"
            )
        for table, folders in staged.items():
            table.commit(folders, table.version().names())
        return audit_df

    @staticmethod
    def _counted(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
        combined_df = valid_df.withColumn("stage", F.lit(_KEPT)).union(rejected_df)
        counts = [
            F.count_if(F.col("stage") == outcome).alias(outcome)
            for outcome in _OUTCOMES
        ]
        return combined_df.groupBy(*candle_key(DAY)).agg(*counts)
