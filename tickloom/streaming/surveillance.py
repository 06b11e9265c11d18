"""Spoofing detection on the live feed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.stats import SampleMoments
from tickloom.functions.times import period_index
from tickloom.operators.alerts import DEFAULT_RULES, AlertRules, alerts
from tickloom.operators.decode import validate_ticks
from tickloom.operators.spoofing import trades_and_large_cancels, trades_before_cancels
from tickloom.plans.blocks import with_even_blocks
from tickloom.plans.rows import conform_to_schema, pushdown_barrier, top_n_per_key
from tickloom.plans.running import with_row_number
from tickloom.plans.sliding import SlidingBlocks
from tickloom.schemas import ALERT, DOUBLE, INT, LONG, TEXT, TIME, build_schema
from tickloom.sources.files import Location
from tickloom.sources.store import REJECT_LAYOUT
from tickloom.sources.table import MergeSpec, Layout, LoadId, Table
from tickloom.streaming.consumer import decode_for_batches
from tickloom.streaming.service import Service

_ROWS_PER_BLOCK = 16_384

_SEEN = build_schema(
    id=LONG, ts=TIME, symbol=TEXT, side=TEXT, size=INT, order_type=TEXT
)
_SEEN_LAYOUT = Layout(_SEEN, "ts", sort_by=["ts"])

# A finding is inserted with sign 1 and retracted by appending the same row with sign -1.
_RETRACTION_MERGE_SPEC = MergeSpec({"sign": "sum(sign)"}, keep="sign <> 0")


@dataclass(frozen=True)
class IncrementalDetector:
    """Maintains ``findings`` as the result of ``detect`` over all ``seen`` ticks, even late ones.

    A finding at time t may depend on its symbol's ticks from ``t - back_sec`` to ``t + ahead_sec``.
    Only the time slots that a batch can affect are recomputed, and only changed findings are
    written.
    """

    seen: Table
    findings: Table
    detect: Callable[[DataFrame], DataFrame]
    back_sec: int = 0
    ahead_sec: int = 0

    def apply(self, ticks: DataFrame, load_id: LoadId) -> None:
        self.seen.append(ticks, load_id)
        # With this slot width, a finding depends on at most one adjacent slot on each side.
        slot_sec = max(self.back_sec, self.ahead_sec)
        lookback = min(self.back_sec, 1)
        lookahead = min(self.ahead_sec, 1)
        slot = period_index("ts", slot_sec)
        batch_slots = ticks.select("symbol", slot.alias("slot")).distinct()

        def expand_slots(before: int, after: int) -> DataFrame:
            slots = F.sequence(F.col("slot") - before, F.col("slot") + after)
            return batch_slots.withColumn("slot", F.explode(slots))

        def filter_to_slots(df: DataFrame, slots: DataFrame) -> DataFrame:
            return df.withColumn("slot", slot).join(
                slots, ["symbol", "slot"], "left_semi"
            )

        def to_changelog(findings: DataFrame, sign: int) -> DataFrame:
            affected = filter_to_slots(
                findings, expand_slots(lookahead, lookback)
            ).withColumn("sign", F.lit(sign))
            return conform_to_schema(affected, self.findings.layout.schema)

        margin = lookahead + lookback
        input_ticks = filter_to_slots(
            self.seen.read_around(ticks, (margin + 1) * slot_sec),
            expand_slots(margin, margin),
        )
        old_findings = self.findings.read_around(ticks, 2 * slot_sec)
        changes = _RETRACTION_MERGE_SPEC(
            to_changelog(self.detect(input_ticks), 1).union(
                to_changelog(old_findings, -1)
            )
        )
        self.findings.append(changes, load_id)

    def result(self) -> DataFrame:
        return self.findings.read().drop("sign")


class SpoofingAlerts(Service):
    """Maintains an alerts table from raw messages. Late ticks can update or retract alerts."""

    name = "spoofing_alerts"
    rereads_batch = True

    def __init__(self, root: Location, rules: AlertRules = DEFAULT_RULES):
        super().__init__(root)
        self.rejects = self.table("rejects", REJECT_LAYOUT)
        self.revision = IncrementalDetector(
            self.table("scored_ticks", _SEEN_LAYOUT),
            self.table("alerts", _findings_layout(ALERT)),
            lambda ticks: alerts(ticks, rules),
            back_sec=rules.reach_sec,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_for_batches(stream)

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        ticks, rejects = validate_ticks(batch)
        self.rejects.append(rejects, load_id)
        self.revision.apply(ticks, load_id)

    def result(self) -> DataFrame:
        return self.revision.result()


class PayoffTrades(Service):
    """Detects MARKET orders followed by large opposite-side CANCELs, in any arrival order."""

    name = "payoff_trades"
    rereads_batch = True

    def __init__(self, root: Location, within_sec: int = 5):
        super().__init__(root)
        trade_schema = build_schema(id=LONG, ts=TIME, symbol=TEXT, side=TEXT)
        schema = build_schema(
            trade_schema, cancels=LONG, cancelled_size=LONG, first_cancel_ts=TIME
        )
        self.revision = IncrementalDetector(
            self.table("trades_and_cancels", _SEEN_LAYOUT),
            self.table("payoff_trades", _findings_layout(schema)),
            lambda ticks: trades_before_cancels(ticks, within_sec),
            ahead_sec=within_sec,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return trades_and_large_cancels(stream).select(*_SEEN.names)

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        self.revision.apply(batch, load_id)

    def result(self) -> DataFrame:
        return self.revision.result()


class SizeAlerts(Service):
    """Scores each order's size on arrival against the symbol's recent orders. Alerts are final.

    A batch fails unless its IDs exceed those already seen for the same symbol. The only state is
    each symbol's last ``baseline`` order sizes.
    """

    name = "size_alerts"
    rereads_batch = True

    def __init__(
        self,
        root: Location,
        baseline: int = 100,
        min_baseline: int = 30,
        min_zscore: float = 3.0,
    ):
        super().__init__(root)
        self.baseline = baseline
        self.min_baseline = min_baseline
        self.min_zscore = min_zscore
        order_schema = build_schema(id=LONG, symbol=TEXT, size=INT)
        alert_schema = build_schema(order_schema, baseline_ticks=INT, score=DOUBLE)
        self.latest = self.table("latest_sizes", Layout(order_schema))
        self.alerts = self.table("size_alerts", Layout(alert_schema))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.latest.layout.schema.names)

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        # State is written last, so a retried batch is either complete or sees the pre-batch sizes.
        if self.latest.skips(load_id):
            return
        new_orders = batch.withColumn("is_new", F.lit(True))
        orders = new_orders.unionByName(self.latest.read(), allowMissingColumns=True)
        _require_increasing_ids(orders)
        self.alerts.append(self._flagged(orders), load_id)
        self.latest.replace(
            top_n_per_key(orders, ["symbol"], self.baseline, F.desc("id")), load_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _flagged(self, orders: DataFrame) -> DataFrame:
        block_size = max(_ROWS_PER_BLOCK, self.baseline)
        blocks = SlidingBlocks(["symbol"], "row_no", block_size, self.baseline)
        orders = with_even_blocks(orders, "block", F.col("id"))
        orders = with_row_number(orders, ["symbol"], ["id"], F.col("block"), "row_no")
        size = F.col("size")
        moments = SampleMoments("baseline_ticks")
        sums = {
            name: blocks.sum(v, -self.baseline, -1)
            for name, v in moments.terms(size).items()
        }
        return (
            blocks.apply(orders, sums)
            .where(F.col("is_new") & (F.col("baseline_ticks") >= self.min_baseline))
            .select("*", pushdown_barrier(score=moments.zscore(size)))
            .where(moments.excess(size, F.col("score"), self.min_zscore) >= 0)
        )


def _findings_layout(schema: StructType) -> Layout:
    return Layout(
        build_schema(schema, sign=LONG),
        "ts",
        sort_by=["ts"],
        fold=_RETRACTION_MERGE_SPEC,
    )


def _require_increasing_ids(orders: DataFrame) -> None:
    is_new = F.col("is_new").isNotNull()
    min_new_id = F.min(F.when(is_new, F.col("id")))
    max_seen_id = F.max(F.when(~is_new, F.col("id")))
    id_bounds = orders.groupBy("symbol").agg(
        min_new_id.alias("arrived"), max_seen_id.alias("seen")
    )
    if late := id_bounds.where(F.col("arrived") <= F.col("seen")).first():
        raise ValueError(
            f"id {late.arrived} of {late.symbol!r} arrived after id {late.seen}"
        )
