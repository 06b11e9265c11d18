"""Tick deduplication for a queue with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.decode import validate_ticks
from tickloom.plans.rows import prefilter_by_keys
from tickloom.schemas import WIRE_FIELDS, WIRE_TICK
from tickloom.sources.files import Location
from tickloom.sources.store import REJECT_LAYOUT
from tickloom.sources.table import Layout, LoadId
from tickloom.streaming.consumer import decode_for_batches
from tickloom.streaming.service import Service


class FirstDeliveries(Service):
    """Appends the first occurrence of each distinct tick to the output table.

    Duplicates share a timestamp, so the output table serves as the deduplication state: each batch
    is anti-joined against the time partitions it overlaps, regardless of their age.
    """

    name = "first_deliveries"
    rereads_batch = True

    def __init__(self, root: Location):
        super().__init__(root)
        self.rejects = self.table("rejects", REJECT_LAYOUT)
        self.passed = self.table(
            "first_deliveries", Layout(WIRE_TICK, "ts", sort_by=["ts"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_for_batches(stream)

    def write(self, batch: DataFrame, load_id: LoadId) -> None:
        ticks, rejects = validate_ticks(batch)
        self.rejects.append(rejects, load_id)
        new_ticks = ticks.select(*WIRE_FIELDS).distinct()
        if not self.passed.is_empty():
            seen = self.passed.read_around(ticks)
            seen = prefilter_by_keys(
                seen, F.unix_micros("ts"), ticks.select(F.unix_micros("ts"))
            )
            new_ticks = new_ticks.join(seen, list(WIRE_FIELDS), "left_anti")
        self.passed.append(new_ticks, load_id)

    def result(self) -> DataFrame:
        return self.passed.read()
