"""Limits the number of messages per batch for sources that Spark reads only as whole files."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div
from tickloom.plans.running import with_global_index
from tickloom.sources.files import Location, OwnPath


class _BatchSplit(NamedTuple):
    """A split of ``batch`` into ``polls`` polls of up to ``size`` messages, from ``first_poll``."""

    batch: int
    first_poll: int
    polls: int
    size: int
    per_commit: int


class PollSplitter:
    """Splits micro-batches into consecutively numbered polls of at most ``max_messages`` messages.

    Up to ``polls_per_commit`` pending polls are committed together to drain a backlog faster.
    Each split is checkpointed in ``folder`` before its polls are yielded, so a batch retried after
    a crash is split the same way, even if the settings have changed since.
    """

    def __init__(
        self, folder: Location, max_messages: int | None, polls_per_commit: int = 1
    ):
        if polls_per_commit < 1 or (max_messages is not None and max_messages < 1):
            raise ValueError(
                "the batch cap and the batches per commit must be at least 1"
            )
        self.folder = folder
        self.cap = max_messages
        self.per_commit = polls_per_commit
        self._own_record: OwnPath | None = None

    def of(self, messages: DataFrame, batch_id: int) -> Iterator[tuple[DataFrame, int]]:
        """Yield each commit's messages and its last poll number, in ``seq`` order.

        Nulls in the ``batch_id`` column are filled with the message's poll number.
        """
        split = self._cut(messages, batch_id)
        if split.polls == 1:
            yield messages.fillna({"batch_id": split.first_poll}), split.first_poll
            return
        poll_index = floor_div(F.col("position"), split.size)
        indexed = (
            with_global_index(messages, "seq", "position")
            .withColumn(
                "batch_id", F.coalesce("batch_id", split.first_poll + poll_index)
            )
            .withColumn("commit", floor_div(poll_index, split.per_commit))
        )
        # Stage the backlog once, partitioned by commit, so each commit reads only its partition.
        staging_dir = self.folder.new_folder("waiting")
        reader = messages.sparkSession.read.schema(messages.schema)
        try:
            indexed.write.partitionBy("commit").parquet(staging_dir.path)
            for commit, poll_offset in enumerate(
                range(0, split.polls, split.per_commit)
            ):
                last_poll = (
                    split.first_poll
                    + min(poll_offset + split.per_commit, split.polls)
                    - 1
                )
                yield reader.parquet((staging_dir / f"commit={commit}").path), last_poll
        finally:
            staging_dir.remove()

    def _cut(self, messages: DataFrame, batch_id: int) -> _BatchSplit:
        first_poll = batch_id
        if filename := self.folder.last_name("*.cut"):
            last_split = _BatchSplit(
                *map(int, (self.folder / filename).read_text().split())
            )
            if last_split.batch == batch_id:
                return last_split
            first_poll += (
                last_split.first_poll + last_split.polls - last_split.batch - 1
            )
        num_polls = max(-(-messages.count() // self.cap), 1) if self.cap else 1
        split = _BatchSplit(
            batch_id, first_poll, num_polls, self.cap or 0, self.per_commit
        )
        split_file = (self.folder / f"{batch_id:012d}.cut").create_text(
            " ".join(map(str, split))
        )
        if self._own_record:
            self._own_record.remove()
        self._own_record = split_file
        return split
