"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The resulting plan assigns a
position to the n-th piece of each length, and is joined back to the pieces.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.arrays import sizes_to_offsets, concat_ranges
from tickloom.llm.columns import Batches, chunk_batches, map_batches, or_empty
from tickloom.llm.packing_plan import Run, plan_bins
from tickloom.llm.tokens import ENCODING_CHUNK_BYTES, broadcast_encoder
from tickloom.session import SHUFFLE_PARTITIONS
from tickloom.sources.files import materialize

SEQUENCE_TOKENS = 2048

_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "repeats",
    "first_offset",
)
_MAX_BROADCAST_PLACEMENTS = 1_000_000


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """Split documents with :func:`cut_into_pieces`, then pack them with :func:`pack_pieces`."""
    return pack_pieces(cut_into_pieces(docs, capacity, vocabulary), capacity)


def cut_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_token_id``, and split only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only
    ``eos_token_id``. Rows are split independently, even if their ids are null or duplicated. Other
    columns are ignored, and empty input produces empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text", ENCODING_CHUNK_BYTES):
            tokens = get_encoder().encode(chunk["text"])
            token_ids = np.insert(
                tokens.values, tokens.bounds[1:], eos_token_id
            ).astype("<u4", copy=False)
            yield _build_piece_batch(
                chunk["doc_id"], token_ids, tokens.sizes() + 1, capacity
            )

    texts = docs.select("doc_id", or_empty().alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])
    return map_batches(texts, tokenize_and_split, schema.toNullable())


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    groupings: Sequence[tuple[float, int]] = ((1 / 3, 512), (1 / 4, 192)),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    For each ``(fraction, n_groups)`` in ``groupings``, pieces longer than that fraction of the
    capacity are rounded up into ``n_groups`` groups and packed using optimal configurations. The
    remaining pieces fill the gaps by best fit. The plan with the fewest sequences is applied.

    Sequences are numbered from 0 and have no gaps. Ties between pieces of equal length are broken
    by their other columns, and duplicate rows each get their own position. Existing ``sequence_id``
    and ``offset`` columns are replaced. Both are null if the length is null or outside 1 to
    ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length_counts = (
        pieces.where(F.col("length").between(1, capacity)).groupBy("length").count()
    )
    histogram = dict(length_counts.collect())
    plans = [
        plan_bins(histogram, capacity, n_groups, int(capacity * fraction))
        for fraction, n_groups in groupings
    ]
    placement_table = _build_placements(
        min(plans, key=lambda runs: sum(run.bins for run in runs))
    )
    placements = spark.createDataFrame(placement_table)
    if len(placement_table) <= _MAX_BROADCAST_PLACEMENTS:
        placements = F.broadcast(placements)

    ranked = _rank_within_length(pieces)
    relative_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (ranked["length"] == placements["length"])
        & (relative_rank >= 0)
        & (relative_rank < F.col("pieces"))
    )
    sequence_delta = F.call_function("div", relative_rank, F.col("repeats"))
    return ranked.join(placements, join_condition, "left").select(
        "row.*",
        (F.col("first_sequence") + sequence_delta).alias("sequence_id"),
        (
            F.col("first_offset")
            + relative_rank % F.col("repeats") * F.col("row.length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    byte_offsets = (sizes_to_offsets(piece_lengths) * token_ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
        }
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number the rows of each length from 0, salting to spread skewed lengths across tasks."""
    n_salts = int(pieces.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    rows = pieces.select(
        "length", F.struct("*").alias("row"), F.xxhash64("*").alias("draw")
    )
    rows = rows.withColumn("lane", F.pmod("draw", F.lit(n_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        rows.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    return (
        rows.withColumn("place", local_rank)
        .join(salt_offsets, ["length", "lane"], "left")
        .select("length", "row", (F.col("before") + F.col("place") - 1).alias("rank"))
    )


def _build_placements(runs: list[Run]) -> pa.Table:
    """Build a lookup table from each length and rank range to its sequences and starting offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, repeats in run.contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    run.bins * repeats,
                    sequence_id,
                    repeats,
                    offset,
                )
            )
            next_rank[length] += run.bins * repeats
            offset += length * repeats
        sequence_id += run.bins
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T
    return pa.table(dict(zip(_PLACEMENT_FIELDS, columns)))
