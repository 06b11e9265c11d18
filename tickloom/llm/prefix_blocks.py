"""Assign texts to small blocks so that any two with similar shingle sets share a block.

Under a global shingle ordering, similar sets share one of their first few shingles (prefix
filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Shingles
are ordered by exact frequency, so boilerplate and common phrases sort last and generate no
candidate pairs. A shingle's anchor is the first text that contains it, and a text is assigned to
the block of each anchor in its prefix. Most texts have only unique shingles in their prefix and are
not assigned to any block.

Frequencies are computed in one round trip, using packed binary messages that are far cheaper to
shuffle than a row per shingle:

1. Each shard of texts (the ``home`` column) emits one posting per distinct shingle. The posting
   refers to the group of texts containing the shingle, whose members are listed in the shard's
   membership table (the message flagged ``is_roster``).
2. Each hash bucket aggregates its postings and returns the frequency and anchor of shared shingles.
3. Each shard joins these results to its membership table and computes each text's prefix.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    Lists,
    TextBuffer,
    is_run_start,
    factorize,
    concat_ranges,
    group_runs,
)
from tickloom.llm.columns import Batches, chunk_batches, map_batches
from tickloom.session import SHUFFLE_PARTITIONS

_SHARD_BYTES = 2**22
_POSTINGS_PER_BUCKET = 2**19

_SHUFFLE_MESSAGE_SCHEMA = "bucket long, home long, is_roster boolean, load binary"
_BLOCK_MEMBER_SCHEMA = "anchor long, key long, leads boolean"


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return the sorted hashes of each text's distinct shingles, after ASCII lowercasing."""
    return TextBuffer(texts, lower=True).words().shingles(width, keep_short=True).sets()


def build_prefix_blocks(
    texts: DataFrame, threshold: Fraction, width: int, shingles: int
) -> DataFrame:
    """Return a row per block ``anchor`` and member ``key``, given ``text`` and its hash ``key``.

    For any two similar sets, the smaller has ``leads`` set in a block they share, so pairs where
    neither has it can be skipped. ``shingles`` is the estimated total shingle count of all texts.
    """
    n_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_buckets = max(shingles // _POSTINGS_PER_BUCKET, 2 * n_partitions)

    def emit_postings(batches: Batches) -> Batches:
        for shard in chunk_batches(batches, "text", _SHARD_BYTES):
            yield from _build_postings(
                shard.filter(is_run_start(shard["key"].to_numpy())), width, n_buckets
            )

    def assign_blocks(messages: pa.Table) -> pa.Table:
        return _assign_block_members(messages, threshold)

    # Sorting keeps shards deterministic across task retries and makes duplicates adjacent.
    sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
    return (
        map_batches(
            sorted_texts.withColumn("number", F.monotonically_increasing_id()),
            emit_postings,
            _SHUFFLE_MESSAGE_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_postings, _SHUFFLE_MESSAGE_SCHEMA)
        .groupBy("home")
        .applyInArrow(assign_blocks, _BLOCK_MEMBER_SCHEMA)
        .groupBy("anchor", "key")
        .agg(F.some("leads").alias("leads"))
    )


def _build_postings(texts: pa.RecordBatch, width: int, n_buckets: int) -> Batches:
    """Yield a shard's ``(token, text count, first text, group id)`` postings and membership table.

    The table has ``(group id, key, set size)`` per member. Each text also forms a singleton group.
    """
    shard_id = texts["number"][0].as_py()
    keys = texts["key"].to_numpy()
    sets = Lists.joined(
        [shingle_sets(chunk["text"], width) for chunk in chunk_batches([texts], "text")]
    )
    order = np.argsort(sets.values)
    shingles = group_runs(sets.values[order])
    texts_by_shingle = Lists(sets.owners()[order], shingles.bounds)
    hashes = shingles.values[shingles.bounds[:-1]]
    counts = texts_by_shingle.sizes()

    first_text = texts_by_shingle.reduce(np.minimum, texts_by_shingle.values)
    shared = np.flatnonzero(counts > 1)
    group_ids = first_text.copy()
    group_ids[shared] = len(keys) + np.arange(len(shared))
    # The high 32 bits pick the bucket and the low 32 are the token. Collisions only inflate frequencies.
    bucket_ids = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    fields = np.stack(
        [hashes, counts, first_text, group_ids], dtype=np.uint32, casting="unsafe"
    )
    bucket_ids, payloads = _serialize_payloads(bucket_ids, fields)
    yield _build_shuffle_messages(payloads, bucket_ids, shard_id)

    singletons = np.arange(len(keys))
    members = np.append(
        singletons,
        texts_by_shingle.values[
            concat_ranges(texts_by_shingle.bounds[shared], counts[shared])
        ],
    )
    group_ids = np.append(singletons, np.repeat(group_ids[shared], counts[shared]))
    membership = np.stack([group_ids, keys[members], sets.sizes()[members]])
    yield _build_shuffle_messages(
        [membership.tobytes()], keys[0] % n_buckets, shard_id, is_roster=True
    )


def _aggregate_postings(bucket: pa.Table) -> pa.Table:
    """Return ``(group id, frequency, anchor)`` per shared-shingle posting; forward membership tables."""
    is_membership = bucket["is_roster"].to_numpy()
    postings = bucket.filter(~is_membership)
    (tokens, counts, first_text, group_ids), lengths = _deserialize_payloads(
        postings, 4, np.uint32
    )
    shingle_ids = factorize(tokens)
    frequencies = np.bincount(shingle_ids, counts).astype(np.int64)
    shared = np.flatnonzero(frequencies[shingle_ids] > 1)
    shingle_ids = shingle_ids[shared]
    shard_ids = np.repeat(postings["home"].to_numpy(), lengths)[shared]
    anchors = np.full(len(frequencies), np.iinfo(np.int64).max)
    np.minimum.at(anchors, shingle_ids, shard_ids + first_text[shared])
    fields = np.stack(
        [group_ids[shared], frequencies[shingle_ids], anchors[shingle_ids]]
    )
    shard_ids, payloads = _serialize_payloads(shard_ids, fields)
    responses = pa.table(_build_shuffle_messages(payloads, 0, shard_ids))
    return pa.concat_tables(
        [responses, bucket.filter(is_membership).cast(responses.schema)]
    )


def _assign_block_members(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the block assignments for one shard's texts."""
    is_membership = messages["is_roster"].to_numpy()
    (member_group_ids, keys, sizes), _ = _deserialize_payloads(
        messages.filter(is_membership), 3, np.int64
    )
    (group_ids, frequencies, anchors), _ = _deserialize_payloads(
        messages.filter(~is_membership), 3, np.int64
    )
    groups = group_runs(member_group_ids)
    counts = groups.sizes()[group_ids]
    member_indices = concat_ranges(groups.bounds[group_ids], counts)
    frequencies = np.repeat(frequencies, counts)
    anchors = np.repeat(anchors, counts)

    order = np.lexsort((anchors, -frequencies, keys[member_indices]))
    keys, sizes, anchors = (
        keys[member_indices[order]],
        sizes[member_indices[order]],
        anchors[order],
    )
    # Upper bound on the overlap with another text, if this is their rarest shared shingle.
    max_overlap = group_runs(keys).places() + 1
    in_prefix, in_index_prefix = (
        max_overlap * min_ratio.denominator >= sizes * min_ratio.numerator
        for min_ratio in (threshold, 2 * threshold / (1 + threshold))
    )
    members = pa.table(
        {"anchor": anchors, "key": keys, "leads": in_index_prefix}
    ).filter(in_prefix)
    return members.group_by(members.column_names, use_threads=False).aggregate([])


def _serialize_payloads(
    shuffle_keys: np.ndarray, fields: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return the key and serialised ``fields`` columns for each run of equal ``shuffle_keys``."""
    starts = np.flatnonzero(is_run_start(shuffle_keys))
    return shuffle_keys[starts], [
        part.tobytes() for part in np.split(fields, starts, axis=1)[1:]
    ]


def _deserialize_payloads(
    messages: pa.Table, n_fields: int, dtype: type
) -> tuple[np.ndarray, list[int]]:
    """Return the concatenated fields of all messages and the number of entries in each message."""
    parts = [
        np.frombuffer(payload, dtype).reshape(n_fields, -1)
        for payload in messages["load"].to_pylist()
    ]
    return np.hstack([np.empty((n_fields, 0), dtype), *parts]), [
        part.shape[1] for part in parts
    ]


def _build_shuffle_messages(
    payloads: list[bytes],
    bucket: np.ndarray | int,
    shard_id: np.ndarray | int,
    is_roster: bool = False,
) -> pa.RecordBatch:
    headers = {"bucket": bucket, "home": shard_id, "is_roster": is_roster}
    columns = {name: np.full(len(payloads), value) for name, value in headers.items()}
    return pa.record_batch(columns | {"load": pa.array(payloads, pa.binary())})
