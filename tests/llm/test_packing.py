"""Tests that token ids match the reference tokenizer and sequence packing stays within its bounds."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import records, collect_sorted_tuples
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    random_prose,
    table,
    with_clashing_columns,
)
from tickloom.llm.jobs import build_packing_manifest
from tickloom.llm.packing import assemble_sequences, pack_documents, pack_pieces
from tickloom.llm.packing_plan import best_fit, linear_groups, plan_bins
from tickloom.llm.tokens import Encoder, default_vocabulary
from tickloom.schemas import LONG, build_schema


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    ".",
    "!",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "a",
    "Σ",
    "\u0301",
    "1",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids.values, ids.bounds[1:-1])]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    byte_tokenizer = Tokenizer.from_file(
        default_vocabulary().replace("word_bpe_49k", "byte_bpe_50k")
    )
    text = "Two  words.\n\n More"
    ids = Encoder(byte_tokenizer.to_str()).encode(pa.array([text]))
    assert ids.values.tolist() == reference_token_ids(byte_tokenizer, text)


def test_documents_round_trip_through_packed_sequences(spark, rng, tokenizer):
    texts = [random_prose(rng, int(rng.lognormvariate(3, 1))) for _ in range(400)]
    texts += ["a " * 127, "a " * 128]
    packed_df = pack_documents(make_documents(spark, texts), capacity=128)
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    unpacked_ids = [[] for _ in texts]
    for piece in records(packed_df.orderBy("piece")):
        ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")[piece["offset"] :]
        assert (
            piece["start"] == len(unpacked_ids[piece["doc_id"]]) == 128 * piece["piece"]
        )
        unpacked_ids[piece["doc_id"]] += ids[: piece["length"]].tolist()
    assert unpacked_ids == [
        [*reference_token_ids(tokenizer, text), 0] for text in texts
    ]
    assert (
        count_gapless_sequences(packed_df, 128)
        <= 1.01 * sum(map(len, unpacked_ids)) / 128 + 1
    )


def test_edge_case_rows_are_split_and_packed(odd_docs, tokenizer):
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    manifest_df = build_packing_manifest(odd_docs)
    assert Counter(row[:5] for row in collect_sorted_tuples(manifest_df)) == Counter(
        expected
    )
    count_gapless_sequences(manifest_df, 2048)


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [(3,)] * 3000 + [(None,), (0,), (11,)]
    packed_df = pack_pieces(
        with_clashing_columns(table(spark, build_schema(length=LONG), lengths)), 10
    )
    assert (
        collect_sorted_tuples(packed_df.where("sequence_id IS NULL"), "length")
        == lengths[-3:]
    )
    assert count_gapless_sequences(packed_df.dropna(subset="sequence_id"), 10) == 1000


def test_handles_empty_input(no_docs):
    assert build_packing_manifest(no_docs).isEmpty()


def test_linear_groups_have_equal_cardinality_and_round_sizes_up():
    groups = linear_groups({90: 1, 80: 2, 70: 1, 60: 2}, 3)
    members = {size: list(map(tuple, group)) for size, group in groups.items()}
    assert members == {90: [(90, 1), (80, 1)], 80: [(80, 1), (70, 1)], 60: [(60, 2)]}


def test_plan_is_near_optimal_on_best_fit_worst_case():
    billion = 10**9
    histogram = {
        1034: 6 * billion,
        532: 6 * billion,
        522: 6 * billion,
        492: 12 * billion,
    }
    assert sum(run.bins for run in best_fit([], histogram, 2048)) == 11 * billion
    assert (
        sum(run.bins for run in plan_bins(histogram, 2048, 5, 400)) <= 9 * billion + 4
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**6)), st.integers(1, 20))
def test_plan_assigns_every_item_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for run in plan_bins(histogram, 64, num_groups, small=16):
        assert (
            0
            <= run.free
            == 64 - sum(length * repeats for length, repeats in run.contents)
            < 64
        )
        for length, repeats in run.contents:
            assigned_counts[length] += repeats * run.bins
    assert assigned_counts == histogram
