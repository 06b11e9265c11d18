"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import Lists, sizes_to_offsets, byte_class, concat_ranges
from tickloom.llm.columns import make_text_udf

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Each chunk requires a full scan of the word cache, so chunks are larger than elsewhere.
ENCODING_CHUNK_BYTES = 2**22

_MAX_CACHE_BYTES = 2**24
_WORDS_PER_CALL = 2**10

_PUNCTUATION = ".,;:!?#$%&*"
_LETTER = byte_class(rb"[A-Za-z]")
_MARK = byte_class(f"[{_PUNCTUATION}]".encode())
_PUNCTUATED_WORDS = " ".join(f"b{mark}a" for mark in _PUNCTUATION)
_SPACING_PROBE = f"Two,  3\tfour's\n\nfive .\r\n\x0b\x0c Über 六 {_PUNCTUATED_WORDS}"


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer drops whitespace and splits letters from punctuation, encoding word by word
    matches encoding the full text. Each distinct word is then tokenized once and cached, which is
    many times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = Lists(np.empty(0, np.uint32), np.zeros(1, np.int64))
        probe = pa.array([_SPACING_PROBE])
        full_text_ids = self._encode_whole(probe)
        per_word_ids = self._encode_by_word(probe)
        self._by_word = np.array_equal(full_text_ids.values, per_word_ids.values)

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> Lists:
        words, offsets = _split(texts)
        dict_encoded = words.dictionary_encode()
        cache_idx = self._remember(dict_encoded.dictionary)
        word_idx = dict_encoded.indices.to_numpy()
        starts = self._ids.bounds[cache_idx]
        sizes = (self._ids.bounds[cache_idx + 1] - starts)[word_idx]
        return Lists(
            self._ids.values[concat_ranges(starts[word_idx], sizes)],
            sizes_to_offsets(sizes)[offsets],
        )

    def _encode_whole(self, texts: pa.Array) -> Lists:
        encode = self._tokenizer.encode
        ids = [
            np.uint32(encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]
        return Lists(np.concatenate(ids), sizes_to_offsets(list(map(len, ids))))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return np.array(encoded.ids, np.uint32), sizes

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            num_retained = len(self._words) // 2
            self._words, offsets = (
                self._words[:num_retained],
                self._ids.bounds[: num_retained + 1],
            )
            self._ids = Lists(self._ids.values[: offsets[-1]], offsets)
        input_idx = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[input_idx] = np.arange(len(input_idx))
        miss_idx = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        new_words = words.take(miss_idx)
        chunks = [(self._ids.values, self._ids.sizes())]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            chunks.append(
                self._encode_words(
                    new_words[start : start + _WORDS_PER_CALL].to_pylist()
                )
            )
        ids, sizes = map(np.concatenate, zip(*chunks))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = Lists(ids, sizes_to_offsets(sizes))
        return cache_idx[:-1]


def broadcast_encoder(
    spark: SparkSession, vocabulary_path: str | None
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return an encoder getter. Only the driver needs the file."""
    definition = Path(vocabulary_path or default_vocabulary()).read_text(
        encoding="utf-8"
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which also preserves the word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def token_count(
    spark: SparkSession, text: Column, vocabulary_path: str | None = None
) -> Column:
    """Return the number of tokens in each text, or 0 for null."""
    get_encoder = broadcast_encoder(spark, vocabulary_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().encode(texts).sizes())

    return make_text_udf(count_tokens, "long", ENCODING_CHUNK_BYTES)(text)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at whitespace and letter-to-punctuation boundaries; return words and per-text offsets."""
    split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    _, offsets, data = split_texts.values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(split_texts.values) + 1)
    raw = data[: offsets[-1]].to_pybytes()
    is_letter, is_punctuation = (
        np.frombuffer(raw.translate(table), bool) for table in (_LETTER, _MARK)
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    return words, np.searchsorted(word_offsets, offsets[split_texts.offsets.to_numpy()])
