"""Array representations of texts, words and shingles for vectorized work on an Arrow batch."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_runs(values: np.ndarray) -> "Lists":
    """Group consecutive equal values into lists."""
    return Lists(values, np.append(np.flatnonzero(is_run_start(values)), len(values)))


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted, non-empty array, returning each query's index and a found mask."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return a view of the little-endian 64-bit integers at each byte offset of ``raw``."""
    return np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))


class Lists(NamedTuple):
    """A ragged array with one list per text: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, parts: list["Lists"]) -> "Lists":
        """Concatenate ragged arrays in order."""
        sizes = np.concatenate([part.sizes() for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def places(self) -> np.ndarray:
        """Return the position of each value within its list."""
        return concat_ranges(0, self.sizes())

    def heads(self, sizes: np.ndarray) -> "Lists":
        """Return the first ``sizes[i]`` values of each list."""
        return Lists(
            self.values[concat_ranges(self.bounds[:-1], sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Lists":
        return Lists(self.values[mask], sizes_to_offsets(self.total(mask)))

    def reduce(
        self, ufunc: np.ufunc, operands: np.ndarray, fill_value=0, dtype=None
    ) -> np.ndarray:
        """Reduce ``operands``, which are aligned with the values, to one number per list."""
        non_empty = self.sizes() > 0
        result = np.full(len(non_empty), fill_value, dtype or operands.dtype)
        result[non_empty] = ufunc.reduceat(
            operands, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def total(self, operands: np.ndarray) -> np.ndarray:
        """Sum integer ``operands`` per list, or count the true values if they are boolean."""
        return self.reduce(np.add, operands, dtype=np.int64)

    def sets(self) -> "Lists":
        """Sort and deduplicate each list."""
        values = self.values.copy()
        offsets = self.bounds.tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.bounds[:-1][self.sizes() > 0]] = True
        return Lists(values, self.bounds).where(is_first)

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each hash within its list."""
        codes = factorize(
            self.values + self.owners().astype(np.uint64) * _GOLDEN_RATIO_64
        )
        return np.bincount(codes)[codes]

    def shingles(self, width: int, keep_short: bool = False) -> "Lists":
        """Hash each shingle of ``width`` consecutive hashes in a list, preserving order."""
        sums = self.window_sums(width, keep_short, _GOLDEN_RATIO_64)
        return Lists(mix64(sums.values), sums.bounds)

    def window_sums(
        self, width: int, keep_short: bool = False, base: int = 1
    ) -> "Lists":
        """Evaluate each sliding window of ``width`` values in a list as a polynomial in ``base``.

        With ``keep_short``, a non-empty list shorter than ``width`` yields one zero-padded window.
        """
        sizes = self.sizes()
        window_counts = np.maximum(sizes - width + 1, (sizes > 0) & keep_short)
        padded_offsets = self.bounds + np.arange(len(self.bounds)) * width
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], sizes)] = self.values
        sums = padded[:-width].copy()
        for step in range(1, width):
            sums *= base
            sums += padded[step : step - width]
        return Lists(sums, padded_offsets).heads(window_counts)


class TextBuffer:
    """The UTF-8 bytes of several texts in one buffer, each followed by a newline."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        parts = texts.cast(pa.large_binary()).to_pylist()
        raw = b"\n".join([*parts, b"\n" * 7])
        self.raw = raw.lower() if lower else raw
        self.bounds = sizes_to_offsets([len(part) + 1 for part in parts])

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), np.uint8, self.bounds[-1])

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a :func:`byte_class`."""
        positions = np.flatnonzero(self.translated(class_table).view(bool))
        return np.diff(np.searchsorted(positions, self.bounds))

    def runs(self, class_table: bytes = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of bytes in a :func:`byte_class`."""
        edges = np.flatnonzero(
            np.diff(self.translated(class_table).view(bool), prepend=False)
        )
        return edges[::2].copy(), edges[1::2].copy()

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> Lists:
        """Compute a 64-bit hash of each run, grouped by text."""
        uint64_view = sliding_uint64_view(self.raw)
        lengths = ends - starts
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_runs = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_runs] - 1) // 8
        run_ids = np.repeat(long_runs, n_extra_chunks)
        offsets = concat_ranges(1, n_extra_chunks) * 8
        chunks = (
            uint64_view[starts[run_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[run_ids] - offsets, 8)]
        )
        chunks = mix64(chunks + offsets.view(np.uint64) * _GOLDEN_RATIO_64)
        hashes[long_runs] += np.add.reduceat(
            chunks, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return Lists(mix64(hashes), np.searchsorted(starts, self.bounds))

    def words(self, class_table: bytes = NOT_SPACE) -> Lists:
        """Return the word hashes of each text."""
        return self.hashes(*self.runs(class_table))
