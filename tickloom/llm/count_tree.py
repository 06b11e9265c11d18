"""An R-tree over token count vectors, for a Jaccard similarity join within a single task.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts. The
sum of the element-wise minima of two vectors is an upper bound on the sets' intersection size, and
the upper corner of a bounding box gives such a bound for every set in the box (Zhang et al., "An
Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import Lists, factorize

_LEAF_POINTS = 32
_SIZE_SLABS, _CUTS_PER_SLAB = 4, 2
# With two tokens per bucket, the upper bound for unrelated sets is about 0.6 of their size.
_TOKENS_PER_GROUP = 2
_BITMAP_WORDS_AT_ONCE = 2**18

IndexPairs = tuple[np.ndarray, np.ndarray]


class _Node(NamedTuple):
    """An R-tree node with the bounding box upper corner and minimum set size of each entry.

    Entries are child nodes, or set indices in a leaf.
    """

    corners: np.ndarray
    least: np.ndarray
    entries: "list[_Node] | np.ndarray"


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each pair of sets has a Jaccard similarity of at least ``threshold``."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class CountTree:
    """An R-tree over the ``sets`` selected by ``set_indices``."""

    def __init__(self, sets: Lists, set_indices: np.ndarray):
        self._sizes = sets.sizes()
        n_sets = len(self._sizes)
        n_buckets = len(sets.values) // (n_sets * _TOKENS_PER_GROUP) + 8
        flat_indices = sets.owners() * n_buckets + (sets.values % n_buckets).view(
            np.int64
        )
        counts = np.bincount(flat_indices, minlength=n_sets * n_buckets).reshape(
            n_sets, n_buckets
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self._root = self._load(set_indices)

    def candidates(
        self, queries: np.ndarray, threshold: Fraction
    ) -> Iterator[IndexPairs]:
        """For each leaf, yield the (query, indexed set) pairs not pruned by the upper bound."""
        stack = [(self._root, queries)]
        while stack:
            node, active_queries = stack.pop()
            max_overlap = np.minimum(
                self._points[active_queries, None], node.corners
            ).sum(axis=2, dtype=np.int64)
            is_candidate = meets_jaccard_threshold(
                max_overlap, self._sizes[active_queries, None] + node.least, threshold
            )
            if isinstance(node.entries, list):
                child_masks = zip(node.entries, is_candidate.T)
                stack += [
                    (child, active_queries[mask])
                    for child, mask in child_masks
                    if mask.any()
                ]
            else:
                query_indices, entry_indices = np.nonzero(is_candidate)
                yield active_queries[query_indices], node.entries[entry_indices]

    def _load(self, set_indices: np.ndarray) -> _Node:
        """Bulk-load a subtree: partition into slabs by set size, then split each on its widest axis."""
        if len(set_indices) <= _LEAF_POINTS:
            return _Node(
                self._points[set_indices], self._sizes[set_indices], set_indices
            )
        children = []
        for slab in np.array_split(
            set_indices[np.argsort(self._sizes[set_indices])], _SIZE_SLABS
        ):
            split_axis = np.ptp(self._points[slab], axis=0).argmax()
            sorted_slab = slab[np.argsort(self._points[slab, split_axis])]
            children += map(self._load, np.array_split(sorted_slab, _CUTS_PER_SLAB))
        corners = np.stack([child.corners.max(axis=0) for child in children])
        return _Node(
            corners, np.array([child.least.min() for child in children]), children
        )


class IntersectionCounter:
    """Computes exact intersection sizes between different sets using bitmaps.

    The bitmaps only include tokens that occur in more than one set.
    """

    def __init__(self, sets: Lists):
        codes = factorize(sets.values)
        is_shared = np.bincount(codes) > 1
        value_mask = is_shared[codes]
        bit_indices = (np.cumsum(is_shared) - 1)[codes[value_mask]].astype(np.uint64)
        self._bitmaps = np.zeros(
            (len(sets.bounds) - 1, is_shared.sum() // 64 + 1), np.uint64
        )
        flat_indices = sets.owners()[value_mask] * self._bitmaps.shape[1] + (
            bit_indices // 64
        ).view(np.int64)
        np.add.at(
            self._bitmaps.reshape(-1), flat_indices, np.uint64(1) << bit_indices % 64
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = np.empty(len(left), np.int64)
        batch_size = _BITMAP_WORDS_AT_ONCE // self._bitmaps.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection = self._bitmaps[left[batch]] & self._bitmaps[right[batch]]
            sizes[batch] = np.bitwise_count(intersection).sum(axis=1)
        return sizes
