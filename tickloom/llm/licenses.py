"""Detect licence notices anywhere in a text, including slightly reworded ones.

Changing one interior word changes three shingles, which at the default threshold only templates
of 22 words or more tolerate. Short notices therefore have a template for each common wording of
their version.

Each text is split into shingle windows with 50% overlap, at one scale per template size class, so
a notice always fits entirely in some window. MinHash LSH retrieves candidate templates for each
window, and candidates are verified by exact shingle containment. The scan needs no shuffle.

If a window of ``w`` shingles contains ``k`` of a template's ``t`` shingles, their Jaccard
similarity is at least ``k / (w + t - k)``. Each scale uses enough bands to reach the target recall
even at that lower bound.
"""

import math
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    Lists,
    TextBuffer,
    sizes_to_offsets,
    byte_class,
    find,
    mix64,
    concat_ranges,
)
from tickloom.llm.columns import make_text_udf
from tickloom.llm.license_notices import TEMPLATES, Template

# The shortest notices have three words.
SHINGLE_WORDS = 3
BAND_ROWS = 2

# The index is serialised with the tasks, so its size is capped. Scan larger template sets in batches.
MAX_INDEX_ENTRIES = 5_000_000

_IN_WORD = byte_class(rb"[a-z0-9\x80-\xFF]")
# A notice can be this many times the length of its template and still fit in one window.
_MAX_SPAN_RATIO = 1.25
_FILTER_BITS = 20
_SHINGLE_BATCH_SIZE = 2**12

_MATCH_SCHEMA = (
    "license string, category string, containment double, start long, end long"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = 0.85,
    recall: float = 0.9999,
) -> DataFrame:
    """Return each row's ``doc_id`` and the licence ``matches`` in its ``text``, ordered by position.

    A match contains at least the ``containment`` fraction of a template's shingles, ignoring case
    and punctuation, and is detected with probability at least ``recall``. Its fields are the
    template's ``license`` and ``category``, the measured ``containment``, and the ``start`` and
    exclusive ``end`` word offsets. When matches overlap, the one with the highest count of matched
    minus missing shingles is kept; ties go to the earlier template.

    Null and empty texts have no matches, long texts are not truncated, and templates shorter than
    three words never match. Every row gets a result, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    index = _TemplateIndex(templates, containment, recall)
    scan_udf = make_text_udf(index.scan, f"array<struct<{_MATCH_SCHEMA}>>")
    return docs.select("doc_id", scan_udf("text").alias("matches"))


def required_lsh_bands(similarity: float, recall: float) -> int:
    """Return the number of LSH bands needed to reach ``recall`` at this Jaccard similarity."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**BAND_ROWS)))


class _VerifiedMatch(NamedTuple):
    """A match that meets the containment threshold. Within a text, better matches sort first."""

    text: int
    demerit: int
    template: int
    start: int
    end: int
    shared: int


class _ScaleIndex(NamedTuple):
    """LSH index for windows of ``2 * stride`` shingles: sorted band keys and their template ids."""

    stride: int
    least_shared: int
    bands: int
    keys: np.ndarray
    templates: np.ndarray


class _TemplateIndex:
    """Index of template shingles, with MinHash band keys for each window scale."""

    def __init__(
        self, templates: Sequence[Template], containment: float, recall: float
    ):
        self.templates = [tuple(template) for template in templates]
        shingle_sets = _shingles(
            pa.array([text or "" for *_, text in templates], pa.string())
        ).sets()
        self.sizes = shingle_sets.sizes()
        self.needed = np.ceil(self.sizes * containment - 1e-9).astype(int)
        self.members = np.sort(
            _shingle_template_keys(shingle_sets.values, shingle_sets.owners())
        )
        self.may_occur = np.zeros(2**_FILTER_BITS, bool)
        self.may_occur[_filter_bit_index(shingle_sets.values)] = True

        self.scales, n_entries = [], len(self.members)
        strides = 2 ** np.ceil(
            np.log2(np.maximum(self.sizes * _MAX_SPAN_RATIO, 1))
        ).astype(int)
        for stride in np.unique(strides[self.sizes > 0]).tolist():
            template_ids = np.flatnonzero((strides == stride) & (self.sizes > 0))
            sizes = self.sizes[template_ids]
            min_shared = self.needed[template_ids]
            n_bands = required_lsh_bands(
                (min_shared / (2 * stride + sizes - min_shared)).min(), recall
            )
            n_entries += n_bands * len(template_ids)
            if n_entries > MAX_INDEX_ENTRIES:
                raise ValueError(
                    f"the templates need over {MAX_INDEX_ENTRIES} index entries"
                )
            signatures = [
                _band_keys(
                    shingle_sets, shingle_sets.bounds[[i]], self.sizes[[i]], n_bands
                )
                for i in template_ids
            ]
            keys = np.concatenate(signatures, axis=None)
            order = np.argsort(keys)
            key_template_ids = template_ids[order // n_bands]
            self.scales.append(
                _ScaleIndex(
                    stride, min_shared.min(), n_bands, keys[order], key_template_ids
                )
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the matches in each text, resolving overlaps in favour of the better match."""
        shingles = _shingles(texts)
        candidate_positions = np.flatnonzero(
            self.may_occur[_filter_bit_index(shingles.values)]
        )
        hits = {
            hit
            for scale in self.scales
            for hit in self._hits(scale, shingles, candidate_positions)
        }
        hits_by_text = [[] for _ in range(len(texts))]
        for hit in sorted(hits):
            if all(
                hit.end <= other.start or other.end <= hit.start
                for other in hits_by_text[hit.text]
            ):
                hits_by_text[hit.text].append(hit)
        sorted_hits = (
            sorted(text_hits, key=attrgetter("start")) for text_hits in hits_by_text
        )
        return pa.array(
            [list(map(self._match, text_hits)) for text_hits in sorted_hits],
            _MATCHES_ARROW_TYPE,
        )

    def _match(self, hit: _VerifiedMatch) -> tuple:
        name, category, _ = self.templates[hit.template]
        return (
            name,
            category,
            hit.shared / int(self.sizes[hit.template]),
            hit.start,
            hit.end,
        )

    def _hits(
        self, scale: _ScaleIndex, shingles: Lists, candidate_positions: np.ndarray
    ) -> Iterator[_VerifiedMatch]:
        window_starts = _find_candidate_windows(
            shingles, candidate_positions, scale.stride, scale.least_shared
        )
        batch_size = _SHINGLE_BATCH_SIZE // scale.stride + 1
        for offset in range(0, len(window_starts), batch_size):
            starts = window_starts[offset : offset + batch_size]
            text_ids = np.searchsorted(shingles.bounds, starts, side="right") - 1
            sizes = np.minimum(2 * scale.stride, shingles.bounds[text_ids + 1] - starts)
            signatures = _band_keys(shingles, starts, sizes, scale.bands)
            window_ids, template_ids = self._retrieved(scale, signatures)
            yield from self._verified(
                shingles,
                text_ids[window_ids],
                starts[window_ids],
                sizes[window_ids],
                template_ids,
            )

    def _retrieved(
        self, scale: _ScaleIndex, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (window, template) pairs that collide in at least one band."""
        keys = signatures.ravel()
        colliding = np.flatnonzero(find(scale.keys, keys)[1])
        low, high = (
            scale.keys.searchsorted(keys[colliding], side) for side in ("left", "right")
        )
        pairs = np.repeat(colliding // scale.bands, high - low) * len(self.templates)
        pairs = np.unique(pairs + scale.templates[concat_ranges(low, high - low)])
        return np.divmod(pairs, len(self.templates))

    def _verified(
        self,
        shingles: Lists,
        text_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        templates: np.ndarray,
    ) -> Iterator[_VerifiedMatch]:
        """Return matches for the (window, template) pairs that meet the containment threshold."""
        positions = Lists(concat_ranges(starts, sizes), sizes_to_offsets(sizes))
        lookup_keys = _shingle_template_keys(
            shingles.values[positions.values], np.repeat(templates, sizes)
        )
        positions = positions.where(find(self.members, lookup_keys)[1])
        n_shared = (
            Lists(shingles.values[positions.values], positions.bounds).sets().sizes()
        )
        first, last = (
            positions.reduce(reducer, positions.values) - shingles.bounds[text_ids]
            for reducer in (np.minimum, np.maximum)
        )
        penalty = self.sizes[templates] - 2 * n_shared
        hits = np.column_stack(
            [text_ids, penalty, templates, first, last + SHINGLE_WORDS, n_shared]
        )
        return map(
            _VerifiedMatch._make, hits[n_shared >= self.needed[templates]].tolist()
        )


def _shingles(texts: pa.Array) -> Lists:
    return TextBuffer(texts, lower=True).words(_IN_WORD).shingles(SHINGLE_WORDS)


def _filter_bit_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _FILTER_BITS)).view(np.int64)


def _shingle_template_keys(shingles: np.ndarray, templates: np.ndarray) -> np.ndarray:
    return shingles + templates.astype(np.uint64)


def _find_candidate_windows(
    shingles: Lists, candidate_positions: np.ndarray, stride: int, min_shared: int
) -> np.ndarray:
    """Return starts of windows with at least ``min_shared`` candidate shingles; others cannot match."""
    text_starts = shingles.bounds[
        np.searchsorted(shingles.bounds, candidate_positions, side="right") - 1
    ]
    aligned = candidate_positions - (candidate_positions - text_starts) % stride
    starts, counts = np.unique(
        np.append(aligned, aligned[aligned > text_starts] - stride), return_counts=True
    )
    return starts[counts >= min_shared]


def _band_keys(
    shingles: Lists, starts: np.ndarray, sizes: np.ndarray, n_bands: int
) -> np.ndarray:
    """Compute the MinHash signature of each shingle range, as one key per LSH band."""
    distinct, inverse = np.unique(
        shingles.values[concat_ranges(starts, sizes)], return_inverse=True
    )
    seeds = mix64(np.arange(1, n_bands * BAND_ROWS + 1, dtype=np.uint64))
    hashes = mix64(distinct[:, None] ^ seeds)
    offsets = sizes_to_offsets(sizes)[:-1]
    min_hashes = hashes[inverse[offsets]]
    for step in range(1, sizes.max()):
        np.minimum(
            min_hashes,
            hashes[inverse[offsets + np.minimum(step, sizes - 1)]],
            out=min_hashes,
        )
    return min_hashes.reshape(len(starts), BAND_ROWS, n_bands).sum(axis=1)
