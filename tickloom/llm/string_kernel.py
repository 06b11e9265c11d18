"""A word-level support vector machine (SVM) with a gap-weighted subsequence kernel.

The kernel measures word similarity by shared three-character subsequences, with a decay for each
skipped character (Lodhi et al., "Text Classification using String Kernels", 2002). The SVM is
trained on a Nyström approximation built from landmark words. Its decision function is then
expanded into one weight per subsequence, so scoring cost is independent of the landmark count.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickloom.llm.arrays import Lists, is_run_start

DECAY, MAX_SKIPPED = 0.6, 2

# A space marks word boundaries. Characters outside this alphabet hash into the remaining symbols.
_ALPHABET = " " + string.ascii_lowercase + string.digits
_NUM_SYMBOLS = 128
_NUM_SUBSEQUENCES = _NUM_SYMBOLS**3
_ALPHABET_INDEX = np.array([_ALPHABET.find(chr(code)) for code in range(129)])

_WORDS_PER_BATCH = 2**12
_MAX_NEWTON_ITERATIONS = 50


def extract_subsequence_features(words: Sequence[str]) -> tuple[Lists, np.ndarray]:
    """Return each word's distinct subsequence ids and their L2-normalised weights."""
    code_points = np.frombuffer(
        f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    alphabet_idx = _ALPHABET_INDEX[np.minimum(code_points, 128)]
    symbols = np.where(
        alphabet_idx >= 0,
        alphabet_idx,
        len(_ALPHABET) + code_points % (_NUM_SYMBOLS - len(_ALPHABET)),
    )
    word_idx = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), np.int64) + 2
    )
    prefix_keys = (word_idx * _NUM_SYMBOLS + symbols[: len(word_idx)]) * _NUM_SYMBOLS
    packed_keys = []
    for gap in range(MAX_SKIPPED + 1):
        end_offset = gap + 2
        starts = np.flatnonzero(word_idx[:-end_offset] == word_idx[end_offset:])
        endpoint_keys = (
            prefix_keys[starts] * _NUM_SYMBOLS + symbols[starts + end_offset]
        )
        for mid_offset in range(1, end_offset):
            packed_keys.append(
                (endpoint_keys + symbols[starts + mid_offset] * _NUM_SYMBOLS) << 2 | gap
            )
    packed_keys = np.sort(np.concatenate(packed_keys))
    run_starts = np.flatnonzero(is_run_start(packed_keys >> 2))
    weights = np.add.reduceat((DECAY ** np.arange(4))[packed_keys & 3], run_starts)
    unique_keys = packed_keys[run_starts] >> 2
    offsets = np.searchsorted(
        unique_keys, np.arange(len(words) + 1) * _NUM_SUBSEQUENCES
    )
    features = Lists(unique_keys & (_NUM_SUBSEQUENCES - 1), offsets)
    norms = np.sqrt(features.reduce(np.add, weights**2))
    return features, weights / np.repeat(norms, features.sizes())


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the normalised kernel between each word and each landmark."""
    landmark_features, landmark_weights = extract_subsequence_features(landmarks)
    feature_ids, inverse = np.unique(landmark_features.values, return_inverse=True)
    landmark_matrix = np.zeros((len(feature_ids) + 1, len(landmarks)), np.float32)
    landmark_matrix[inverse, landmark_features.owners()] = landmark_weights
    feature_to_row = np.full(_NUM_SUBSEQUENCES, len(feature_ids), np.int32)
    feature_to_row[feature_ids] = np.arange(len(feature_ids))
    word_features, weights = extract_subsequence_features(words)
    rows, weights = feature_to_row[word_features.values], weights.astype(np.float32)
    return np.array(
        [
            weights[a:b] @ landmark_matrix[rows[a:b]]
            for a, b in pairwise(word_features.bounds.tolist())
        ]
    )


@dataclass(frozen=True)
class WordMachine:
    """A trained SVM with one weight per possible subsequence (8 MB) and a bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def rejecting_all(cls) -> "WordMachine":
        return cls(np.zeros(_NUM_SUBSEQUENCES, np.float32), -1.0)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value: roughly >= 1 for positives and <= -1 for negatives."""
        margins = np.full(len(words), self.bias)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            features, weights = extract_subsequence_features(words[batch])
            margins[batch] += features.reduce(
                np.add, weights * self.weights[features.values]
            )
        return margins


def train_svm(
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> WordMachine:
    """Minimise the squared hinge loss, weighted by ``costs``, in the landmarks' Nyström space."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel_matrix(landmarks, landmarks).astype(float)
    )
    whitening = (eigenvectors / np.sqrt(np.abs(eigenvalues) + 1e-12))[
        :, eigenvalues > 1e-4
    ]
    samples = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    samples[:, :-1] = kernel_matrix(words, landmarks) @ whitening.astype(np.float32)
    samples *= labels[:, None].astype(np.float32)
    coef = _solve_primal(samples, costs.astype(np.float32))
    features, weights = extract_subsequence_features(landmarks)
    weights *= np.repeat(whitening @ coef[:-1], features.sizes())
    subsequence_weights = np.bincount(
        features.values, weights, _NUM_SUBSEQUENCES
    ).astype(np.float32)
    return WordMachine(subsequence_weights, float(coef[-1]))


def _solve_primal(samples: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Solve the primal problem for label-signed samples using Newton's method with backtracking."""

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - samples @ coef, 0) ** 2

    coef = np.zeros(samples.shape[1], np.float32)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        violates_margin = samples @ coef < 1
        weighted = samples[violates_margin] * costs[violates_margin, None]
        hessian = np.eye(len(coef)) + weighted.T @ samples[violates_margin]
        step = np.linalg.solve(hessian, weighted.sum(axis=0)).astype(np.float32) - coef
        candidate = min(
            (coef + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(candidate) > objective(coef) * (1 - 1e-4):
            break
        coef = candidate
    return coef
