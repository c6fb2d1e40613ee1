"""A linear scorer on hashed text features, fitted to probabilistic labels.

Each word produces three features: the word, its shape, and the distance to its previous occurrence.
Word shapes generalise across languages. A feature's value is the square root of its relative
frequency in the text, so scores are comparable between long and short texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartload.llm.batches import (
    TokenizedTexts,
    get_string_buffers,
    hash_strings,
    group_indices,
    splitmix64,
    slice_by_bytes,
    split_words,
)

FEATURE_BITS = 18

_FEATURE_MASK = (1 << FEATURE_BITS) - 1
_GRADIENT_STEPS = 80
_MOMENTUM = 0.9
# Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0". Keep all others.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class HashedScorer:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good, or 0 for a text without words."""
        features = extract_hashed_features(texts)
        has_words = np.bincount(features.row, minlength=len(texts)) > 0
        return self.predict(features, len(texts)) * has_words

    def predict(self, features: SparseFeatures, n_rows: int) -> np.ndarray:
        terms = self.weights.take(features.feature) * features.value
        return (
            1 + np.tanh((np.bincount(features.row, terms, n_rows) + self.bias) / 2)
        ) / 2


def fit_hashed_scorer(
    texts: pa.Array, targets: np.ndarray, *, ridge: float = 1e-5
) -> HashedScorer:
    """Fit a logistic regression to ``targets`` in [0, 1], using gradient descent with momentum."""
    chunks = [
        (extract_hashed_features(texts[rows]), targets[rows])
        for rows in slice_by_bytes(texts)
    ]
    # The last weight is the bias.
    weights, velocity = np.zeros((2, _FEATURE_MASK + 2))
    # Row norms, bias included, are at most 2, so loss curvature is at most 1 and this is stable.
    learning_rate = 3.0
    for _ in range(_GRADIENT_STEPS):
        scorer = HashedScorer(weights[:-1], weights[-1])
        gradient = ridge * weights
        for features, chunk_targets in chunks:
            error = (
                scorer.predict(features, len(chunk_targets)) - chunk_targets
            ) / len(targets)
            terms = error.take(features.row) * features.value
            gradient += np.bincount(features.feature, terms, len(weights))
            gradient[-1] += error.sum()
        velocity = _MOMENTUM * velocity - learning_rate * gradient
        weights = weights + velocity
    return HashedScorer(weights[:-1].astype(np.float32), float(weights[-1]))


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    row_ids = group_indices(n_words)
    families = (
        _hash_to_bucket(hash_strings(words.vocabulary), family=1)[words.codes],
        _hash_to_bucket(_word_shape_features(words.vocabulary), family=2)[words.codes],
        _hash_to_bucket(np.arange(64, dtype=np.uint64), family=3)[
            _word_recency_features(words, row_ids)
        ],
    )
    packed_keys = np.concatenate(
        [row_ids << FEATURE_BITS | buckets for buckets in families]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    row_ids = packed_keys >> FEATURE_BITS
    return SparseFeatures(
        row_ids, packed_keys & _FEATURE_MASK, np.sqrt(counts / n_words[row_ids])
    )


def _hash_to_bucket(values: np.ndarray, family: int) -> np.ndarray:
    return splitmix64(values + np.uint64(family << 56)).view(np.int64) & _FEATURE_MASK


def _word_shape_features(vocabulary: pa.Array) -> np.ndarray:
    """Encode the classes of each word's first and last bytes, and the log2 bucket of its length."""
    data, offsets = get_string_buffers(vocabulary)
    length_bucket = np.frexp(np.diff(offsets))[1].astype(np.uint64)
    first = _BYTE_CLASSES[data[offsets[:-1]]]
    last = _BYTE_CLASSES[data[offsets[1:] - 1]]
    return (length_bucket * 256 + first) * 256 + last


def _word_recency_features(words: TokenizedTexts, row_ids: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text.

    The value is 0 for a first occurrence.
    """
    positions = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(row_ids)))
        & 0xFFFFFFFF
    )
    current, prev = positions[1:], positions[:-1]
    is_repeat = (words.codes[current] == words.codes[prev]) & (
        row_ids[current] == row_ids[prev]
    )
    distance = np.zeros(len(row_ids), np.int64)
    distance[current] = (current - prev) * is_repeat
    return np.frexp(distance)[1]
