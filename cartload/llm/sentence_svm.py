"""A sentence-level support vector machine using the subsequence kernel and Nyström landmarks.

A sentence is represented by its kernel values against a few hundred landmark words (Williams and
Seeger, NIPS 2000). The landmarks are the words most typical of positive texts, plus hard negatives:
similar words from negative texts.

Labels are per text. Every sentence of a negative text is negative, while a positive label only
implies that some sentences are positive. As in mi-SVM (Andrews et al., NIPS 2002), training
alternates between labelling those and fitting. A one-sentence text is simply a labelled sentence.

A text's margin is its highest sentence margin. Where that misclassifies the training texts, as when
an ambiguous word is offensive only alongside others, a correction is learned from the next highest.
"""

from __future__ import annotations

import dataclasses
import itertools

import numpy as np
import pyarrow as pa

from cartload.llm.batches import (
    counts_to_offsets,
    group_indices,
    concat_ranges,
    splitmix64,
)
from cartload.llm.cut_words import SplitWordMerger
from cartload.llm.string_kernel import (
    Sentences,
    feature_sums,
    kernel_matrix,
    split_sentences,
    word_scores,
)

_STEP_BYTES = 512 << 10
_TURNS = 3
_SENTENCES_PER_TURN = 1200
_POOLED_SENTENCES = 3
_NEWTON_STEPS = 25


@dataclasses.dataclass(frozen=True)
class SentenceSvm:
    """An SVM whose sentence margin is ``bias`` plus a weighted sum of landmark kernel values.

    ``pooling`` holds weights for a text's top margins and log sentence count, then an intercept.
    ``cut_words`` holds the landmarks closest to being classified as positive on their own.
    """

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0
    pooling: tuple[float, ...] = (1.0,) + (0.0,) * (_POOLED_SENTENCES + 1)
    cut_words: SplitWordMerger = SplitWordMerger()

    def weights(self) -> np.ndarray:
        """Combine the landmarks into one weight per subsequence, which makes scoring linear."""
        return feature_sums(
            pa.array(self.landmarks, pa.string()), np.array(self.coefficients)
        )

    def text_margins(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return each text's margin given this model's ``weights``, or -inf if it has no words."""
        sentences = split_sentences(texts, self.cut_words)
        features = _pooling_features(
            sentences, word_scores(sentences.vocabulary, weights), self.bias
        )
        margins = features @ self.pooling[:-1] + self.pooling[-1]
        return np.where(_has_words(sentences), margins, -np.inf)


def fit_sentence_svm(
    texts: pa.Array, labels: np.ndarray, *, n_landmarks: int, cost: float
) -> SentenceSvm:
    """Fit on labelled texts. If either class has no words, every predicted margin is negative."""
    sentences = split_sentences(texts, SplitWordMerger(), _STEP_BYTES)
    has_words = _has_words(sentences)
    if labels[has_words].all() or not labels[has_words].any():
        return SentenceSvm()
    text_indices = group_indices(np.diff(sentences.text_offsets))
    in_positive_text = labels[text_indices]
    first_sentences = np.flatnonzero(np.diff(text_indices, prepend=-1))
    is_first = _is_first_occurrence(sentences, in_positive_text)
    is_negative = is_first & ~in_positive_text
    is_positive_candidate = is_first & in_positive_text & has_words[text_indices]

    word_counts = _sublinear_word_counts(sentences, is_first, labels)
    vocab_scores = 2 * _initial_word_scores(sentences.vocabulary, *word_counts)
    bias = -1.5
    landmarks = _top_k_indices(
        vocab_scores * np.log1p(word_counts[True]),
        word_counts[True] > 0,
        n_landmarks // 2,
    )
    negatives = _subsample_evenly(np.flatnonzero(is_negative), _SENTENCES_PER_TURN)

    for _ in range(_TURNS):
        hard_negative_words = _top_k_indices(
            vocab_scores, word_counts[False] > 0, n_landmarks // 2 // _TURNS
        )
        landmarks = np.union1d(landmarks, hard_negative_words)
        margins = _sentence_scores(sentences, vocab_scores) + bias
        negatives = np.union1d(
            negatives, _top_k_indices(margins, is_negative, _SENTENCES_PER_TURN)
        )
        pseudo_labels = margins > 0
        pseudo_labels[np.lexsort((-margins, text_indices))[first_sentences]] = True
        positives = np.flatnonzero(pseudo_labels & is_positive_candidate)
        train_indices = np.r_[
            _subsample_evenly(positives, _TURNS * _SENTENCES_PER_TURN), negatives
        ]
        model = _fit_kernel_svm(
            sentences, train_indices, in_positive_text[train_indices], landmarks, cost
        )
        vocab_scores = word_scores(sentences.vocabulary, model.weights())
        bias = model.bias

    features = _pooling_features(sentences, vocab_scores, bias)[has_words]
    correction = _fit_linear_svm(
        features, labels[has_words], cost, start=features[:, 0]
    )
    offensive_words = sentences.vocabulary.take(
        landmarks[vocab_scores[landmarks] > abs(bias) / 2]
    )
    clean_words = sentences.vocabulary.filter(word_counts[False] > 0)
    return dataclasses.replace(
        model,
        pooling=tuple((correction + model.pooling).tolist()),
        cut_words=SplitWordMerger.learn(offensive_words.to_pylist(), clean_words),
    )


def _has_words(sentences: Sentences) -> np.ndarray:
    """Return whether each text contains a letter or a digit."""
    is_word = sentences.codes != sentences.vocabulary.index("").as_py()
    sentence_has_words = np.logical_or.reduceat(is_word, sentences.word_offsets[:-1])
    return np.diff(counts_to_offsets(sentence_has_words)[sentences.text_offsets]) > 0


def _sentence_scores(sentences: Sentences, vocab_scores: np.ndarray) -> np.ndarray:
    lengths = np.diff(sentences.word_offsets)
    return np.bincount(
        group_indices(lengths), vocab_scores[sentences.codes], len(lengths)
    )


def _pooling_features(
    sentences: Sentences, vocab_scores: np.ndarray, bias: float
) -> np.ndarray:
    """Build one row of ``pooling`` features per text. Missing sentences are treated as empty."""
    counts = np.diff(sentences.text_offsets)
    scores = _sentence_scores(sentences, vocab_scores)
    sorted_scores = np.r_[scores[np.lexsort((-scores, group_indices(counts)))], 0]
    rank = np.arange(_POOLED_SENTENCES)
    top_indices = np.where(
        rank < counts[:, None], sentences.text_offsets[:-1, None] + rank, -1
    )
    return np.column_stack([sorted_scores[top_indices] + bias, np.log1p(counts)])


def _is_first_occurrence(
    sentences: Sentences, in_positive_text: np.ndarray
) -> np.ndarray:
    """Return whether each sentence is the first in its class with that set of words.

    Without deduplication, every word of a heavily duplicated text would look typical of its class.
    """
    word_hashes = splitmix64(sentences.codes.astype(np.uint64) + np.uint64(1))
    digests = (
        np.add.reduceat(word_hashes, sentences.word_offsets[:-1]) + in_positive_text
    )
    is_first = np.zeros(len(digests), bool)
    is_first[np.unique(digests, return_index=True)[1]] = True
    return is_first


def _sublinear_word_counts(
    sentences: Sentences, sentence_mask: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Count each word in negative and positive texts; n occurrences in a text count as sqrt(n)."""
    word_counts = np.zeros((2, len(sentences.vocabulary)))
    word_mask = np.repeat(sentence_mask, np.diff(sentences.word_offsets))
    spans = itertools.pairwise(sentences.word_offsets[sentences.text_offsets])
    for label, (start, end) in zip(labels.astype(int), spans, strict=True):
        codes = sentences.codes[start:end][word_mask[start:end]]
        unique_codes, counts = np.unique(codes, return_counts=True)
        word_counts[label, unique_codes] += np.sqrt(counts)
    return list(word_counts)


def _initial_word_scores(
    words: pa.Array, negative_counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Score words from 0 to 1 by how overrepresented their subsequences are in positive texts."""
    weights = feature_sums(
        words.filter(positive_counts > 0), positive_counts[positive_counts > 0]
    )
    nonzero = np.flatnonzero(weights)
    scaled_counts = (
        negative_counts[negative_counts > 0]
        * positive_counts.sum()
        / negative_counts.sum()
    )
    observed = weights[nonzero]
    expected = feature_sums(words.filter(negative_counts > 0), scaled_counts)[nonzero]
    # Discount three standard deviations and a factor of two for noise, topic and language effects.
    # Weaker signals only serve to rank words when the sample is too small for significance.
    lower_bound = np.maximum(np.sqrt(observed) - 1.5, 0) ** 2
    lower_log_ratio, log_ratio = (
        np.log((count + 1) / (expected + 1) / 2) for count in (lower_bound, observed)
    )
    weights[nonzero] = np.maximum(lower_log_ratio, 0) + np.maximum(log_ratio, 0) / 50
    return np.tanh(word_scores(words, weights) / 5) ** 3


def _subsample_evenly(places: np.ndarray, max_size: int) -> np.ndarray:
    return places[:: len(places) // max_size + 1]


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _fit_kernel_svm(
    sentences: Sentences,
    train_indices: np.ndarray,
    labels: np.ndarray,
    landmarks: np.ndarray,
    cost: float,
) -> SentenceSvm:
    landmark_words = sentences.vocabulary.take(landmarks)
    gram_matrix = kernel_matrix(
        landmark_words, landmark_words, np.arange(len(landmarks))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
    above_tolerance = eigenvalues > 1e-6 * max(eigenvalues[-1], 1.0)
    projection = (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)

    lengths = np.diff(sentences.word_offsets)[train_indices]
    codes = sentences.codes[
        concat_ranges(sentences.word_offsets[train_indices], lengths)
    ]
    train_words = sentences.vocabulary.take(codes)
    features = (
        kernel_matrix(train_words, landmark_words, group_indices(lengths)) @ projection
    )
    *weights, bias = _fit_linear_svm(features, labels, cost).tolist()
    coefficients = tuple((projection @ weights).tolist())
    return SentenceSvm(tuple(landmark_words.to_pylist()), coefficients, bias)


def _fit_linear_svm(
    features: np.ndarray,
    labels: np.ndarray,
    cost: float,
    start: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit a linear SVM on top of the base margins ``start``; return the weights, then the bias.

    Minimises the squared hinge loss by damped Newton steps (Keerthi and DeCoste, JMLR 2005).
    """
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    signs = np.where(labels, 1.0, -1.0)
    ridge = np.r_[np.full(features.shape[1] - 1, 1 / cost), 1e-6]

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - signs * (start + features @ weights.astype(features.dtype)), 0
        )

    def loss(weights: np.ndarray) -> float:
        return float(ridge @ weights**2 + (slack(weights) ** 2).sum())

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        violates_margin = slack(weights) > 0
        support = features[violates_margin]
        targets = (signs - start)[violates_margin]
        newton_weights = np.linalg.solve(
            support.T @ support + np.diag(ridge), targets @ support
        )
        next_weights = min(
            (weights + (newton_weights - weights) / 2**n for n in range(5)), key=loss
        )
        if loss(next_weights) > 0.999 * loss(weights):
            break
        weights = next_weights
    return weights
