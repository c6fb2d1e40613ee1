"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) for words and sentences.

Word similarity is based on shared four-character subsequences. A subsequence may skip up to two
characters, with a decay for each, so "idxiot" stays close to "idiot". Word boundaries count as
characters. The kernel of two sentences is the sum over all pairs of their distinct words.

Words are normalised first: they are lowercased and stripped of non-alphanumeric characters, and
letters spelled out one by one are joined. "I.D.I.O.T" and "i d i o t" both become "idiot", as does
"id iot" once the word is known to be offensive.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartload.llm.batches import (
    CHUNK_BYTES,
    get_string_buffers,
    distinct_per_group,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    splitmix64,
    slice_by_bytes,
    split_words,
)
from cartload.llm.cut_words import SplitWordMerger

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 2
DECAY = 0.8
# Longer words and sentences are split so that spurious matches cannot accumulate.
MAX_WORD_CHARS = 48
MAX_SENTENCE_WORDS = 24

# Size of the hashed feature space. Feature 0 means no subsequence.
FEATURE_BITS = 22
N_FEATURES = 1 << FEATURE_BITS

_SPAN = SUBSEQUENCE_LENGTH + MAX_SKIPPED
_GAP_PATTERNS = [
    (0, *rest)
    for rest in itertools.combinations(range(1, _SPAN), SUBSEQUENCE_LENGTH - 1)
]
_BLOCK_BYTES = 16 << 10
_IS_LETTER = np.array([chr(byte).isalpha() and byte < 0x80 for byte in range(256)])
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])


class Sentences(NamedTuple):
    """The dictionary-encoded sentences of a batch of texts.

    Attributes:
        vocabulary: the distinct normalised words.
        codes: the distinct words of each sentence, as indices into the vocabulary.
        word_offsets: each sentence's start offset in ``codes``, followed by the final end offset.
        text_offsets: each text's first sentence index, followed by the final end offset.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray


def split_sentences(
    texts: pa.Array, word_merger: SplitWordMerger, batch_bytes: int = CHUNK_BYTES
) -> Sentences:
    """Split texts into sentences at line breaks and after words ending in one of ``.!?``.

    Smaller batches use less memory but take longer.
    """
    batches = [
        _split_sentence_batch(texts[batch], word_merger)
        for batch in slice_by_bytes(texts, batch_bytes)
    ]
    if len(batches) < 2:
        return batches[0] if batches else _split_sentence_batch(texts, word_merger)
    vocabularies, codes, word_offsets, text_offsets = zip(*batches, strict=True)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(), np.cumsum([*map(len, vocabularies)])[:-1]
    )
    return Sentences(
        merged.dictionary,
        np.concatenate(
            [
                code_map[batch_codes]
                for code_map, batch_codes in zip(code_maps, codes, strict=True)
            ]
        ),
        counts_to_offsets(np.concatenate([*map(np.diff, word_offsets)])),
        counts_to_offsets(np.concatenate([*map(np.diff, text_offsets)])),
    )


def _split_sentence_batch(texts: pa.Array, word_merger: SplitWordMerger) -> Sentences:
    texts = _hyphenate_single_letters(pc.replace_substring(texts, "\n", ". "))
    words = split_words(texts)
    if (pc.max(pc.utf8_length(words.vocabulary)).as_py() or 0) > MAX_WORD_CHARS:
        long_word_pattern = rf"[^\x20\x09-\x0D]{{{MAX_WORD_CHARS + 1}}}"
        words = split_words(
            pc.replace_substring_regex(texts, long_word_pattern, r"\0. ")
        )

    ends_sentence = np.any(
        [pc.ends_with(words.vocabulary, mark) for mark in ".!?"], axis=0
    )
    is_boundary = np.r_[False, ends_sentence[words.codes]]
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    positions = np.arange(len(words.codes)) - np.repeat(
        boundaries[:-1], np.diff(boundaries)
    )
    word_offsets = np.r_[
        np.flatnonzero(positions % MAX_SENTENCE_WORDS == 0), len(words.codes)
    ]

    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    normalised, merged_codes = word_merger.rejoin(normalised, words.codes, is_boundary)
    normalised = normalised.dictionary_encode()
    codes, offsets = distinct_per_group(
        normalised.indices.to_numpy()[merged_codes], word_offsets
    )
    return Sentences(
        normalised.dictionary, codes, offsets, word_offsets.searchsorted(words.offsets)
    )


def _hyphenate_single_letters(texts: pa.Array) -> pa.Array:
    """Replace each space between two single letters with a hyphen."""
    padding = pa.scalar("  ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(padding, texts, padding, separator)
    )
    spaces = np.flatnonzero(data[2:-2] == ord(" ")) + 2
    spaces = spaces[~_IS_WORD_BYTE[data[spaces - 2]] & ~_IS_WORD_BYTE[data[spaces + 2]]]
    hyphenated = data.copy()
    hyphenated[spaces[_IS_LETTER[data[spaces - 1]] & _IS_LETTER[data[spaces + 1]]]] = (
        ord("-")
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(hyphenated)]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def word_scores(words: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each word's subsequence features with ``weights``."""
    scores = np.zeros(len(words), np.float32)
    for batch in slice_by_bytes(words, _BLOCK_BYTES):
        lengths, patterns = _extract_subsequences(words[batch])
        position_scores = sum(
            weights.take(feature) * decay for feature, decay in patterns
        )
        scores[batch] = np.add.reduceat(
            position_scores, counts_to_offsets(lengths)[:-1]
        )
    return scores


def feature_sums(words: pa.Array, word_weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the words' feature vectors."""
    total = np.zeros(N_FEATURES, np.float32)
    for batch in slice_by_bytes(words, _BLOCK_BYTES):
        word, feature, value = _feature_entries(words[batch])
        np.add.at(
            total, feature, (value * word_weights[batch][word]).astype(np.float32)
        )
    return total


def kernel_matrix(
    words: pa.Array, landmarks: pa.Array, row_indices: np.ndarray
) -> np.ndarray:
    """Compute the sentence-by-landmark kernel; ascending ``row_indices`` map words to sentences."""
    landmark, feature, landmark_value = _feature_entries(landmarks)
    order = feature.argsort(kind="stable")
    landmark = landmark[order]
    landmark_value = landmark_value[order]
    posting_offsets = np.zeros(N_FEATURES + 1, np.int32)
    np.add.at(posting_offsets, feature + 1, 1)
    posting_offsets.cumsum(out=posting_offsets)

    matrix = np.zeros((row_indices[-1] + 1, len(landmarks)), np.float32)
    for batch in slice_by_bytes(words, _BLOCK_BYTES):
        word, feature, word_value = _feature_entries(words[batch])
        rows = row_indices[batch]
        block = matrix[rows[0] : rows[-1] + 1]
        counts = posting_offsets[feature + 1] - posting_offsets[feature]
        matches = concat_ranges(posting_offsets[feature], counts)
        flat_indices = (
            np.repeat((rows[word] - rows[0]) * len(landmarks), counts)
            + landmark[matches]
        )
        products = np.repeat(word_value, counts) * landmark_value[matches]
        block += np.bincount(flat_indices, products, block.size).reshape(block.shape)
    return matrix


def _feature_entries(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, feature index and value of every subsequence."""
    lengths, patterns = _extract_subsequences(words)
    features, decays = zip(*patterns, strict=True)
    pattern, position = np.nonzero(features)
    feature = np.array(features)[pattern, position]
    return group_indices(lengths)[position], feature, np.array(decays)[pattern]


def _extract_subsequences(
    words: pa.Array,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, float]]]:
    """Return the word lengths including boundary markers and, for each gap pattern, the feature
    starting at each character and the pattern's decay."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    n_chars = int(lengths.sum())
    delimited = "<" + "><".join(words.to_numpy(zero_copy_only=False)) + ">" * _SPAN
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    positional_hashes = [
        splitmix64(code_points + np.uint64(n << 32)).astype(np.uint32)
        for n in range(SUBSEQUENCE_LENGTH)
    ]
    remaining_chars = np.repeat(lengths.cumsum(), lengths) - np.arange(n_chars)

    def hash_subsequences(pattern: tuple[int, ...]) -> tuple[np.ndarray, float]:
        combined = sum(
            hashes[i : i + n_chars]
            for hashes, i in zip(positional_hashes, pattern, strict=True)
        )
        feature = (combined >> np.uint32(32 - FEATURE_BITS)) * (
            remaining_chars > pattern[-1]
        )
        return feature, DECAY ** (pattern[-1] + 1 - SUBSEQUENCE_LENGTH)

    return lengths, map(hash_subsequences, _GAP_PATTERNS)
