"""Detection of offensive words that are split by spaces, as in "id iot" or "scoun - drel"."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PARTS = 4


@dataclass(frozen=True)
class SplitWordMerger:
    """Merges up to ``MAX_PARTS`` adjacent tokens in a sentence that spell one of ``words``.

    Tokens are not merged if all of them are ``ordinary_parts``, which are also words in clean text.
    """

    words: tuple[str, ...] = ()
    ordinary_parts: tuple[str, ...] = ()

    @classmethod
    def learn(
        cls, offensive_words: Sequence[str], clean_vocabulary: pa.Array
    ) -> SplitWordMerger:
        substrings = [
            word[start:end]
            for word in offensive_words
            for start, end in itertools.combinations(range(len(word) + 1), 2)
        ]
        ordinary_parts = clean_vocabulary.filter(
            _lookup_indices(clean_vocabulary, substrings) >= 0
        )
        return cls(tuple(offensive_words), tuple(ordinary_parts.to_pylist()))

    def rejoin(
        self, vocabulary: pa.Array, codes: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary and codes with each part of a split word replaced by the full word.

        ``is_boundary`` marks the start of each sentence and the end of the last one.
        """
        prefixes = [word[:end] for word in self.words for end in range(1, len(word))]
        is_suspicious = _lookup_indices(vocabulary, ["", *self.ordinary_parts]) < 0
        separator = pa.scalar("", vocabulary.type)
        merged_codes = codes.copy()
        starts = np.flatnonzero((_lookup_indices(vocabulary, prefixes) >= 0)[codes])
        for n_parts in range(2, MAX_PARTS + 1):
            starts = starts[~is_boundary[starts + n_parts - 1]]
            positions = starts + np.arange(n_parts)[:, None]
            joined = pc.binary_join_element_wise(
                *map(vocabulary.take, codes[positions]), separator
            )
            word_indices = _lookup_indices(joined, self.words)
            is_match = (word_indices >= 0) & is_suspicious[codes[positions]].any(axis=0)
            merged_codes[positions[:, is_match]] = (
                len(vocabulary) + word_indices[is_match]
            )
            starts = starts[_lookup_indices(joined, prefixes) >= 0]
        return (
            pa.concat_arrays([vocabulary, pa.array(self.words, vocabulary.type)]),
            merged_codes,
        )


def _lookup_indices(strings: pa.Array, value_set: Sequence[str]) -> np.ndarray:
    """Return the index of each string in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(strings, pa.array(value_set, strings.type)).fill_null(-1).to_numpy()
    )
