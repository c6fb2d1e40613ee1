"""Batch tokenization of texts within a Spark task."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from cartload.llm.batches import to_list_array, get_string_buffers, counts_to_offsets

# In UTF-8, every whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PIECES_PER_CALL = 512
_MAX_CACHE_BYTES = 16 << 20


class TextEncoder:
    """Encodes texts to token ids using a ``tokenizers`` definition, without adding special tokens.

    A byte-level BPE never merges across the space before a word or the punctuation after it. Texts
    are therefore split at those boundaries, and each distinct piece is encoded once and cached,
    which is several times faster. Other tokenizers encode each text without splitting.
    """

    def __init__(self, definition: str, *, parse_special_tokens: bool):
        # Spark already runs a task on every core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not parse_special_tokens

        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_piece = _preserves_word_boundaries(tokenizer)
        # Byte-level tokens use one character per byte; added tokens are plain text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._begins_a_word = np.ones(256, bool)
        self._begins_a_word[_WHITESPACE_LEAD_BYTES] = False
        for token in added_tokens:
            self._token_bytes[vocabulary[token.content]] = len(token.content.encode())
            self._begins_a_word[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_piece:
            ids_per_text = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), counts_to_offsets(
                [len(ids) for ids in ids_per_text]
            )

        data, text_offsets = get_string_buffers(texts)
        is_boundary = self._word_spaces(data)
        is_boundary[_find_punctuation_after_letters(data)] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        encoded = self._encode_pieces(pieces)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return encoded.flatten().to_numpy(), offsets.astype(np.int64)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        self._known = dict_encoded.dictionary
        new_ids = self._encode_distinct(self._known[n_cached:])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Encode concatenated runs of pieces, then split the tokens by piece using byte offsets."""
        data, offsets = get_string_buffers(pieces)
        continues_run = self._word_spaces(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        continues_run[::_PIECES_PER_CALL] = False
        runs = itertools.pairwise([*offsets[:-1][~continues_run], len(data)])
        ids_per_run = (
            self._ids(data[start:end].tobytes().decode()) for start, end in runs
        )
        ids = np.concatenate([np.empty(0, np.uint32), *ids_per_run])
        return to_list_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _word_spaces(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking the spaces that precede a word."""
        mask = np.zeros(len(data) + 1, bool)
        mask[: len(data[1:])] = (data[:-1] == ord(" ")) & self._begins_a_word[data[1:]]
        return mask

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the positions of commas and periods that follow a lowercase ASCII letter."""
    preceding = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return preceding[(data[preceding] >= ord("a")) & (data[preceding] <= ord("z"))] + 1


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map exactly to the input bytes and never cross a word boundary."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            {*" ,."} & {*tok.content} or tok.lstrip or tok.rstrip
            for tok in added_tokens
        )
    )
