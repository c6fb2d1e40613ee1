"""Vectorised text processing within a Spark task, using Arrow and NumPy."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Processing a chunk takes roughly 30 times its size in memory.
CHUNK_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

Chunks = Iterator[pa.RecordBatch]
Columns = Iterator[Sequence[Any]]


def map_chunks(
    df: DataFrame,
    func: Callable[[Chunks], Columns],
    *,
    carried: Sequence[str] = (),
    added: str,
) -> DataFrame:
    """Apply ``func`` to each partition, in chunks of whole rows with a few megabytes of ``text``.

    For each chunk, ``func`` yields its output columns: the pass-through columns in ``carried``,
    which keep their types from ``df``, followed by those declared in the DDL string ``added``.

    Spark's default Arrow batches are much larger, and are buffered in both the JVM and Python. The
    session's batch size is therefore set to the chunk size unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    schema = StructType(
        [*df.select(*carried).schema, *StructType.fromDDL(added)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Chunks) -> Chunks:
        chunks = (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        )
        for columns in func(chunks):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``chunk_bytes`` bytes each. No text is split."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // chunk_bytes, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        vocabulary: the distinct words.
        codes: the vocabulary index of each word.
        offsets: the start of each text in ``codes``, followed by the end of the last text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = counts_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def make_span_hasher(
    words: TokenizedTexts,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps word spans (starts, ends) to signed 64-bit fingerprints.

    Prefix sums of a polynomial hash allow a span of any length to be hashed in constant time.
    """
    hashes = hash_strings(words.vocabulary)[words.codes]
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.full(len(hashes), _BASE, np.uint64).cumprod(), out=sums[1:])
    inverse_powers = np.full(len(hashes), _INVERSE_BASE, np.uint64).cumprod()

    def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64((sums[ends] - sums[starts]) * inverse_powers[starts]).view(
            np.int64
        )

    return hash_spans


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def distinct_per_group(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes of each group in ascending order, and the new group offsets."""
    pairs = np.sort(group_indices(np.diff(offsets)) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs & 0xFFFFFFFF, pairs.searchsorted(np.arange(len(offsets)) << 32)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the string offsets."""
    binary = strings.cast(pa.large_binary())
    offsets = counts_to_offsets(pc.binary_length(binary).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = binary.buffers()
    start = np.frombuffer(offsets_buffer, np.int64)[binary.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets
