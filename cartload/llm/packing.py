"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums of
the partition totals convert these to offsets in a global token stream. The second pass splits the
stream into sequences, emitting a segment at every document or sequence boundary. Only the last
sequence needs padding, and neither pass shuffles tokens.

Token ids are stored in binary columns as four-byte little-endian integers.
"""

from __future__ import annotations

import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from cartload.llm.batches import Chunks, Columns, map_chunks
from cartload.llm.text import document_text
from cartload.llm.tokenizing import TextEncoder
from cartload.storage.scratch import materialize

_ID_BYTES = 4


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    parse_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize documents and assign their offsets in a global token stream, in read order.

    Duplicate rows are treated as separate documents. Invalid UTF-8 bytes are decoded as the
    Unicode replacement character.

    Args:
        tokenizer_file: a ``tokenizers`` JSON file, read on the driver and sent to the executors.
        end_id: token appended to each document. Null or empty text produces only this token.
        parse_special_tokens: whether to encode special-token strings in the text as those tokens.

    Returns:
        ``doc_id``, ``ids``, ``doc_tokens`` (token count) and ``doc_offset`` (offset in the stream).
        The tokens are materialized, so task retries cannot change the order.
    """
    encode = functools.partial(
        _encode_partition,
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id=end_id,
        parse_special_tokens=parse_special_tokens,
    )
    encoded = map_chunks(
        docs.select("doc_id", make_valid_utf8(document_text()).alias("text")),
        encode,
        carried=["doc_id"],
        added="ids binary, doc_tokens long, local_offset long",
    )
    tokens = materialize(encoded.withColumn("partition", spark_partition_id()))

    # One row per partition, so the global window and the broadcast both stay small.
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("partition")) - col("total")
    joined = tokens.join(
        broadcast(totals.withColumn("before", partition_offset)), "partition"
    )
    return joined.selectExpr(
        "doc_id", "ids", "doc_tokens", "before + local_offset AS doc_offset"
    )


def split_at_sequence_boundaries(
    tokenized: DataFrame, sequence_length: int
) -> DataFrame:
    """Split the output of ``tokenize`` at every multiple of ``sequence_length``.

    Returns:
        One row per segment (the part of a document within one sequence): ``doc_id``,
        ``doc_offset``, ``doc_tokens``, ``start`` (in the document), ``length``, ``sequence_id``,
        ``offset`` (in the sequence) and the segment's ``ids``.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    first = "doc_offset"
    last = "(doc_offset + doc_tokens - 1)"
    sequence_ids = expr(
        f"sequence({first} div {sequence_length}, {last} div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length - col("doc_offset")
    start = greatest(sequence_start, lit(0))
    length = least(sequence_start + sequence_length, "doc_tokens") - start
    first_byte = (start * _ID_BYTES + 1).cast("int")
    n_bytes = (length * _ID_BYTES).cast("int")
    return tokenized.withColumn("sequence_id", explode(sequence_ids)).select(
        *("doc_id", "doc_offset", "doc_tokens"),
        start.alias("start"),
        length.alias("length"),
        "sequence_id",
        (start - sequence_start).alias("offset"),
        substring("ids", first_byte, n_bytes).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int, *, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into padded sequences.

    Returns:
        One row per sequence: ``sequence_id``, ``ids`` (padded to full length), ``n_tokens`` (before
        padding) and the ordered ``boundaries`` (``offset``, ``length``, ``doc_id``, ``start``).
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        rpad(ids, sequence_length * _ID_BYTES, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )


def _encode_partition(
    chunks: Chunks, definition: str, end_id: int, parse_special_tokens: bool
) -> Columns:
    encoder = TextEncoder(definition, parse_special_tokens=parse_special_tokens)
    chunk_offset = 0
    for chunk in chunks:
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        buffers = [None, pa.py_buffer(offsets * _ID_BYTES), pa.py_buffer(ids)]
        packed = pa.Array.from_buffers(pa.large_binary(), len(chunk), buffers)
        yield chunk["doc_id"], packed, np.diff(offsets), chunk_offset + offsets[:-1]
        chunk_offset += len(ids)
