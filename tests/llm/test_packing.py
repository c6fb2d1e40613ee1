import collections
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartload.llm import queries, recipe
from cartload.llm.packing import (
    assemble_sequences,
    split_at_sequence_boundaries,
    tokenize,
)
from cartload.llm.tokenizing import TextEncoder
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text

EDGE_CASE_FRAGMENTS = (
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
)
EDGE_CASE_FRAGMENTS += (
    "a",
    "the",
    "É",
    "12",
    "!",
    ".",
    ",",
    "’",
    "<",
    "🙂",
    "語",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("parse", [True, False])
@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, parse):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json, parse_special_tokens=parse)
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = not parse

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_same_token_ids(texts):
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_token_ids()


def test_packed_sequences_are_full_and_round_trip_all_documents(
    spark, tokenizer_file, ids_of
):
    rows = [(n, generate_text(n, n * 3)) for n in range(40)] + EDGE_CASE_ROWS
    stream = tokenize(documents(spark, rows, 7), tokenizer_file, end_id=1)
    sequences = assemble_sequences(
        split_at_sequence_boundaries(stream, 100), 100, pad_id=7
    ).sort("sequence_id")
    *full_sequences, last = sequences = sequences.collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in full_sequences} == {100}
    assert np.frombuffer(last.ids, "<u4")[last.n_tokens :].tolist() == [7] * (
        100 - last.n_tokens
    )

    unpacked = []
    for row in sequences:
        for offset, length, doc_id, start in row.boundaries:
            if start == 0:
                unpacked.append([doc_id])
            assert (doc_id, start) == (unpacked[-1][0], len(unpacked[-1]) - 1)
            unpacked[-1] += np.frombuffer(row.ids, "<u4")[
                offset : offset + length
            ].tolist()
    expected = [(doc_id, *ids_of(text)) for doc_id, text, *_ in rows]
    assert collections.Counter(map(tuple, unpacked)) == collections.Counter(expected)


def test_packed_pieces_query_checksums_every_token_once(spark, sample_dir, ids_of):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in rows
    }
    position = 0
    for segment in (
        queries.packed_pieces(spark, sample_dir).sort("sequence_id", "offset").collect()
    ):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert segment.doc_tokens == len(token_ids)
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        position += segment.length
    assert position == sum(map(len, token_ids_by_doc.values()))


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert split_at_sequence_boundaries(
        tokenize(documents(spark, []), tokenizer_file, end_id=1), 8
    ).isEmpty()
