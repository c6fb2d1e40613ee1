import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from cartload.llm import string_kernel
from cartload.llm.cut_words import SplitWordMerger
from cartload.llm.sampling import sample_labelled, limit_by_bytes
from cartload.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, labels, generate_text

# The insults and toxic texts below are synthetic test data.
INSULTS = ("dimwit", "scoundrel", "numbskull")


def generate_toxic_text(seed, insult, n_words=40):
    words = generate_text(seed, n_words).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40) if n % 4 else generate_toxic_text(n, INSULTS[n % 3]))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    label_rows += [
        (9001, 1),
        (9003, 1),
        (9002, 0),
        (9004, None),
        (9007, 0),
        (9008, 0),
        (None, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_string_kernel_matches_brute_force():
    def extract_features(word):
        padded = f"<{word}>"
        features = collections.Counter()
        for indices in itertools.combinations(range(len(padded)), 4):
            if (n_skipped := indices[-1] - indices[0] - 3) <= 2:
                features["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**n_skipped
                )
        return features

    words = ["dimwit", "dimxwit", "banana", "ñuñuñu", "a", ""]
    expected = [
        sum(
            weight * extract_features(b)[subsequence]
            for subsequence, weight in extract_features(a).items()
        )
        for a, b in itertools.product(words, words)
    ]
    matrix = string_kernel.kernel_matrix(
        pa.array(words), pa.array(words), np.arange(len(words))
    )
    assert matrix.ravel().tolist() == pytest.approx(expected)


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated = ("DIMWIT", "d i m w i t", "s.c.o.u.n.d.r.e.l", "dim*wit")
    obfuscated += (
        "scouundrel",
        "numbskxull",
        "di mwit",
        "Sco - undrel",
        "nu mb sk ull",
    )
    toxic = [generate_toxic_text(1000 + n, word) for n, word in enumerate(obfuscated)]
    toxic.append(f"{generate_text('long', 20_000)} scoundrel")
    rows = [
        *enumerate(toxic),
        *((n, generate_text(n, 200)) for n in range(2000, 2100)),
        *EDGE_CASE_ROWS,
    ]
    scores = score_toxicity(documents(spark, rows), model).collect()

    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(len(toxic)))
    assert {row.score for row in scores if row.doc_id in (9001, 9002, 9003)} == {0.0}


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["you di mwit"], {"you", "dimwit"}),
        (["dim - wi t"], {"dimwit"}),
        (["a dim wit"], {"a", "dim", "wit"}),
        (["di. mwit"], {"di", "mwit"}),
        (["di", "mwit", "di"], {"di", "mwit"}),
        (["di mwitted"], {"di", "mwitted"}),
        ([""], set()),
    ],
)
def test_merges_fragments_within_sentence_unless_all_are_ordinary_words(
    texts, expected
):
    merger = SplitWordMerger.learn(INSULTS, pa.array(["a", "dim", "wit", "lamp"]))
    sentences = string_kernel.split_sentences(pa.array(texts), merger)
    assert set(sentences.vocabulary.take(sentences.codes).to_pylist()) == expected


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    docs = documents(spark, [(1, generate_toxic_text(1, "dimwit")), *EDGE_CASE_ROWS])
    assert_same_rows(drop_toxic(docs, model), documents(spark, EDGE_CASE_ROWS))


@pytest.mark.parametrize("rows", [[], [(1, "dimwit")]])
def test_model_trained_with_missing_class_drops_no_rows(spark, rows):
    docs = documents(spark, rows)
    degenerate_model = train_toxicity_model(docs, labels(spark, [(1, 1)]))
    assert drop_toxic(docs, degenerate_model).count() == len(rows)


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n, "ten bytes.") for n in range(300)])
    sample = sample_labelled(
        docs, labels(spark, [(n, int(n < 5)) for n in range(205)]), 20
    )
    assert_same_rows(
        sample.groupBy("label", "weight").count(), [(0, 10.0, 20), (1, 1.0, 5)]
    )
    assert limit_by_bytes(sample, 79).count() == 7


def test_sample_spans_multiple_partitions_until_byte_limit_is_applied(spark):
    rows = [(n, "x" * (100_000 if n % 2 else 10)) for n in range(40)] + [
        (0, "again")
    ] * 100
    sample = sample_labelled(
        documents(spark, rows), labels(spark, [(n, 0) for n in range(40)]), 65
    )
    assert sample.count() == 130
    assert sample.select(spark_partition_id()).distinct().count() > 1

    limited_rows = limit_by_bytes(sample, 150).collect()
    assert 140 < sum(len(row.text) for row in limited_rows) <= 150
    assert [row.draw for row in limited_rows] == sorted(
        row.draw for row in limited_rows
    )
