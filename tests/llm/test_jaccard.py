import itertools
import random

import pytest

from cartload.llm.jaccard import jaccard_join
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    null_last,
    generate_text,
    split_words,
)
from tests.settings import simulate_large_tables


def shingles(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, bool(words)))
    return frozenset(tuple(words[start : start + 3]) for start in starts)


def generate_rows():
    rng, texts = random.Random(3), []
    for group in range(3):
        original = split_words(generate_text(group, 70))
        texts += [" ".join(original)] * (group * 25)
        for _ in range(30):
            words = original[: rng.choice((70, 70, 66, 60))]
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(len(words))] = rng.choice(
                    ("x", "y", f"z{len(texts)}")
                )
            texts.append(" ".join(words))
    chain = split_words(generate_text("chain", 200))
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 100, 5)]
    # Texts that differ only by a unique suffix: similar, transitively connected, and dissimilar.
    for group, n_unique, with_original in (
        ("a", 1, False),
        ("b", 5, True),
        ("c", 5, False),
    ):
        suffixes = [
            " ".join(f"{group}{copy}-{n}" for n in range(n_unique))
            for copy in range(25)
        ]
        texts += [
            f"{generate_text(group, 30)} {suffix}"
            for suffix in suffixes + [""] * with_original
        ]
    # Sharing 8 of 10 shingles is exactly at the threshold; 7 of 10 is just below it.
    texts += [
        " ".join(letters) for letters in ("abcdefghijkl", "abcdefghij", "mnopqrstuvwx")
    ]
    texts += [" ".join("mnopqrstu"), "Two words", "two\nWORDS", "É", "é"]
    return [
        *enumerate(rng.sample(texts, len(texts))),
        (None, "two words"),
        *EDGE_CASE_ROWS,
    ]


ROWS = generate_rows()
SHINGLE_SETS = {shingles(row[1]) for row in ROWS} - {frozenset()}
SIMILAR_PAIRS = [
    (a, b)
    for a, b in itertools.combinations(SHINGLE_SETS, 2)
    if 5 * len(a & b) >= 4 * len(a | b)
]


def brute_force_components():
    components = {shingle_set: {shingle_set} for shingle_set in SHINGLE_SETS}
    for a, b in SIMILAR_PAIRS:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    docs = [(row[0], shingles(row[1])) for row in ROWS]
    for doc_id, doc_shingles in docs:
        ids = (
            [other_id for other_id, other in docs if other in components[doc_shingles]]
            if doc_shingles
            else [doc_id]
        )
        yield doc_id, len(doc_shingles), min(ids, key=null_last), len(ids)


@pytest.fixture(scope="module")
def joined(spark):
    with simulate_large_tables(spark):
        return jaccard_join(documents(spark, ROWS), shingle_words=3, threshold=0.8)


def test_connected_components_match_brute_force(joined, at_scale):
    assert_same_rows(joined.components(), brute_force_components())


def test_links_list_each_similar_pair_of_distinct_sets_once(joined):
    expected = [(len(a & b), len(a | b)) for a, b in SIMILAR_PAIRS]
    assert (8, 10) in expected
    assert_same_rows(joined.links().select("n_common", "n_union"), expected)


def test_keeps_one_row_per_component(spark, joined):
    docs = documents(spark, ROWS)
    deduplicated = joined.one_of_each_component(docs)
    representatives = {
        (c, n) for doc_id, n, c, _ in brute_force_components() if n and doc_id == c
    }
    blank_doc_ids = [row[0] for row in ROWS if not split_words(row[1])]
    # ID 9009 is shared by two unrelated texts with the same shingle count.
    expected = [*(doc_id for doc_id, _ in representatives), 9009, *blank_doc_ids]
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), zip(expected))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).components().isEmpty()
