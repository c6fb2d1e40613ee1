import collections
import hashlib

import pytest
from pyspark.sql.functions import col

from cartload.llm import text
from cartload.llm.exact import find_exact_duplicates
from cartload.session import overridden
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, ascii_lower, documents, null_last


def brute_force_duplicates(rows):
    ids_by_text = collections.defaultdict(list)
    for doc_id, doc_text, *_ in rows:
        ids_by_text[ascii_lower(doc_text)].append(doc_id)
    for doc_text, ids in ids_by_text.items():
        ids.sort(key=null_last)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                doc_text.encode()
            ).hexdigest()


@pytest.mark.parametrize(("fan_in", "slots"), [(2, 11), (8, 1)])
def test_duplicate_groups_match_brute_force_for_any_tree_shape(
    spark, at_scale, fan_in, slots
):
    rows = [(n, "Hot" if n % 3 == 0 else f"text {n % 70}") for n in range(300)]
    rows += [
        (None, "HOT"),
        (300, "É"),
        (301, "é"),
        (302, "Aé"),
        (303, "aé"),
        *EDGE_CASE_ROWS,
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": str(slots)}):
        actual = find_exact_duplicates(
            documents(spark, rows, 13), normalize=text.ascii_lower, fan_in=fan_in
        )
        assert_same_rows(actual, brute_force_duplicates(rows))


def test_identifier_determines_which_duplicate_is_kept(spark):
    docs = documents(
        spark, [(1, "a", None), (2, "a", "web"), (4, "a", "books"), (3, "a", "books")]
    )
    actual = find_exact_duplicates(docs, identifier=col("source"))
    assert_same_rows(actual.select("doc_id", "keep_id"), [(n, 3) for n in range(1, 5)])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
