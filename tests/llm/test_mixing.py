import collections

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartload.llm import recipe
from cartload.llm.mixing import plan_mix
from tests.llm.made_up import EDGE_CASE_ROWS, documents, split_words


def totals_by_source(allocation):
    totals = allocation.groupBy("source", "target").agg(F.sum("taken"))
    return {
        source: (target, sampled_size)
        for source, target, sampled_size in totals.collect()
    }


def test_unused_budget_of_small_source_is_redistributed_by_weight(spark, at_scale):
    # Weights 5, 2, 1, 5 split 1,500 words. "B" is capped at 40 and null at 160, leaving 1,300.
    doc_counts = {"B": 2, "a": 60, "é": 30, None: 8}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)]
    )
    assert totals_by_source(recipe.plan_source_mix(docs).allocation()) == {
        "B": (40, 40),
        "a": (pytest.approx(2600 / 3), 870),
        "é": (pytest.approx(1300 / 3), 430),
        None: (160, 160),
    }


def test_refined_thresholds_meet_targets_and_produce_nested_samples(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "IF(id % 3 = 0, 'a', 'b') AS source",
        "id % 7 AS tokens",
    )
    sampled_ids = []
    for budget in (0.2, 0.21):
        allocation = plan_mix(
            docs, {"a": 1, "b": 1}, budget=budget, size=col("tokens")
        ).allocation()
        assert all(
            abs(target - actual) <= 3.5
            for target, actual in totals_by_source(allocation).values()
        )
        sampled_ids.append(
            {row.doc_id for row in allocation.where("copies > 0").collect()}
        )
    assert sampled_ids[0] < sampled_ids[1]


def test_sampled_copies_match_allocation_for_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = plan_mix(docs, {"web": 1, None: 1}, budget=0.015, max_epochs=2)
    allocation = mix.allocation().collect()
    expected_sizes = collections.Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        collections.Counter((row.doc_id, row.size) for row in allocation)
        == expected_sizes
    )
    assert {row.copies for row in allocation if row.source == "books"} == {0}
    assert {row.copies for row in allocation if row.source == "web"} == {1, 2}

    sample = mix.take(docs)
    expected_counts = collections.Counter(
        row.doc_id for row in allocation for _ in range(row.copies)
    )
    assert sample.columns == docs.columns
    assert (
        collections.Counter(row.doc_id for row in sample.collect()) == expected_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web"), (2, "", None)]])
def test_empty_or_blank_corpus_gets_zero_allocation(spark, rows):
    allocation = recipe.plan_source_mix(documents(spark, rows)).allocation()
    assert allocation.select("target", "taken").collect() == [(0.0, 0)] * len(rows)
