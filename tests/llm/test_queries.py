"""Test the corpus queries on the sample tables against reference SQL and held-out labels."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from cartload.llm import queries
from cartload.sql_twins import get_reference_sql
from tests.comparison import assert_same_rows


def held_out_labels(sample_dir, column):
    rows = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    return {
        r["doc_id"]: r[column] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }


def accuracy(predictions, labels):
    return sum(predictions[doc_id] == label for doc_id, label in labels.items()) / len(
        labels
    )


@pytest.mark.parametrize(
    "name",
    ["exact_copies", "boilerplate_lines", "repeated_passages", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(get_reference_sql(name))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_toxicity_model_has_high_held_out_accuracy_and_auc(spark, sample_dir):
    labels = held_out_labels(sample_dir, "toxic")
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(rows[doc_id].held_out for doc_id in labels)
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    assert (
        accuracy({doc_id: row.predicted for doc_id, row in rows.items()}, labels) > 0.93
    )
    toxic, clean = (
        [rows[i].score for i in labels if labels[i] == label] for label in (1, 0)
    )
    assert sum(a > b for a in toxic for b in clean) > 0.95 * len(toxic) * len(clean)


def test_learned_rules_have_high_held_out_accuracy(spark, sample_dir):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    predictions = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = {
        i: label
        for i, label in held_out_labels(sample_dir, "quality").items()
        if i in predictions
    }
    assert accuracy(predictions, labels) > 0.97


def test_quality_classifier_has_high_accuracy_on_unseen_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert accuracy(predictions, held_out_labels(sample_dir, "quality")) > 0.97
