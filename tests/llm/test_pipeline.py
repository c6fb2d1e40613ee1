import collections

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from cartload.storage.scratch import materialize
from tests.llm.made_up import EDGE_CASE_ROWS, documents, labels, generate_text

CLEAN, TOXIC = range(100), range(100, 140)
COPY, NEAR_COPY, ONLY_FOOTER = 200, 201, 202


def write_sources(spark, source_dir, doc_rows, label_rows):
    docs = documents(spark, doc_rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{source_dir}/documents.parquet")
    labels(spark, label_rows).toDF("doc_id", "toxic").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return str(source_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    rows = [
        (n, f"{generate_text(n, 100)}\nFooter", "web" if n % 3 else "news")
        for n in CLEAN
    ]
    # Synthetic toxic documents.
    rows += [
        (n, f"{generate_text(n, 40)} scoundrel {generate_text(-n, 40)}", "web")
        for n in TOXIC
    ]
    rows += [
        (COPY, generate_text(5, 100), "web"),
        (NEAR_COPY, f"{generate_text(6, 100)} more", "web"),
    ]
    rows += [(ONLY_FOOTER, "footer\n", "web"), *EDGE_CASE_ROWS]
    label_rows = [(n, int(n in TOXIC)) for n in range(130)]
    source_dir = write_sources(
        spark, tmp_path_factory.mktemp("corpus"), rows, label_rows
    )

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, source_dir))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def ids(rows):
    return collections.Counter(row.doc_id for row in rows)


def test_toxicity_stage_drops_only_toxic_documents(after):
    expected = [
        *CLEAN,
        COPY,
        NEAR_COPY,
        ONLY_FOOTER,
        *(row[0] for row in EDGE_CASE_ROWS),
    ]
    assert ids(after["toxicity"]) == collections.Counter(expected)


def test_line_dedup_keeps_only_first_occurrence_of_footer(after):
    rows = after["line_dedup"]
    assert [row.doc_id for row in rows if "Footer" in (row.text or "")] == [0]
    assert ids(after["toxicity"]) - ids(rows) == {ONLY_FOOTER: 1}
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_near_dedup_keeps_one_document_per_group(after):
    dropped = ids(after["line_dedup"]) - ids(after["near_duplicates"])
    assert dropped == {COPY: 1, NEAR_COPY: 1, 9008: 1}


def test_packing_includes_every_sampled_copy(after):
    copy_counts = ids(after["mixing"])
    assert {copy_counts[n] for n in CLEAN} <= {1, 2} and 2 in copy_counts.values()
    assert (
        ids(segment for segment in after["packing"] if segment.start == 0)
        == copy_counts
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_sources(spark, tmp_path, [], [])).isEmpty()
