"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from cartload.llm import recipe
from cartload.llm.jaccard import jaccard_join
from cartload.llm.lines import apply_bitmaps, build_keep_bitmaps
from cartload.llm.text import WORD_PATTERN
from cartload.llm.toxicity import drop_toxic
from cartload.storage.scratch import materialize, working_tables

BOILERPLATE_MIN_DOCS = 10


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a toxic sentence. Documents with null or empty text are kept.

    The model is trained on the labelled documents in the source directory.
    """
    return drop_toxic(
        docs, recipe.build_toxicity_model(recipe.read_documents(spark, sf_dir), sf_dir)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line that appears in ten or more documents.

    A document with lines removed has its ``n_chars`` recomputed, and is dropped if no words remain.
    All other documents pass through unchanged, including those with null or empty text.
    """
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_docs=BOILERPLATE_MIN_DOCS)
    )
    cleaned_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        cleaned_doc = cleaned_doc.withField("n_chars", n_chars)
    retained_docs = (
        when(col("n_dropped") == 0, array("document"))
        .when(col("kept_text").rlike(WORD_PATTERN), array(cleaned_doc))
        .alias("kept")
    )
    return deduped_df.select(inline(retained_docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Documents without words are never treated as duplicates and are all kept.
    """
    return jaccard_join(docs, shingle_words=5, threshold=0.8).one_of_each_component(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return recipe.plan_source_mix(docs).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences with their token IDs.

    The two copies of an upsampled document have different ``doc_offset`` values.
    """
    return recipe.build_sequence_segments(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in shared cluster storage."""
    *upstream_stages, (_, last_stage) = STAGES
    docs = recipe.read_documents(spark, sf_dir)
    with working_tables(spark) as save:
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
