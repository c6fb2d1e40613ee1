"""Input readers and production settings shared by the corpus queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit, row_number

from cartload.llm.mixing import MixPlan, plan_mix
from cartload.llm.packing import split_at_sequence_boundaries, tokenize
from cartload.llm.sentence_svm import SentenceSvm
from cartload.llm.toxicity import train_toxicity_model
from cartload.sources.exports import export_path

FOLDS = 5

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(export_path(source_dir, "documents"))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on.

    Returns null for a null id, which also excludes its label from training.
    """
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def read_training_labels(
    spark: SparkSession, source_dir: str, column: str
) -> DataFrame:
    """Read ``column`` from the ``labels`` table as ``label``, excluding the holdout set."""
    labels = spark.read.parquet(export_path(source_dir, "labels"))
    return labels.where(~held_out()).select("doc_id", col(column).alias("label"))


def build_toxicity_model(docs: DataFrame, source_dir: str) -> SentenceSvm:
    return train_toxicity_model(
        docs, read_training_labels(docs.sparkSession, source_dir, "toxic")
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[rank % len(SOURCE_WEIGHTS)]
    return plan_mix(docs, weight, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS)


def build_sequence_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed segments with token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    tokenized = tokenize(
        docs, tokenizer_file, end_id=END_OF_DOCUMENT, parse_special_tokens=True
    )
    return split_at_sequence_boundaries(tokenized, SEQUENCE_LENGTH)
