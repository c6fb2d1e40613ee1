"""Document toxicity scoring with a sentence-level string-kernel classifier.

The classifier is fitted on a bounded sample and applied to every sentence of every text, in one
pass without a shuffle. A text is scored by its most toxic sentences, regardless of their position.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from cartload.llm.batches import Chunks, Columns, map_chunks
from cartload.llm.sampling import sample_labelled, limit_by_bytes
from cartload.llm.sentence_svm import SentenceSvm, fit_sentence_svm
from cartload.llm.text import document_text, with_document_struct

# A sentence on the classifier's margin scores about 0.95 or 0.05.
_SIGMOID_STEEPNESS = 1.5


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 1500,
    max_sample_bytes: int = 12 << 20,
    n_landmarks: int = 600,
    cost: float = 0.1,
) -> SentenceSvm:
    """Train the classifier on labelled documents, or labelled sentences passed as documents.

    Args:
        labels: ``doc_id`` and ``label``, 1 for toxic and 0 for clean. Other labels are ignored.
            If either class is missing, the model classifies nothing as toxic.
        max_per_class: maximum number of texts per label to collect for training.
        max_sample_bytes: maximum total size of the collected texts.
        n_landmarks: rank of the kernel approximation.
        cost: penalty for margin violations relative to the regularization term.
    """
    sample = limit_by_bytes(
        sample_labelled(docs, labels, max_per_class), max_sample_bytes
    )
    table = sample.select(_valid_text(), "label").toArrow()
    texts = table["text"].combine_chunks()
    is_toxic = table["label"].to_numpy() == 1
    return fit_sentence_svm(texts, is_toxic, n_landmarks=n_landmarks, cost=cost)


def score_toxicity(docs: DataFrame, model: SentenceSvm) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its text.

    A score of 0.5 or higher indicates toxic text. Null texts and texts without words score 0.
    """
    return _score_rows(docs.select("doc_id", _valid_text()), model, "doc_id")


def drop_toxic(
    docs: DataFrame, model: SentenceSvm, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, unchanged."""
    scored = _score_rows(with_document_struct(docs, _valid_text()), model, "document")
    return scored.where(col("score") < threshold).select("document.*")


def _valid_text() -> Column:
    return make_valid_utf8(document_text()).alias("text")


def _score_rows(df: DataFrame, model: SentenceSvm, carried: str) -> DataFrame:
    score_fn = functools.partial(_score_partition, model=model, carried=carried)
    return map_chunks(df, score_fn, carried=[carried], added="score double")


def _score_partition(chunks: Chunks, model: SentenceSvm, carried: str) -> Columns:
    weights = model.weights()
    for chunk in chunks:
        margin = model.text_margins(chunk["text"], weights)
        yield chunk[carried], (1 + np.tanh(_SIGMOID_STEEPNESS * margin)) / 2
