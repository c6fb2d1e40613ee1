"""A weakly supervised quality classifier that requires no manual labels.

Heuristic labelling functions vote on every document. A label model estimates each function's
accuracy from their agreement across the corpus. Its posterior labels are used to train a hashed
linear scorer on the text itself, which generalizes to documents where all functions abstain.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from cartload.llm.batches import Chunks, Columns, map_chunks
from cartload.llm.hashed_scorer import HashedScorer, fit_hashed_scorer
from cartload.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from cartload.llm.sampling import sample_documents, limit_by_bytes
from cartload.llm.statistics import text_statistics
from cartload.llm.text import document_text

# Limits the vote patterns collected to the driver to at most 3 ** MAX_LABELLERS.
MAX_LABELLERS = 12


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad or good using SQL predicates on ``text_statistics``; abstains if neither holds."""

    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction("symbols_per_word > 0.1"),
    "letters": LabellingFunction("n_words >= 20 AND non_letter_share > 0.2"),
    "word_length": LabellingFunction(
        "n_words >= 20 AND mean_word_length NOT BETWEEN 3 AND 10"
    ),
    "echoes": LabellingFunction("n_echoes >= 5 AND echo_share > 0.1"),
    "repeats": LabellingFunction("repeat_share > 0.3"),
    "vocabulary": LabellingFunction(
        "n_words BETWEEN 20 AND 5000 AND distinct_word_share < 0.3"
    ),
    "function_words": LabellingFunction(
        bad_if="n_words >= 40 AND short_word_share < 0.1",
        good_if="short_word_share BETWEEN 0.2 AND 0.6 AND echo_share < 0.1",
    ),
    "sentences": LabellingFunction(
        bad_if="n_words >= 50 AND n_ended_lines = 0 AND non_letter_share < 0.002",
        good_if="ended_line_share >= 0.5 AND symbols_per_word < 0.05 AND echo_share < 0.1",
    ),
    "prose": LabellingFunction(
        bad_if="n_words = 0",
        good_if="symbols_per_word < 0.05 AND repeat_share < 0.2 AND echo_share < 0.1",
    ),
}


@dataclass(frozen=True)
class QualityClassifier:
    """A trained scorer, its label model and the estimated accuracy of each labelling function."""

    scorer: HashedScorer
    label_model: LabelModel
    accuracies: dict[str, float]


def train_quality_classifier(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    *,
    max_sample_rows: int = 4000,
    max_sample_bytes: int = 16 << 20,
) -> QualityClassifier:
    """Fit the label model on votes from the full corpus, then fit the scorer on a sample.

    Args:
        max_sample_rows: maximum number of texts collected to the driver to fit the scorer.
        max_sample_bytes: maximum total size of the collected texts.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be between 1 and {MAX_LABELLERS} labellers")
    votes = array(*(labeller.vote() for labeller in labellers.values())).alias("votes")

    def to_label_matrix(rows: list[list[int]]) -> np.ndarray:
        return np.array(rows, int).reshape(-1, len(labellers))

    counts = sorted(text_statistics(docs).groupBy(votes).count().collect())
    label_model = fit_label_model(
        to_label_matrix([pattern for pattern, _ in counts]),
        np.array([n for _, n in counts]),
    )

    sample = limit_by_bytes(sample_documents(docs, max_sample_rows), max_sample_bytes)
    repartitioned = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    sample_stats = text_statistics(
        repartitioned.withColumn("example", col("text")), "example"
    )
    table = sample_stats.select("example", votes).toArrow().sort_by("example")
    targets = label_model.posterior(to_label_matrix(table["votes"].to_pylist()))
    return QualityClassifier(
        fit_hashed_scorer(table["example"].combine_chunks(), targets),
        label_model,
        dict(zip(labellers, label_model.accuracies().tolist(), strict=True)),
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, *, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of good quality) and ``kept`` for each input row.

    Text that is null or has no words scores 0.
    """
    scored = map_chunks(
        docs.select("doc_id", document_text().alias("text")),
        functools.partial(_score_partition, scorer=classifier.scorer),
        carried=["doc_id"],
        added="score double",
    )
    return scored.withColumn("kept", col("score") >= threshold)


def _score_partition(chunks: Chunks, scorer: HashedScorer) -> Columns:
    for chunk in chunks:
        yield chunk["doc_id"], scorer.score(chunk["text"])
