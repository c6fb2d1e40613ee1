"""Quality filtering with interpretable rules learned from labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartload.llm.decision_list import (
    DecisionList,
    TrainingExamples,
    learn_decision_list,
)
from cartload.llm.sampling import sample_labelled
from cartload.llm.statistics import RATIOS, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ties between thresholds go to the earlier feature, so length-dependent features are listed last.
_FEATURES = [*RATIOS, "n_words"]


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_per_class: int = 4000
) -> DecisionList:
    """Learn a decision list that rejects low-quality documents missed by the base rules.

    Args:
        labels: ``doc_id`` and ``label`` (1 for good, 0 for bad). Other labels are ignored. No
            rules are learned unless both classes are present.
        max_per_class: maximum documents per class whose statistics are collected to the driver.
    """
    sample = sample_labelled(docs, labels, max_per_class)
    repartitioned = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    columns = [*_FEATURES, "label", "weight"]
    rows = text_statistics(repartitioned, "label", "weight").select(
        _fails_base_rules(), *columns
    )
    passing = sorted(values for failed, *values in rows.collect() if not failed)
    *features, label, weight = (
        np.array(passing, dtype=float).reshape(-1, len(columns)).T
    )
    statistics = dict(zip(_FEATURES, features, strict=True))
    return learn_decision_list(TrainingExamples(statistics, label == 0, weight))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate the rules on each row independently, in one pass without a shuffle.

    Returns:
        ``doc_id``, the ``text_statistics`` columns, and

        * ``base_failed``: whether the text is too short (including null or empty) or repetitive;
        * ``rule``: the first learned rule that rejects the text, or null;
        * ``kept``: whether the text passes both the base rules and the learned rules.
    """
    doc_stats = text_statistics(docs, "doc_id")
    evaluated = doc_stats.withColumns(
        {"base_failed": _fails_base_rules(), "rule": rules.first_match(doc_stats)}
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive
