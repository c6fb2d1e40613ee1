import collections
import random
import re

import numpy as np

from cartload.llm.decision_list import TrainingExamples, learn_decision_list
from cartload.llm.quality_rules import apply_quality_rules, learn_quality_rules
from cartload.llm.statistics import text_statistics
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
    split_words,
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = collections.Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ("a ", "a ", "a ", "#🙂\n", "\n")
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(80)]
    rows += [
        (80, "a " * 8),
        (81, "a " * 9),
        (82, "x\n x\nx\r\nx"),
        (83, "p q " * 20_000),
    ]
    rows += EDGE_CASE_ROWS
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = text_statistics(documents(spark, rows), "doc_id").select(
        "doc_id", *columns
    )
    assert_same_rows(actual, [(row[0], *base_counts(row[1])) for row in rows])


def test_sequential_covering_recovers_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    statistics = dict(zip("abcd", rng.random((4, 6000)), strict=True))
    y_true = (statistics["a"] > 0.9) | (
        (statistics["b"] <= 0.3) & (statistics["c"] > 0.6)
    )
    examples = TrainingExamples(
        statistics, y_true ^ (rng.random(6000) < 0.03), np.ones(6000)
    )
    train_mask = np.arange(6000) < 4000

    rules = learn_decision_list(examples.where(train_mask)).rules
    rejected = np.any([rule.holds(statistics) for rule in rules], axis=0)
    assert (rejected == y_true)[~train_mask].mean() > 0.985
    used_statistics = sorted(
        sorted({threshold.statistic for threshold in rule.thresholds})
        for rule in rules[:2]
    )
    assert used_statistics == [["a"], ["b", "c"]]


def test_learned_rules_reject_unseen_corrupted_text_and_are_valid_sql(spark):
    # Synthetic text, with every fourth document deliberately corrupted.
    texts = (generate_text(n, 30 + n % 9 * 20) for n in range(120))
    rows = [
        (n, text if n % 4 else text.replace(" ", " | ")) for n, text in enumerate(texts)
    ]
    label_rows = [(n, int(n % 4 != 0)) for n in range(60)] + [
        (1, None),
        (None, 0),
        (777, 0),
        (2, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    rules = learn_quality_rules(docs, labels(spark, label_rows), max_per_class=30)
    classified = apply_quality_rules(docs, rules)

    predictions = {
        (row.doc_id, row.base_failed, row.kept) for row in classified.collect()
    }
    assert {(n, False, n % 4 != 0) for n in range(120)} <= predictions
    assert {
        (9001, True, False),
        (9002, True, False),
        (9006, False, True),
    } <= predictions
    [rule] = rules.rules
    assert classified.where(f"doc_id < 120 AND {rule}").count() == 30


def test_only_base_rules_apply_without_labels(spark):
    empty_docs = documents(spark, [])
    rules = learn_quality_rules(empty_docs, labels(spark, []))
    docs = documents(
        spark,
        [
            (1, generate_text(1, 19)),
            (2, generate_text(2, 20)),
            (3, generate_text(3, 50) + " a" * 22),
        ],
    )
    assert apply_quality_rules(empty_docs, rules).isEmpty()
    assert [
        row.doc_id for row in apply_quality_rules(docs, rules).collect() if row.kept
    ] == [2]
