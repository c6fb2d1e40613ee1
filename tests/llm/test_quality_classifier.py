import numpy as np
import pytest

from cartload.llm.label_model import ABSTAIN, fit_label_model
from cartload.llm.quality_classifier import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    score_quality,
    train_quality_classifier,
)
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text


def generate_mixed_quality_text(seed):
    """Generate synthetic text, deliberately corrupted for three out of every ten seeds."""
    text = generate_text(seed, 30 + seed % 90)
    corrupted = (
        text.replace(" ", "### "),
        text.replace(" ", " | "),
        " ".join(word for word in text.split() for _ in range(6)),
    )
    return corrupted[seed % 10] if seed % 10 < len(corrupted) else text


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    y_true = rng.random(40_000) < 0.7
    votes = ((rng.random((40_000, 5)) < accuracies) == y_true[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        majority_vote == y_true
    ).mean() + 0.03


def test_classifies_unseen_texts_despite_uninformative_labelling_function(spark):
    labelling_functions = LABELLING_FUNCTIONS | {
        "coin": LabellingFunction("word_chars % 2 = 0", "true")
    }
    docs = documents(
        spark,
        [(n, generate_mixed_quality_text(n)) for n in range(300)] + EDGE_CASE_ROWS,
    )
    classifier = train_quality_classifier(
        docs, labelling_functions, max_sample_rows=200
    )
    assert (
        classifier.accuracies["coin"] < 0.65 < 0.95 < classifier.accuracies["symbols"]
    )

    unseen = [(n, generate_mixed_quality_text(n)) for n in range(1000, 1100)]
    scored = score_quality(
        documents(spark, unseen + EDGE_CASE_ROWS), classifier
    ).collect()
    predictions = {(row.doc_id, row.kept) for row in scored}
    assert len(scored) == len(unseen + EDGE_CASE_ROWS)
    assert {(n, n % 10 > 2) for n, _ in unseen} | {
        (9006, True),
        (9008, True),
    } <= predictions
    assert {row.score for row in scored if row.doc_id in (9001, 9002, 9003)} == {0.0}


@pytest.mark.parametrize("size", [0, 40])
def test_keeps_all_documents_in_clean_corpus(spark, size):
    docs = documents(spark, [(n, generate_text(n, 5 + 3 * n)) for n in range(size)])
    scored = score_quality(docs, train_quality_classifier(docs))
    assert [row.kept for row in scored.collect()] == [True] * size
