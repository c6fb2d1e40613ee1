"""Detect negative reviews from their text.

Uses logistic regression on hashed unigrams and bigrams. Bigrams capture negations such as "sem
defeito", and feature hashing keeps the model size fixed regardless of vocabulary size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract_all

from cartload.functions.text import normalize_text
from cartload.functions.times import timestamp_ntz_literal
from cartload.learning.quality import TRAIN_CUTOFF_DATE, evaluate_ranking
from cartload.models.warehouse import Warehouse
from cartload.storage.scratch import materialize
from cartload.storage.store import Store

HASH_BUCKETS = 1 << 16
REGULARIZATION = 0.05
MAX_ITERATIONS = 25
MODEL_NAME = "review_text_model"


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add hashed n-gram ``features`` to staged reviews, using the full title and message."""
    text = normalize_text(
        concat_ws(" ", "review_comment_title", "review_comment_message")
    )
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+|\p{So}"), 0)
    bigrams = (
        "transform(words, (word, index) -> concat_ws(' ', word, get(words, index + 1)))"
    )
    tokenized = reviews.withColumn("words", tokens)
    terms = tokenized.selectExpr(*reviews.columns, f"concat(words, {bigrams}) AS terms")
    hashing_tf = HashingTF(numFeatures=HASH_BUCKETS, binary=True)
    return (
        hashing_tf.setInputCol("terms")
        .setOutputCol("features")
        .transform(terms)
        .drop("terms")
    )


def train(train_df: DataFrame, store: Store) -> None:
    """Fit the model on rows with ``features`` and ``is_negative``, and save it in the store."""
    if train_df.isEmpty():
        store.properties[MODEL_NAME] = None
        return
    estimator = LogisticRegression(
        family="binomial", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(
        train_df.selectExpr("features", "double(is_negative) AS label")
    )
    store.properties[MODEL_NAME] = store.new_part(MODEL_NAME)
    model.save(f"{store.root}/{store.properties[MODEL_NAME]}")


def score(reviews: DataFrame, store: Store) -> DataFrame:
    """Add the saved model's ``negative_probability`` to rows with ``features``.

    If the training set was empty, the probability defaults to 0.5.
    """
    if store.properties[MODEL_NAME] is None:
        return reviews.withColumn("negative_probability", lit(0.5))
    model = LogisticRegressionModel.load(f"{store.root}/{store.properties[MODEL_NAME]}")
    probability = vector_to_array("probability")[1].alias("negative_probability")
    return model.transform(reviews).select(*reviews.columns, probability)


def review_text_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    learn_before: dt.date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train a negative-review classifier on comments before ``learn_before`` and score the rest.

    A review is negative if its score is 1 or 2. Publishes the model, the predictions and their
    ROC AUC.
    """
    store = Store(spark, output_dir)
    reviews_with_text = (
        Warehouse.from_exports(spark, source_dir)["stg_reviews"]
        .where("review_score BETWEEN 1 AND 5 AND review_created_at IS NOT NULL")
        .where(col("review_comment_message").rlike(r"[^ \t\r\n]"))
        .distinct()
    )
    examples = materialize(
        with_text_features(reviews_with_text).selectExpr(
            "review_id",
            "order_id",
            "review_created_at",
            "review_score <= 2 AS is_negative",
            "features",
        )
    )
    is_train = col("review_created_at") < timestamp_ntz_literal(learn_before)
    train(examples.where(is_train), store)

    eval_columns = ("is_negative", "negative_probability")
    scored = score(examples.where(~is_train), store).select(
        "review_id", "order_id", *eval_columns
    )
    predictions = store.replace("review_text_predictions", scored)
    store.replace("review_text_quality", evaluate_ranking(predictions, *eval_columns))
    store.publish()
    return predictions
