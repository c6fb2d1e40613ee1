"""Impute missing product categories.

Uses a Gaussian naive Bayes classifier on a product's size, shape, weight and price, with the
seller's category distribution as the prior. Training takes two aggregations and no iteration.
Null features are left out of the likelihood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    right,
    try_divide,
    var_pop,
)

from cartload.learning.quality import evaluate_classification
from cartload.models.warehouse import Warehouse
from cartload.operators.ranking import global_aggregate
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize
from cartload.storage.store import Store

# Length, height, width and weight are correlated, whereas these ratios are nearly independent.
FEATURES = {
    "size": "ln(volume)",
    "slimness": "ln(try_divide(product_length_cm, product_width_cm))",
    "tallness": "ln(try_divide(product_height_cm, cbrt(volume)))",
    "heft": "ln(try_divide(product_weight_g, pow(cbrt(volume), 2)))",
    "dearness": "IF(price < double('inf'), ln(price), NULL)",
}
MIN_VARIANCE = 1e-3
# Pseudo-count for smoothing a seller's category distribution towards the catalogue's.
SELLER_PRIOR_PRODUCTS = 3
# Products whose id ends in one of these are held out from training to measure accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def build_product_features(warehouse: Warehouse) -> DataFrame:
    """Return every product with its ``known_category``, its features, and one of its sellers."""
    sales = (
        warehouse["stg_order_items"]
        .groupBy("product_id")
        .agg(avg("price").alias("price"), F.min("seller_id").alias("seller_id"))
    )
    return (
        warehouse["stg_products"]
        .join(sales, "product_id", "left")
        .selectExpr(
            "*",
            "1D * product_length_cm * product_height_cm * product_width_cm AS volume",
        )
        .selectExpr(
            "product_id",
            "product_category_name AS known_category",
            "seller_id",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def predict_categories(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``inference_df``. It is null if ``train_df`` is empty."""
    # Both collected lists hold at most one entry per category.
    category_stats = (
        _compute_category_stats(train_df)
        .agg(F.expr("collect_list(struct(*))"))
        .scalar()
    )
    seller_category_counts = (
        train_df.groupBy("seller_id", "known_category")
        .count()
        .groupBy("seller_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(known_category, count))) AS assortment"
            )
        )
    )
    prior = f"zeroifnull(assortment[profile.category]) + {SELLER_PRIOR_PRODUCTS} * profile.share"
    squared_distance = " + ".join(
        f"zeroifnull(pow({name} - profile.{name}, 2) / profile.{name}_variance)"
        for name in FEATURES
    )
    log_posterior = f"profile -> struct(ln({prior}) - ({squared_distance}) / 2, profile.category AS category)"
    return (
        skew_join(
            inference_df,
            seller_category_counts,
            "seller_id",
            spread_by=["product_id"],
            how="left",
        )
        .withColumn("profiles", category_stats)
        .selectExpr(
            *inference_df.columns,
            f"array_max(transform(profiles, {log_posterior})).category AS predicted_category",
        )
    )


def category_imputation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict categories for uncategorised products and for a holdout set of labelled ones.

    The predictions and the holdout accuracy are published as separate tables. The catalogue is
    not modified.
    """
    store = Store(spark, output_dir)
    products = materialize(
        build_product_features(Warehouse.from_exports(spark, source_dir))
    )
    is_held_out = right("product_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    needs_prediction = isnull("known_category") | is_held_out
    scored = predict_categories(
        products.where(~needs_prediction), products.where(needs_prediction)
    )

    eval_columns = ("known_category", "predicted_category")
    predictions = store.replace(
        "category_proposals", scored.select("product_id", *eval_columns)
    )
    store.replace(
        "category_quality", evaluate_classification(predictions, *eval_columns)
    )
    store.publish()
    return predictions


def _compute_category_stats(train_df: DataFrame) -> DataFrame:
    """Compute each category's share and feature means, and variances pooled across categories."""
    aggregations = [(count("*") / global_aggregate(F.sum(count("*")))).alias("share")]
    for name in FEATURES:
        sum_of_squares = global_aggregate(F.sum(var_pop(name) * count(name)))
        degrees_of_freedom = global_aggregate(F.sum(greatest(count(name) - 1, lit(0))))
        variance = greatest(
            try_divide(sum_of_squares, degrees_of_freedom), lit(MIN_VARIANCE)
        )
        mean = coalesce(avg(name), global_aggregate(avg(avg(name))))
        aggregations += [mean.alias(name), variance.alias(f"{name}_variance")]
    return train_df.groupBy(col("known_category").alias("category")).agg(*aggregations)
