"""Product analyses: revenue concentration and market basket analysis."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit

from cartload.functions.numbers import to_cents, percent
from cartload.models.warehouse import Warehouse
from cartload.operators.ordered import running_totals
from cartload.operators.pairs import find_cooccurring_pairs
from cartload.operators.ranking import descending_order
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize

# Class A covers the first 80% of cumulative revenue, class B up to 95%, and class C the rest.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def revenue_concentration(warehouse: Warehouse) -> DataFrame:
    """Return each product's revenue rank, cumulative revenue share and ABC class.

    Shares include only positive revenue. Sums are in whole cents, so class boundaries are exact.
    """
    products = warehouse["dim_products"].select(
        "product_id", to_cents("total_revenue").alias("cents")
    )
    ranked_products = running_totals(
        products,
        group_by=[],
        order_by=descending_order("cents", "product_id"),
        amounts={"products": lit(1), "earned": expr("greatest(cents, 0)")},
    )
    preceding_revenue = "CAST(running_earned - cents AS decimal(20))"
    abc_class = f"""CASE
        WHEN cents > 0 AND {preceding_revenue} < total_earned * {CLASS_A_PCT / 100} THEN 'A'
        WHEN cents > 0 AND {preceding_revenue} < total_earned * {CLASS_B_PCT / 100} THEN 'B'
        ELSE 'C'
    END"""
    return ranked_products.select(
        "product_id",
        expr("cents / 100 AS total_revenue"),
        expr("running_products AS rank"),
        percent("running_earned", "total_earned").alias("cumulative_pct"),
        expr(abc_class).alias("abc_class"),
    )


def find_co_purchased_products(warehouse: Warehouse) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, in both directions.

    ``confidence`` is the share of the product's orders that also contain the other product, and
    ``lift`` is the confidence divided by the other product's share of all orders.
    """
    items = warehouse["stg_order_items"].selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    basket_items = materialize(items.dropna().distinct())
    nb_baskets = basket_items.select(count_distinct("basket")).scalar()
    baskets_per_item = basket_items.groupBy("item").count()

    pairs = find_cooccurring_pairs(basket_items).toDF(
        "product_id", "other_product_id", "nb_orders"
    )
    pair_stats = pairs
    for join_key, other_key in itertools.permutations(
        ["product_id", "other_product_id"]
    ):
        basket_counts = baskets_per_item.toDF(join_key, f"baskets_of_{join_key}")
        pair_stats = skew_join(
            pair_stats, basket_counts, join_key, spread_by=[other_key], keys_like=pairs
        )
    confidence = col("nb_orders") / col("baskets_of_product_id")
    lift = confidence * nb_baskets / col("baskets_of_other_product_id")
    return pair_stats.select(
        *pairs.columns, confidence.alias("confidence"), lift.alias("lift")
    )
