"""Analysis of orders linked by shared reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cartload.models.warehouse import Warehouse
from cartload.operators.components import connected_components
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize


def group_linked_orders(warehouse: Warehouse) -> DataFrame:
    """Group reviewed orders into connected components linked by shared reviews.

    Counting per group avoids double-counting shared reviews. ``group_id`` is the group's minimum
    order ID; ``nb_orders`` and ``nb_reviews`` are its distinct order and review counts.

    Each review's orders are linked only to its anchor (the minimum order ID), so a review shared
    by n orders yields n - 1 edges. Only linked orders are included in the graph.
    """
    review_orders = warehouse["stg_reviews"].select("review_id", "order_id").dropna()
    duplicate_review_ids = review_orders.groupBy("review_id").count().where("count > 1")
    shared_reviews = materialize(
        skew_join(review_orders, duplicate_review_ids, "review_id", how="left_semi")
        .groupBy("review_id", "order_id")
        .agg(count("*").alias("copies"))
    )
    anchors = shared_reviews.groupBy("review_id").agg(F.min("order_id").alias("anchor"))
    edges = skew_join(shared_reviews, anchors, "review_id", spread_by=["order_id"])
    components = connected_components(
        edges.select("anchor", "order_id").toDF("left", "right")
    )

    # Count a duplicated review only on its anchor order, so per-order counts are additive.
    orders = materialize(
        review_orders.selectExpr("order_id", "1L AS reviews")
        .union(shared_reviews.selectExpr("order_id", "-copies"))
        .union(anchors.selectExpr("anchor", "1L"))
        .groupBy("order_id")
        .agg(F.sum("reviews").alias("nb_reviews"))
        .join(components.toDF("order_id", "component"), "order_id", "left")
    )
    unlinked_orders = orders.where("component IS NULL").selectExpr(
        "order_id", "order_id AS group_id", "1L AS nb_orders", "nb_reviews"
    )
    linked_orders = orders.where("component IS NOT NULL")
    group_stats = linked_orders.groupBy("component").agg(
        expr("min(order_id) AS group_id"),
        expr("count(*) AS nb_orders"),
        expr("sum(nb_reviews) AS nb_reviews"),
    )
    grouped_orders = skew_join(
        linked_orders.drop("nb_reviews"),
        group_stats,
        "component",
        spread_by=["order_id"],
    )
    return unlinked_orders.unionByName(grouped_orders.drop("component"))
