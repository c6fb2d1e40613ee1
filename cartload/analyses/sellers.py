"""Monthly seller performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from cartload.functions.aggregates import sum_or_zero
from cartload.functions.numbers import to_cents
from cartload.functions.times import month_start
from cartload.models.orders import is_delivered, with_details
from cartload.models.warehouse import Warehouse
from cartload.operators.ordered import running_totals
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize


def monthly_scorecard(warehouse: Warehouse) -> DataFrame:
    """Compute sales, rank, delays and review score per seller and purchase month.

    Only delivered orders are included. Sellers with equal revenue share a rank. A missed deadline
    is an item handed to the carrier after its shipping limit; late deliveries and the review score
    count each order once.
    """
    seller_months = materialize(_aggregate_seller_months(warehouse))
    # Each seller has one row per month, which bounds the window partition size.
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("seller_id").orderBy("month")
    )
    ranked = skew_join(
        seller_months,
        _rank_monthly_revenue(seller_months),
        ["month", "cents"],
        spread_by=["seller_id"],
        how="left",
    )
    return ranked.select(
        "seller_id",
        "month",
        "nb_orders",
        "revenue",
        cumulative_revenue.alias("revenue_to_date"),
        "rank_in_month",
        "nb_missed_deadlines",
        "nb_late_orders",
        "avg_score",
    )


def _aggregate_seller_months(warehouse: Warehouse) -> DataFrame:
    orders = (
        warehouse["fct_orders"]
        .where(is_delivered())
        .where("order_purchased_at IS NOT NULL")
    )
    order_attributes = orders.select(
        "order_id",
        month_start("order_purchased_at").alias("month"),
        "order_delivered_carrier_at",
        "is_late_delivery",
        "avg_review_score",
    )
    return (
        with_details(warehouse["stg_order_items"], order_attributes, "order_id")
        .groupBy(
            "order_id", "seller_id", "month", "is_late_delivery", "avg_review_score"
        )
        .agg(
            expr("sum(price) AS price"),
            expr("count_if(order_delivered_carrier_at > shipping_limit_at) AS missed"),
        )
        .groupBy("seller_id", "month")
        .agg(
            expr("count(*) AS nb_orders"),
            sum_or_zero("price").alias("revenue"),
            expr("sum(missed) AS nb_missed_deadlines"),
            expr("count_if(is_late_delivery) AS nb_late_orders"),
            expr("avg(avg_review_score) AS avg_score"),
        )
        .withColumn("cents", to_cents("revenue"))
    )


def _rank_monthly_revenue(seller_months: DataFrame) -> DataFrame:
    """Return the rank of each distinct revenue value within its month."""
    seller_counts = seller_months.groupBy("month", "cents").agg(
        count("*").alias("sellers")
    )
    running_counts = running_totals(
        seller_counts, ["month"], [desc("cents")], {"sellers": col("sellers")}
    )
    return running_counts.selectExpr(
        "month", "cents", "running_sellers - sellers + 1 AS rank_in_month"
    )
