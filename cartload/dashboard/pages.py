"""Tables for the dashboard pages. Only the overview and loyalty pages are filtered by a selection.

Labels, shares, ranks and the correlation are all computed in the Spark plan, so the front end
needs no post-processing.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    mode,
    when,
)

from cartload.analyses import business
from cartload.dashboard.selection import Selection
from cartload.functions.aggregates import correlation
from cartload.functions.display import (
    count_text,
    code_to_label,
    money_text,
    sentence_case,
    short_id,
    format_stars,
)
from cartload.functions.numbers import to_cents, percent, two_decimals
from cartload.models.orders import (
    is_delivered,
    is_sale,
    with_customer,
    with_purchase_date,
)
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import literal_frame
from cartload.operators.ranking import (
    descending_order,
    global_aggregate,
    with_rank,
    share_of_total,
    top_n,
)
from cartload.operators.skew import skew_join

# French display names for the order statuses and loyalty segments.
STATUS_LABELS = {
    "delivered": "Livrée",
    "shipped": "Expédiée",
    "canceled": "Annulée",
    "unavailable": "Indisponible",
    "invoiced": "Facturée",
    "processing": "En préparation",
    "created": "Créée",
    "approved": "Approuvée",
}
SEGMENT_LABELS = {"one_time": "Achat unique", "returning": "Client fidèle"}

# Correlations with an absolute value at or below this threshold are classified as weak.
WEAK_CORRELATION = 0.3


def kpis(warehouse: Warehouse, selections: Mapping[str, Selection]) -> DataFrame:
    """Overview: compute one row of KPIs per named selection in a single pass.

    The late rate is late orders of any status divided by orders with status delivered. A
    selection with no sales has 0 orders and null metrics.
    """
    in_any_period = functools.reduce(
        operator.or_, (s.in_period() for s in selections.values())
    )
    orders = with_purchase_date(warehouse["fct_orders"]).where(
        is_sale() & in_any_period
    )
    state_flags, selection_tags = [], []
    for index, (name, selection) in enumerate(selections.items()):
        is_selected = selection.in_period()
        if selection.states:
            state_flags.append(
                bool_or(selection.in_states()).alias(f"in_states_{index}")
            )
            is_selected &= col(f"in_states_{index}")
        selection_tags.append(when(is_selected, name))
    if state_flags:
        states = {
            state for selection in selections.values() for state in selection.states
        }
        customers = warehouse["stg_customers"].where(
            col("customer_state").isin(*sorted(states))
        )
        orders = with_customer(
            orders, customers.groupBy("customer_id").agg(*state_flags), "left"
        )

    late_rate = two_decimals(
        percent(count_if("is_late_delivery"), count_if(is_delivered()))
    )
    metrics = (
        orders.withColumn("selection", explode(array(*selection_tags)))
        .where("selection IS NOT NULL")
        .groupBy("selection")
        .agg(
            *business.sales_metrics(warehouse.unique_keys), late_rate.alias("pct_late")
        )
    )
    selection_names = literal_frame(
        orders.sparkSession, zip(selections), "selection string"
    )
    return selection_names.join(metrics, "selection", "left").fillna({"nb_orders": 0})


def monthly(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Overview: aggregate orders and revenue by month."""
    monthly_sales = business.aggregate_monthly_sales(
        selection.orders(warehouse), warehouse.unique_keys
    )
    return monthly_sales.drop("avg_basket")


def statuses(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Overview: aggregate orders and revenue by status, with display labels."""
    label = code_to_label("order_status", STATUS_LABELS).alias("label")
    totals = business.aggregate_by_status(selection.orders(warehouse))
    return totals.select("order_status", label, "nb_orders", "revenue")


def segments(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Loyalty: compute unique customers, revenue and their shares by segment for selected orders.

    A customer's segment is based on their full order history, regardless of the selection.
    """
    customer_spend = business.aggregate_customer_payments(
        selection.orders_with_person(warehouse)
    )
    by_segment = customer_spend.join(
        warehouse["dim_customers"], "customer_unique_id"
    ).groupBy("customer_type")
    totals = by_segment.agg(
        expr("count(*) AS nb_customers"), expr("sum(revenue) AS revenue")
    )
    return totals.select(
        "customer_type",
        code_to_label("customer_type", SEGMENT_LABELS).alias("label"),
        "nb_customers",
        "revenue",
        share_of_total("nb_customers").alias("pct_customers"),
        share_of_total("revenue").alias("pct_revenue"),
    )


def top_customers(
    warehouse: Warehouse, selection: Selection, size: int = 10
) -> DataFrame:
    """Loyalty: return the top ``size`` customers by spend on selected orders, omitting IDs."""
    customer_spend = business.aggregate_customer_payments(
        selection.orders_with_person(warehouse)
    )
    top_spenders = top_n(
        customer_spend,
        size,
        descending_order(to_cents("revenue"), "customer_unique_id"),
    )
    # The broadcast side has at most `size` rows.
    enriched = warehouse["dim_customers"].join(
        broadcast(top_spenders), "customer_unique_id"
    )
    result = enriched.select("rank", "nb_orders", "customer_state", "revenue")
    return result.orderBy("rank").limit(size)


def customers_by_state(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Loyalty: count unique customers by latest state. Filters by state but not by date range."""
    return (
        warehouse["dim_customers"]
        .where(selection.in_states())
        .groupBy("customer_state")
        .agg(count("*").alias("nb_customers"))
        .orderBy(*descending_order("nb_customers", "customer_state"))
    )


def state_choices(warehouse: Warehouse) -> DataFrame:
    """Return the sorted options for the state filter."""
    states = warehouse["dim_customers"].select("customer_state")
    return states.dropna().distinct().orderBy("customer_state")


def top_categories(warehouse: Warehouse, size: int = 15) -> DataFrame:
    """Products: return the top non-null categories by revenue.

    Every row includes the catalogue size and the revenue share of the top three categories.
    Products with a null category count toward the totals for both.
    """
    categories = (
        business.category_sales(warehouse)
        .withColumn("catalogue_size", global_aggregate(F.sum("nb_products")))
        .withColumn("catalogue_revenue", global_aggregate(F.sum("revenue")))
        .where("product_category_name IS NOT NULL")
    )
    sort_order = descending_order(to_cents("revenue"), "product_category_name")
    top3_revenue = global_aggregate(expr("sum(IF(rank <= 3, revenue, 0))"))
    return top_n(_with_category_label(categories, warehouse), size, sort_order).select(
        "rank",
        "product_category_name",
        "label",
        "revenue",
        "catalogue_size",
        percent(top3_revenue, "catalogue_revenue").alias("pct_top3"),
    )


def catalogue_totals(warehouse: Warehouse) -> DataFrame:
    """Products: return a single row with the product count and total revenue."""
    products = warehouse["dim_products"]
    return products.selectExpr(
        "count(*) AS nb_products", "sum(total_revenue) AS total_revenue"
    )


def top_products(warehouse: Warehouse, size: int = 10) -> DataFrame:
    """Products: return the top products by revenue, with truncated IDs and category labels."""
    sort_order = descending_order(to_cents("total_revenue"), "product_id")
    ranked_products = top_n(warehouse["dim_products"], size, sort_order)
    return _with_category_label(ranked_products, warehouse).select(
        "rank",
        short_id("product_id").alias("product_id_short"),
        "label",
        "nb_times_sold",
        "total_revenue",
    )


def format_product_list(warehouse: Warehouse) -> DataFrame:
    """Products: format the full catalogue as display text for browsing and export."""
    return _with_category_label(warehouse["dim_products"], warehouse).select(
        "product_id",
        short_id("product_id").alias("product_id_short"),
        "label",
        count_text("nb_times_sold").alias("units_text"),
        money_text("total_revenue").alias("revenue_text"),
    )


def late_by_category(warehouse: Warehouse) -> DataFrame:
    """Delivery: rank non-null, high-volume categories by descending late rate, with review scores."""
    categories = _with_category_label(named_category_late_rates(warehouse), warehouse)
    return with_rank(
        categories, descending_order("pct_late", "product_category_name")
    ).select(
        "product_category_name", "label", "rank", "nb_orders", "pct_late", "avg_score"
    )


def named_category_late_rates(warehouse: Warehouse) -> DataFrame:
    """Return the ``late_by_category`` metrics without labels or ranks."""
    return business.category_late_rates(warehouse).where(
        "product_category_name IS NOT NULL"
    )


def worst_categories(late_rates: DataFrame, size: int = 15) -> DataFrame:
    """Delivery: return the worst ``late_by_category`` rows, sorted worst last for the bar chart."""
    highest_late_rates = late_rates.where(col("rank") <= size)
    return highest_late_rates.select("rank", "label", "pct_late").orderBy(desc("rank"))


def late_score_correlation(late_rates: DataFrame) -> DataFrame:
    """Delivery: return one row with the correlation between category late rate and review score."""
    coefficient = col("correlation")
    classification = (
        when(coefficient < -WEAK_CORRELATION, "negative")
        .when(coefficient > WEAK_CORRELATION, "positive")
        .otherwise("weak")
    )
    return (
        late_rates.where("avg_score IS NOT NULL")
        .agg(
            count("*").alias("nb_categories"),
            correlation("pct_late", "avg_score").alias("correlation"),
        )
        .withColumn("verdict", classification)
    )


def review_scores(warehouse: Warehouse) -> DataFrame:
    """Delivery: count reviews by score."""
    return (
        warehouse["stg_reviews"]
        .groupBy("review_score")
        .agg(
            format_stars("review_score").alias("label"), count("*").alias("nb_reviews")
        )
        .orderBy(asc_nulls_last("review_score"))
    )


def top_sellers(warehouse: Warehouse) -> DataFrame:
    """Sellers: return the top ten by revenue, with truncated IDs and their most common state."""
    leading_state_count = expr("count_if(seller_state = leading_state)")
    return (
        business.top_sellers(warehouse)
        .withColumn("seller_id", short_id("seller_id"))
        .withColumnRenamed("seller_id", "seller_id_short")
        .withColumn(
            "leading_state", global_aggregate(mode("seller_state", deterministic=True))
        )
        .withColumn("nb_in_leading_state", global_aggregate(leading_state_count))
    )


def sellers_by_state(warehouse: Warehouse) -> DataFrame:
    """Sellers: rank states by revenue, with their seller count and revenue share."""
    state_totals = (
        warehouse["dim_sellers"]
        .groupBy("seller_state")
        .agg(expr("count(*) AS nb_sellers"), expr("sum(total_revenue) AS revenue"))
        .withColumn("pct_revenue", share_of_total("revenue"))
    )
    return with_rank(
        state_totals, descending_order(to_cents("revenue"), "seller_state")
    ).select("seller_state", "rank", "nb_sellers", "revenue", "pct_revenue")


def _with_category_label(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``label`` from the lookup table, falling back to the sentence-cased category name."""
    default_label = sentence_case("product_category_name")
    if not warehouse.holds("category_labels"):
        return df.withColumn("label", default_label)
    labels = warehouse["category_labels"].selectExpr(
        "category_name AS product_category_name", "label"
    )
    joined = skew_join(
        df, labels, "product_category_name", spread_by=df.columns, how="left"
    )
    return joined.withColumn("label", coalesce("label", default_label))
