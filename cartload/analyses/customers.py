"""Customer analyses: retention, value and address history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from cartload.functions.numbers import to_cents, percent
from cartload.functions.times import month_start
from cartload.models.orders import is_sale, with_customer
from cartload.models.warehouse import Warehouse
from cartload.operators.ordered import collapse_runs, running_totals
from cartload.storage.scratch import materialize

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")
NB_RFM_BUCKETS = 5


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort.

    Orders are pre-aggregated to one row per customer and month, so each partition of the window
    that finds a customer's first month has at most one row per month.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months_since = expr(
        "int(months_between(date(month), date(cohort_month))) AS months_since"
    )
    # Every customer in a cohort orders in its first month, so the maximum is the cohort size.
    cohort_size = F.max("nb_customers").over(Window.partitionBy("cohort_month"))
    return (
        _get_dated_orders(warehouse)
        .groupBy("customer_unique_id", month_start("order_purchased_at").alias("month"))
        .agg(F.sum("total_payment_value").alias("paid"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("nb_customers"), F.sum("paid").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "nb_customers",
            percent("nb_customers", cohort_size).alias("pct_retained"),
            "revenue",
        )
    )


def repeat_rate_by_first_delivery(warehouse: Warehouse) -> DataFrame:
    """Return the repeat purchase rate by cohort and first delivery outcome.

    Customers are grouped by the month of their first order, since newer ones have had less time to
    return, and by that order's outcome: on_time, late, failed (not a sale, or undelivered after its
    estimated delivery date) or in_transit. The latest purchase in the data is the as-of date.

    A customer counts as returning if they ordered again after the outcome was known: after
    delivery, or after the estimated delivery date of a failed order. The in_transit rate is null.
    """
    first_order = """min(struct(order_purchased_at, order_id, order_status, is_late_delivery,
        order_delivered_customer_at, order_estimated_delivery_at)) AS first"""
    as_of = warehouse["fct_orders"].agg(F.max("order_purchased_at")).scalar()
    outcome = (
        when(col("is_late_delivery"), "late")
        .when(~col("is_late_delivery"), "on_time")
        .when(~is_sale() | (col("order_estimated_delivery_at") < as_of), "failed")
        .otherwise("in_transit")
    )
    outcome_known_at = """greatest(order_purchased_at,
        coalesce(order_delivered_customer_at, order_estimated_delivery_at))"""
    has_outcome = col("first_delivery") != "in_transit"
    has_reordered = has_outcome & expr(f"last_purchase > {outcome_known_at}")
    return (
        _get_dated_orders(warehouse)
        .groupBy("customer_unique_id")
        .agg(expr(first_order), expr("max(order_purchased_at) AS last_purchase"))
        .select("first.*", "last_purchase")
        .withColumn("first_delivery", outcome)
        .groupBy(
            month_start("order_purchased_at").alias("cohort_month"), "first_delivery"
        )
        .agg(
            count("*").alias("nb_customers"),
            count_if(has_reordered).alias("nb_returned"),
        )
        .withColumn(
            "pct_returned", when(has_outcome, percent("nb_returned", "nb_customers"))
        )
    )


def rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Score every customer with a sale from 1 to 5 on recency, frequency and revenue.

    A score is 1 plus the number of full quintiles of customers who rank strictly lower, so equal
    values get equal scores. Instead of ranking all customers, the five exact quintile upper bounds
    are computed from a histogram, and each customer is compared with them.
    """
    customer_metrics = materialize(
        _get_dated_orders(warehouse)
        .where(is_sale())
        .groupBy("customer_unique_id")
        .agg(
            expr("unix_date(date(max(order_purchased_at))) AS last_day"),
            expr("count(*) AS nb_orders"),
            expr("sum(total_payment_value) AS revenue"),
        )
        .withColumn("cents", to_cents("revenue"))
    )
    bounds = _compute_quintile_boundaries(
        customer_metrics, ["last_day", "nb_orders", "cents"]
    )

    def score(measure: str) -> Column:
        return sum(
            ((col(measure) > bound).cast("int") for bound in bounds[measure][:-1]),
            lit(1),
        )

    latest_day = max(bounds["last_day"], default=0)
    return customer_metrics.select(
        "customer_unique_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "nb_orders",
        "revenue",
        score("last_day").alias("recency_score"),
        score("nb_orders").alias("frequency_score"),
        score("cents").alias("revenue_score"),
    )


def address_history(warehouse: Warehouse) -> DataFrame:
    """Return each customer's address history (SCD Type 2), with versions and validity periods."""
    keys = ("customer_unique_id", "order_purchased_at", "order_id")
    # Customer skew can come from either table, so hot keys must be detected after the join.
    orders = materialize(_get_dated_orders(warehouse).select(*keys, *ADDRESS_COLUMNS))
    address_versions = collapse_runs(orders, *keys, ADDRESS_COLUMNS)
    return address_versions.selectExpr(
        "customer_unique_id",
        "int(run) AS version",
        *ADDRESS_COLUMNS,
        "valid_from",
        "valid_to",
        "nb_rows AS nb_orders",
    )


def revenue_cube(warehouse: Warehouse) -> DataFrame:
    """Build a cube of orders, customers, late deliveries and revenue by month, state and status.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for status.

    An exact distinct count in a cube shuffles every customer eight times. Most customers appear in
    a single cell, so their counts are additive; only the rest need a distinct count.
    """
    dimensions = ("month", "customer_state", "order_status")
    # Orders with a null customer share one window partition, but it has at most one row per cell.
    in_multiple_cells = count("*").over(Window.partitionBy("customer_unique_id")) > 1
    customer_cells = (
        with_customer(warehouse["fct_orders"], warehouse["stg_customers"], "left")
        .withColumn("month", month_start("order_purchased_at"))
        .groupBy("customer_unique_id", *dimensions)
        .agg(
            expr("count(*) AS orders"),
            expr("count_if(is_late_delivery) AS late"),
            expr("sum(total_payment_value) AS paid"),
        )
        .withColumn("spread_person", when(in_multiple_cells, col("customer_unique_id")))
    )
    single_cell_customers = "count(customer_unique_id) - count(spread_person)"
    cube = customer_cells.cube(*dimensions).agg(
        expr("int(grouping_id()) AS level"),
        expr("sum(orders) AS nb_orders"),
        expr(
            f"{single_cell_customers} + count(DISTINCT spread_person) AS nb_customers"
        ),
        expr("sum(late) AS nb_late"),
        expr("sum(paid) AS revenue"),
    )
    return cube.select(
        "level", *dimensions, "nb_orders", "nb_customers", "nb_late", "revenue"
    )


def _get_dated_orders(warehouse: Warehouse) -> DataFrame:
    dated_orders = warehouse["fct_orders"].where("order_purchased_at IS NOT NULL")
    return with_customer(dated_orders, warehouse["stg_customers"])


def _compute_quintile_boundaries(
    customers: DataFrame, measures: list[str]
) -> dict[str, list[int]]:
    """Return the exact 20th, 40th, 60th, 80th and 100th nearest-rank percentiles per measure."""
    values = customers.unpivot([], measures, "measure", "value").dropna()
    histogram = values.groupBy("measure", "value").count()
    bounds = (
        running_totals(histogram, ["measure"], ["value"], {"count": col("count")})
        .withColumn("fifth", explode(sequence(lit(1), lit(NB_RFM_BUCKETS))))
        .where(f"fifth * total_count > {NB_RFM_BUCKETS} * (running_count - count)")
        .where(f"fifth * total_count <= {NB_RFM_BUCKETS} * running_count")
        .select("measure", "value")
        .collect()
    )
    return {
        name: sorted(row.value for row in bounds if row.measure == name)
        for name in measures
    }
