"""Delivery analyses: shipping distance, the effect of delays on reviews, and the daily backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
)

from cartload.functions.numbers import percent
from cartload.functions.times import calendar_days_between, days_between, month_start
from cartload.models.geography import (
    with_coordinates,
    shipping_distance_km,
    zip_locations,
)
from cartload.models.orders import is_delivered, is_sale, with_customer, with_details
from cartload.models.warehouse import Warehouse
from cartload.storage.scratch import materialize

DISTANCE_BANDS_KM = (0, 50, 200, 500, 1000, 2000)
MAX_DELAY_DAYS = 15
NEGATIVE_SCORE = 2

STAGES = {
    "approval": ("order_purchased_at", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_at"),
    "transit": ("order_delivered_carrier_at", "order_delivered_customer_at"),
}


def delivery_metrics_by_distance(warehouse: Warehouse) -> DataFrame:
    """Return delivery time, late rate and freight of delivered items per shipping distance band.

    ``band_km`` is the band's lower bound, or null if the seller or customer has no coordinates.
    """
    locations = materialize(zip_locations(warehouse))
    customers = with_coordinates(warehouse["stg_customers"], locations, "customer")
    sellers = with_coordinates(warehouse["stg_sellers"], locations, "seller")
    delivered_orders = (
        warehouse["fct_orders"].where(is_delivered()).where("delivery_days IS NOT NULL")
    )

    items = warehouse["stg_order_items"]
    delivered_items = with_details(
        items, with_customer(delivered_orders, customers, "left"), "order_id"
    )
    shipments = with_details(
        delivered_items, sellers, "seller_id", "left", keys_like=items
    )
    band_cases = " ".join(
        f"WHEN km >= {start} THEN {start}" for start in reversed(DISTANCE_BANDS_KM)
    )
    return (
        shipments.withColumn("km", shipping_distance_km())
        .groupBy(expr(f"CASE {band_cases} END AS band_km"))
        .agg(
            expr("count(*) AS nb_items"),
            expr("avg(delivery_days) AS avg_delivery_days"),
            percent(count_if("is_late_delivery"), count("*")).alias("pct_late"),
            expr("avg(freight_value) AS avg_freight"),
        )
    )


def score_by_delay(warehouse: Warehouse) -> DataFrame:
    """Aggregate review scores of delivered orders by days after (or before) the estimated date.

    Delays are clamped to ``MAX_DELAY_DAYS`` in either direction.
    """
    delay = calendar_days_between(
        "order_estimated_delivery_at", "order_delivered_customer_at"
    )
    clamped_delay = greatest(least(delay, lit(MAX_DELAY_DAYS)), lit(-MAX_DELAY_DAYS))
    nb_negative = count_if(col("avg_review_score") <= NEGATIVE_SCORE)
    return (
        warehouse["fct_orders"]
        .where(is_delivered() & delay.isNotNull())
        .groupBy(clamped_delay.alias("delay_days"))
        .agg(
            expr("count(*) AS nb_orders"),
            expr("count(avg_review_score) AS nb_scored"),
            expr("avg(avg_review_score) AS avg_score"),
            percent(nb_negative, count("avg_review_score")).alias("pct_negative"),
        )
    )


def fulfilment_stages(warehouse: Warehouse) -> DataFrame:
    """Return the average days spent in payment approval, seller handling and carrier transit.

    Results are grouped by purchase month and by late or on-time delivery. Only delivered orders
    with all four timestamps present and in chronological order are included.
    """
    orders = warehouse["stg_orders"].where(is_delivered())
    for start, end in STAGES.values():
        orders = orders.where(f"{start} <= {end}")
    return orders.groupBy(
        month_start("order_purchased_at").alias("month"), "is_late_delivery"
    ).agg(
        count("*").alias("nb_orders"),
        *(
            avg(days_between(*span)).alias(f"avg_{name}_days")
            for name, span in STAGES.items()
        ),
    )


def open_orders_daily(warehouse: Warehouse) -> DataFrame:
    """Count placed, open and overdue orders for each day from the first purchase to the last.

    To avoid a range join to the calendar, each order emits +1 on the day it opens or falls due
    and -1 on the day it is delivered. The backlog is the running total of these daily deltas.
    """
    order_intervals = (
        warehouse["stg_orders"]
        .where(is_sale())
        .where("order_purchased_at IS NOT NULL")
        .selectExpr(
            "date(order_purchased_at) AS opens",
            "date(order_delivered_customer_at) AS closes",
            "date(order_estimated_delivery_at) AS promised",
        )
        .selectExpr(
            "*",
            "greatest(opens, promised) AS due",
            "int(closes IS NULL OR closes > opens) AS waits",
            "int(promised IS NOT NULL AND (closes IS NULL OR closes > due)) AS overruns",
        )
    )
    deltas = order_intervals.selectExpr("""stack(3,
            opens,  1, waits,  0,
            due,    0, 0,      overruns,
            closes, 0, -waits, -overruns
        ) AS (changed_on, purchased, waiting, overdue)""")
    daily_deltas = (
        deltas.where(
            "changed_on IS NOT NULL AND (purchased, waiting, overdue) != (0, 0, 0)"
        )
        .groupBy("changed_on")
        .agg(*(F.sum(name).alias(name) for name in ("purchased", "waiting", "overdue")))
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    date_window = Window.orderBy("changed_on")
    last_purchase = F.max(expr("IF(purchased > 0, changed_on, NULL)")).over(
        Window.partitionBy()
    )
    backlog = daily_deltas.select(
        "changed_on",
        "purchased",
        least(lead("changed_on").over(date_window) - 1, last_purchase).alias(
            "holds_until"
        ),
        F.sum("waiting").over(date_window).alias("nb_open"),
        F.sum("overdue").over(date_window).alias("nb_overdue"),
    )
    return (
        backlog.where("changed_on <= holds_until")
        .withColumn(
            "since", expr("explode(sequence(0, datediff(holds_until, changed_on)))")
        )
        .selectExpr(
            "changed_on + since AS day",
            "IF(since = 0, purchased, 0) AS nb_purchased",
            "nb_open",
            "nb_overdue",
        )
    )
