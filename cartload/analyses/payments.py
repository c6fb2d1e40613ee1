"""Payment analyses: payment mix and allocation to order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit, zeroifnull

from cartload.functions.aggregates import sum_or_zero
from cartload.functions.numbers import to_cents
from cartload.models.orders import with_details
from cartload.models.warehouse import Warehouse
from cartload.operators.ordered import running_totals


def payment_mix(warehouse: Warehouse) -> DataFrame:
    """Aggregate orders and amounts by payment type combination and maximum installment count.

    Combinations are formatted like ``credit_card+voucher``; a null type counts as not_defined.
    """
    # The set holds an order's distinct types, so it stays small however many payments there are.
    types = "array_join(array_sort(collect_set(nvl(payment_type, 'not_defined'))), '+')"
    return (
        warehouse["stg_payments"]
        .groupBy("order_id")
        .agg(
            expr(f"{types} AS payment_types"),
            expr("max(payment_installments) AS installments"),
            expr("count(*) AS pieces"),
            expr("sum(payment_value) AS paid"),
            expr(
                "sum(IF(payment_type = 'voucher', payment_value, NULL)) AS by_voucher"
            ),
        )
        .groupBy("payment_types", "installments")
        .agg(
            expr("count(*) AS nb_orders"),
            expr("sum(pieces) AS nb_payments"),
            sum_or_zero("paid").alias("total_paid"),
            sum_or_zero("by_voucher").alias("voucher_paid"),
        )
    )


def allocate_payments(warehouse: Warehouse) -> DataFrame:
    """Allocate each order's payment total to its items, in whole cents that add up exactly.

    Items are weighted by price plus freight, floored at 0, or equally if all weights are 0. Uses
    the largest remainder method: shares are rounded down, and leftover cents go to the largest
    remainders, with ties broken by item order. An order without items gets one row with its total.
    """
    amount = zeroifnull(to_cents("price")) + zeroifnull(to_cents("freight_value"))
    # Cast to decimal because the product of two amounts in cents can overflow a bigint.
    weight = greatest(amount, lit(0)).cast("decimal(19, 0)").alias("weight")
    item_columns = ["order_id", "order_item_id", "product_id", "seller_id"]
    items = warehouse["stg_order_items"].select(*item_columns, weight)
    payment_totals = (
        warehouse["stg_payments"]
        .groupBy("order_id")
        .agg(F.sum(to_cents("payment_value")))
    )
    weight_totals = items.groupBy("order_id").agg(F.sum("weight"), count("*"))
    orders = (
        warehouse["stg_orders"]
        .join(payment_totals.toDF("order_id", "paid"), "order_id", "left")
        .join(weight_totals.toDF("order_id", "weights", "nb_items"), "order_id", "left")
        .selectExpr("order_id", "zeroifnull(paid) AS paid", "weights", "nb_items")
    )

    dividend = "abs(paid) * IF(weights = 0, 1, weight)"
    divisor = "IF(weights = 0, nb_items, weights)"
    shares = with_details(items, orders, "order_id").selectExpr(
        *item_columns,
        "paid",
        f"({dividend}) DIV {divisor} AS share",
        f"({dividend}) % {divisor} AS remainder",
    )
    ranked_shares = running_totals(
        shares,
        group_by=["order_id"],
        order_by=[desc("remainder"), "order_item_id"],
        amounts={"items": lit(1), "shares": col("share")},
        keys_like=items,
    )
    extra_cent = "int(running_items <= abs(paid) - total_shares)"
    allocated_cents = f"IF(paid < 0, -1, 1) * (share + {extra_cent}) AS allocated_cents"
    orders_without_items = orders.where("nb_items IS NULL").selectExpr(
        "order_id", "paid AS allocated_cents"
    )
    item_allocations = ranked_shares.selectExpr(*item_columns, allocated_cents)
    return item_allocations.unionByName(orders_without_items, allowMissingColumns=True)
