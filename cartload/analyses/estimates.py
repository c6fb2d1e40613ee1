"""Approximations from bounded-size sketches, for metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from cartload.functions.times import days_between, month_start
from cartload.models.orders import is_delivered, with_customer
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import union_all

# 2^14 registers: 8 KB per sketch, and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# With this many tracked keys, the count error is less than 0.1% of the rows.
MAX_TRACKED_KEYS = 3000
# Halfway between a key that must be reported (1% of the rows) and one that must not (0.5%).
HEAVY_HITTER_MIN_SHARE = 0.0075
SKETCHES_PER_MERGE = 256

KEY_COLUMNS = {
    "zip_code_prefix": ("raw_geolocation", "geolocation_zip_code_prefix"),
    "seller_id": ("raw_order_items", "seller_id"),
    "product_id": ("raw_order_items", "product_id"),
}


def customer_sketches(warehouse: Warehouse) -> DataFrame:
    """Return order count and a HyperLogLog sketch of customers per state and purchase month."""
    return (
        with_customer(warehouse["stg_orders"], warehouse["stg_customers"])
        .where("order_purchased_at IS NOT NULL AND customer_state IS NOT NULL")
        .groupBy("customer_state", month_start("order_purchased_at").alias("month"))
        .agg(
            count("*").alias("nb_orders"),
            hll_sketch_agg("customer_unique_id", DISTINCT_SKETCH_BITS).alias("persons"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a state and month cube; null marks a rolled-up dimension.

    Filter the sketches first to get estimates for any subset of states and months.
    """
    return sketches.cube("customer_state", "month").agg(
        F.sum("nb_orders").alias("nb_orders"),
        hll_sketch_estimate(hll_union_agg("persons")).alias("approx_customers"),
    )


def estimate_delivery_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per customer state, in 24-hour days."""
    days = days_between("order_purchased_at", "order_delivered_customer_at")
    delivered_orders = warehouse["stg_orders"].where(is_delivered() & days.isNotNull())
    quantiles = percentile_approx(days, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_customer(delivered_orders, warehouse["stg_customers"], "left")
        .groupBy("customer_state")
        .agg(
            count("*").alias("nb_orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    warehouse: Warehouse, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find zip prefixes, sellers and products with an estimated row share >= ``min_share``."""
    return union_all(
        estimate_frequent_values(warehouse[table], key, min_share).selectExpr(
            f"'{kind}' AS key_kind", "*"
        )
        for kind, (table, key) in KEY_COLUMNS.items()
    )


def estimate_frequent_values(
    rows: DataFrame, column: str, min_share: float
) -> DataFrame:
    """Return a column's frequent non-null values as ``key_value``, ``approx_rows``, ``total_rows``.

    Each task builds one frequent-items sketch, which avoids shuffling by key. Sketches are merged
    in two stages, so no single task has to merge the sketches of the whole cluster.
    """
    merge_group = expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}")
    merged_sketch = f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})"
    return (
        rows.where(isnotnull(column))
        .select(col(column).alias("key"), merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {MAX_TRACKED_KEYS}) AS sketch"),
            expr("count(*) AS nb_rows"),
        )
        # Grouping by a constant yields no row for an empty table, where there is nothing to merge.
        .groupBy(lit(True))
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch}, {int(2 / min_share)}) AS leaders"
            ),
            expr("sum(nb_rows) AS total_rows"),
        )
        .selectExpr("inline(leaders) AS (key_value, approx_rows)", "total_rows")
        .where(col("approx_rows") >= min_share * col("total_rows"))
    )
