"""Forecast daily orders per customer state.

Most states have too few orders for their own model, so the forecast is top-down. The marketplace
total is modelled as a smoothed level with a damped trend and weekly seasonality, then allocated by
each state's recent share. Spark aggregates the orders to one count per state and day, and the model
is fitted on the last year of daily totals.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    to_date,
    try_divide,
)

from cartload.models.orders import is_sale, with_customer
from cartload.models.warehouse import Warehouse
from cartload.operators.ranking import global_aggregate
from cartload.storage.scratch import materialize
from cartload.storage.store import Store

FIRST_DAY = dt.date(2018, 7, 1)
LAST_DAY = dt.date(2018, 8, 31)
HISTORY_DAYS = 364
# Exponential decay half-lives in days for the level, the trend baseline and the state shares.
LEVEL_HALF_LIFE = 14
TREND_HALF_LIFE = 28
SHARE_HALF_LIFE = 180
# Daily damping factor for the trend.
DAMPING = 0.97


def daily_orders(warehouse: Warehouse) -> DataFrame:
    """Count sales per ``customer_state`` and ``day``. The state is null if no customer matches."""
    sales = warehouse["stg_orders"].where(is_sale() & isnotnull("order_purchased_at"))
    return (
        with_customer(sales, warehouse["stg_customers"], "left")
        .groupBy("customer_state", to_date("order_purchased_at").alias("day"))
        .agg(count("*").alias("nb_orders"))
    )


def forecast_total(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the next ``horizon`` days of a series of daily counts."""
    if not history.any():
        return np.zeros(horizon)
    history = np.trim_zeros(history, "f")
    offsets = np.arange(-len(history), 0)
    # Add one average day per weekday to smooth the seasonal factors when the history is short.
    weekday_totals = np.bincount(offsets % 7, history, 7) / history.mean()
    seasonality = (weekday_totals + 1) / (np.bincount(offsets % 7, minlength=7) + 1)

    def estimate_level(half_life: int) -> tuple[float, float]:
        weights = 0.5 ** (-offsets / half_life)
        return weights @ history / (weights @ seasonality[offsets % 7]), np.average(
            offsets, weights=weights
        )

    (level, level_offset), (base, base_offset) = estimate_level(
        LEVEL_HALF_LIFE
    ), estimate_level(TREND_HALF_LIFE)
    slope = (level - base) / max(level_offset - base_offset, 7)
    steps = np.arange(horizon)
    return (
        np.maximum(level + slope * (np.cumsum(DAMPING**steps) - level_offset - 1), 0)
        * seasonality[steps % 7]
    )


def forecast_orders(
    daily_counts: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Forecast ``first_day`` through ``last_day`` for each state with an earlier order.

    Returns one row per state and day with the actual ``nb_orders``, ``forecast_orders``, and
    ``baseline_orders``, a seasonal naive forecast that repeats the last week.
    """
    if last_day < first_day:
        raise ValueError("last_day lies before first_day")
    with_offset = daily_counts.withColumn("ahead", datediff("day", lit(first_day)))
    train_df = with_offset.where("ahead < 0")
    history = np.zeros(HISTORY_DAYS)
    last_year = (
        train_df.where(col("ahead") >= -HISTORY_DAYS).groupBy("ahead").sum("nb_orders")
    )
    for offset, total in last_year.collect():
        history[offset] = total
    totals = forecast_total(history, (last_day - first_day).days + 1)

    weight = F.sum(col("nb_orders") * F.pow(2, col("ahead") / SHARE_HALF_LIFE))
    state_weights = train_df.groupBy(struct("customer_state").alias("state")).agg(
        weight.alias("weight")
    )
    shares = state_weights.withColumn(
        "share", try_divide("weight", global_aggregate(F.sum("weight")))
    )
    exploded_totals = posexplode(lit(totals.tolist())).alias("ahead", "total")
    forecast_grid = shares.select("state", "share", exploded_totals)
    actuals = with_offset.select(
        struct("customer_state").alias("state"), "ahead", "nb_orders"
    )
    return (
        forecast_grid.withColumn("week_before", expr("ahead % 7 - 7"))
        .join(actuals, ["state", "ahead"], "left")
        .join(
            actuals.toDF("state", "week_before", "repeated"),
            ["state", "week_before"],
            "left",
        )
        .select(
            "state.customer_state",
            date_add(lit(first_day), "ahead").alias("day"),
            expr("zeroifnull(nb_orders) AS nb_orders"),
            expr("zeroifnull(share * total) AS forecast_orders"),
            expr("zeroifnull(repeated) AS baseline_orders"),
        )
    )


def order_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """Publish each state's daily order forecast, fitted on the orders before ``first_day``.

    ``order_forecast_quality`` compares its mean squared error with the seasonal naive baseline's.
    """
    store = Store(spark, output_dir)
    daily_counts = materialize(daily_orders(Warehouse.from_exports(spark, source_dir)))
    forecast = store.replace(
        "order_forecast", forecast_orders(daily_counts, first_day, last_day)
    )
    metrics = forecast.selectExpr(
        "count(*) AS nb_scored",
        "avg(pow(forecast_orders - nb_orders, 2)) AS mean_squared_error",
        "avg(pow(baseline_orders - nb_orders, 2)) AS baseline_mean_squared_error",
    )
    store.replace("order_forecast_quality", metrics)
    store.publish()
    return forecast.drop("baseline_orders")
