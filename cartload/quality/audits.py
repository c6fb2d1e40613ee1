"""Audits that report data quality issues in the sources for manual follow-up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lead,
    percentile,
    substring_index,
    when,
    zeroifnull,
)

from cartload.functions.geo import haversine_km, is_valid_coordinate
from cartload.functions.numbers import to_cents
from cartload.functions.text import normalize_text
from cartload.functions.times import hours_between, timestamp_ntz_literal
from cartload.models.geography import zip_locations
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import literal_frame, union_all
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize

FRESH_HOURS = 24
STALE_HOURS = 168
PAYMENT_TOLERANCE_CENTS = 1
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
ANOMALY_MIN_DEVIATIONS = 4
ANOMALY_MIN_RELATIVE_CHANGE = 0.25
OUTLIER_DISTANCE_KM = 100


def find_business_rule_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per delivery before purchase, and per negative price, freight or payment."""
    orders = warehouse["stg_orders"].where(
        "order_delivered_customer_at < order_purchased_at"
    )
    items = warehouse["stg_order_items"].where("price < 0 OR freight_value < 0")
    payments = warehouse["stg_payments"].where("payment_value < 0")
    return union_all(
        [
            orders.selectExpr(
                "'delivered_before_purchase' AS rule",
                "order_id",
                "bigint(NULL) AS line_number",
                "double(NULL) AS amount",
            ),
            items.selectExpr(
                "order_id",
                "order_item_id AS line_number",
                "stack(2, 'negative_price', price, 'negative_freight', freight_value)"
                " AS (rule, amount)",
            ).where("amount < 0"),
            payments.selectExpr(
                "'negative_payment' AS rule",
                "order_id",
                "payment_sequential AS line_number",
                "payment_value AS amount",
            ),
        ]
    )


def find_payment_mismatches(warehouse: Warehouse) -> DataFrame:
    """Return orders that are unknown, lack items or payments, or are overpaid or underpaid.

    Amounts are summed in integer cents. Payments are not deduplicated, so that duplicates show up
    as mismatches. Items and payments are unioned before aggregating to avoid a full outer join.
    """
    due_cents = zeroifnull(to_cents("price")) + zeroifnull(to_cents("freight_value"))
    charges = warehouse["stg_order_items"].select("order_id", due_cents.alias("due"))
    payments = warehouse["stg_payments"].select(
        "order_id", zeroifnull(to_cents("payment_value")).alias("paid")
    )
    balances = (
        charges.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    )
    orders = warehouse["stg_orders"].selectExpr(
        "order_id", "order_status", "true AS is_known"
    )
    issue_expr = f"""CASE
        WHEN is_known IS NULL THEN 'unknown_order'
        WHEN due IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN paid - due > {PAYMENT_TOLERANCE_CENTS} THEN 'overpaid'
        WHEN due - paid > {PAYMENT_TOLERANCE_CENTS} THEN 'underpaid'
    END"""
    return (
        orders.join(balances, "order_id", "full")
        .selectExpr(
            "order_id",
            "order_status",
            "zeroifnull(due) / 100 AS due",
            "zeroifnull(paid) / 100 AS paid",
            "(zeroifnull(paid) - zeroifnull(due)) / 100 AS difference",
            f"{issue_expr} AS issue",
        )
        .where("issue IS NOT NULL")
    )


def check_freshness(
    arrivals: DataFrame,
    expected_sources: Sequence[str],
    checked_at: dt.datetime,
    fresh_hours: float = FRESH_HOURS,
    stale_hours: float = STALE_HOURS,
) -> DataFrame:
    """Return the latest arrival time and freshness status of each expected source.

    ``arrivals`` has ``source_name`` and ``arrived_at``; rows after ``checked_at`` are ignored.
    The status is pass for an age up to ``fresh_hours``, warn up to ``stale_hours``, and fail
    otherwise. A source with no arrivals also fails.
    """
    now = timestamp_ntz_literal(checked_at)
    latest_arrivals = (
        arrivals.where(col("arrived_at") <= now)
        .groupBy("source_name")
        .agg(F.max("arrived_at").alias("last_arrival_at"))
    )
    sources = literal_frame(
        arrivals.sparkSession, zip(expected_sources), "source_name string"
    )
    age = col("age_hours")
    status = (
        when(age <= fresh_hours, "pass")
        .when(age <= stale_hours, "warn")
        .otherwise("fail")
    )
    return (
        sources.join(latest_arrivals, "source_name", "left")
        .withColumn("age_hours", hours_between("last_arrival_at", now))
        .withColumn("status", status)
    )


def unusual_order_volumes(warehouse: Warehouse) -> DataFrame:
    """Detect anomalies in daily order volume, such as promotions, duplicate loads or missing data.

    The baseline, ``usual_orders``, is the median of the previous four weeks, including days without
    orders. ``deviations`` is a robust z-score against those weeks, with the standard deviation
    floored at the Poisson noise level. A day is flagged if it differs from the baseline by more
    than four deviations and more than 25%, and has at least two weeks of history.
    """
    daily = (
        warehouse["stg_orders"]
        .groupBy(expr("date(order_purchased_at) AS busy_day"))
        .count()
    )
    # The unpartitioned windows below process at most one row per calendar day.
    gap_days = (
        datediff(lead("busy_day").over(Window.orderBy("busy_day")), "busy_day") - 1
    )
    baseline_window = Window.orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    # The square root of a Poisson count has a stddev of about 0.5. P10 to P90 spans 2.563 stddevs.
    stddev = "greatest((sqrt(deciles[2]) - sqrt(deciles[0])) / 2.563, 0.5)"
    return (
        daily.dropna()
        .withColumn("quiet_days", zeroifnull(gap_days))
        .withColumn("since", expr("explode(sequence(0, quiet_days))"))
        .selectExpr("busy_day + since AS day", "IF(since = 0, count, 0) AS nb_orders")
        .withColumn("history", count("*").over(baseline_window))
        .withColumn(
            "deciles", percentile("nb_orders", [0.1, 0.5, 0.9]).over(baseline_window)
        )
        .where(col("history") >= MIN_BASELINE_DAYS)
        .withColumn("usual_orders", expr("deciles[1]"))
        .withColumn(
            "deviations", expr(f"(sqrt(nb_orders) - sqrt(usual_orders)) / {stddev}")
        )
        .where(F.abs("deviations") > ANOMALY_MIN_DEVIATIONS)
        .where(
            f"abs(nb_orders - usual_orders) > {ANOMALY_MIN_RELATIVE_CHANGE} * usual_orders"
        )
        .drop("history", "deciles")
    )


def misplaced_points(warehouse: Warehouse) -> DataFrame:
    """Return GPS points far from their zip prefix location, with the likely cause in ``fault``.

    The cause is out_of_range, zero (the point is 0,0), swapped or wrong_sign (the corrected point
    is near its prefix), or unexplained. The first two are always reported, even if the prefix
    location is unknown, and are excluded when computing that location.
    """

    def is_outlier(latitude: Column, longitude: Column) -> Column:
        return (
            haversine_km(latitude, longitude, "zip_latitude", "zip_longitude")
            > OUTLIER_DISTANCE_KM
        )

    lat, lng = col("latitude"), col("longitude")
    is_zero = (lat == 0) & (lng == 0)
    fault = (
        when(~is_valid_coordinate(), "out_of_range")
        .when(is_zero, "zero")
        .when(~is_outlier(lng, lat), "swapped")
        .when(
            ~(is_outlier(-lat, lng) & is_outlier(lat, -lng) & is_outlier(-lat, -lng)),
            "wrong_sign",
        )
        .otherwise("unexplained")
    )
    warehouse = warehouse.holding("stg_geolocation")
    points = warehouse["stg_geolocation"].where(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    zip_coords = zip_locations(
        warehouse.with_tables({"stg_geolocation": points.where(~is_zero)})
    )
    joined_df = skew_join(
        points,
        materialize(
            zip_coords.toDF("zip_code_prefix", "zip_latitude", "zip_longitude")
        ),
        "zip_code_prefix",
        spread_by=["latitude", "longitude"],
        how="left",
    )
    return joined_df.where(
        ~is_valid_coordinate() | is_zero | is_outlier(lat, lng)
    ).withColumn("fault", fault)


def city_spellings(warehouse: Warehouse) -> DataFrame:
    """Map each spelling of a city to its most frequent spelling within the same state.

    Spellings are matched on the text before the first comma, ignoring case, accents and
    whitespace. Addresses are aggregated first, so each spelling is normalized only once.
    """
    addresses = union_all(
        warehouse[table].selectExpr(
            f"{prefix}_state AS state", f"{prefix}_city AS city"
        )
        for table, prefix in (
            ("raw_geolocation", "geolocation"),
            ("raw_customers", "customer"),
            ("raw_sellers", "seller"),
        )
    )
    spellings = materialize(
        addresses.dropna()
        .groupBy("state", "city")
        .agg(count("*").alias("nb_rows"))
        .withColumn("city_key", normalize_text(substring_index("city", ",", 1)))
    )
    canonical_names = spellings.groupBy("state", "city_key").agg(
        expr("min_by(city, struct(-nb_rows, city)) AS standard_city")
    )
    joined_df = skew_join(
        spellings, canonical_names, ["state", "city_key"], spread_by=["city"]
    )
    return joined_df.select(*spellings.columns, "standard_city")
