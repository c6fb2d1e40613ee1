"""Predict at purchase time how long a delivery will take and whether it will be late.

Both models are linear in the same features: promised days, shipping distance, season, order size,
and the *pace* of the seller and of the destination state. Pace is a target encoding of past
delivery times relative to the promised times. To avoid leakage, no feature uses order data from
after the purchase. This also excludes shipping deadlines, which are set on approval.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, log1p, when, zeroifnull

from cartload.functions.times import (
    calendar_days_between,
    days_between,
    timestamp_ntz_literal,
)
from cartload.learning.quality import (
    TRAIN_CUTOFF_DATE,
    evaluate_regression,
    evaluate_ranking,
)
from cartload.models.geography import (
    with_coordinates,
    shipping_distance_km,
    zip_locations,
)
from cartload.models.orders import is_delivered, with_customer
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import literal_frame
from cartload.operators.skew import skew_join
from cartload.session import run_concurrently
from cartload.storage.scratch import materialize
from cartload.storage.store import Store

REGULARIZATION = 1e-4
# Weights are rounded because further digits depend on task completion order.
WEIGHT_DECIMALS = 6
# Pseudo-count for smoothing each pace towards the global mean.
PACE_PRIOR_ORDERS = 5
PACE_KEYS = ("seller_id", "customer_state")

FEATURES = {
    "promised_days": "zeroifnull(promise)",
    "no_promise": "isnull(promise)",
    "distance": "ln(1 + zeroifnull(distance_km) / 500)",
    "no_distance": "isnull(distance_km)",
    # The promised delivery time is the best proxy for a missing distance.
    "promised_days_without_distance": "IF(isnull(distance_km), zeroifnull(promise), 0)",
    "peak_season": "month(order_purchased_at) IN (11, 12)",
    "items": "ln(1 + nb_items)",
    "seller_pace": "pace_by_seller_id",
    "destination_pace": "pace_by_customer_state",
}


@dataclass(frozen=True)
class Target:
    """A model target, with SQL for its ``label`` and the ``prediction`` derived from ``score``."""

    name: str
    estimator: Callable[[], Estimator]
    label: str
    prediction: str


LATENESS = Target(
    "late_delivery",
    partial(LogisticRegression, family="binomial", regParam=REGULARIZATION),
    label="is_late_delivery",
    prediction="1 / (1 + exp(-score)) AS late_probability",
)
# Fitting in log space estimates the median of the skewed durations, which minimises absolute error.
DURATION = Target(
    "delivery_days",
    partial(LinearRegression, solver="normal", regParam=REGULARIZATION),
    label="ln(1 + greatest(delivery_days, 0))",
    prediction="greatest(expm1(score), 0) AS predicted_days",
)


@dataclass(frozen=True)
class DeliveryModel:
    """A linear model stored as tables: its weights, and the pace of each seller and state."""

    store: Store
    target: Target

    def train(self, shipments: DataFrame) -> None:
        """Fit the model on delivered ``shipments`` from ``build_shipment_features``."""
        pace = expr("ln(1 + greatest(delivery_days, 0)) - promise")
        nb_orders, mean_pace = shipments.select(
            count("*"), zeroifnull(avg(pace))
        ).first()
        shipments_with_pace = shipments.withColumn("pace", pace - mean_pace)

        def write_pace_stats(key: str) -> None:
            totals = (expr("sum(pace) AS pace_sum"), expr("count(pace) AS pace_count"))
            self.store.replace(
                self._table(f"pace_by_{key}"),
                shipments_with_pace.groupBy(key).agg(*totals),
            )

        run_concurrently(self.store.spark, PACE_KEYS, write_pace_stats)
        weights = {"intercept": 0.0}
        if nb_orders:
            features = expr(f"array({', '.join(map(_feature_sql, FEATURES))})")
            train_df = self._with_pace(shipments_with_pace).select(
                array_to_vector(features).alias("features"),
                expr(f"double({self.target.label}) AS label"),
            )
            model = self.target.estimator().fit(train_df)
            coefficients = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
            weights = dict(zip(FEATURES, coefficients, strict=True))
            weights["intercept"] = round(model.intercept, WEIGHT_DECIMALS)
        weights_df = literal_frame(
            self.store.spark, weights.items(), "feature string, weight double"
        )
        self.store.replace(self._table("weights"), weights_df)

    def score(self, shipments: DataFrame) -> DataFrame:
        """Add predictions to shipments from ``build_shipment_features``, delivered or not."""
        weights = dict(self.store.read(self._table("weights")).collect())
        terms = [f"double('{weights.pop('intercept')}')"]
        terms += [
            f"double('{weights[name]}') * {_feature_sql(name)}"
            for name in sorted(weights)
        ]
        inference_df = self._with_pace(
            shipments.withColumn("pace", expr("double(NULL)"))
        )
        scored = inference_df.withColumn("score", expr(" + ".join(terms)))
        return scored.selectExpr(*shipments.columns, self.target.prediction)

    def _with_pace(self, shipments: DataFrame) -> DataFrame:
        """Add the seller and state pace, using leave-one-out encoding to avoid target leakage."""
        leave_one_out_pace = expr(
            "(pace_sum - zeroifnull(pace))"
            f" / (pace_count - int(isnotnull(pace)) + {PACE_PRIOR_ORDERS})"
        )
        encoded = shipments
        for key in PACE_KEYS:
            pace_stats = self.store.read(self._table(f"pace_by_{key}"))
            joined = skew_join(
                encoded,
                pace_stats,
                key,
                spread_by=["order_id"],
                how="left",
                keys_like=shipments,
            )
            encoded = joined.withColumn(f"pace_by_{key}", leave_one_out_pace).drop(
                "pace_sum", "pace_count"
            )
        return encoded

    def _table(self, suffix: str) -> str:
        return f"{self.target.name}_{suffix}"


def build_shipment_features(
    orders: DataFrame, warehouse: Warehouse, locations: DataFrame
) -> DataFrame:
    """Return one row per staged order with its purchase-time features and, if known, its labels.

    An order is assumed to ship from the seller of its first item. Missing values stay null.
    """
    items = warehouse["stg_order_items"]
    item_summary = items.groupBy("order_id").agg(
        expr("count(*) AS nb_items"),
        expr("min_by(seller_id, order_item_id) AS seller_id"),
    )
    customers = with_coordinates(warehouse["stg_customers"], locations, "customer")
    sellers = with_coordinates(warehouse["stg_sellers"], locations, "seller")
    origins = skew_join(
        item_summary,
        sellers,
        "seller_id",
        spread_by=["order_id"],
        how="left",
        keys_like=items,
    )
    promised_days = days_between("order_purchased_at", "order_estimated_delivery_at")
    delivery_days = calendar_days_between(
        "order_purchased_at", "order_delivered_customer_at"
    )
    return (
        with_customer(orders, customers, "left")
        .join(origins, "order_id", "left")
        .select(
            "order_id",
            "order_purchased_at",
            "nb_items",
            *PACE_KEYS,
            when(promised_days < 0, 0).otherwise(log1p(promised_days)).alias("promise"),
            shipping_distance_km().alias("distance_km"),
            "is_late_delivery",
            delivery_days.cast("bigint").alias("delivery_days"),
        )
    )


def score_new_orders(store: Store, target: Target, warehouse: Warehouse) -> DataFrame:
    """Score all orders in the warehouse with a previously published model."""
    shipments = build_shipment_features(
        warehouse["stg_orders"], warehouse, store.read("zip_locations")
    )
    return DeliveryModel(store, target).score(shipments)


def late_delivery_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    learn_before: dt.date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train the late-delivery classifier and return its probabilities for the test set.

    Delivered orders are split into training and test sets by purchase time at ``learn_before``.
    Publishes the model, the predictions and their ROC AUC.
    """
    store = Store(spark, output_dir)
    order_filter = "order_delivered_customer_at IS NOT NULL AND order_estimated_delivery_at IS NOT NULL"
    scored = _train_and_score(store, source_dir, LATENESS, order_filter, learn_before)
    eval_columns = ("is_late_delivery", "late_probability")
    predictions = store.replace(
        "late_delivery_predictions", scored.select("order_id", *eval_columns)
    )
    store.replace("late_delivery_quality", evaluate_ranking(predictions, *eval_columns))
    store.publish()
    return predictions


def delivery_days_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    learn_before: dt.date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train the delivery-time regression and return its predictions for the test set.

    Delivered orders are split into training and test sets by purchase time at ``learn_before``.
    Publishes the model, the predictions and their mean absolute error.
    """
    store = Store(spark, output_dir)
    order_filter = "order_delivered_customer_at >= order_purchased_at"
    scored = _train_and_score(store, source_dir, DURATION, order_filter, learn_before)
    eval_columns = ("delivery_days", "predicted_days")
    predictions = store.replace(
        "delivery_days_predictions", scored.select("order_id", *eval_columns)
    )
    store.replace(
        "delivery_days_quality", evaluate_regression(predictions, *eval_columns)
    )
    store.publish()
    return predictions


def _train_and_score(
    store: Store,
    source_dir: str,
    target: Target,
    order_filter: str,
    learn_before: dt.date,
) -> DataFrame:
    warehouse = Warehouse.from_exports(store.spark, source_dir)
    locations = store.replace("zip_locations", zip_locations(warehouse))
    orders = warehouse["stg_orders"].where(is_delivered()).where(order_filter)
    shipments = materialize(build_shipment_features(orders, warehouse, locations))
    is_train = col("order_purchased_at") < timestamp_ntz_literal(learn_before)
    model = DeliveryModel(store, target)
    model.train(shipments.where(is_train))
    return model.score(shipments.where(~is_train))


def _feature_sql(name: str) -> str:
    return f"zeroifnull(double({FEATURES[name]}))"
