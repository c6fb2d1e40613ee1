"""Tests for the ML models: holdout accuracy, data leakage and scoring with saved models."""

import collections
import datetime as dt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cartload.learning import (
    categories,
    delivery,
    forecast,
    recommendations,
    reviews,
    zones,
)
from cartload.models.warehouse import Warehouse
from cartload.operators.frames import literal_frame
from cartload.sources.schemas import COLUMNS
from cartload.storage.store import Store
from tests.comparison import assert_same_rows, connect
from tests.made_up import (
    at,
    clean_marketplace,
    make_record,
    make_warehouse,
    write_exports,
)

CUTOFF = at("2018-05-01")


def area_under_curve(rows):
    """Compute ROC AUC for rows whose last two columns are the label and the score."""
    positive, negative = (
        [row[-1] for row in rows if row[-2] is label] for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def read_tables(source_dir):
    return {
        table: pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        for table in COLUMNS
    }


class TestDelivery:
    def test_predicts_late_delivery_from_purchase_time_features_only(
        self, spark, sample_dir, tmp_path, output_dir
    ):
        scored = delivery.late_delivery_model(spark, sample_dir, output_dir)
        auc = area_under_curve(scored.collect())
        assert auc > 0.8
        metrics = Store(spark, output_dir).read("late_delivery_quality").first()
        assert metrics.auc == pytest.approx(auc, abs=1e-3)

        tables = read_tables(sample_dir)
        for order in tables["raw_orders"]:
            if (order["order_purchase_timestamp"] or dt.datetime.min) >= CUTOFF:
                delivered_at = order["order_delivered_customer_date"]
                order["order_delivered_customer_date"] = delivered_at and at(
                    "2019-06-01"
                )
                order["order_approved_at"] = order["order_delivered_carrier_date"] = (
                    None
                )
        rescored = delivery.late_delivery_model(
            spark, write_exports(tmp_path / "later", **tables)
        )
        assert_same_rows(
            rescored.drop("is_late_delivery"), scored.drop("is_late_delivery")
        )

    def test_duration_model_beats_median_baseline_and_scores_after_reload(
        self, spark, sample_dir, output_dir
    ):
        scored = delivery.delivery_days_model(spark, sample_dir, output_dir).toPandas()
        actuals = connect(sample_dir).execute(
            """SELECT order_id, order_purchase_timestamp >= '2018-05-01' AS is_later,
                order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days
            FROM raw_orders WHERE order_status = 'delivered'
                AND order_delivered_customer_date >= order_purchase_timestamp"""
        )
        (_, train), (_, holdout) = actuals.df().groupby("is_later")
        assert sorted(scored.order_id) == sorted(holdout.order_id)
        mae = (scored.predicted_days - scored.delivery_days).abs().mean()
        assert mae < 0.8 * (holdout.days - train.days.median()).abs().mean()

        store = Store(spark, output_dir)
        assert store.read("delivery_days_quality").first()[1] == pytest.approx(mae)
        warehouse = Warehouse.from_exports(spark, sample_dir)
        rescored = delivery.score_new_orders(
            store, delivery.DURATION, warehouse
        ).toPandas()
        assert rescored.predicted_days.between(0, 100).all()
        holdout_predictions = rescored.set_index("order_id").predicted_days[
            scored.order_id
        ]
        assert list(holdout_predictions) == pytest.approx(list(scored.predicted_days))

    def test_scores_orders_with_missing_features(self, spark, at_scale, messy_dir):
        scored = delivery.late_delivery_model(spark, messy_dir).toPandas()
        expected = connect(messy_dir).execute(
            """SELECT order_id FROM raw_orders
            WHERE order_status = 'delivered' AND order_purchase_timestamp >= '2018-05-01'
                AND order_delivered_customer_date - order_estimated_delivery_date IS NOT NULL"""
        )
        assert_same_rows(zip(scored.order_id), expected.fetchall())
        assert scored.late_probability.between(0, 1).all()

    @pytest.mark.parametrize("learn_before", [dt.date(2000, 1, 1), dt.date(2017, 3, 2)])
    @pytest.mark.parametrize(
        "job", [delivery.late_delivery_model, delivery.delivery_days_model]
    )
    def test_handles_zero_or_one_training_order(
        self, spark, tmp_path, job, learn_before
    ):
        tables = clean_marketplace()
        overrides = {"order_id": "o2", "order_purchase_timestamp": at("2017-03-03")}
        tables["raw_orders"].append(tables["raw_orders"][0] | overrides)
        scored = job(
            spark, write_exports(tmp_path, **tables), learn_before=learn_before
        ).collect()
        assert scored and all(0 <= row[-1] < 5 for row in scored)


class TestReviews:
    def test_detects_negative_reviews_regardless_of_case_and_unicode_form(
        self, spark, sample_dir, output_dir
    ):
        scored = reviews.review_text_model(spark, sample_dir, output_dir).collect()
        assert area_under_curve(scored) > 0.85
        assert len({row[:2] for row in scored}) == len(scored)

        # Synthetic reviews: a complaint in two spellings and after long filler, filler, and praise.
        complaint = "O envio está lamentável, veio com defeito"
        texts = [complaint, "O ENVIO ESTÁ LAMENTÁVEL, VEIO COM DEFEITO"]
        texts += [
            "xyzzy " * 20_000 + complaint,
            "xyzzy",
            "veio impecável, sem defeito, excelente",
        ]
        rows = [
            make_record("raw_reviews", "r", "o", None, None, text) for text in texts
        ]
        features_df = reviews.with_text_features(
            make_warehouse(spark, raw_reviews=rows)["stg_reviews"]
        )
        scores = [
            row[-1]
            for row in reviews.score(features_df, Store(spark, output_dir)).collect()
        ]
        assert scores[0] == scores[1] > scores[3] > scores[4] > 0
        assert scores[2] > scores[3]

    @pytest.mark.parametrize("learn_before", [dt.date(2000, 1, 1), dt.date(2018, 1, 1)])
    def test_handles_zero_or_one_training_review(self, spark, tmp_path, learn_before):
        days = (at("2017-01-01"), at("2018-06-01"))
        rows = [
            make_record("raw_reviews", str(day), "o", 5, None, "?", day) for day in days
        ]
        source_dir = write_exports(tmp_path, raw_reviews=rows)
        scored = reviews.review_text_model(
            spark, source_dir, learn_before=learn_before
        ).collect()
        assert scored and all(0 <= row[-1] <= 0.5 for row in scored)


class TestCategories:
    def test_imputation_beats_majority_class_baseline_without_label_leakage(
        self, spark, sample_dir, tmp_path, output_dir
    ):
        predictions_df = categories.category_imputation(spark, sample_dir, output_dir)
        holdout = predictions_df.toPandas().dropna(subset="known_category")
        accuracy = (holdout.known_category == holdout.predicted_category).mean()
        assert (
            accuracy > holdout.known_category.value_counts(normalize=True).max() + 0.4
        )
        metrics = Store(spark, output_dir).read("category_quality").first()
        assert metrics == (len(holdout), pytest.approx(accuracy))

        tables = read_tables(sample_dir)
        for product in tables["raw_products"]:
            if product["product_id"][-1] in "012":
                product["product_category_name"] = None
        masked_df = categories.category_imputation(
            spark, write_exports(tmp_path / "blind", **tables)
        )
        assert_same_rows(
            masked_df.drop("known_category"), predictions_df.drop("known_category")
        )

    def test_predicts_only_known_categories(self, spark, at_scale, messy_dir):
        predicted = {
            row[-1]
            for row in categories.category_imputation(spark, messy_dir).collect()
        }
        assert predicted and predicted <= {
            "LED_vases",
            "nets",
            "sem_nome",
            "sem_linha",
            "cabos",
        }


class TestZones:
    @staticmethod
    def spread_left(assignments: pd.DataFrame) -> float:
        """Assert that clustering converged and return the within-cluster share of total variance."""
        points = assignments[["latitude", "longitude"]].to_numpy()
        by_zone = (
            assignments.groupby(["zone_id", "zone_latitude", "zone_longitude"])
            .mean()
            .reset_index()
        )
        centroids, means = np.hsplit(by_zone.to_numpy()[:, 1:], 2)
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert list(by_zone.zone_id) == list(range(min(20, len(points))))
        assert np.linalg.norm(centroids - means, axis=1).max() <= 0.05
        assert sq_dists[assignments.index, assignments.zone_id] == pytest.approx(
            sq_dists.min(axis=1)
        )
        return sq_dists.min(axis=1).sum() / ((points - points.mean(axis=0)) ** 2).sum()

    def test_zones_are_compact(self, spark, sample_dir):
        assignments_df = zones.delivery_zones(spark, sample_dir)
        valid_points = connect(sample_dir).execute(
            """SELECT DISTINCT geolocation_lat, geolocation_lng FROM raw_geolocation
            WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180"""
        )
        assert_same_rows(
            assignments_df.select("latitude", "longitude"), valid_points.fetchall()
        )
        assert self.spread_left(assignments_df.toPandas()) < 0.1

    @pytest.mark.parametrize("nb_points", [2, 20, 21, 60])
    def test_clusters_few_points_in_single_grid_cell(self, spark, nb_points):
        rows = [(1 + index / 1e4, 1.0) for index in range(nb_points)] * 2
        rows += [(None, 1.0), (91.0, 0.0)]
        assignments_df = zones.assign_zones(
            literal_frame(spark, rows, "latitude double, longitude double")
        )
        assert assignments_df.count() == nb_points
        self.spread_left(assignments_df.toPandas())


class TestRecommendations:
    def test_similar_items_match_brute_force_scores(self, spark, at_scale, messy_dir):
        warehouse = Warehouse.from_exports(spark, messy_dir)
        purchases_df = recommendations.get_purchases(warehouse).dropna()
        purchases = {row[:2] for row in purchases_df.collect()}
        category = {row[0]: row[1] for row in warehouse["stg_products"].collect()}
        buyers = collections.defaultdict(set)
        for customer, product in purchases:
            buyers[product].add(customer)
        category_buyers = collections.Counter(
            category[product] for _, product in purchases
        )

        def score(product, candidate):
            weight = recommendations.CATEGORY_WEIGHT
            smoothing = recommendations.PRIOR_BUYERS
            prior = (1 - weight) * len(buyers[candidate]) / len(purchases)
            if category[candidate] and category[candidate] == category[product]:
                prior += (
                    weight
                    * len(buyers[candidate])
                    / category_buyers[category[candidate]]
                )
            shared_buyers = buyers[product] & buyers[candidate]
            cooccurrences = len(shared_buyers) if len(shared_buyers) > 1 else 0
            return (cooccurrences + smoothing * prior) / (
                len(buyers[product]) + smoothing
            )

        expected = [
            (product, top_score)
            for product in buyers
            for top_score in sorted(
                score(product, candidate) for candidate in set(buyers) - {product}
            )[-3:]
        ]
        interactions_df = recommendations.build_interactions(purchases_df)
        similar_df = recommendations.build_similar_items(
            interactions_df, warehouse["stg_products"], size=3
        )
        assert_same_rows(similar_df.select("product", "score"), expected)

    def test_recommends_unpurchased_products_to_every_customer(self, spark, sample_dir):
        warehouse = Warehouse.from_exports(spark, sample_dir)
        purchases = {
            row[:2] for row in recommendations.get_purchases(warehouse).collect()
        }
        recs = recommendations.product_recommendations(
            spark, sample_dir, nb_offers=20
        ).toPandas()
        assert not purchases & set(
            zip(recs.customer_unique_id, recs.product_id, strict=True)
        )
        ranks = recs.groupby("customer_unique_id")["rank"].apply(sorted).to_dict()
        assert ranks == {
            row[1]: [*range(1, 21)] for row in warehouse["stg_customers"].collect()
        }

    def test_buyer_of_all_best_sellers_still_gets_recommendations(
        self, spark, tmp_path
    ):
        products = [make_record("raw_products", f"p{n:02d}") for n in range(30)]
        purchases = [
            make_record("member_purchases", n, "collector", f"p{n:02d}")
            for n in range(11)
        ]
        purchases.append(make_record("member_purchases", 11, "other", "p29"))
        source_dir = write_exports(
            tmp_path, raw_products=products, member_purchases=purchases
        )
        recs = (
            recommendations.member_recommendations(spark, source_dir)
            .sort("rank")
            .collect()
        )
        product_ids = [
            row.product_id for row in recs if row.customer_unique_id == "collector"
        ]
        assert product_ids == ["p29", "p11", "p12", "p13", "p14"]

    def test_member_recommendations_beat_best_seller_baseline(self, spark, sample_dir):
        [result] = recommendations.member_recommendation_backtest(
            spark, sample_dir
        ).collect()
        assert result.nb_hits > 1.2 * result.nb_best_seller_hits

    def test_backtest_detects_synthetic_purchase_pattern(self, spark, tmp_path):
        # Each customer buys a gift, one of twelve kits and its refill; 20% refill after the cutoff.
        tables = collections.defaultdict(list)
        for customer in range(60):
            refill_date = "2018-06-01" if customer < 12 else "2018-02-01"
            for kind, day in (
                ("gift", "2017-01-01"),
                ("kit", "2018-01-01"),
                ("refill", refill_date),
            ):
                order, product = f"{kind} for {customer}", f"{kind} {customer % 12}"
                product = f"gift {customer // 5}" if kind == "gift" else product
                tables["raw_orders"].append(
                    make_record("raw_orders", order, order, "shipped", at(day))
                )
                tables["raw_customers"].append(
                    make_record("raw_customers", order, str(customer))
                )
                tables["raw_order_items"].append(
                    make_record("raw_order_items", order, 1, product)
                )
        product_ids = {row["product_id"] for row in tables["raw_order_items"]}
        tables["raw_products"] = [
            make_record("raw_products", product) for product in product_ids
        ]
        backtest = recommendations.recommendation_backtest(
            spark, write_exports(tmp_path, **tables)
        )
        assert backtest.collect() == [(12, 12, 0)]


class TestForecast:
    def test_forecast_beats_seasonal_naive_baseline(
        self, spark, sample_dir, output_dir
    ):
        rows = forecast.order_forecast(
            spark, f"{sample_dir}/../sf0.1", output_dir
        ).collect()
        assert len(rows) == 62 * len({row.customer_state for row in rows})
        assert all(row.forecast_orders >= 0 for row in rows)
        metrics = Store(spark, output_dir).read("order_forecast_quality").first()
        squared_errors = [(row.forecast_orders - row.nb_orders) ** 2 for row in rows]
        assert metrics.mean_squared_error == pytest.approx(np.mean(squared_errors))
        assert metrics.mean_squared_error < 0.8 * metrics.baseline_mean_squared_error

    def test_future_orders_do_not_leak_into_forecast(self, spark):
        start_date = dt.date(2018, 3, 1)
        history = [(None, start_date - dt.timedelta(days), 10) for days in range(1, 60)]
        future = [(None, start_date, 999), ("LU", start_date, 5)]
        schema = "customer_state string, day date, nb_orders bigint"
        daily_df = literal_frame(spark, history + future, schema)
        expected = [(None, start_date, 999, 10.0, 10)]
        assert_same_rows(
            forecast.forecast_orders(daily_df, start_date, start_date), expected
        )

    def test_extrapolates_trend_and_weekly_seasonality(self):
        days = np.arange(378)
        actuals = (100 + days) * np.where(days % 7 == 5, 0.5, 1.0)
        assert forecast.forecast_total(actuals[:364], 14) == pytest.approx(
            actuals[364:], rel=0.04
        )
