"""Test the shuffle volume and output size of large jobs on synthetic data."""

from pathlib import Path

import pytest

from cartload.learning import recommendations
from cartload.models.warehouse import MODELS, Warehouse
from cartload.operators import pairs, skew
from cartload.operators.codes import IdEncoder
from cartload.operators.frames import literal_frame
from cartload.operators.repeats import deduplicate_rows
from cartload.plans import compare, erasure, publish
from cartload.quality import checks
from cartload.storage.scratch import materialize
from cartload.storage.store import Store
from tests.comparison import assert_same_rows
from tests.costs import measure_cost

pytestmark = pytest.mark.usefixtures("at_scale")


def make_offers(spark, nb_persons, nb_owned, nb_offers=5):
    """Build recommendations from synthetic purchases.

    Customer n owns consecutive products starting at n. Each product's neighbors are the next 20.
    """
    purchases = spark.range(nb_persons * nb_owned).selectExpr(
        f"id div {nb_owned} AS person",
        f"(id div {nb_owned} + id % {nb_owned}) % 100 AS product",
    )
    neighbors = spark.range(2000).selectExpr(
        "id div 20 AS product",
        "(id div 20 + id % 20 + 1) % 100 AS offer",
        "1 / (1 + id) AS score",
    )
    best_sellers = spark.range(100).selectExpr("id AS offer", "id + 1 AS place")
    tables = (
        spark.range(nb_persons).toDF("person"),
        purchases,
        neighbors,
        best_sellers,
    )
    return recommendations.recommend(*map(materialize, tables), nb_offers)


def test_product_neighbors_are_shuffled_as_one_row(spark):
    offers = make_offers(spark, nb_persons=1000, nb_owned=10)
    assert measure_cost(spark, offers.collect).shuffled_rows < 8 * 10_000
    first_customer_offers = offers.where("person = 0").sort("rank").collect()
    assert [row.offer for row in first_customer_offers] == [10, 11, 12, 13, 14]


def test_id_encoding_preserves_sort_order_and_round_trips(spark):
    rows = list(enumerate(["b", None, "a", "B", "b", ""]))
    df = literal_frame(spark, rows, "n int, key string")
    encoder = IdEncoder.of(df, "key")
    encoded = encoder.encode(df, "key")
    assert_same_rows(encoded, list(enumerate([4, None, 3, 2, 4, 1])))
    assert_same_rows(encoder.decode(encoded, "key"), rows)


def test_task_count_scales_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5000)
    offers = make_offers(spark, nb_persons=1000, nb_owned=10)
    assert measure_cost(spark, offers.collect).most_tasks >= 1000 * 10 * 20 / 5000


def test_task_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    baskets = materialize(
        spark.range(4000).selectExpr("id div 20 AS basket", "id % 20 AS item")
    )
    cost = measure_cost(spark, lambda: pairs.find_cooccurring_pairs(baskets).collect())
    assert cost.most_tasks >= 199 * 190 / 1000


def test_best_sellers_are_not_shuffled_as_individual_rows(spark):
    offers = make_offers(spark, nb_persons=5000, nb_owned=1, nb_offers=10)
    assert measure_cost(spark, offers.collect).shuffled_rows < 6 * 5000


def test_recommendations_fall_back_to_lower_ranked_best_sellers(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "LEADING_PLACES", 32)
    offers = (
        make_offers(spark, nb_persons=1, nb_owned=10, nb_offers=25)
        .sort("rank")
        .collect()
    )
    assert [row.offer for row in offers] == list(range(10, 35))


def make_wide_rows(spark, *id_columns):
    """Return 20,000 rows with the given ID columns and about 250 bytes of high-entropy text."""
    id_exprs = (f"md5(concat('{name}', id)) AS {name}" for name in id_columns)
    text_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS text"
    return spark.range(20_000).selectExpr(*id_exprs, text_expr)


def test_erasure_does_not_shuffle_retained_rows(spark):
    store = Store(spark)
    customers = make_wide_rows(spark, "customer_id", "customer_unique_id")
    to_erase = materialize(store.replace("stg_customers", customers).limit(100))
    store.replace("stg_orders", make_wide_rows(spark, "order_id", "customer_id"))
    store.publish()
    assert (
        measure_cost(
            spark, lambda: erasure.erase_persons(store, to_erase)
        ).shuffled_bytes
        < 3_000_000
    )
    assert (
        store.read("stg_customers").count()
        == store.read("stg_orders").count()
        == 19_900
    )


def test_uniqueness_check_does_not_shuffle_raw_keys(spark):
    warehouse = Warehouse.from_frames({"notes": make_wide_rows(spark, "note_id")})
    results = checks.run_checks(
        warehouse, [checks.unique_combination("notes", "note_id", "text")]
    )
    assert measure_cost(spark, results.collect).shuffled_bytes < 40 * 20_000
    assert results.first().status == "pass"


def parquet_size_bytes(folder):
    return sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))


def test_stored_ids_are_compressed(spark, output_dir):
    Store(spark, output_dir).replace(
        "ids", make_wide_rows(spark, "order_id").select("order_id")
    )
    assert 0 < parquet_size_bytes(output_dir) < 24 * 20_000


def test_diff_does_not_shuffle_unchanged_rows(spark):
    unchanged = make_wide_rows(spark, "id").selectExpr("*", "string(NULL) AS note")
    old, new = (
        unchanged.union(
            literal_frame(spark, [row], "id string, text string, note string")
        )
        for row in (("moved", "x", None), ("moved", None, "x"))
    )
    actual = []
    cost = measure_cost(
        spark, lambda: actual.extend(compare.diff_rows(old, new, ["id"]).collect())
    )
    assert cost.shuffled_bytes < 2 * 40 * 20_000
    assert [row[:3] for row in actual] == [("moved", "changed", "note,text")]


def test_deduplication_shuffles_only_duplicate_rows(spark):
    edge_cases = [("a", None), (None, "a"), ("a", None), (None, None), (None, None)]
    df = make_wide_rows(spark, "id").union(
        literal_frame(spark, edge_cases, "id string, text string")
    )
    actual = []
    cost = measure_cost(spark, lambda: actual.extend(deduplicate_rows(df).collect()))
    assert cost.shuffled_bytes < 40 * 20_000
    assert len(actual) == len(set(actual)) == 20_003


def test_published_ids_are_compressed(spark, output_dir):
    store = Store(spark)
    for name in MODELS:
        store.declare(name, "order_id string")
    store.replace("stg_orders", make_wide_rows(spark, "order_id").select("order_id"))
    publish.publish_tables(store, output_dir)
    assert 0 < parquet_size_bytes(f"{output_dir}/stg_orders") < 24 * 20_000


def test_stored_dim_sellers_counts_orders_without_shuffling_order_ids(spark):
    base_items = make_wide_rows(spark, "order_id").selectExpr(
        "order_id", "'s1' AS seller_id"
    )
    edge_cases = [("o1", "s1"), ("o1", "s1"), ("o1", "s2"), (None, "s2"), ("o2", None)]
    items = base_items.union(
        literal_frame(spark, edge_cases, "order_id string, seller_id string")
    )
    warehouse = Warehouse.from_frames(
        {
            "stg_sellers": literal_frame(
                spark, zip(["s1", "s2", "s3"]), "seller_id string"
            ),
            "stg_order_items": items.selectExpr(
                "*", "2D AS price", "1D AS freight_value"
            ),
        }
    )
    actual = []
    cost = measure_cost(
        spark, lambda: actual.extend(warehouse.for_storage("dim_sellers").collect())
    )
    assert cost.shuffled_bytes < 24 * 20_000
    assert {row.seller_id: row.nb_orders for row in actual} == {
        "s1": 20_001,
        "s2": 1,
        "s3": 0,
    }
    assert sorted(actual) == sorted(warehouse["dim_sellers"].collect())
