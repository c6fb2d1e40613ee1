"""Tests that incremental and streaming jobs restart without data loss or duplicates."""

import pyarrow.parquet as pq
import pytest

from cartload.catalog import QUERIES
from cartload.models.warehouse import Warehouse
from cartload.plans import changes
from cartload.sources.schemas import get_schema_ddl
from cartload.storage.store import Store
from cartload.streaming import feed, ingest, orders
from tests.comparison import assert_matches_reference_sql, assert_same_rows
from tests.made_up import arrow_table, at, make_source_frame, make_record, write_exports


@pytest.mark.parametrize(
    "name",
    [
        "orders_upsert",
        "fct_orders_incremental",
        "stream_monthly_revenue",
        "stream_daily_status_counts",
        "stream_overdue_orders",
        "stream_order_reviews",
        "stream_geolocation_dedup",
        "stream_dim_customers",
    ],
)
def test_recovers_from_failures_after_and_before_publish(
    spark, messy_dir, output_dir, monkeypatch, name
):
    original_publish = Store.publish
    failure_points = ["after", "before"]

    def publish_with_failure(store, properties=None):
        failure_point = failure_points.pop(0) if properties and failure_points else None
        if failure_point != "before":
            original_publish(store, properties)
        if failure_point:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Store, "publish", publish_with_failure)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped by the test"):
            QUERIES[name](spark, messy_dir, output_dir)
    assert_matches_reference_sql(
        QUERIES[name](spark, messy_dir, output_dir), name, messy_dir
    )


def test_incremental_fact_matches_full_rebuild_after_feed_replay(
    spark, messy_dir, output_dir
):
    merged_df = changes.orders_upsert(spark, messy_dir, nb_batches=1)
    changes.fct_orders_incremental(spark, messy_dir, output_dir, nb_batches=2)
    store = Store(spark, output_dir)
    warehouse = Warehouse.from_exports(spark, messy_dir)
    changes.merge_into_order_fact(store, warehouse["order_updates"])

    rewritten_df = spark.read.parquet(store.paths("fct_orders")[-1]).select("order_id")
    assert_same_rows(
        rewritten_df, warehouse["order_updates"].select("order_id").distinct()
    )
    rebuilt_df = warehouse.with_tables({"raw_orders": merged_df}).for_storage(
        "fct_orders"
    )
    assert_same_rows(store.read("fct_orders"), rebuilt_df)


def test_change_feed_is_reapplied_after_full_rebuild(spark, messy_dir, output_dir):
    changes.fct_orders_incremental(spark, messy_dir, output_dir, nb_batches=1)
    QUERIES["fct_orders"](spark, messy_dir, output_dir)
    refreshed_df = changes.fct_orders_incremental(
        spark, messy_dir, output_dir, nb_batches=1
    )
    assert_matches_reference_sql(refreshed_df, "fct_orders_incremental", messy_dir)


def update(update_id, order_id, status, updated, purchased="2018-01-15", promised=None):
    timestamps = (
        at(purchased),
        None,
        None,
        None,
        promised and at(promised),
        at(updated),
        at("2018-06-01"),
    )
    return make_record("order_updates", update_id, order_id, "c", status, *timestamps)


def test_upsert_includes_updates_loaded_at_high_watermark(spark, tmp_path, output_dir):
    feed_rows = [
        update(1, "a", "shipped", "2018-02-01"),
        update(2, "b", "shipped", "2018-02-01"),
    ]
    for size in (1, 2):
        source_dir = write_exports(
            tmp_path / f"day{size}", order_updates=feed_rows[:size]
        )
        merged_df = changes.orders_upsert(spark, source_dir, output_dir)
    assert_same_rows(
        merged_df.select("order_id", "change"), [("a", "inserted"), ("b", "inserted")]
    )


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that appends a Parquet file to a table and returns the table as a stream."""

    def add_file(table, *rows):
        folder = tmp_path / table
        folder.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
        )
        return spark.readStream.schema(get_schema_ddl(table)).parquet(str(folder))

    return add_file


def test_monthly_revenue_reflects_date_changes_and_cancellations(
    spark, send, output_dir
):
    payments = make_source_frame(
        spark, "raw_payments", [make_record("raw_payments", "a", 1, None, 1, 0.1)]
    )

    def get_revenue_after(row):
        store = Store(spark, output_dir)
        feed.start_monthly_revenue_stream(
            send("order_updates", row), payments, store
        ).awaitTermination()
        monthly_rows = Store(spark, output_dir).read("live_monthly_revenue").collect()
        return [
            (month.month, count, float(revenue))
            for month, count, revenue in monthly_rows
        ]

    assert get_revenue_after(update(1, "a", "shipped", "2018-02-01")) == [(1, 1, 0.1)]
    assert get_revenue_after(update(2, "a", "shipped", "2018-02-02", "2018-02-01")) == [
        (2, 1, 0.1)
    ]
    assert get_revenue_after(update(3, "a", "canceled", "2018-02-09")) == []
    assert get_revenue_after(update(4, "a", "shipped", "2018-02-03")) == []


def test_order_becomes_overdue_as_other_orders_advance_event_time(
    spark, send, output_dir
):
    def get_overdue_after(row):
        store = Store(spark, output_dir)
        feed.start_overdue_orders_stream(
            send("order_updates", row), store
        ).awaitTermination()
        return store.read("overdue_orders").select("order_id", "days_overdue").collect()

    assert (
        get_overdue_after(update(1, "a", None, "2018-02-01", promised="2018-02-01"))
        == []
    )
    assert get_overdue_after(update(2, "b", "canceled", "2018-02-04")) == [("a", 3)]
    assert get_overdue_after(update(3, "c", "canceled", "2018-01-01")) == [("a", 3)]
    assert get_overdue_after(update(4, "a", "delivered", "2018-02-02")) == []


def test_joins_reviews_to_deliveries_in_either_arrival_order(spark, send, output_dir):
    def make_delivery(order_id):
        return make_record(
            "raw_orders", order_id, "c", "delivered", None, None, None, at("2018-01-01")
        )

    def make_review(order_id):
        return make_record(
            "raw_reviews", "r", order_id, 4, None, None, None, at("2018-01-15")
        )

    def get_reviews_after(delivered_id, reviewed_id):
        store = Store(spark, output_dir)
        streams = send("raw_orders", make_delivery(delivered_id)), send(
            "raw_reviews", make_review(reviewed_id)
        )
        orders.start_delivery_reviews_stream(*streams, store).awaitTermination()
        return orders.reviewed_deliveries(store).select("order_id", "hours_to_answer")

    assert_same_rows(get_reviews_after("a", "b"), [("a", None)])
    assert_same_rows(get_reviews_after("b", "a"), [("a", 336.0), ("b", 336.0)])


def test_geolocation_stream_deduplicates_across_micro_batches(spark, send, output_dir):
    points = [
        make_record("raw_geolocation", "01037", 1.0),
        make_record("raw_geolocation"),
    ]
    original_conf = spark.conf.getAll
    stream = send("raw_geolocation", *points, *points)
    query = ingest.start_geolocation_staging_stream(
        stream, Store(spark, output_dir), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        send("raw_geolocation", *points, make_record("raw_geolocation", "01037", 2.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert Store(spark, output_dir).read("stg_geolocation").count() == 3
    assert spark.conf.getAll == original_conf
