"""Tests for the business rules of staging tables and marts, using handwritten records."""

from cartload.models.geography import dim_zip_prefixes
from cartload.models.staging import stage_orders
from cartload.operators.frames import literal_frame
from cartload.sources.schemas import COLUMNS
from tests.comparison import assert_same_rows
from tests.made_up import at, make_record, make_warehouse


def order(
    order_id, purchased=None, approved=None, delivered=None, promised=None, customer="c"
):
    timestamps = (
        ts and at(ts) for ts in (purchased, approved, None, delivered, promised)
    )
    return make_record("raw_orders", order_id, customer, "delivered", *timestamps)


def test_derives_order_flags_and_calendar_delivery_days(spark):
    orders = [
        order("overnight", "2018-01-01 23:59", None, "2018-01-02 00:01", "2018-01-02"),
        order("on the dot", "2018-01-01", "2018-01-01", "2018-01-05", "2018-01-05"),
        order("no estimate", "2018-01-03", None, "2018-01-02"),
        order("on its way", "2018-01-02", "2018-01-01", None, "2018-01-01"),
        order("undated", None, "2018-01-03", "2018-01-02", "2018-01-09"),
        order("blank"),
    ]
    fact_df = make_warehouse(spark, raw_orders=orders)["fct_orders"]
    assert_same_rows(
        fact_df.select(
            "order_id", "has_date_anomaly", "is_late_delivery", "delivery_days"
        ),
        [
            ("overnight", False, True, 1),
            ("on the dot", False, False, 4),
            ("no estimate", True, False, -1),
            ("on its way", True, None, None),
            ("undated", True, False, None),
            ("blank", False, None, None),
        ],
    )


def test_staging_casts_strings_to_timestamps(spark):
    row = (
        "o",
        "c",
        "shipped",
        "2018-01-02 10:00:00",
        "2018-01-02 09:00:00",
        None,
        None,
        None,
    )
    raw_df = literal_frame(
        spark, [row], ", ".join(f"{c} string" for c in COLUMNS["raw_orders"])
    )
    staged = stage_orders(raw_df).first()
    assert (staged.order_purchased_at, staged.has_date_anomaly) == (
        at("2018-01-02 10:00"),
        True,
    )


def test_detail_table_joins_do_not_fan_out(spark):
    warehouse = make_warehouse(
        spark,
        raw_orders=[order("full"), order("bare")],
        raw_order_items=[
            make_record("raw_order_items", "full", line, "p", "s", None, 10.0)
            for line in (1, 2)
        ],
        raw_payments=[make_record("raw_payments", "full", 1, "boleto", 1, 7.0)] * 3,
        raw_reviews=[
            make_record("raw_reviews", f"r{score}", "full", score)
            for score in (2, 5, None)
        ],
    )
    fact_df = warehouse["fct_orders"]
    assert_same_rows(
        fact_df.select("order_id", *fact_df.columns[10:17]),
        [
            ("full", 2, 20.0, 0.0, 3, 21.0, 3.5, 3),
            ("bare", 0, 0.0, 0.0, 0, 0.0, None, 0),
        ],
    )


def test_dim_customers_uses_latest_non_null_city_and_state(spark):
    warehouse = make_warehouse(
        spark,
        raw_customers=[
            make_record("raw_customers", "c1", "mover", None, "first", "AA"),
            make_record("raw_customers", "c2", "mover", None, "second", "BB"),
            make_record("raw_customers", "c3", "mover", None, None, "CC"),
            make_record("raw_customers", "c4", "resent", None, "home", "DD"),
            make_record("raw_customers", "c5", "browser", None, "home", "DD"),
        ],
        raw_orders=[
            order("o1", "2017-01-01", customer="c1"),
            order("o2", "2018-01-01", customer="c2"),
            order("o3", "2018-01-01", customer="c3"),
            *[order("o4", customer="c4")] * 2,
        ],
    )
    assert_same_rows(
        warehouse["dim_customers"],
        [
            (
                "mover",
                3,
                at("2017-01-01"),
                at("2018-01-01"),
                "second",
                "CC",
                "returning",
            ),
            ("resent", 1, None, None, None, None, "one_time"),
        ],
    )


def test_zip_prefix_location_is_median_of_distinct_valid_points(spark):
    points = [(1.0, 4.0, "b")] * 9 + [
        (2.0, 8.0, "a"),
        (91.0, 0.0, None),
        (float("nan"), 0.0, None),
    ]
    warehouse = make_warehouse(
        spark,
        raw_geolocation=[
            make_record("raw_geolocation", "01037", *point) for point in points
        ],
    )
    assert dim_zip_prefixes(warehouse).collect() == [
        ("01037", 4, 1.5, 6.0, "a", None, 0, 0)
    ]
