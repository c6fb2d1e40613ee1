"""Test analyses against hand-calculated results on synthetic orders."""

import collections
import datetime as dt

import pytest

from cartload.analyses import (
    business,
    customers,
    delivery,
    exploration,
    payments,
    sellers,
)
from cartload.dashboard import pages
from cartload.dashboard.selection import Selection
from tests.comparison import assert_same_rows
from tests.made_up import at, make_record, make_warehouse

JANUARY = at("2018-01-01")
FEBRUARY = at("2018-02-01")


class MarketplaceBuilder:
    """Build source rows for test orders. Dates are given as MM-DD and fall in 2018."""

    def __init__(self):
        self.tables = collections.defaultdict(list)

    def add(self, table, *values):
        self.tables[table].append(make_record(table, *values))

    def order(
        self, customer, day, status="delivered", paid=(), items=(), state="LU", **kwargs
    ):
        order_id = f"o{len(self.tables['raw_orders']):03d}"
        dates = (day, kwargs.get("arrived"), kwargs.get("promised"))
        purchased_at, delivered_at, due_at = (
            value and at(f"2018-{value}") for value in dates
        )
        self.add(
            "raw_orders",
            order_id,
            order_id,
            status,
            purchased_at,
            None,
            None,
            delivered_at,
            due_at,
        )
        self.add("raw_customers", order_id, customer, None, None, state)
        for seq, amount in enumerate(paid, start=1):
            payment_type = "boleto" if seq == 1 else "voucher"
            self.add("raw_payments", order_id, seq, payment_type, seq, amount)
        for seq, (product_id, seller_id, price) in enumerate(items, start=1):
            self.add(
                "raw_order_items", order_id, seq, product_id, seller_id, None, price
            )
        if "score" in kwargs:
            self.add("raw_reviews", order_id, order_id, kwargs["score"])

    def open(self, spark):
        return make_warehouse(spark, **self.tables)


@pytest.fixture(scope="module")
def shop(spark):
    builder = MarketplaceBuilder()
    on_time, late = (
        {"arrived": day, "promised": "02-20"} for day in ("02-19", "02-21")
    )
    builder.order(
        "ann", "01-05", paid=[60.0, 40.0], items=[("vase", "s1", 45.0)] * 2, **on_time
    )
    builder.order(
        "ann", "02-05", paid=[50.0], items=[("net", "s1", 30.0)], state="KE", **late
    )
    builder.order(
        "bob", "01-31 23:59", "shipped", [25.0], [("net", "s2", 20.0)], "VK", **late
    )
    builder.order("cat", "01-10", "canceled", [500.0], state="AB")
    builder.order("dan", "02-10", None, state=None)
    for product_id, category in (("vase", "vases"), ("urn", "vases"), ("net", None)):
        builder.add("raw_products", product_id, category)
    for seller_id in ("s1", "s2"):
        builder.add("raw_sellers", seller_id, None, None, "LU")
    return builder.open(spark)


def test_sales_exclude_canceled_and_null_status_orders(shop):
    months = [(JANUARY, 2, 125.0, 62.5), (FEBRUARY, 1, 50.0, 50.0)]
    assert business.monthly_revenue(shop).collect() == months
    statuses = [("canceled", 1, 500.0), ("delivered", 2, 150.0), ("shipped", 1, 25.0)]
    assert business.revenue_by_status(shop).collect() == [*statuses, (None, 1, 0.0)]


def test_customer_metrics_count_unique_customers_across_all_statuses(shop):
    segments = [("returning", 1, 150.0, 75.0), ("one_time", 3, 525.0, 175.0)]
    assert_same_rows(business.revenue_by_customer_type(shop), segments)
    top_customers = [(1, "cat", 1, "AB", 500.0), (2, "ann", 2, "KE", 150.0)]
    assert business.top_customers(shop, size=2).collect() == top_customers
    cohorts = [(JANUARY, 0, 3, 3, 100.0, 625.0), (JANUARY, 1, 3, 1, 100 / 3, 50.0)]
    assert_same_rows(
        customers.cohort_retention(shop), [*cohorts, (FEBRUARY, 0, 1, 1, 100.0, 0.0)]
    )


def test_product_and_seller_metrics_use_item_prices(shop):
    categories = [(1, "vases", 2, 2, 90.0), (2, None, 1, 2, 50.0)]
    assert business.top_categories(shop).collect() == categories
    assert business.dormant_products(shop).collect() == [(1, 33.33)]
    assert business.top_sellers(shop).collect() == [(1, "s1", "LU", 2, 120.0, 33.33)]


def test_rfm_scores_are_based_on_relative_rank(shop):
    scores = [("ann", 0, 2, 150.0, 3, 3, 3), ("bob", 5, 1, 25.0, 1, 1, 1)]
    assert_same_rows(customers.rfm_scores(shop), scores)


def test_cube_counts_unique_customers_and_distinguishes_subtotals_from_nulls(shop):
    cells = customers.revenue_cube(shop).where(
        "level IN (3, 5, 7) AND customer_state IS NULL"
    )
    assert_same_rows(
        cells.drop("customer_state", "order_status"),
        [
            (3, JANUARY, 3, 3, 1, 625.0),
            (3, FEBRUARY, 2, 2, 1, 50.0),
            (5, None, 1, 1, 0, 0.0),
            (7, None, 5, 4, 2, 675.0),
        ],
    )


def test_scorecard_accumulates_delivered_sales(shop):
    months = [
        (JANUARY, 1, 90.0, 90.0, 1, 0, 0, None),
        (FEBRUARY, 1, 30.0, 120.0, 1, 0, 1, None),
    ]
    assert_same_rows(
        sellers.monthly_scorecard(shop), [("s1", *month) for month in months]
    )


def test_order_is_open_from_purchase_date_until_delivery_date(spark):
    builder = MarketplaceBuilder()
    builder.order("ann", "01-01 23:00", arrived="01-03 01:00", promised="01-02")
    builder.order("bob", "01-01", arrived="01-01 18:00")
    builder.order("cat", "01-04", "shipped")
    builder.order("dan", "01-09", "canceled")
    backlog = delivery.open_orders_daily(builder.open(spark))
    daily_counts = [(row.day.day, *row[1:]) for row in backlog.collect()]
    assert_same_rows(
        daily_counts, [(1, 2, 1, 0), (2, 0, 1, 1), (3, 0, 0, 0), (4, 1, 1, 0)]
    )


def test_late_rate_divides_all_late_orders_by_delivered_orders(shop):
    assert pages.kpis(shop, {"all": Selection()}).collect() == [
        ("all", 3, 175.0, 58.33, 100.0)
    ]


def test_loyalty_page_filters_orders_but_uses_lifetime_customer_attributes(shop):
    january_in_lu = Selection(dt.date(2018, 1, 5), dt.date(2018, 1, 31), ("LU",))
    assert pages.top_customers(shop, january_in_lu).collect() == [(1, 2, "KE", 100.0)]
    segment = ("returning", "Client fidèle", 1, 100.0, 100.0, 100.0)
    assert pages.segments(shop, january_in_lu).collect() == [segment]


def test_state_choices_and_profiles_are_sorted(shop):
    assert [state for (state,) in pages.state_choices(shop).collect()] == [
        "AB",
        "KE",
        "VK",
    ]
    statuses = [row[:3] for row in exploration.status_profile(shop).collect()]
    tied_statuses = [(status, 1, 20.0) for status in ("canceled", "shipped", None)]
    assert statuses == [("delivered", 2, 40.0), *tied_statuses]
    assert exploration.cardinality_histograms(shop).collect() == [
        *(("items_per_order", 1, 2), ("items_per_order", 2, 1)),
        *(("orders_per_person", 1, 3), ("orders_per_person", 2, 1)),
        *(("payments_per_order", 1, 3), ("payments_per_order", 2, 1)),
    ]


def test_payment_mix_and_single_order_breakdown(shop):
    mixes = [("boleto", 1, 3, 3, 575.0, 0.0), ("boleto+voucher", 2, 1, 2, 100.0, 40.0)]
    assert_same_rows(payments.payment_mix(shop), mixes)
    order_payments = exploration.split_payments(shop, order_id="o001")
    assert order_payments.collect() == [(1, "o001", 1, 50.0, 1, "boleto", 1, 50.0)]


def test_equal_totals_tie_despite_floating_point_error(spark):
    builder = MarketplaceBuilder()
    builder.order("zoe", "01-01", paid=[0.1, 0.2])
    builder.order("amy", "01-01", paid=[0.3])
    assert [
        row[1] for row in business.top_customers(builder.open(spark)).collect()
    ] == ["amy", "zoe"]


def test_category_late_rate_requires_101_orders_and_counts_items(spark):
    builder = MarketplaceBuilder()
    for category, nb_orders, units in (
        ("few", 100, 1),
        ("pairs", 101, 2),
        ("singles", 101, 1),
    ):
        builder.add("raw_products", category, category)
        for _ in range(nb_orders):
            items = [(category, "s", 1.0)] * units
            builder.order(
                "ann", "01-01", items=items, arrived="01-09", promised="01-08", score=2
            )
    warehouse = builder.open(spark)
    expected_ranking = [(1, "pairs", 101, 200.0, 2.0), (2, "singles", 101, 100.0, 2.0)]
    assert business.late_rate_by_category(warehouse).collect() == expected_ranking
    chart_df = pages.worst_categories(pages.late_by_category(warehouse))
    assert [row.pct_late for row in chart_df.collect()] == [100.0, 200.0]


def test_repeat_rate_counts_only_orders_placed_after_first_delivery_outcome(spark):
    builder = MarketplaceBuilder()
    cases = {
        "ordered while waiting": ({"arrived": "01-10", "promised": "01-20"}, "01-05"),
        "came back": ({"arrived": "01-10", "promised": "01-20"}, "01-11"),
        "ordered while it was overdue": (
            {"arrived": "01-25", "promised": "01-20"},
            "01-22",
        ),
        "forgave a lost parcel": ({"status": "shipped", "promised": "01-20"}, "03-01"),
        "still waiting": ({"status": "shipped", "promised": "03-02"}, "02-01"),
    }
    for customer, (first_order, second_order_date) in cases.items():
        builder.order(customer, "01-01", **first_order)
        builder.order(customer, second_order_date)
    assert_same_rows(
        customers.repeat_rate_by_first_delivery(builder.open(spark)).drop(
            "cohort_month"
        ),
        [
            ("on_time", 2, 1, 50.0),
            ("late", 1, 0, 0.0),
            ("failed", 1, 1, 100.0),
            ("in_transit", 1, 0, None),
        ],
    )


def test_payments_are_allocated_to_the_cent(spark):
    cases = [
        ([1.0], [1.0, 1.0, 1.0], [34, 33, 33]),
        ([-1.0], [1.0, 2.0, -9.0], [-33, -67, 0]),
        ([0.02, 0.03, None], [None, 0.0], [3, 2]),
        ([], [5.0], [0]),
        ([7.0], [], [700]),
        ([9e9], [4e9, 8e9], [300_000_000_000, 600_000_000_000]),
    ]
    builder = MarketplaceBuilder()
    for paid, prices, _ in cases:
        builder.order(
            "ann", "01-01", paid=paid, items=[("p", "s", price) for price in prices]
        )
    rows = (
        payments.allocate_payments(builder.open(spark))
        .sort("order_id", "order_item_id")
        .collect()
    )
    assert [row.allocated_cents for row in rows] == [
        n for *_, shares in cases for n in shares
    ]
