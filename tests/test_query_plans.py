"""Tests for physical plan properties that affect performance on large tables."""

import datetime as dt
import re

import pytest

from cartload.catalog import QUERIES
from cartload.dashboard.selection import Selection
from cartload.models.orders import sorted_by_purchase_date
from cartload.models.warehouse import Warehouse
from cartload.operators.ranking import top_n_per_group
from cartload.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys, at_scale):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_fct_orders_shuffles_each_input_once(spark, sample_dir, plan_of):
    plan = plan_of(Warehouse.from_exports(spark, sample_dir)["fct_orders"])
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (4, 4)


def test_unused_mart_aggregates_and_columns_are_pruned(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["revenue_by_status"](spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string,order_status:string",
        "order_id:string,payment_value:double",
    ]


def test_dashboard_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["rpt_status"](spark, sample_dir))
    pushed_filters = " ".join(re.findall("PushedFilters.*", plan))
    assert "LessThan(order_purchase_timestamp,2018-09-01T00:00)" in pushed_filters
    assert "In(customer_state, [KE,LU])" in pushed_filters


def test_date_filter_skips_parquet_pages_of_sorted_fact_table(spark):
    purchased_at_expr = (
        "to_timestamp_ntz(DATE '2017-01-01' + int(id % 700)) AS order_purchased_at"
    )
    orders_df = spark.range(700_000, numPartitions=1).selectExpr(purchased_at_expr)
    warehouse = Warehouse.from_frames(
        {"fct_orders": materialize(sorted_by_purchase_date(orders_df))}
    )
    march_df = Selection(dt.date(2018, 3, 1), dt.date(2018, 3, 31)).orders(warehouse)
    assert len(march_df.collect()) == 31_000
    scan = march_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_multiple_selections_scan_each_input_once(spark, sample_dir, plan_of):
    assert count_operators(plan_of(QUERIES["rpt_kpis"](spark, sample_dir)), "Scan") == 3


@pytest.mark.parametrize("name", ["top_customers", "top_sellers", "rpt_top_products"])
def test_rankings_avoid_global_sort_and_broadcast(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert count_operators(plan, "TakeOrderedAndProject") == 1
    assert not re.search("SinglePartition|rangepartitioning|Broadcast|Cartesian", plan)


def test_top_n_per_group_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    assert (
        count_operators(
            plan_of(top_n_per_group(df, "side", 3, [df.id])), "WindowGroupLimit"
        )
        == 2
    )
