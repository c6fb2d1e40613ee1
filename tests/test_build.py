"""Tests for the warehouse build and the command-line interface."""

import datetime as dt
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartload.catalog import QUERIES
from cartload.cli import main
from cartload.dashboard import pages
from cartload.dashboard.queries import FOCUS_STATES
from cartload.dashboard.selection import Selection
from cartload.models.orders import LAYOUT_COLUMNS
from cartload.models.warehouse import MODELS, Warehouse
from cartload.plans import build, reports
from cartload.sources.exports import SchemaMismatchError, read_export
from cartload.storage.store import Store
from tests.comparison import assert_matches_reference_sql
from tests.made_up import clean_marketplace, make_record, make_warehouse, write_exports


@pytest.fixture(scope="module")
def built_dir(spark, messy_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    assert main(["build", messy_dir, warehouse_dir]) == 1
    return warehouse_dir


@pytest.fixture
def built(spark, built_dir, messy_dir):
    labels = {"category_labels": read_export(spark, messy_dir, "category_labels")}
    return Warehouse.from_store(Store(spark, built_dir)).with_tables(labels)


@pytest.mark.parametrize("model", MODELS)
def test_build_writes_all_tables_despite_failed_checks(built, messy_dir, model):
    assert built.holds(model)
    assert_matches_reference_sql(built[model].drop(*LAYOUT_COLUMNS), model, messy_dir)


def test_interrupted_build_commits_nothing_and_can_be_retried(
    spark, tmp_path, output_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    source_dir = write_exports(tmp_path / "sources", **clean_marketplace())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "run_checks", raise_interrupted)
        build.warehouse_build(spark, source_dir, output_dir)
    assert Store(spark, output_dir).names() == []

    assert main(["build", source_dir, output_dir]) == 0
    store = Store(spark, output_dir)
    assert [store.read(model).count() for model in MODELS] == [1] * 13


def test_gated_build_keeps_previous_version_of_skipped_marts(spark, output_dir):
    tables = clean_marketplace()
    assert build.build_gated(
        make_warehouse(spark, **tables), Store(spark, output_dir)
    ).passed

    tables["raw_products"].append(make_record("raw_products", "no category or weight"))
    tables["raw_orders"].append(make_record("raw_orders", "o2", "c1"))
    tables["raw_order_items"].append(
        make_record("raw_order_items", "orphan", 1, "p1", "s1", None, 1.0)
    )
    result = build.build_gated(
        make_warehouse(spark, **tables), Store(spark, output_dir)
    )

    assert not result.passed
    assert {row.model: row.status for row in result.summary().collect()} == {
        **dict.fromkeys(MODELS, "passed"),
        "stg_products": "warned",
        "stg_order_items": "failed",
        "fct_orders": "skipped",
        "fct_order_items": "skipped",
    }
    store = Store(spark, output_dir)
    assert (store.read("fct_orders").count(), store.read("dim_products").count()) == (
        1,
        2,
    )


def test_export_with_schema_mismatch_is_rejected(spark, tmp_path):
    source_dir = write_exports(tmp_path)
    sellers = pa.table(
        {"seller_id": ["s"], "seller_zip_code_prefix": [1037], "seller_city": ["a"]}
    )
    pq.write_table(sellers, tmp_path / "raw_sellers.parquet")
    with pytest.raises(
        SchemaMismatchError, match="prefix should be string.*seller_state.*missing"
    ):
        build.staging_build(spark, source_dir)


def test_column_rename_between_queries_is_detected(spark, tmp_path):
    source_dir = write_exports(tmp_path)
    path = tmp_path / "raw_payments.parquet"
    QUERIES["monthly_revenue"](spark, source_dir)
    pq.write_table(
        pq.read_table(path).rename_columns({"payment_value": "amount"}), path
    )
    with pytest.raises(SchemaMismatchError, match="payment_value"):
        QUERIES["monthly_revenue"](spark, source_dir)


@pytest.mark.parametrize("page", [pages.segments, pages.top_customers, pages.monthly])
def test_date_and_state_filters_are_pushed_down_to_scans(built, at_scale, capsys, page):
    day = dt.date(2017, 10, 14)
    page(built, Selection(day, day, ("LU",))).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*purchase_month#\d+ >= 2017-10-01", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(purchase_date,2017-10-14\)", plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(customer_state,LU\)", plan)


def test_business_report_reads_stored_marts(spark, built_dir, messy_dir, output_dir):
    assert main(["report", built_dir, output_dir]) == 0
    store = Store(spark, output_dir)
    assert store.names() == sorted(reports.BUSINESS_ANALYSES)
    for name in store.names():
        assert_matches_reference_sql(store.read(name), name, messy_dir)
    assert Store(spark, built_dir).version == 1


def test_dashboard_filters_apply_only_to_first_two_pages(
    spark, built_dir, messy_dir, output_dir
):
    options = [
        "--labels",
        f"{messy_dir}/category_labels.parquet",
        "--states",
        *FOCUS_STATES.states,
    ]
    assert main(["dashboard", built_dir, output_dir, *options]) == 0
    store = Store(spark, output_dir)
    unfiltered_in_reference = {
        "rpt_kpis",
        "rpt_segments",
        "rpt_customers_by_state",
        "headline_tiles",
    }
    for name in set(store.names()) - unfiltered_in_reference:
        assert_matches_reference_sql(store.read(name), name, messy_dir)
    months = store.read("rpt_monthly").collect()
    assert store.read("rpt_kpis").first().nb_orders == sum(
        month.nb_orders for month in months
    )
    assert {row[0] for row in store.read("rpt_customers_by_state").collect()} == {
        "LU",
        "KE",
    }


def test_filter_with_no_matches_produces_empty_pages(spark, built, output_dir):
    store = Store(spark, output_dir)
    day = dt.date(2001, 1, 1)
    tiles = reports.publish_dashboard(built, store, Selection(day, day, ("d'Or",)))
    display_values = {row.tile: row.display for row in tiles.collect()}
    assert display_values["revenue"] == display_values["pct_customers"] == "n.d."
    assert (display_values["nb_orders"], display_values["catalogue_size"]) == (
        "0",
        "60",
    )
    assert store.read("rpt_monthly").isEmpty()


def test_cli_sql_check_and_listing_commands(built_dir, capsys):
    assert main(["sql", built_dir, "SELECT count(*) AS orders FROM fct_orders"]) == 0
    assert "900" in capsys.readouterr().out
    assert main(["check", built_dir]) == 1
    assert "payment_type" in capsys.readouterr().out
    assert main(["tables", built_dir]) == 0
    assert f"dim_sellers {built_dir}/dim_sellers/" in capsys.readouterr().out
    assert main(["queries"]) == 0
    assert "monthly_revenue" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["dormant_products", "dim_sellers"])
def test_cli_run_publishes_query_result(spark, messy_dir, output_dir, name):
    assert main(["run", name, messy_dir, output_dir]) == 0
    assert_matches_reference_sql(Store(spark, output_dir).read(name), name, messy_dir)


def test_order_fact_files_are_sorted_by_purchase_date(built):
    for path in built["fct_orders"].inputFiles():
        columns = ["purchase_date", "order_purchased_at"]
        orders = pq.read_table(path, columns=columns, partitioning=None).drop_null()
        dates, timestamps = orders.to_pydict().values()
        assert dates == [timestamp.date() for timestamp in timestamps] == sorted(dates)
