"""Tests for reporting, publishing, diffing and customer erasure on a stored warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartload.cli import main
from cartload.models.orders import LAYOUT_COLUMNS
from cartload.models.warehouse import MODELS, Warehouse
from cartload.operators.frames import literal_frame
from cartload.plans import build, changes, compare, erasure, publish, reports
from cartload.storage.store import Store
from tests.comparison import assert_matches_reference_sql, assert_same_rows
from tests.made_up import (
    at,
    clean_marketplace,
    messy_marketplace,
    make_record,
    make_warehouse,
    write_exports,
)


def make_sources_with_new_feed_order():
    tables = clean_marketplace()
    timestamps = (
        at("2017-04-01"),
        None,
        None,
        None,
        None,
        at("2017-04-01"),
        at("2017-04-01"),
    )
    tables["order_updates"] = [
        make_record("order_updates", 1, "o2", "c1", "shipped", *timestamps)
    ]
    tables["raw_payments"].append(
        make_record("raw_payments", "o2", 1, "boleto", 1, 50.0)
    )
    return tables


def test_reports_read_refreshed_marts_without_modifying_them(
    spark, tmp_path, output_dir
):
    source_dir = write_exports(
        tmp_path / "exports", **make_sources_with_new_feed_order()
    )
    build.warehouse_build(spark, source_dir, output_dir)
    changes.fct_orders_incremental(spark, source_dir, output_dir)
    before = Store(spark, output_dir)

    totals = reports.business_report(spark, source_dir, output_dir).collect()
    tiles = reports.dashboard_refresh(
        spark, source_dir, warehouse_dir=output_dir
    ).collect()
    assert ("monthly_revenue", 2, 150.0) in totals
    assert ("revenue", 150.0, "150 R$") in tiles
    after = Store(spark, output_dir)
    assert after.properties == before.properties
    assert all(after.paths(name) == before.paths(name) for name in before.names())


def test_report_raises_on_withheld_mart(spark, tmp_path, output_dir):
    tables = clean_marketplace()
    tables["raw_payments"] *= 2
    source_dir = write_exports(tmp_path / "exports", **tables)
    build.warehouse_build_gated(spark, source_dir, output_dir)
    with pytest.raises(reports.MartWithheldError, match="fct_orders"):
        reports.business_report(spark, source_dir, output_dir)


def test_duplicate_order_rows_count_as_one_order(spark, tmp_path, output_dir):
    tables = clean_marketplace()
    tables["raw_orders"] *= 2
    build.warehouse_build(
        spark, write_exports(tmp_path / "exports", **tables), output_dir
    )
    warehouse = Warehouse.from_store(Store(spark, output_dir))
    assert warehouse["dim_customers"]["nb_orders", "customer_type"].collect() == [
        (1, "one_time")
    ]
    assert not warehouse.unique_keys


def test_published_tables_are_readable_by_name_without_cartload(
    spark, tmp_path, output_dir
):
    tables, store = clean_marketplace(), Store(spark)
    for seller_id in ("s2", "s3"):
        tables["raw_sellers"].append(make_record("raw_sellers", seller_id))
        build.build_all(make_warehouse(spark, **tables), store)
        publish.publish_tables(store, output_dir)
    assert store.version == 2 and store.properties["unique_keys"]

    assert pq.read_table(f"{output_dir}/dim_sellers").num_rows == 3
    assert spark.newSession().sql("SELECT * FROM dim_sellers").count() == 3
    assert (
        publish.query_published(
            spark.newSession(), output_dir, "TABLE fct_orders"
        ).count()
        == 1
    )
    catalogue = {
        row["name"]: row for row in pq.read_table(f"{output_dir}/catalogue").to_pylist()
    }
    assert set(catalogue) == set(MODELS)
    assert catalogue["dim_sellers"]["inputs"] == ["stg_sellers", "stg_order_items"]
    assert catalogue["dim_sellers"]["columns"][0] == {
        "name": "seller_id",
        "type": "string",
    }
    assert sum(len(row["checks"]) for row in catalogue.values()) == 50

    (tmp_path / "other" / "fct_orders").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not a published table"):
        publish.publish_tables(store, str(tmp_path / "other"))


def test_diff_reports_added_removed_and_changed_rows(spark, tmp_path, output_dir):
    tables = make_sources_with_new_feed_order()
    tables["raw_reviews"] *= 2
    tables["raw_order_items"].append(
        make_record("raw_order_items", "o1", 2, "p?", "s1", None, -5.0)
    )
    diff_df = compare.warehouse_diff(
        spark, write_exports(tmp_path / "exports", **tables), output_dir
    )
    assert_same_rows(
        diff_df,
        [
            ("dim_customers", "u1", "changed", "customer_type,last_order_at,nb_orders"),
            ("dim_sellers", "s1", "changed", "nb_items_sold,total_revenue"),
            ("fct_orders", "o1", "changed", "nb_items,nb_reviews,total_items_price"),
            ("fct_orders", "o2", "added", None),
            ("fct_order_items", "o1,2", "removed", None),
        ],
    )
    store = Store(spark, output_dir)
    counts = set(store.read("diff_counts").collect())
    assert {("fct_orders", 1, 0, 1), ("dim_products", 0, 0, 0)} < counts
    seller_diff = store.read("diff_dim_sellers").first()
    assert (seller_diff.old.total_revenue, seller_diff.new.total_revenue) == (
        85.0,
        90.0,
    )


def test_diff_compares_doubles_with_tolerance(spark):
    pairs = [(0.3, 0.1 + 0.2), (1e12, 1e12 + 1), (None, None), (0.0, 2e-9), (0.0, None)]
    old_df, new_df = (
        literal_frame(spark, enumerate(values), "id int, x double")
        for values in zip(*pairs)
    )
    assert {
        row.row_key for row in compare.diff_rows(old_df, new_df, ["id"]).collect()
    } == {"3", "4"}


def persons_on_disk(folders):
    id_lists = (
        pq.read_table(folder)["customer_unique_id"].to_pylist() for folder in folders
    )
    return set().union(*id_lists)


def test_erasure_matches_rebuild_without_erased_persons(
    spark, tmp_path, messy_dir, output_dir
):
    tables = messy_marketplace()
    person_ids = {"person0000", "person0123", "unknown"}
    customer_rows = (
        row
        for row in tables["raw_customers"]
        if row["customer_unique_id"] in person_ids
    )
    customer_ids = {row["customer_id"] for row in customer_rows}
    order_ids = {
        row["order_id"]
        for row in tables["raw_orders"]
        if row["customer_id"] in customer_ids
    }
    erased_ids = customer_ids | order_ids
    for table in (
        "raw_customers",
        "raw_orders",
        "raw_order_items",
        "raw_payments",
        "raw_reviews",
    ):
        tables[table] = [
            row for row in tables[table] if not erased_ids & {*row.values()}
        ]
    filtered_dir = write_exports(tmp_path / "exports", **tables)

    requests_df = literal_frame(spark, zip(person_ids), "customer_unique_id string")
    summary_df = erasure.customer_erasure(spark, messy_dir, output_dir, requests_df)
    assert_matches_reference_sql(
        summary_df.drop("nb_removed"), "warehouse_build", filtered_dir
    )
    assert dict(summary_df["model", "nb_removed"].collect())["fct_orders"] == len(
        order_ids
    )
    store = Store(spark, output_dir)
    for model in MODELS:
        assert_matches_reference_sql(
            store.read(model).drop(*LAYOUT_COLUMNS), model, filtered_dir
        )

    with pytest.raises(KeyError, match="No version 1"):
        Store(spark, output_dir, version=1)
    assert not person_ids & persons_on_disk(Path(output_dir).glob("*_customers/*"))

    erasure.erase_persons(store, requests_df)
    assert Store(spark, output_dir).version == 2


def test_erasure_lists_old_folders_to_purge_without_deleting_them(
    spark, tmp_path, output_dir
):
    tables = clean_marketplace()
    # The second build has empty sources, so the person exists only in version 1.
    for sources in (tables, {}):
        build.build_all(make_warehouse(spark, **sources), Store(spark, output_dir))
    requests_path = (
        f"{write_exports(tmp_path / 'exports', **tables)}/raw_customers.parquet"
    )
    assert main(["erase", output_dir, requests_path]) == 0

    purge_rows = Store(spark, output_dir).read("folders_to_purge").collect()
    folders_to_purge = {Path(row.folder.removeprefix("file:")) for row in purge_rows}
    folders = set(Path(output_dir).glob("*_customers/*"))
    assert persons_on_disk(folders & folders_to_purge) == {"u1"}
    assert persons_on_disk(folders - folders_to_purge) == set()
    assert main(["diff", output_dir, str(tmp_path / "diff"), "--since", "3"]) == 0
