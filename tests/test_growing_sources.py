"""Test that streams ingest all new export data and batch cost does not grow with history."""

import pyarrow.parquet as pq
import pytest

from cartload.catalog import QUERIES
from cartload.operators.fetch import MAX_PUSHED_KEYS, make_key_fetcher
from cartload.plans import changes
from cartload.session import run_concurrently
from cartload.storage import store as store_module
from cartload.storage.store import Store
from cartload.streaming.backfill import stream_export
from tests.comparison import assert_matches_reference_sql, assert_same_rows
from tests.made_up import (
    arrow_table,
    at,
    make_source_frame,
    messy_marketplace,
    make_record,
    write_exports,
)

STREAMED_TABLES = (
    "order_updates",
    "raw_orders",
    "raw_reviews",
    "raw_geolocation",
    "source_files",
)


def test_all_streams_catch_up_after_exports_are_overwritten(spark, tmp_path):
    tables = messy_marketplace()
    tables["source_files"] = [
        make_record(
            "source_files",
            f"payments/{n}.csv",
            "payments",
            at("2018-01-01"),
            f"h\no,1,,1,{n}",
        )
        for n in range(4)
    ]
    names = [name for name in QUERIES if name.startswith("stream_")]

    def run_all_streams(**source_tables):
        folder = write_exports(tmp_path / "exports", **source_tables)
        return run_concurrently(
            spark, names, lambda n: QUERIES[n](spark, folder, str(tmp_path / n))
        )

    run_all_streams(**tables | {table: tables[table][::2] for table in STREAMED_TABLES})
    results = run_all_streams(**tables)
    expected_file_stats = [(f"payments/{n}.csv", 1, 0, float(n)) for n in range(4)]
    assert_same_rows(results.pop("stream_file_ingest"), expected_file_stats)
    for name, result in results.items():
        assert_matches_reference_sql(result, name, str(tmp_path / "exports"))


def streamed_batches(spark, source_dir, output_dir, **options):
    batches = []
    stream = stream_export(
        source_dir, "raw_sellers", Store(spark, output_dir), **options
    )
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    writer = writer.foreachBatch(
        lambda df, _: batches.append([row[0] for row in df.collect()])
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return batches


@pytest.mark.parametrize("nb_files", [1, 2, 3])
def test_added_files_are_streamed_exactly_once(spark, tmp_path, output_dir, nb_files):
    folder = tmp_path / "raw_sellers.parquet"
    folder.mkdir()
    for file_ids in (range(nb_files), (7, 8), ()):
        for n in file_ids:
            rows = [
                make_record("raw_sellers", name) for name in (f"seller {n}", "same")
            ]
            pq.write_table(
                arrow_table("raw_sellers", rows), folder / f"part {n}.parquet"
            )
        streamed = sum(streamed_batches(spark, str(tmp_path), output_dir), [])
        assert sorted(streamed) == ["same"] * len(file_ids) + [
            f"seller {n}" for n in file_ids
        ]


def test_large_file_is_split_into_bounded_micro_batches(spark, tmp_path, output_dir):
    sellers = [make_record("raw_sellers", f"{n**5:x}") for n in range(2000)]
    source_dir = write_exports(tmp_path / "exports", raw_sellers=sellers)
    max_bytes = (tmp_path / "exports" / "raw_sellers.parquet").stat().st_size // 10
    sizes = list(
        map(
            len,
            streamed_batches(spark, source_dir, output_dir, max_batch_bytes=max_bytes),
        )
    )
    assert sum(sizes) == 2000 and max(sizes) <= 200


def count_rows_read(spark, action):
    """Run an action and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group := f"measured {id(action)}", "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def update(update_id, order_id):
    timestamps = (None,) * 5 + (at("2018-01-01"),) * 2
    return make_record(
        "order_updates", update_id, order_id, "c", f"status {update_id}", *timestamps
    )


def test_rows_read_by_small_merge_do_not_scale_with_history(spark):
    template = make_source_frame(spark, "order_updates", [update(0, None)]).drop(
        "order_id"
    )
    small_batch = make_source_frame(
        spark, "order_updates", [update(1, "order 77"), update(2, "new")]
    )
    merges = []
    for nb_orders in (10_000, 200_000):
        history = template.selectExpr("*", f"explode(sequence(1, {nb_orders})) AS n")
        history = history.selectExpr("* EXCEPT (n)", "'order ' || n AS order_id")
        totals = history.selectExpr("order_id", "1L AS nb_items")
        store = Store(spark)
        store.replace("order_totals", totals, sorted_by="order_id")
        changes.merge_into_order_fact(store, history.select(small_batch.columns))
        merges.append(
            lambda store=store: changes.merge_into_order_fact(store, small_batch)
        )
    short_history_reads, long_history_reads = (
        count_rows_read(spark, merge) for merge in merges
    )
    assert 0 < long_history_reads <= max(2 * short_history_reads, 5000)


@pytest.mark.parametrize("nb_keys", [0, 3, MAX_PUSHED_KEYS, MAX_PUSHED_KEYS + 1])
def test_key_fetcher_finds_matches_below_and_above_pushdown_limit(spark, nb_keys):
    def make_keys(count):
        return spark.range(count).selectExpr(
            "concat(id % 1000, chr(39), chr(92), '$', '{x}') AS k"
        )

    assert make_key_fetcher(make_keys(nb_keys))(make_keys(2000)).count() == 2 * nb_keys


def test_change_log_stays_bounded_across_batches(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    updates = [
        update(n, f"order {n % 3}") | {"loaded_at": at(f"2018-01-0{9 - n}")}
        for n in range(6)
    ]
    orders = [make_record("raw_orders", "order 1", "c", "created")]
    source_dir = write_exports(
        tmp_path / "exports", order_updates=updates, raw_orders=orders
    )
    merged = changes.orders_upsert(spark, source_dir, output_dir, nb_batches=6)
    assert_matches_reference_sql(merged, "orders_upsert", source_dir)
    store = Store(spark, output_dir)
    assert all(len(store.paths(name)) <= 3 for name in store.names())


def test_stored_totals_are_refreshed_when_export_grows(spark, tmp_path, output_dir):
    updates, payments = [], []
    for n in range(2):
        updates.append(update(n, f"order {n}"))
        payments.append(make_record("raw_payments", f"order {n}", 1, None, 1, 5.0))
        folder = write_exports(
            tmp_path / "exports", order_updates=updates, raw_payments=payments
        )
        facts = changes.fct_orders_incremental(spark, folder, output_dir)
    assert [row.total_payment_value for row in facts.collect()] == [5.0, 5.0]
