from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from cartload.operators.frames import literal_frame
from cartload.storage import store as store_module
from cartload.storage.scratch import materialize, shared_folder, working_tables
from cartload.storage.store import Store, publish_table
from tests.comparison import assert_same_rows


def make_prices(spark, rows):
    return literal_frame(spark, rows, "id int, price int")


def test_tables_become_visible_atomically_on_publish(spark, output_dir):
    writer = Store(spark, output_dir)
    writer.replace("a", make_prices(spark, [(1, 10)]))
    writer.append("b", make_prices(spark, [(2, 20)]))
    assert Store(spark, output_dir).names() == []
    writer.publish({"job": 4})
    reader = Store(spark, output_dir)
    assert (reader.names(), reader.properties) == (["a", "b"], {"job": 4})


def test_reader_keeps_snapshot_after_new_version_is_published(spark, output_dir):
    publish_table("a", make_prices(spark, [(1, 10)]), output_dir)
    reader = Store(spark, output_dir)
    publish_table("a", make_prices(spark, [(1, 11)]), output_dir)
    assert reader.read("a").collect() == [(1, 10)]
    assert Store(spark, output_dir).read("a").collect() == [(1, 11)]


def test_failed_write_preserves_published_table(spark, output_dir):
    publish_table("a", make_prices(spark, [(1, 10)]), output_dir)
    failing_df = spark.range(100).select(
        when(col("id") < 99, 1).otherwise(raise_error("full"))
    )
    with pytest.raises(Exception, match="full"):
        publish_table("a", failing_df.toDF("id"), output_dir)
    assert Store(spark, output_dir).read("a").collect() == [(1, 10)]


def test_failed_batch_can_be_retried_on_same_store_instance(spark, output_dir):
    store = Store(spark, output_dir)
    with pytest.raises(InterruptedError), store.batch("job", 1):
        store.append("a", make_prices(spark, [(1, 10)]))
        raise InterruptedError
    with store.batch("job", 1):
        store.append("a", make_prices(spark, [(1, 10)]))
    assert Store(spark, output_dir).read("a").collect() == [(1, 10)]


def test_concurrent_publish_is_rejected(spark, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


@pytest.mark.parametrize("base_rows", [0, 3, 50_000])
def test_compaction_preserves_upserts(spark, output_dir, monkeypatch, base_rows):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    expected = {key: -key for key in range(base_rows)}
    store = Store(spark, output_dir)
    if expected:
        store.replace("a", make_prices(spark, expected.items()))
    for step in range(6):
        changes = {0: step, step % 2 + 1: step, -step - 1: step}
        store.upsert("a", make_prices(spark, changes.items()), "id")
        expected |= changes
    store.publish()
    assert len(store.paths("a")) <= 3
    assert_same_rows(Store(spark, output_dir).read("a"), expected.items())


def test_appended_parts_are_compacted(spark, output_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store = Store(spark, output_dir)
    for step in range(6):
        store.append("a", make_prices(spark, [(1, step)]))
        store.publish()
    assert len(store.paths("a")) <= 3
    assert_same_rows(store.read("a"), [(1, step) for step in range(6)])
    assert Store(spark, output_dir, version=2).read("a").count() == 2


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as save:
        [path] = save(spark.range(3).coalesce(1)).inputFiles()
        assert Path(path.removeprefix("file:")).exists()
    assert not Path(path.removeprefix("file:")).exists()


def test_append_rejects_schema_mismatch(spark, output_dir):
    store = Store(spark, output_dir)
    store.declare("a", "id int, price double")
    assert store.read("a").isEmpty()
    with pytest.raises(ValueError, match="price"):
        store.append("a", make_prices(spark, [(1, 10)]))
    with pytest.raises(KeyError, match="No table b"):
        store.read("b")


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        Path(shared_folder(spark)).name in path for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///work/"}
    assert (
        shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
