from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kitstock.folders import create_scratch_folder, scratch_scope
from kitstock.operators.lineage import materialize
from kitstock.sources.store import MAX_MERGES, Store
from tests.support import assert_rows_equal, make_dataframe


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def offers(spark):
    return lambda *rows: make_dataframe(spark, rows, "sku string, quantity int")


def reopen_store(store):
    return Store(store.spark, store.folder.path)


def test_replace_accepts_query_over_same_table(store, offers):
    stored_df = store.replace("offers", offers(("a", 1)))
    store.replace("offers", stored_df.withColumn("quantity", F.col("quantity") + 1))
    assert_rows_equal(reopen_store(store).read("offers"), [("a", 2)])


def test_failed_write_leaves_table_unchanged(store, offers):
    store.replace("offers", offers(("a", 1)))
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        store.replace(
            "offers", store.read("offers").filter("raise_error('disk on fire') is null")
        )
    assert_rows_equal(reopen_store(store).read("offers"), [("a", 1)])
    assert_rows_equal(
        reopen_store(store).replace("offers", offers(("b", 2))), [("b", 2)]
    )


def test_reading_missing_table_raises_unless_default_is_given(store, offers):
    assert_rows_equal(store.read("offers", default=offers()), [])
    with pytest.raises(FileNotFoundError):
        store.read("offers")


def test_merge_replaces_all_rows_for_key_and_writes_only_delta(store, offers):
    store.replace("offers", offers(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    store.merge("offers", offers(("a", 9), ("c", 5)), ["sku"])
    store.merge("offers", offers(("a", 8), (None, 6)), ["sku"])
    assert_rows_equal(
        reopen_store(store).read("offers"),
        [("a", 8), ("b", 3), ("b", 3), ("c", 5), (None, 6)],
    )
    assert store.spark.read.parquet(store.paths("offers")[-1]).count() == 2


def test_merges_are_compacted_periodically(store, offers):
    num_merges = MAX_MERGES + 3
    for i in range(num_merges):
        store.merge("offers", offers(("last", i), (str(i), i)), ["sku"])
    assert_rows_equal(
        store.read("offers"),
        [("last", num_merges - 1), *[(str(i), i) for i in range(num_merges)]],
    )
    assert len(store.paths("offers")) == 2
    assert not store.superseded("offers")


def test_appends_are_compacted_periodically(store, offers, monkeypatch):
    monkeypatch.setattr("kitstock.sources.store.MAX_APPENDS", 2)
    for i in range(8):
        for _ in range(2):
            store.step(str(i)).append("offers", offers(("a", i)))
    assert_rows_equal(store.read("offers"), [("a", i) for i in range(8)])
    assert len((store.folder / "offers").names()) == 2


def test_retried_step_reads_same_snapshot_and_writes_once(store, offers):
    store.step("first").append("offers", offers(("a", 1)))
    for _ in range(2):
        step = reopen_store(store).step("second")
        assert_rows_equal(step.read("offers"), [("a", 1)])
        step.append("offers", offers(("b", 2)))
    assert_rows_equal(store.read("offers"), [("a", 1), ("b", 2)])


def test_cleanup_removes_only_versions_written_by_same_store_instance(
    store, offers, tmp_path
):
    reopen_store(store).replace("offers", offers(("earlier run", 0)))
    (previous_run_path,) = store.paths("offers")
    unrelated_file = tmp_path / "offers" / "notes.txt"
    unrelated_file.write_text("somebody's file")
    for i in range(4):
        store.replace("offers", offers(("a", i)))
    assert unrelated_file.exists()
    assert store.superseded("offers") == [previous_run_path]
    assert sorted(folder.name[8] for folder in tmp_path.glob("offers/v*")) == [
        "1",
        "4",
        "5",
    ]


def test_scratch_scope_removes_only_its_own_tables(spark, offers):
    outer_df = materialize(offers(("a", 1)))
    with scratch_scope():
        scoped_file = Path(
            materialize(offers(("b", 2))).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert_rows_equal(outer_df, [("a", 1)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    class FakeClusterContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={}), "table"
        )
