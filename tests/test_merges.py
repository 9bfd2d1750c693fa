"""Tests that merges are idempotent, independent of batch order and safe to retry after a crash."""

import pytest

from kitstock import DEFAULT_RULES, Rules
from kitstock.jobs import channel, channel_sql, merges, merges_sql, streams_sql
from kitstock.plans import shelves
from kitstock.plans.incremental_feed import (
    FEED_TABLE,
    INDEX_TABLE,
    STOCK_TABLE,
    IncrementalFeed,
)
from kitstock.plans.merges import STATE_TABLE, merge_stock_updates
from kitstock.schemas import INVENTORY, STOCK_UPDATES
from kitstock.sources.inputs import Inputs
from kitstock.sources.store import Store
from tests import worked_example
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_dataframe,
    settings,
    shuffled_rows,
    stop_before_commit,
    write_source,
)


def test_merge_handles_out_of_order_and_duplicate_batches(spark, odd_source, tmp_path):
    inputs = Inputs(spark, odd_source)
    store = Store(spark, str(tmp_path))
    store.replace(STATE_TABLE, shelves.stock_state(inputs["inventory"]))
    early_df, late_df = shelves.split_log_into_batches(inputs["stock_updates"], 2)
    for batch_df in (late_df, early_df, late_df):
        merge_stock_updates(store, batch_df)
    state_df = store.read(STATE_TABLE).select(*INVENTORY, "update_id")
    assert_matches_sql(state_df, odd_source, merges_sql.INVENTORY_UPSERT_SQL)
    assert spark.read.parquet(store.paths(STATE_TABLE)[-1]).isEmpty()


def test_catalog_merge_is_idempotent(spark, odd_source, tmp_path):
    merges.product_catalog_merge(spark, odd_source, str(tmp_path))
    rerun_df = merges.product_catalog_merge(spark, odd_source, str(tmp_path))
    assert_matches_sql(rerun_df, odd_source, merges_sql.PRODUCT_CATALOG_MERGE_SQL)


def test_upserting_unchanged_feed_preserves_sent_timestamps(
    spark, odd_source, tmp_path
):
    channel.channel_offers_upsert(spark, odd_source, str(tmp_path))
    rerun_df = channel.channel_offers_upsert(
        spark, odd_source, str(tmp_path), run_time=at(days=1)
    )
    assert_matches_sql(rerun_df, odd_source, channel_sql.CHANNEL_OFFERS_UPSERT_SQL)


def test_backup_part_update_rewrites_only_dependent_kits(spark, shop, tmp_path):
    inputs = Inputs(spark, shop)
    store = Store(spark, str(tmp_path))
    incremental = IncrementalFeed(inputs, store, DEFAULT_RULES)
    incremental.open(lambda: shelves.stock_state(inputs["inventory"]))
    sold_out = (2, "mnt-b", "L1", 0, 1, at(hours=2), at(hours=2))
    changes_df = incremental.apply(
        make_dataframe(spark, [sold_out], STOCK_UPDATES)
    ).drop("part_number")
    assert_rows_equal(changes_df, [("K1", 5, 3), ("K2", 5, 3), ("K7", 2, 0)])
    new_units = {"K1": 3, "K2": 3, "K7": 0}
    assert_rows_equal(
        incremental.feed(),
        [
            (sku, part, new_units.get(sku, units), 0)
            for sku, part, units, _ in worked_example.EXPECTED_FEED
        ],
    )
    versions = store.paths(FEED_TABLE)
    assert spark.read.parquet(versions[-1]).count() == 3

    late_arriving_update = (1, "MNT-B", "L1", 50, 1, at(hours=1), at(hours=9))
    incremental.apply(
        make_dataframe(spark, [sold_out, late_arriving_update], STOCK_UPDATES)
    )
    assert store.paths(FEED_TABLE) == versions


def test_incremental_feed_matches_full_rebuild_after_crash(spark, odd_source, tmp_path):
    inputs = Inputs(spark, odd_source)

    def make_feed():
        return IncrementalFeed(inputs, Store(spark, str(tmp_path)), DEFAULT_RULES)

    updates_df = inputs["stock_updates"]
    is_mount = "(upper(name) like '%MNT%') is true"
    make_feed().open(
        lambda: shelves.stock_state(
            inputs["inventory"], updates_df.filter(f"not ({is_mount})")
        )
    )
    with stop_before_commit(STOCK_TABLE), pytest.raises(Stopped):
        make_feed().apply(updates_df.filter(is_mount))
    make_feed().apply(updates_df.filter(is_mount))
    assert_matches_sql(
        make_feed().feed(), odd_source, streams_sql.STREAM_CHANNEL_FEED_SQL
    )


def test_refresh_retry_reports_all_changes_after_crash_between_writes(spark, tmp_path):
    sold_out = (1, "MNT-B", "L1", 0, 1, at(days=55), at(days=55))
    source = write_source(
        tmp_path / "source", **worked_example.TABLES, stock_updates=[sold_out]
    )
    output = str(tmp_path / "output")
    merges.feed_incremental_refresh(
        spark, write_source(tmp_path / "quiet", **worked_example.TABLES), output
    )
    with stop_before_commit(STOCK_TABLE), pytest.raises(Stopped):
        merges.feed_incremental_refresh(spark, source, output)
    changes_df = merges.feed_incremental_refresh(spark, source, output).drop(
        "part_number"
    )
    assert_rows_equal(changes_df, [("K1", 5, 3), ("K2", 5, 3), ("K7", 2, 0)])
    assert_rows_equal(merges.feed_incremental_refresh(spark, source, output), [])


def test_single_item_update_reads_only_its_item_and_sku_buckets(spark, shop, tmp_path):
    inputs = Inputs(spark, shop)
    incremental = IncrementalFeed(inputs, Store(spark, str(tmp_path)), DEFAULT_RULES)
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        incremental.open(lambda: shelves.stock_state(inputs["inventory"]))
    required_buckets = spark.sql(
        "select 'bucket=' || pmod(xxhash64(col1), 24) from values ('gen-2'), ('p3')"
    ).collect()
    # Corrupt the files in all other buckets so that reading any of them fails.
    for table in (STOCK_TABLE, FEED_TABLE, INDEX_TABLE):
        other_files = [
            file
            for file in tmp_path.glob(f"{table}/*/bucket=*/part-*")
            if (file.parent.name,) not in required_buckets
        ]
        assert len(other_files) > 5
        for file in other_files:
            file.write_bytes(b"made unreadable")
    restock_df = make_dataframe(
        spark, [(1, "GEN-2", "L1", 9, 1, at(), at())], STOCK_UPDATES
    )
    assert_rows_equal(incremental.apply(restock_df), [("P3", "GEN-2", 4, 9)])


def test_batch_spanning_all_buckets_avoids_full_table_shuffle(spark, tmp_path):
    names = [f"P{i}" for i in range(20_000)]
    source = write_source(
        tmp_path / "source",
        products=[(name,) for name in names],
        inventory=[(name, "L1", 5, 1) for name in names],
        listings=[(f"S-{name}", "Parts", f"{name}.1") for name in names],
        stock_updates=[
            (i, name, "L1", 9, 1, at(), at()) for i, name in enumerate(names[:100])
        ],
    )
    inputs = Inputs(spark, source)
    incremental = IncrementalFeed(
        inputs, Store(spark, str(tmp_path / "output")), DEFAULT_RULES
    )
    incremental.open(lambda: shelves.stock_state(inputs["inventory"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled_rows(
        spark
    ) as shuffle_row_counts:
        changes_df = incremental.apply(inputs["stock_updates"])
    assert_rows_equal(changes_df, [(f"S-{name}", name, 5, 9) for name in names[:100]])
    assert 100 <= sum(shuffle_row_counts) < len(names) / 4


def test_key_filter_false_positives_do_not_affect_feed_when_sku_switches_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kitstock.operators.key_filter.MAX_WORDS", 1)
    other_parts = [f"P{i}" for i in range(600)]
    source = write_source(
        tmp_path / "source",
        products=[(name,) for name in ["A", " B", *other_parts]],
        inventory=[
            ("A", "L1", 2, 1),
            ("a", "L1", 3, 1),
            (" B", "L1", 5, 1),
            *[(name, "L1", 1, 1) for name in other_parts],
        ],
        listings=[
            (None, "", "A.1"),
            (None, "", "b.1"),
            *[(name, "", f"{name}.1") for name in other_parts],
        ],
    )
    inputs = Inputs(spark, source)
    incremental = IncrementalFeed(
        inputs, Store(spark, str(tmp_path / "output")), Rules(sum_locations=True)
    )
    incremental.open(lambda: shelves.stock_state(inputs["inventory"]))
    incremental.apply(
        make_dataframe(
            spark,
            [(i, f"P{i}", "L2", 7, 1, at(), at()) for i in range(300)],
            STOCK_UPDATES,
        )
    )
    other_offers = [
        (name, name, 8 if i < 300 else 1, 0) for i, name in enumerate(other_parts)
    ]
    assert_rows_equal(incremental.feed(), [(None, "A", 5, 0), *other_offers])
    assert_rows_equal(
        incremental.apply(
            make_dataframe(spark, [(300, "A", "L1", 9, 0, at(), at())], STOCK_UPDATES)
        ),
        [],
    )
    assert_rows_equal(incremental.feed(), [(None, "B", 5, 0), *other_offers])


def test_recompute_rebuilds_feed_from_stored_stock_with_new_rules(spark, tmp_path):
    restock = (1, "MNT-C", "", 8, 1, at(), at())
    first_source = write_source(
        tmp_path / "first", **worked_example.TABLES, stock_updates=[restock]
    )
    later_source = write_source(tmp_path / "later", **worked_example.TABLES)
    output = str(tmp_path / "output")
    merges.feed_incremental_refresh(spark, first_source, output)
    merges.feed_incremental_refresh(
        spark, later_source, output, Rules(variant_cap=50), recompute=True
    )
    assert_rows_equal(
        Store(spark, output).read(FEED_TABLE).filter("sku = 'K3'").select("quantity"),
        [(8,)],
    )


def test_incremental_feed_rejects_name_truncation(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="cut names"):
        IncrementalFeed(
            Inputs(spark, shop),
            Store(spark, str(tmp_path)),
            Rules(declared_widths=True),
        )
