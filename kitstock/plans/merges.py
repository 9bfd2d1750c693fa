"""Incremental updates to stored tables. All merges in this module are idempotent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.text import fold
from kitstock.functions.times import timestamp_literal
from kitstock.operators.grouping import last_per_key
from kitstock.operators.joins import distinct_keys, anti_join, join_on, lookup
from kitstock.operators.lineage import materialize
from kitstock.plans import shelves
from kitstock.plans.stages import named_products
from kitstock.sources.store import Store

STATE_TABLE = "stock_state"


def feed_delta(feed: DataFrame, offers: DataFrame) -> DataFrame:
    """Return SKUs that differ between the feed and the channel's offers. The channel matches SKUs exactly."""
    source = feed.filter("sku is not null").selectExpr(
        "sku", "quantity as new_quantity"
    )
    target = offers.selectExpr("sku", "quantity as old_quantity", "true as is_shown")
    action = (
        F.when(F.isnull("is_shown"), "new")
        .when(F.isnull("new_quantity"), "gone")
        .otherwise("changed")
    )
    changes = source.join(target, "sku", "full").filter(
        "(old_quantity = new_quantity) is not true"
    )
    return changes.select("sku", action.alias("action"), "old_quantity", "new_quantity")


def offers_to_send(feed: DataFrame, offers: DataFrame, run_time: datetime) -> DataFrame:
    """Return new and changed feed rows as channel offers, with ``sent_at`` set to ``run_time``."""
    changes = feed_delta(feed, offers).filter("new_quantity is not null")
    return changes.select(
        "sku",
        F.col("new_quantity").alias("quantity"),
        timestamp_literal(run_time).alias("sent_at"),
    )


def apply_catalog_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per product name to the catalog as a delete, cost update or insert."""
    latest = last_per_key(named_products(changes), ["key"], ["changed_at", "change_id"])
    retained = (
        lookup(
            products,
            latest.selectExpr("key", "cost as new_cost", "is_deleted"),
            fold("name"),
        )
        .filter("is_deleted is not true")
        .withColumn("cost", F.expr("if(is_deleted is null, cost, new_cost)"))
        .select(*products.columns)
    )
    inserts = anti_join(
        latest.filter("not is_deleted"), distinct_keys(products, fold("name"))
    )
    return retained.unionByName(
        inserts.select("name", "cost"), allowMissingColumns=True
    )


def state_changes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into the stock state: one per item-location with a newer update.

    The batch is deduplicated and materialized first so that Spark knows its size. If it is small, Spark
    broadcasts its keys and filters the state during the scan, which avoids shuffling the state.
    """
    latest = materialize(shelves.latest_updates(updates))
    return shelves.filter_newer_updates(
        latest,
        join_on(state, latest.select(*shelves.SHELF), shelves.SHELF, how="left_semi"),
    )


def merge_stock_updates(store: Store, updates: DataFrame) -> None:
    """Upsert a batch into the stored stock state. Batches may arrive out of order or be replayed."""
    store.merge(
        STATE_TABLE, state_changes(store.read(STATE_TABLE), updates), shelves.SHELF
    )
