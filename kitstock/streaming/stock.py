"""Streaming consumers that maintain the current stock and the feed derived from it.

A shelf's state is its latest update by event time, so neither consumer needs a watermark: updates can be
out of order, duplicated, or arbitrarily late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.text import null_to_empty
from kitstock.operators.joins import distinct_keys, semi_join, upsert
from kitstock.operators.lineage import materialize
from kitstock.plans import shelves
from kitstock.plans.incremental_feed import IncrementalFeed
from kitstock.plans.merges import STATE_TABLE, state_changes
from kitstock.schemas import INVENTORY
from kitstock.sources.inputs import empty_dataframe
from kitstock.sources.store import Store
from kitstock.streaming.consumer import Consumer

ITEMS_TABLE = "current_stock"


def aggregate_stock_by_item(state: DataFrame) -> DataFrame:
    """Aggregate per-shelf stock state into one row per item."""
    stock_level = null_to_zero(shelves.active_quantity())
    latest_update = F.max(F.struct(*shelves.UPDATE_ORDER, "name"))
    return state.groupBy("item_key").agg(
        null_to_empty(latest_update["name"]).alias("name"),
        latest_update["changed_at"].alias("changed_at"),
        F.count("*").alias("shelves"),
        F.sum(stock_level).alias("units"),
        F.max(stock_level).alias("best_quantity"),
    )


class CurrentStock(Consumer):
    """Maintains the latest update per shelf and the totals per item. Each batch upserts only the affected rows."""

    name = "current_stock"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self.step(batch_id)
        state = store.read(STATE_TABLE, default=self._no_stock())
        changes = materialize(state_changes(state, batch_df))
        affected_state = semi_join(
            state, distinct_keys(changes, "item_key"), "item_key"
        )
        store.merge(
            ITEMS_TABLE,
            aggregate_stock_by_item(upsert(affected_state, changes, shelves.SHELF)),
            ["item_key"],
        )
        store.merge(STATE_TABLE, changes, shelves.SHELF)

    def result(self) -> DataFrame:
        return self.store.read(
            ITEMS_TABLE, default=aggregate_stock_by_item(self._no_stock())
        ).drop("item_key")

    def _no_stock(self) -> DataFrame:
        return shelves.stock_state(empty_dataframe(self.store.spark, INVENTORY))


class CurrentFeed(Consumer):
    """Incrementally updates an initialized feed, including kits and rules."""

    name = "current_feed"

    def __init__(self, store: Store, feed: IncrementalFeed) -> None:
        super().__init__(store)
        self._feed = feed

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._feed.apply(batch_df)

    def result(self) -> DataFrame:
        return self._feed.feed()
