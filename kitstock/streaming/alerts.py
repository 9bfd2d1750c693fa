"""Stockout and restock alerts per shelf, in event-time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.text import null_to_empty
from kitstock.functions.times import MICROSECOND, exceeds_duration
from kitstock.operators.grouping import last_per_key
from kitstock.operators.lineage import materialize
from kitstock.plans import shelves
from kitstock.schemas import STOCK_UPDATES
from kitstock.sources.inputs import empty_dataframe
from kitstock.sources.store import Store
from kitstock.streaming.consumer import MAX_DELAY, Consumer

ALERTS_TABLE = "stockout_alerts"
WAITING_TABLE = "waiting_updates"
SETTLED_TABLE = "settled_shelves"

# Number of batches between compactions of the buffered updates.
CLEAR_EVERY = 16

_ALERTS = {
    "update_id": "bigint",
    "name": "string",
    "location_id": "string",
    "changed_at": "timestamp",
    "alert": "string",
    "stock_level": "double",
}


def zero_crossings(levels: DataFrame) -> DataFrame:
    """Return an alert for each update that goes out of stock or back in stock relative to ``previous_level``."""
    return levels.filter("(previous_level > 0) != (stock_level > 0)").selectExpr(
        "update_id",
        "name",
        "location as location_id",
        "changed_at",
        "if(stock_level > 0, 'back', 'out') as alert",
        "stock_level",
    )


class StockoutAlerts(Consumer):
    """Emits each alert exactly once, when no earlier update can still arrive. Files must arrive in log order.

    Updates are buffered until the log has advanced ``MAX_DELAY`` past them. State consists of the buffered
    updates and the latest finalized update per shelf. It is stored in tables because Spark's per-key state
    would send all updates for a hot shelf to a single task.
    """

    name = "stockout_alerts"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        max_logged_micros = batch_df.agg(F.unix_micros(F.max("logged_at"))).first()[0]
        if max_logged_micros is not None:
            watermark = F.timestamp_micros(
                F.lit(max_logged_micros - MAX_DELAY // MICROSECOND)
            )
            self._settle(
                self.step(batch_id), batch_df, is_due=F.col("changed_at") < watermark
            )

    def close(self) -> None:
        """Flush the remaining buffered updates. Call this only after the stream has stopped permanently."""
        self._settle(
            self.step("close"),
            empty_dataframe(self.store.spark, STOCK_UPDATES),
            is_due=F.lit(True),
        )

    def result(self) -> DataFrame:
        return self.store.read(
            ALERTS_TABLE, default=empty_dataframe(self.store.spark, _ALERTS)
        )

    def _settle(self, store: Store, updates: DataFrame, is_due: Column) -> None:
        on_time_updates = updates.filter(
            ~exceeds_duration("changed_at", "logged_at", MAX_DELAY)
        )
        incoming = shelves.shelf_levels(
            on_time_updates, null_to_empty("name").alias("name")
        )
        buffered = store.read(WAITING_TABLE, default=incoming.limit(0)).unionByName(
            incoming
        )
        finalized = store.read(SETTLED_TABLE, default=incoming.limit(0))
        settled_level = F.col("stock_level").alias("settled_level")
        due_updates = materialize(
            shelves.filter_newer_updates(
                buffered.filter(is_due), finalized, settled_level
            )
        )

        levels = shelves.with_previous_level(due_updates).rows
        filled_levels = levels.withColumn(
            "previous_level", F.coalesce("previous_level", "settled_level")
        )
        latest_per_shelf = last_per_key(
            due_updates.drop("settled_level"), shelves.SHELF, shelves.UPDATE_ORDER
        )
        store.append(ALERTS_TABLE, zero_crossings(filled_levels))
        store.merge(SETTLED_TABLE, latest_per_shelf, shelves.SHELF)
        # Finalized updates are never reprocessed, so they only need to be purged from the buffer periodically.
        if len(store.paths(WAITING_TABLE)) < CLEAR_EVERY:
            store.append(WAITING_TABLE, incoming.filter(~is_due))
        else:
            store.replace(WAITING_TABLE, buffered.filter(~is_due))
