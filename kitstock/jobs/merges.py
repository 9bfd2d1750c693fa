"""Batch jobs that merge changes into stored tables. Missing tables are initialized from the source."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.functions.times import timestamp_literal
from kitstock.plans import merges, shelves
from kitstock.plans.incremental_feed import IncrementalFeed
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.schemas import INVENTORY
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.store import Store

# Start of the last day in the update log. Scheduled runs pass the previous run's timestamp instead.
LAST_REFRESH = datetime(2025, 4, 27, tzinfo=UTC)


def inventory_upsert(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the update log into the stored stock snapshot in batches, handling late and duplicate updates."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    store.read_or_create(
        merges.STATE_TABLE, lambda: shelves.stock_state(inputs["inventory"])
    )
    for batch in shelves.split_log_into_batches(inputs["stock_updates"], batches):
        merges.merge_stock_updates(store, batch)
    return store.read(merges.STATE_TABLE).select(*INVENTORY, "update_id")


def product_catalog_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply inserts, cost updates and deletes to the stored product catalog."""
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    catalog = store.read_or_create("products", lambda: inputs["products"])
    return store.replace(
        "products", merges.apply_catalog_changes(catalog, inputs["product_changes"])
    )


def feed_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    since: datetime = LAST_REFRESH,
    recompute: bool = False,
) -> DataFrame:
    """Apply updates logged at or after ``since`` to the stored feed and return the changed SKUs.

    If no feed is stored yet, it is first built from the snapshot and the updates logged before ``since``.
    Set ``recompute`` if anything other than stock has changed.
    """
    inputs = Inputs(spark, source)
    updates = inputs["stock_updates"]
    is_new = F.col("logged_at") >= timestamp_literal(since)
    feed = IncrementalFeed(inputs, Store(spark, output), rules)
    feed.open(lambda: shelves.stock_state(inputs["inventory"], updates.filter(~is_new)))
    if recompute:
        feed.recompute()
    return feed.apply(updates.filter(is_new))
