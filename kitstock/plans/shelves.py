"""Stock state and updates per item-location.

A "shelf" is an item-location pair. Each update carries an absolute stock level, not a delta. Updates may
arrive late or be duplicated, so they are ordered by event time, never by ingestion time.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.text import fold, null_to_empty
from kitstock.operators.grouping import quantile_range_filters, last_per_key
from kitstock.operators.joins import join_on, upsert
from kitstock.operators.ordered import OrderedGroups
from kitstock.schemas import INVENTORY

# Default timestamp of the stock snapshot. Scheduled runs pass their own.
SNAPSHOT_TIME = datetime(2025, 3, 3, tzinfo=UTC)

SHELF = ("item_key", "location")
UPDATE_ORDER = ("changed_at", "update_id")
STATE_COLUMNS = (*SHELF, *UPDATE_ORDER, *INVENTORY)


def with_shelf(df: DataFrame) -> DataFrame:
    """Add the ``SHELF`` key columns to stock rows or updates, treating a null name or location as ``''``."""
    return df.withColumns(
        {
            "item_key": fold(null_to_empty("name")),
            "location": null_to_empty("location_id"),
        }
    )


def active_quantity() -> Column:
    """Return the quantity of an active stock row or update (0 if null), or null if the row is not active."""
    return F.when(F.col("is_active") > 0, null_to_zero("quantity_available"))


def shelf_levels(updates: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select each update's item-location key, ordering columns and resulting ``stock_level``."""
    return with_shelf(updates).select(
        *SHELF,
        *UPDATE_ORDER,
        null_to_zero(active_quantity()).alias("stock_level"),
        *extra_columns,
    )


def with_previous_level(levels: DataFrame) -> OrderedGroups:
    """Deduplicate :func:`shelf_levels` and add the ``previous_level`` of each row's item-location, if any."""
    # Adding 0 normalizes a reported -0.0 to 0.0.
    levels = levels.withColumn("stock_level", F.col("stock_level") + 0.0)
    return (
        OrderedGroups.of(levels, SHELF, UPDATE_ORDER)
        .distinct()
        .with_previous(previous_level="stock_level")
    )


def outflow() -> Column:
    """Return the decrease in stock level, or 0 if there is none or this is the item-location's first update."""
    return F.expr("greatest(previous_level - stock_level, 0d)")


def movements(updates: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return deduplicated :func:`shelf_levels` with ``previous_level`` and ``outflow`` columns."""
    return with_previous_level(shelf_levels(updates, *extra_columns)).rows.withColumn(
        "outflow", outflow()
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per item-location, in the stock state schema."""
    return last_per_key(with_shelf(updates).select(*STATE_COLUMNS), SHELF, UPDATE_ORDER)


def latest_new_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the :func:`latest_updates` newer than all ``existing`` updates for their key, in a single shuffle."""
    existing_versions = existing.filter("update_id is not null").select(
        *SHELF, *UPDATE_ORDER, F.lit(True).alias("_is_known")
    )
    combined = (
        with_shelf(updates)
        .select(*STATE_COLUMNS)
        .unionByName(existing_versions, allowMissingColumns=True)
    )
    return (
        last_per_key(combined, SHELF, [*UPDATE_ORDER, "_is_known"])
        .filter("_is_known is null")
        .drop("_is_known")
    )


def stock_state(inventory: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Return the snapshot with all rows of each updated item-location replaced by its latest update."""
    null_update_columns = {
        "changed_at": F.expr("timestamp(null)"),
        "update_id": F.expr("bigint(null)"),
    }
    initial_state = (
        with_shelf(inventory).withColumns(null_update_columns).select(*STATE_COLUMNS)
    )
    return (
        initial_state
        if updates is None
        else upsert(initial_state, latest_updates(updates), SHELF)
    )


def filter_newer_updates(
    updates: DataFrame, existing: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Keep updates newer than the ``existing`` row for their key, if any, adding ``extra_columns`` from that row."""
    version = F.struct(*UPDATE_ORDER)
    existing_versions = existing.filter("update_id is not null").select(
        *SHELF, version.alias("_known"), *extra_columns
    )
    is_newer = F.isnull("_known") | (version > F.col("_known"))
    return (
        join_on(updates, existing_versions, SHELF, how="left")
        .filter(is_newer)
        .drop("_known")
    )


def split_log_into_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the update log by ``logged_at`` into ``num_batches`` consecutive batches of roughly equal size."""
    return [
        updates.filter(condition)
        for condition in quantile_range_filters(
            updates, F.col("logged_at"), num_batches
        )
    ]
