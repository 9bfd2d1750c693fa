"""Stock history reports derived from the stock update log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kitstock.functions.times import timestamp_literal
from kitstock.plans import history
from kitstock.plans.availability import Availability
from kitstock.plans.shelves import SNAPSHOT_TIME, stock_state
from kitstock.plans.stages import active_inventory
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.sources.inputs import Inputs, Source


def stock_history_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock levels per item and location with validity intervals for point-in-time queries."""
    return history.level_intervals(Inputs(spark, source)["stock_updates"])


def daily_location_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily closing stock per location, forward-filling unchanged stock levels."""
    inputs = Inputs(spark, source)
    return history.daily_location_stock(inputs["inventory"], inputs["stock_updates"])


def stockout_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each period in which an item was out of stock at all its locations, with its duration."""
    inputs = Inputs(spark, source)
    return history.stockout_episodes(inputs["inventory"], inputs["stock_updates"])


def phantom_stock_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods when late-arriving updates left a sold-out item showing as in stock at a location.

    Even a freshly computed feed would oversell during these periods.
    """
    inputs = Inputs(spark, source)
    return history.phantom_periods(inputs["inventory"], inputs["stock_updates"])


def stock_aging(
    spark: SparkSession, source: Source, opened_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Split on-hand stock into FIFO receipt lots and report the age of each lot."""
    inputs = Inputs(spark, source)
    return history.fifo_stock_lots(
        inputs["inventory"], inputs["stock_updates"], opened_at
    )


def days_of_cover(
    spark: SparkSession, source: Source, period_days: int = 28
) -> DataFrame:
    """For each item with recent outflow, estimate how many days its stock will last at that rate."""
    inputs = Inputs(spark, source)
    return history.days_of_cover(
        inputs["inventory"], inputs["stock_updates"], period_days
    )


def idle_stock(spark: SparkSession, source: Source, period_days: int = 28) -> DataFrame:
    """Return in-stock items with no recent outflow, along with their inventory value."""
    inputs = Inputs(spark, source)
    return history.idle_stock(
        inputs["inventory"], inputs["stock_updates"], inputs["products"], period_days
    )


def quantity_slip_audit(
    spark: SparkSession, source: Source, factor: float = 20.0
) -> DataFrame:
    """Find quantity spikes that are likely data entry errors.

    These cause overselling until corrected, and the correction is then counted as outflow.
    """
    return history.quantity_spikes(Inputs(spark, source)["stock_updates"], factor)


def outflow_at_historic_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily outflow per location, valued at the cost in effect at the time of each movement."""
    inputs = Inputs(spark, source)
    return history.outflow_at_historic_cost(
        inputs["stock_updates"], inputs["product_changes"], inputs["products"]
    )


def channel_feed_as_of(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    moment: datetime | None = None,
) -> DataFrame:
    """Rebuild the feed from stock as of ``moment`` to trace an oversold order. By default, apply all updates."""
    inputs = Inputs(spark, source)
    updates = inputs["stock_updates"]
    updates_as_of = (
        updates.filter(updates["changed_at"] <= timestamp_literal(moment))
        if moment
        else updates
    )
    active = active_inventory(stock_state(inputs["inventory"], updates_as_of))
    return Availability(
        active, inputs["products"], inputs["listings"], inputs["recipes"], rules
    ).feed


def kit_daily_availability(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each kit's availability by recomputing its buildable quantity for every past day."""
    inputs = Inputs(spark, source)
    return history.kit_daily_availability(
        Availability.of(inputs, rules), inputs["inventory"], inputs["stock_updates"]
    )
