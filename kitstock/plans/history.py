"""Stock history, reconstructed from the inventory snapshot and the update log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitstock.functions.numbers import leading_number, null_to_zero
from kitstock.functions.quantities import apply_hold, is_on_hold, kit_capacity
from kitstock.functions.text import fold, null_to_empty
from kitstock.functions.times import elapsed_units, timestamp_literal, utc_day
from kitstock.operators.joins import distinct_keys, join_on, semi_join, lookup
from kitstock.operators.lineage import materialize
from kitstock.operators.ordered import OrderedGroups, as_of_join
from kitstock.plans import shelves, stages
from kitstock.plans.availability import (
    RECIPE_STOCK_COLUMNS,
    Availability,
    aggregate_over_recipes,
)
from kitstock.plans.shelves import SHELF, UPDATE_ORDER
from kitstock.plans.valuation import unit_costs

# A lot's remaining quantity must exceed this, so that rounding errors do not create spurious lots.
MIN_LOT_QUANTITY = 1e-6


def level_intervals(updates: DataFrame) -> DataFrame:
    """Return one row per interval of constant stock level on a shelf. The last interval is open-ended."""
    levels = shelves.shelf_levels(updates, null_to_empty("name").alias("name"))
    runs = shelves.with_previous_level(levels).runs(F.col("stock_level"), "changed_at")
    return runs.withColumn("outflow", shelves.outflow()).selectExpr(
        "update_id",
        "name",
        "location as location_id",
        "stock_level",
        "outflow",
        "changed_at as valid_from",
        "run_end as valid_to",
        "run_rows as updates",
    )


def stockout_episodes(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per item stockout, from when its last stocked shelf ran out until any was restocked.

    Only updates that move a shelf in or out of stock matter. The running sum of these transitions per item
    is its number of stocked shelves, and an episode is a run in which that count is 0.
    """
    opening = shelves.with_shelf(
        inventory.filter(shelves.active_quantity() > 0)
    ).selectExpr(*SHELF, "1d as stock_level")
    levels = shelves.shelf_levels(updates, null_to_empty("name").alias("name"))
    history = shelves.with_previous_level(
        levels.unionByName(opening, allowMissingColumns=True)
    ).rows
    stocked_delta = F.expr(
        "int(stock_level > 0) - int(coalesce(previous_level, 0) > 0)"
    ).alias("flip")
    transitions = history.select(*SHELF, *UPDATE_ORDER, "name", stocked_delta).filter(
        "flip != 0"
    )
    by_item = OrderedGroups.of(
        materialize(transitions), ["item_key"], [*UPDATE_ORDER, "location"]
    )
    runs = by_item.with_running_sum(stocked=F.col("flip")).runs(
        F.col("stocked") == 0, "changed_at"
    )
    return runs.filter("stocked = 0").select(
        "update_id",
        "name",
        F.col("changed_at").alias("started_at"),
        F.col("run_end").alias("ended_at"),
        elapsed_units("changed_at", "run_end").alias("seconds"),
    )


def phantom_periods(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per interval in which a shelf was empty but the updates logged so far showed stock.

    Each update is an event on two timelines: actual (when the stock changed) and reported (once the change was
    also logged). On each timeline, the shelf's state is the latest update so far, in change order.
    """
    state = F.struct(
        *UPDATE_ORDER, (F.col("stock_level") > 0).alias("is_stocked"), "name"
    )
    opening = shelves.with_shelf(
        inventory.filter(shelves.active_quantity() > 0)
    ).selectExpr(*SHELF, "1d as stock_level")
    levels = shelves.shelf_levels(
        updates, null_to_empty("name").alias("name"), "logged_at"
    )
    timestamps = F.posexplode(
        F.array("changed_at", F.greatest("changed_at", "logged_at"))
    ).alias("timeline", "moment")
    events = (
        levels.unionByName(opening, allowMissingColumns=True)
        .withColumn("state", state)
        .select(*SHELF, "state", timestamps)
        .groupBy(*SHELF, "moment")
        .agg(
            F.expr("max(if(timeline = 0, state, null)) as made"),
            F.expr("max(if(timeline = 1, state, null)) as told"),
        )
    )
    history = OrderedGroups.of(materialize(events), SHELF, ["moment"])
    states = history.with_running_max(actual=F.col("made"), reported=F.col("told"))
    is_phantom = F.expr("(reported.is_stocked and not actual.is_stocked) is true")
    periods = states.runs(is_phantom, "moment").filter(is_phantom)
    return periods.withColumn("seconds", elapsed_units("moment", "run_end")).selectExpr(
        "actual.update_id",
        "actual.name",
        "location as location_id",
        "moment as started_at",
        "run_end as ended_at",
        "seconds",
    )


def fifo_stock_lots(
    inventory: DataFrame, updates: DataFrame, opened_at: datetime
) -> DataFrame:
    """Return the remaining quantity of each receipt, assuming stock leaves each shelf in FIFO order.

    Outflows do not need to be replayed. The stock on hand comes from a shelf's latest receipts, so these are
    accumulated newest first until they add up to its final stock level.
    """
    opening = shelves.with_shelf(stages.active_rows(inventory)).groupBy(*SHELF)
    opening = opening.agg(
        F.sum("quantity_available").alias("stock_level"),
        F.min(null_to_empty("name")).alias("name"),
    )
    levels = shelves.shelf_levels(updates, null_to_empty("name").alias("name"))
    levels = levels.unionByName(materialize(opening), allowMissingColumns=True)
    levels = levels.withColumn("stock_level", F.greatest("stock_level", F.lit(0.0)))
    latest_level = F.max(F.struct(*UPDATE_ORDER, "stock_level"))["stock_level"]
    on_hand = levels.groupBy(*SHELF).agg(
        F.min("name").alias("name"), latest_level.alias("on_hand")
    )

    deltas = shelves.with_previous_level(levels.drop("name")).rows.select(
        *SHELF,
        "update_id",
        F.coalesce("changed_at", timestamp_literal(opened_at)).alias("received_at"),
        F.expr("stock_level - coalesce(previous_level, 0) as received"),
        F.expr(
            "struct(update_id is null as a, ~unix_micros(changed_at) as b, ~update_id as c) as latest_first"
        ),
    )
    receipts = OrderedGroups.of(
        materialize(deltas.filter("received > 0")), SHELF, ["latest_first"]
    )
    lots = join_on(
        receipts.with_running_sum(since=F.col("received")).rows,
        on_hand.filter("on_hand > 0"),
        SHELF,
    )
    last_day = updates.agg(utc_day(F.max("changed_at"))).scalar()
    return lots.select(
        "name",
        F.col("location").alias("location_id"),
        "update_id",
        "received_at",
        F.expr("least(received, on_hand - (since - received)) as units"),
        null_to_zero(F.date_diff(last_day, utc_day("received_at"))).alias("age_days"),
    ).filter(F.col("units") > MIN_LOT_QUANTITY)


def daily_shelf_states(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each shelf's snapshot state (null ``day``) and its closing state on each day it was updated.

    The result has at most one row per shelf and day regardless of update volume, so a plain window is safe.
    ``best`` is the shelf's maximum active quantity, or null if it has none.
    """
    quantity = shelves.active_quantity().alias("quantity")
    closing = (
        shelves.with_shelf(updates)
        .groupBy(*SHELF, utc_day("changed_at").alias("day"))
        .agg(F.max(F.struct(*UPDATE_ORDER, quantity))["quantity"].alias("quantity"))
    )
    opening = shelves.with_shelf(inventory).select(
        *SHELF, F.expr("date(null) as day"), quantity
    )
    state_aggs = [
        F.max("quantity").alias("best"),
        null_to_zero(F.sum("quantity")).alias("units"),
        F.expr("count_if(quantity > 0) as stocked_rows"),
        F.expr("count_if(quantity <= 0) as empty_rows"),
    ]
    return (
        opening.groupBy(*SHELF, "day")
        .agg(*state_aggs)
        .union(closing.groupBy(*SHELF, "day").agg(*state_aggs))
    )


def daily_location_stock(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each location's closing stock for each day in the update log.

    Instead of forward-filling each shelf, this sums shelf deltas per location and day and takes their running
    total. Units are split into a decimal part and a floating-point remainder, so that a huge quantity that is
    corrected the next day leaves no rounding error in later totals.
    """
    metrics = ("exact_units", "other_units", "stocked_rows", "empty_rows")
    states = (
        daily_shelf_states(inventory, updates)
        .withColumn(
            "exact_units", F.expr("coalesce(try_cast(units as decimal(27, 6)), 0)")
        )
        .withColumn("other_units", F.expr("units - double(exact_units)"))
    )
    shelf_window = Window.partitionBy(*SHELF).orderBy("day")
    deltas = {
        name: F.col(name) - null_to_zero(F.lag(name).over(shelf_window))
        for name in metrics
    }
    sums = [F.sum(name).alias(name) for name in metrics]
    changes = materialize(
        states.withColumns(deltas).groupBy("location", "day").agg(*sums)
    )

    locations = (
        changes.select("location")
        .distinct()
        .withColumn("days", _distinct_days(changes, F.col("day")))
    )
    date_spine = locations.select("location", F.explode("days").alias("day"))
    daily = (
        changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("location", "day")
        .agg(*sums)
    )
    location_window = Window.partitionBy("location").orderBy("day")
    closing = daily.withColumns(
        {name: null_to_zero(F.sum(name).over(location_window)) for name in metrics}
    )
    return closing.filter("day is not null").selectExpr(
        "location as location_id",
        "day",
        "if(stocked_rows + empty_rows = 0, 0d, double(exact_units) + other_units) as units",
        "stocked_rows",
        "empty_rows",
    )


def kit_daily_availability(
    availability: Availability, inventory: DataFrame, updates: DataFrame
) -> DataFrame:
    """Summarize each kit's end-of-day buildable quantity over the days in the update log.

    Each part's stock is joined as a single array with one element per day. The days are exploded only after
    the joins, and per recipe rather than per kit.
    """
    rules = availability.rules
    days = _distinct_days(updates, utc_day("changed_at"))
    component_keys = distinct_keys(
        availability.recipe_options, *stages.role_keys(F.col("base_key")).values()
    )
    parts = semi_join(
        component_keys,
        distinct_keys(stages.current_products(availability.products, rules), "key"),
    )
    intervals = (
        semi_join(
            daily_shelf_states(inventory, updates), materialize(parts), "item_key"
        )
        .withColumn(
            "until", F.lead("day").over(Window.partitionBy(*SHELF).orderBy("day"))
        )
        .filter("best is not null")
        # The date range bounds a part's distinct intervals, regardless of how many shelves it has.
        .groupBy(F.col("item_key").alias("key"), "day", "until")
        .agg(F.max("best").alias("best"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("day", "until", "best")).alias("spans"))
    )
    effective_quantity = (
        "span -> if(today < span.day or today >= span.until, null, span.best)"
    )
    timelines = intervals.withColumn("days", days).selectExpr(
        "key",
        f"transform(days, today -> array_max(transform(spans, {effective_quantity}))) as daily",
    )
    by_base = (
        availability.options_with(timelines, "daily")
        .withColumn("days", days)
        .select("*", F.posexplode("days").alias("day_no", "day"))
        .withColumns(
            {
                name: F.expr(f"coalesce({name}[day_no], 0)")
                for name in RECIPE_STOCK_COLUMNS
            }
        )
        .groupBy("base_key", "day_no")
        .agg(aggregate_over_recipes(F.max, kit_capacity(rules)).alias("capacity"))
        .groupBy("base_key")
        .agg(
            F.expr("count_if(capacity >= 1) as days_available"),
            F.min("capacity").alias("low_buildable"),
            F.max("capacity").alias("high_buildable"),
            F.avg("capacity").alias("mean_buildable"),
        )
    )
    key = F.col("key")
    return availability.kits_with(by_base).select(
        "part",
        null_to_zero(F.when(~is_on_hold(key, rules), F.col("days_available"))).alias(
            "days_available"
        ),
        *[
            F.when(F.isnotnull(name), apply_hold(key, F.col(name), rules)).alias(name)
            for name in ("low_buildable", "high_buildable", "mean_buildable")
        ],
    )


def item_turnover(
    inventory: DataFrame, updates: DataFrame, period_days: int
) -> DataFrame:
    """Return each item's latest ``name``, current ``units`` and ``outflow`` over the log's last ``period_days``."""
    last_day = updates.agg(utc_day(F.max("changed_at"))).scalar()
    is_recent = F.date_diff(last_day, utc_day("changed_at")) < period_days
    movements = shelves.movements(updates, "name").withColumn("is_recent", is_recent)
    opening = shelves.with_shelf(stages.active_rows(inventory)).select(
        *SHELF, "name", "quantity_available"
    )
    return (
        movements.unionByName(opening, allowMissingColumns=True)
        .groupBy(*SHELF)
        .agg(
            F.max(F.struct(*UPDATE_ORDER, "name", "stock_level")).alias("last"),
            F.expr("sum(if(is_recent, outflow, 0)) as outflow"),
            F.sum("quantity_available").alias("opening_units"),
        )
        .groupBy("item_key")
        .agg(
            null_to_empty(F.max("last")["name"]).alias("name"),
            F.sum("outflow").alias("outflow"),
            F.expr("sum(coalesce(last.stock_level, opening_units, 0)) as units"),
        )
    )


def days_of_cover(
    inventory: DataFrame, updates: DataFrame, period_days: int
) -> DataFrame:
    """Return items with outflow in the log's last ``period_days``, and their days of cover at that rate."""
    moving_items = (
        item_turnover(inventory, updates, period_days)
        .filter("outflow > 0")
        .drop("item_key")
    )
    return moving_items.withColumn(
        "cover_days", period_days * F.greatest("units", F.lit(0.0)) / F.col("outflow")
    )


def idle_stock(
    inventory: DataFrame, updates: DataFrame, products: DataFrame, period_days: int
) -> DataFrame:
    """Return stocked items with no outflow in the log's last ``period_days``, valued at cost where known."""
    idle = item_turnover(inventory, updates, period_days).filter(
        "outflow = 0 and units > 0"
    )
    return lookup(idle, unit_costs(products), "item_key").selectExpr(
        "name", "units", "units * unit_cost as idle_value"
    )


def quantity_spikes(updates: DataFrame, factor: float) -> DataFrame:
    """Return updates whose level is at least ``factor`` times the previous and next levels, both positive."""
    levels = shelves.shelf_levels(updates, null_to_empty("name").alias("name"))
    candidate = F.struct(
        "update_id", "name", "changed_at", "previous_level", "stock_level"
    )
    history = shelves.with_previous_level(levels).with_previous(slip=candidate).rows
    is_spike = F.col("slip.stock_level") >= factor * F.greatest(
        "slip.previous_level", "stock_level"
    )
    return history.filter(
        F.expr("slip.previous_level > 0 and stock_level > 0") & is_spike
    ).selectExpr(
        "slip.update_id",
        "slip.name",
        "location as location_id",
        "slip.previous_level as level_before",
        "slip.stock_level",
        "stock_level as level_after",
        "slip.changed_at",
        "changed_at as corrected_at",
    )


def outflow_at_historic_cost(
    updates: DataFrame, changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Return daily outflow per location, valued at the unit cost in effect at the time of each outflow."""
    outflows = shelves.movements(updates, F.isnotnull("name").alias("is_named")).filter(
        "outflow > 0"
    )
    events = outflows.selectExpr(
        "item_key as key",
        "changed_at",
        "update_id as id",
        "location",
        "outflow",
        "is_named",
    )
    new_cost = null_to_zero(F.when(~F.col("is_deleted"), leading_number("cost"))).alias(
        "unit_cost"
    )
    costs = (
        changes.filter("name is not null")
        .select(
            fold(null_to_empty("name")).alias("key"),
            "changed_at",
            F.col("change_id").alias("id"),
            new_cost,
        )
        .distinct()
        .unionByName(unit_costs(products), allowMissingColumns=True)
    )
    priced = as_of_join(events, costs, "key", "changed_at", "id", "unit_cost")
    return priced.groupBy(
        F.col("location").alias("location_id"), utc_day("changed_at").alias("day")
    ).agg(
        F.sum("outflow").alias("units"),
        F.expr("sum(if(is_named and unit_cost > 0, 0d, outflow)) as unpriced_units"),
        F.expr(
            "sum(if(is_named and unit_cost > 0, outflow * unit_cost, 0d)) as cost_value"
        ),
    )


def _distinct_days(df: DataFrame, day: Column) -> Column:
    """Return the distinct days in ``df`` as one sorted array, whose size is bounded by the date range."""
    return (
        df.select(day.alias("day"))
        .distinct()
        .agg(F.sort_array(F.collect_list("day")))
        .scalar()
    )
