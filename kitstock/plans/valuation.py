"""Valuation of stock and kits at catalog cost."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import leading_number, null_to_zero
from kitstock.functions.text import fold
from kitstock.operators.grouping import subtotals
from kitstock.operators.joins import lookup
from kitstock.operators.lineage import materialize
from kitstock.operators.ordered import OrderedGroups
from kitstock.plans.stages import item_totals, named_products
from kitstock.schemas import MOUNTS

UNKNOWN_TERRITORY = "unknown"


def unit_costs(products: DataFrame) -> DataFrame:
    """Return the maximum cost per ``key`` as ``unit_cost``, omitting parts with no positive cost."""
    costs = (
        named_products(products)
        .groupBy("key")
        .agg(F.max(leading_number("cost")).alias("unit_cost"))
    )
    return costs.filter("unit_cost > 0")


def recipe_costs(recipes: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each recipe's manually maintained cost with the current cost of its base and mounts."""
    costs = unit_costs(products)
    required_units = {
        "base_part": F.lit(1.0),
        **{mount: null_to_zero(f"{mount}_need") for mount in MOUNTS},
    }
    priced = recipes
    for part in required_units:
        priced = lookup(priced, costs.toDF("key", f"{part}_cost"), fold(part))
    amounts = [
        F.when(qty > 0, qty * F.col(f"{part}_cost")).otherwise(0.0)
        for part, qty in required_units.items()
    ]
    return priced.select(
        "base_part",
        "assembled_cost",
        reduce(operator.add, [amount.isNull().cast("int") for amount in amounts]).alias(
            "unpriced"
        ),
        reduce(operator.add, amounts).alias("parts_cost"),
    ).withColumn("markup", F.try_divide("assembled_cost", "parts_cost"))


def stock_valuation(
    active_stock: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Roll up the value of on-hand stock by location, by territory and in total."""
    stock_by_location = (
        active_stock.filter("quantity > 0")
        .groupBy(fold("item").alias("key"), "location")
        .agg(F.sum("quantity").alias("quantity"))
    )
    territories = locations.selectExpr("location_id as key", "territory")
    enriched = lookup(
        lookup(stock_by_location, unit_costs(products)), territories, "location"
    )
    totals = subtotals(
        enriched.fillna({"territory": UNKNOWN_TERRITORY}),
        [["territory", "location"], ["territory"]],
        F.count_distinct("key").alias("distinct_items"),
        F.expr("coalesce(sum(quantity), 0) as units"),
        F.expr(
            "coalesce(sum(if(unit_cost is null, quantity, 0)), 0) as unpriced_units"
        ),
        F.expr("coalesce(sum(quantity * unit_cost), 0) as stock_value"),
    )
    scope = (
        F.when(F.isnull("territory"), "total")
        .when(F.isnull("location"), "territory")
        .otherwise("location")
    )
    return totals.select(scope.alias("scope"), "*")


def abc_classes(
    active_stock: DataFrame, products: DataFrame, a_share: float, b_share: float
) -> DataFrame:
    """Classify priced items by descending value: A up to ``a_share`` of total value, B up to ``b_share``, then C."""
    priced = (
        item_totals(active_stock)
        .filter("quantity > 0")
        .join(unit_costs(products), "key")
    )
    items = materialize(
        priced.selectExpr(
            "item", "quantity as units", "quantity * unit_cost as stock_value"
        )
    )
    total_value = items.agg(F.sum("stock_value")).scalar()
    ranked = (
        OrderedGroups.of(
            items.withColumn("falling", F.negate("stock_value")),
            [],
            ["falling", "item"],
        )
        .with_running_sum(value_rank=F.lit(1), value_so_far=F.col("stock_value"))
        .rows.withColumn("all_value", total_value)
    )
    preceding_share = F.expr("try_divide(value_so_far - stock_value, all_value)")
    return ranked.select(
        "item",
        "units",
        "stock_value",
        "value_rank",
        F.try_divide("value_so_far", "all_value").alias("running_share"),
        F.when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
