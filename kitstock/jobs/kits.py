"""Reports for mount purchasing and kit assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitstock.plans import kit_supply, recipes
from kitstock.plans.availability import Availability, product_stock
from kitstock.plans.stages import active_inventory, current_products
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.sources.inputs import Inputs, Source


def kit_bottlenecks(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each kit's limiting factor and its buildable quantity without backup mounts."""
    return kit_supply.bottlenecks(Availability.of(Inputs(spark, source), rules))


def kits_without_recipe(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find kits offered at zero cost and with no mount constraint because their base part has no recipe."""
    return kit_supply.kits_without_recipe(Availability.of(Inputs(spark, source), rules))


def mount_shortage_impact(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find mount shortages that prevent selling in-stock base parts as kits, and count the affected kits and SKUs."""
    return kit_supply.shortage_impact(Availability.of(Inputs(spark, source), rules))


def mount_purchase_needs(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Calculate how many of each mount to buy to assemble all base part stock of listed kits."""
    return kit_supply.purchase_needs(Availability.of(Inputs(spark, source), rules))


def shared_stock_overcommitment(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find parts at risk of overselling because total demand from offered kits exceeds their stock."""
    return kit_supply.overcommitment(Availability.of(Inputs(spark, source), rules))


def kit_stock_allocation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate limited base part and mount stock across kits so all quantities can be built simultaneously."""
    return kit_supply.allocate_stock(Availability.of(Inputs(spark, source), rules))


def recipe_explosion(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each base part's recipe into a multi-level bill of materials and flag cycles."""
    return recipes.explode_recipes(Inputs(spark, source)["recipes"])


def substitute_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group mounts linked by direct or transitive substitution and report each group's stock."""
    inputs = Inputs(spark, source)
    return recipes.substitute_groups(
        inputs["recipes"], active_inventory(inputs["inventory"])
    )


def nearest_stocked_substitute(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the nearest in-stock substitute for each out-of-stock mount, following backups transitively."""
    inputs = Inputs(spark, source)
    products = current_products(inputs["products"], rules)
    stock = product_stock(products, active_inventory(inputs["inventory"]), rules)
    return recipes.nearest_stocked_substitutes(
        inputs["recipes"], stock.select("key", "quantity")
    )
