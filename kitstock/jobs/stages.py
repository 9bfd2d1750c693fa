"""Jobs that return the row-level output of each feed stage, for tracing how an offer was computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitstock.plans.availability import Availability
from kitstock.plans.stages import build_with_dependencies, conformed_stock_levels
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.store import Store


def active_inventory(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the active rows of the stock snapshot, filling nulls with defaults."""
    return Store(spark, output).replace(
        "active_inventory", _build_stage(spark, source, rules, "active_inventory")
    )


def stock_levels(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return current products joined to their stock rows, with cost and common part number."""
    return _build_stage(spark, source, rules, "stock_levels")


def assembled_listings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the listings whose product line is sold assembled, preserving the listings schema."""
    listings_df = _build_stage(spark, source, rules, "assembled_listings")
    return Store(spark, output).replace("assembled_listings", listings_df)


def kit_variants(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct kits referenced by assembled listings, each with its base part."""
    return _build_stage(spark, source, rules, "kit_variants")


def kit_components(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per kit, recipe and combination of component stock rows."""
    return _build_stage(spark, source, rules, "kit_components")


def kit_buildable(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the kit components with the buildable quantity for each combination."""
    return _build_stage(spark, source, rules, "kit_buildable")


def stacked_inventory(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the union of on-hand stock and buildable kits, with numeric costs."""
    return Store(spark, output).replace(
        "stacked_inventory", _build_stage(spark, source, rules, "stacked_inventory")
    )


def sellable_inventory(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``stacked_inventory`` with restricted base parts withheld and their assembled variants capped."""
    return _build_stage(spark, source, rules, "sellable_inventory")


def sku_inventory(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the listing and stock that give the best offer for each SKU with a single-unit listing."""
    return Availability.of(Inputs(spark, source), rules).sku_inventory


def conform_to_schema(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write stock levels cast to the legacy database's narrow types, flagging truncated or coerced values."""
    conformed_df = conformed_stock_levels(stock_levels(spark, source, rules))
    return Store(spark, output).replace("conformed_stock_levels", conformed_df)


def _build_stage(
    spark: SparkSession, source: Source, rules: Rules, stage: str
) -> DataFrame:
    return build_with_dependencies(stage, Inputs(spark, source), rules)
