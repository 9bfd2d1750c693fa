"""Diagnostic and coverage reports for the channel feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitstock.plans import offers
from kitstock.plans.availability import Availability
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.sources.inputs import Inputs, Source


def sku_conflict_audit(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return SKUs whose offer depends on which stock row, recipe or listing is selected, with the quantity range."""
    return offers.sku_conflicts(Availability.of(Inputs(spark, source), rules))


def rule_impact(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return SKUs affected by the hold, withhold and cap rules, and their quantities without those rules."""
    return offers.rule_impact(Availability.of(Inputs(spark, source), rules))


def zero_offer_reasons(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each SKU that has no available quantity, with a reason code."""
    return offers.zero_offer_reasons(Availability.of(Inputs(spark, source), rules))


def unlisted_stock(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find sellable stock and buildable kits that have no single-unit listing."""
    return offers.unlisted_stock(Availability.of(Inputs(spark, source), rules))


def unmatched_listing_suggestions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest stock names for unmatched listing codes using fuzzy matching."""
    return offers.listing_suggestions(Availability.of(Inputs(spark, source), rules))


def bundle_availability(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Calculate available quantities for bundles and multi-packs, which the feed excludes."""
    return offers.bundle_availability(Availability.of(Inputs(spark, source), rules))


def product_line_availability(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the feed by product line, counting total, in-stock, oversold and unmatched SKUs."""
    return offers.line_availability(Availability.of(Inputs(spark, source), rules))
