"""Feed diagnostics that explain offer quantities and find sellable stock that is not being offered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions import parts
from kitstock.functions.numbers import null_to_zero, round_down
from kitstock.functions.quantities import (
    apply_hold,
    is_on_hold,
    kit_capacity,
    sellable_quantity,
)
from kitstock.functions.text import fold, null_to_empty
from kitstock.operators.joins import distinct_keys, anti_join, join_on, lookup
from kitstock.operators.lineage import materialize
from kitstock.operators.near_match import join_within_one_edit
from kitstock.plans import stages
from kitstock.plans.availability import (
    RECIPE_STOCK_COLUMNS,
    Availability,
    aggregate_over_recipes,
    product_stock,
)
from kitstock.schemas import SLOTS


def sku_conflicts(availability: Availability) -> DataFrame:
    """Return SKUs whose offer depends on the choice of stock row, recipe or listing, with the quantity range."""
    rules = availability.rules
    ranges = availability.part_stock.selectExpr(
        "key", "array(low_quantity, quantity) as ends"
    )
    capacity_bounds = (
        availability.options_with(ranges, "ends")
        .withColumn("end_no", F.expr("explode(array(0, 1))"))
        .withColumns(
            {
                name: F.expr(f"coalesce({name}[end_no], 0)")
                for name in RECIPE_STOCK_COLUMNS
            }
        )
        .withColumn("capacity", kit_capacity(rules))
    )
    by_base = capacity_bounds.groupBy("base_key").agg(
        aggregate_over_recipes(F.max, F.col("capacity")).alias("high"),
        aggregate_over_recipes(F.min, F.col("capacity")).alias("low"),
    )
    kits = availability.kits_with(by_base).select(
        "key",
        "part",
        *[apply_hold(F.col("key"), F.col(bound), rules) for bound in ("high", "low")],
    )
    combined_stock = availability.stock.select(
        "key", "name", "quantity", "low_quantity"
    ).union(kits)
    lower_bound = sellable_quantity(F.col("key"), F.col("low_quantity"), rules)
    skus = _offers_with_metric(
        availability, combined_stock.withColumn("other", lower_bound), F.min
    )
    return skus.filter("codes > 1 or other != quantity").selectExpr(
        "sku", "codes", "other as low_quantity", "quantity as high_quantity"
    )


def rule_impact(availability: Availability) -> DataFrame:
    """Return SKUs affected by the hold, withhold and cap rules, with their quantity before those rules."""
    product_quantities = availability.stock.selectExpr(
        "name", "quantity", "quantity as other"
    )
    combined_stock = product_quantities.union(
        availability.kits.select("part", "buildable", "capacity")
    )
    skus = _offers_with_metric(availability, combined_stock, F.max)
    return skus.filter("other != quantity").selectExpr(
        "sku", "name as part_number", "quantity", "other as unruled_quantity"
    )


def zero_offer_reasons(availability: Availability) -> DataFrame:
    """Return SKUs with a zero or negative quantity, each with the first matching reason."""
    rules = availability.rules
    catalog = product_stock(
        stages.named_products(availability.products), availability.active, rules
    )
    is_current = ~parts.is_legacy(F.col("key"), rules)
    product_flags = {
        "is_product": F.lit(True),
        "is_current": is_current,
        "has_units": is_current & (F.col("quantity") > 0),
        "has_rows": is_current & (F.col("stock_rows") > 0),
    }
    kit_flags = {"is_kit": F.lit(True), "has_base": F.col("base_part") != ""}
    kits = availability.variants.withColumnRenamed("part", "name").withColumns(
        kit_flags
    )
    flags_by_key = (
        catalog.withColumns(product_flags)
        .unionByName(kits, allowMissingColumns=True)
        .groupBy(fold(F.trim("name")).alias("key"))
        .agg(
            *[
                (F.count_if(flag) > 0).alias(flag)
                for flag in (*product_flags, *kit_flags)
            ]
        )
    )
    zero_offers = availability.sku_inventory.filter("quantity <= 0")
    flagged_offers = lookup(
        zero_offers.withColumn(
            "key", fold(parts.extract_listed_part("listing_code", rules))
        ),
        flags_by_key,
    )
    reason = (
        F.when(F.col("is_kit") & is_on_hold(F.col("key"), rules), "kit_held")
        .when(F.col("has_base"), "kit_short")
        .when(F.expr("is_product is not true"), "unknown_part")
        .when(~F.col("is_current"), "legacy_part")
        .when(F.col("has_units"), "withheld")
        .when(~F.col("has_rows"), "no_active_stock")
        .otherwise("sold_out")
    )
    return flagged_offers.select(
        "sku", "listing_code", "quantity", reason.alias("reason")
    )


def unlisted_stock(availability: Availability) -> DataFrame:
    """Return products and kits that have sellable stock but no single-unit listing."""
    listings = availability.listings
    in_stock = _max_quantity_by_name(availability).filter("quantity > 0")
    listed_keys = distinct_keys(
        stages.single_unit_listings(listings, availability.rules), "key"
    )
    slot_keys = distinct_keys(listings, *map(fold, SLOTS)).withColumn(
        "found", F.lit(True)
    )
    unlisted = in_stock.join(listed_keys, "key", "left_anti").join(
        slot_keys, "key", "left"
    )
    return unlisted.selectExpr("name", "quantity", "found is not null as in_slots")


def listing_suggestions(availability: Availability) -> DataFrame:
    """Suggest the closest product or kit name within one edit for unmatched single-unit listing codes."""
    rules = availability.rules
    products = stages.current_products(availability.products, rules).select("name")
    kits = availability.variants.select("part")
    names = materialize(
        products.union(kits).select(F.trim("name").alias("name")).distinct()
    )
    single_listings = stages.single_unit_listings(availability.listings, rules)
    unmatched = anti_join(single_listings, distinct_keys(names, fold("name")))
    codes = materialize(
        unmatched.select(
            "listing_code", parts.common_part("key", rules).alias("key")
        ).distinct()
    )

    targets = names.groupBy(
        parts.common_part(fold("name"), rules).alias("plain_name")
    ).agg(F.min("name").alias("name"), F.count("*").alias("names"))
    best_matches = (
        join_within_one_edit(distinct_keys(codes, "key"), "key", targets, "plain_name")
        .groupBy("key")
        .agg(
            F.min(F.struct("distance", "name")).alias("best"),
            F.expr(
                "coalesce(sum(if(distance = 0, names, null)), sum(names)) as candidates"
            ),
        )
    )
    return join_on(codes, best_matches, "key").selectExpr(
        "listing_code", "best.name as suggestion", "best.distance", "candidates"
    )


def bundle_availability(availability: Availability) -> DataFrame:
    """Compute the quantity of each bundle and multi-pack, limited by the sellable stock of its scarcest part."""
    is_bundle = ~parts.is_single_unit(
        "listing_code", availability.rules
    ) & parts.is_well_formed("listing_code")
    bundles = (
        availability.listings.filter(is_bundle).select("sku", "listing_code").distinct()
    )
    terms = F.arrays_zip(
        parts.term_keys("listing_code").alias("key"),
        parts.term_counts("listing_code").alias("units"),
    )
    components = (
        bundles.select("*", F.inline(terms))
        .groupBy("sku", "listing_code", "key")
        .agg(F.sum("units").alias("units"))
    )
    component_stock = lookup(
        components, _max_quantity_by_name(availability).drop("name")
    )
    return component_stock.groupBy("sku", "listing_code").agg(
        F.expr("int(count(*)) as parts"),
        F.expr("int(count_if(quantity is null)) as unknown_parts"),
        round_down(F.min(null_to_zero("quantity") / F.col("units"))).alias("quantity"),
    )


def line_availability(availability: Availability) -> DataFrame:
    """Aggregate the feed by product line, counting a SKU once in each line it is listed under."""
    line_skus = (
        stages.single_unit_listings(availability.listings, availability.rules)
        .filter("sku is not null")
        .groupBy(fold("product_line").alias("line_key"), "sku_key")
        .agg(F.min("product_line").alias("product_line"))
    )
    feed = availability.feed.withColumn("key", fold("sku"))
    by_line = (
        lookup(line_skus, feed, "sku_key")
        .groupBy("line_key")
        .agg(
            F.min("product_line").alias("product_line"),
            F.expr("count(*) as skus"),
            F.expr("count_if(quantity > 0) as in_stock"),
            F.expr("count_if(quantity < 0) as oversold"),
            F.expr("count_if(part_number = '') as unmatched"),
            F.expr("sum(greatest(quantity, 0d)) as units"),
        )
    )
    return by_line.drop("line_key").withColumn(
        "in_stock_share", F.expr("in_stock / skus")
    )


def _max_quantity_by_name(availability: Availability) -> DataFrame:
    return availability.sellable.groupBy(fold(null_to_empty("name")).alias("key")).agg(
        F.min("name").alias("name"), F.max("quantity").alias("quantity")
    )


def _offers_with_metric(
    availability: Availability,
    combined_stock: DataFrame,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Return the offer the feed selects for each SKU, carrying an extra metric through the same joins.

    ``combined_stock`` has ``name``, ``quantity`` and the metric column ``other``, which ``agg_func``
    aggregates over a SKU's candidates. ``codes`` counts the SKU's distinct single-unit codes.
    """
    rules = availability.rules
    offers = (
        stages.sellable_inventory(combined_stock, rules)
        .groupBy(fold(null_to_empty("name")).alias("key"))
        .agg(
            F.expr("min(struct(-quantity, name, quantity)) as best"),
            agg_func("other").alias("other"),
        )
        .select("key", "best.name", "best.quantity", "other")
    )
    candidates = lookup(
        stages.single_unit_listings(availability.listings, rules), offers
    )
    return (
        candidates.fillna({"name": "", "quantity": 0, "other": 0})
        .groupBy("sku_key")
        .agg(
            F.min(F.struct(*stages.offer_order(), "quantity")).alias("best"),
            agg_func("other").alias("other"),
            F.count_distinct("key").alias("codes"),
        )
        .select("best.sku", "best.name", "best.quantity", "other", "codes")
    )
