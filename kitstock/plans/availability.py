"""Compute the result of the ten pipeline stages without join fan-out.

The feed keeps the highest candidate for each SKU, and every rule is monotonic: more stock never lowers an
offer. Stock can therefore be pre-aggregated to one row per part, and recipes to one value per base part.
Every join is then a lookup with at most one match, and the cost is linear in the input size regardless of
how many locations, recipes or listings a part has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.quantities import apply_hold, kit_capacity
from kitstock.functions.text import KeyFunction, collated, fold, null_to_empty
from kitstock.operators.joins import (
    distinct_keys,
    anti_join,
    semi_join,
    lookup,
    lookup_roles,
)
from kitstock.plans import stages
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.schemas import RECIPE_PARTS
from kitstock.sources.inputs import Inputs

RECIPE_STOCK_COLUMNS = ("base_quantity", *stages.STOCK_COLUMNS)


@dataclass(frozen=True, eq=False)
class Availability:
    """Buildable and sellable quantities for one inventory snapshot. Every property is a lazy DataFrame.

    Attributes:
        active: Stock rows returned by ``stages.active_inventory``. A null item matches no product.
        known_variants: Precomputed kit variants to use instead of deriving them from ``listings``.
    """

    active: DataFrame
    products: DataFrame
    listings: DataFrame
    recipes: DataFrame
    rules: Rules = DEFAULT_RULES
    known_variants: DataFrame | None = None

    @classmethod
    def of(cls, inputs: Inputs, rules: Rules = DEFAULT_RULES) -> Availability:
        """Create an instance for reports, which may join any of its keys to their own folded keys."""
        rules.require_folded_keys()
        return cls.for_feed(inputs, rules)

    @classmethod
    def for_feed(cls, inputs: Inputs, rules: Rules) -> Availability:
        """Create an instance for jobs that need only :attr:`sku_inventory` and :attr:`feed`, which support all rules."""
        active = stages.active_inventory(inputs["inventory"])
        return cls(
            active, inputs["products"], inputs["listings"], inputs["recipes"], rules
        )

    @property
    def _key_of(self) -> KeyFunction:
        return collated if self.rules.exact_collation else fold

    @cached_property
    def stock(self) -> DataFrame:
        """Stock levels of the current products, as computed by :func:`product_stock`."""
        products = stages.current_products(self.products, self.rules, self._key_of)
        stock = product_stock(
            products,
            self._narrowed(self.active, "active_inventory"),
            self.rules,
            self._key_of,
        )
        if not self.rules.declared_widths:
            return stock
        # Truncating a name changes its key, and the result varies by spelling: an accent may be its own code point.
        spellings = lookup(
            products.select("key", "name").distinct(), stock.drop("name")
        )
        return self._narrowed(spellings, "stock_levels").withColumn(
            "key", self._key_of("name")
        )

    @cached_property
    def part_stock(self) -> DataFrame:
        """The maximum ``quantity`` and minimum ``low_quantity`` per ``key``, for recipe lookups."""
        if not self.rules.declared_widths:
            return self.stock.select("key", "quantity", "low_quantity")
        quantity_bounds = F.max("quantity").alias("quantity"), F.min(
            "low_quantity"
        ).alias("low_quantity")
        return self.stock.groupBy("key").agg(*quantity_bounds)

    @cached_property
    def assembled(self) -> DataFrame:
        return stages.assembled_listings(self.listings, self.rules)

    @cached_property
    def variants(self) -> DataFrame:
        """One row per kit: ``part``, ``base_part`` and ``base_key``."""
        if self.known_variants is not None:
            return self.known_variants
        variants = self._narrowed(
            stages.kit_variants(self.assembled, self.rules, self._key_of),
            "kit_variants",
        )
        return variants.withColumn("base_key", self._key_of(null_to_empty("base_part")))

    @cached_property
    def recipe_options(self) -> DataFrame:
        """Recipes by ``base_key``, plus an empty fallback recipe (``has_recipe`` = false) for each kit's base.

        The fallback applies only if the base has no explicit recipe; see :func:`aggregate_over_recipes`.
        """
        explicit_recipes = self.recipes.filter("base_part is not null").select(
            self._key_of(null_to_empty("base_part")).alias("base_key"),
            F.lit(True).alias("has_recipe"),
            *RECIPE_PARTS,
        )
        fallback_recipes = self.variants.select(
            "base_key", F.lit(False).alias("has_recipe")
        )
        return explicit_recipes.unionByName(fallback_recipes, allowMissingColumns=True)

    def options_with(self, stock: DataFrame, value_col: str) -> DataFrame:
        """Return distinct :attr:`recipe_options`, filling ``RECIPE_STOCK_COLUMNS`` from ``value_col`` of ``stock``."""
        return lookup_roles(
            self.recipe_options,
            stock,
            value_col,
            stages.role_keys(F.col("base_key"), self._key_of),
        )

    @cached_property
    def stocked_options(self) -> DataFrame:
        """The distinct :attr:`recipe_options` with stock quantities for their six parts, defaulting to 0."""
        options = self.options_with(self.part_stock, "quantity").fillna(
            0, RECIPE_STOCK_COLUMNS
        )
        return self._narrowed(options, "kit_components")

    @cached_property
    def base_capacity(self) -> DataFrame:
        """The ``capacity`` of each ``base_key``: the maximum number of kits any one of its recipes can build."""
        capacity = aggregate_over_recipes(F.max, kit_capacity(self.rules)).alias(
            "capacity"
        )
        return self.stocked_options.groupBy("base_key").agg(capacity)

    @cached_property
    def kits(self) -> DataFrame:
        """:attr:`variants` with ``key``, ``capacity`` and the ``buildable`` quantity after applying the hold."""
        kits = self.kits_with(self.base_capacity)
        return kits.withColumn(
            "buildable", apply_hold(fold("part"), F.col("capacity"), self.rules)
        )

    def kits_with(self, base_lookup: DataFrame) -> DataFrame:
        """Left join :attr:`variants` to a table with one row per ``base_key``, and add each kit's ``key``."""
        kits = lookup(
            self.variants, base_lookup.withColumnRenamed("base_key", "key"), "base_key"
        )
        return self._narrowed(kits, "kit_components").withColumn(
            "key", self._key_of("part")
        )

    @cached_property
    def sellable(self) -> DataFrame:
        """The ``name`` and maximum ``quantity`` of each product and kit, after applying the selling rules."""
        combined = self.stock.select("name", "quantity").union(
            self.kits.select("part", "buildable")
        )
        return stages.sellable_inventory(combined, self.rules)

    @cached_property
    def sku_inventory(self) -> DataFrame:
        skus = stages.sku_inventory(
            self.listings, self.sellable, self.rules, self._key_of
        )
        return self._narrowed(skus, "sku_inventory")

    @cached_property
    def feed(self) -> DataFrame:
        return self.feed_from(self.sku_inventory)

    def feed_from(self, sku_inventory: DataFrame) -> DataFrame:
        return self._narrowed(
            stages.channel_feed(sku_inventory, self.rules), "channel_feed"
        )

    def _narrowed(self, df: DataFrame, stage: str) -> DataFrame:
        return stages.apply_legacy_types(df, stage, self.rules)


def product_stock(
    products: DataFrame, active: DataFrame, rules: Rules, key_func: KeyFunction = fold
) -> DataFrame:
    """Aggregate stock per product ``key``, with the ``name`` that sorts first and a ``stock_rows`` count.

    ``quantity`` and ``low_quantity`` are the maximum and minimum over the stock rows (both are the sum with
    ``Rules.sum_locations``), or 0 if there are none. Products and stock are unioned and aggregated rather than
    joined, which needs only one shuffle and reduces hot keys map-side.
    """
    stock = active.filter("item is not null").select(
        key_func(null_to_empty("item")).alias("key"), "quantity"
    )
    high_agg, low_agg = (F.sum, F.sum) if rules.sum_locations else (F.max, F.min)
    return (
        products.select("key", "name")
        .unionByName(stock, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.min("name").alias("name"),
            null_to_zero(high_agg("quantity")).alias("quantity"),
            null_to_zero(low_agg("quantity")).alias("low_quantity"),
            F.count("quantity").alias("stock_rows"),
        )
        .filter("name is not null")
    )


def aggregate_over_recipes(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    """Aggregate over a base part's explicit recipes, or over its fallback recipe if it has none."""
    return F.coalesce(agg_func(F.when(F.col("has_recipe"), value)), agg_func(value))


def feed_with_escrow(
    inputs: Inputs, rules: Rules, site_kind: str = "escrow"
) -> DataFrame:
    """Build the feed from non-escrow stock, and add each part's escrow stock as ``escrow_quantity``."""
    rules.require_folded_keys()
    inventory = inputs["inventory"]
    escrow_sites = distinct_keys(
        inputs["stock_locations"].filter(F.col("site_kind") == site_kind), "location_id"
    )
    available_stock = stages.active_inventory(
        anti_join(inventory, escrow_sites, "location_id")
    )
    escrow_stock = (
        stages.active_inventory(semi_join(inventory, escrow_sites, "location_id"))
        .groupBy(fold("item").alias("key"))
        .agg(F.sum("quantity").alias("held"))
    )
    feed = Availability(
        available_stock,
        inputs["products"],
        inputs["listings"],
        inputs["recipes"],
        rules,
    ).feed
    escrow_quantity = null_to_zero(F.when(F.col("part_number") != "", F.col("held")))
    return (
        lookup(feed, escrow_stock, fold("part_number"))
        .withColumn("escrow_quantity", escrow_quantity)
        .drop("held")
    )
