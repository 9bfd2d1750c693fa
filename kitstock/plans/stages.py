"""The ten row-level pipeline stages from raw inventory to the channel feed.

::

    inventory -> active_inventory -+-> stock_levels --------------------------+
    products ----------------------+         |                                v
    listings -> assembled_listings           v                         stacked_inventory
       |            +-> kit_variants -> kit_components -> kit_buildable ------^   |
       |                     recipes --------^                         sellable_inventory
       +---------------------------------------> sku_inventory <------------------+
                                                       +-> channel_feed

The stages preserve every stock row, so a kit fans out to one row per combination of its six parts' stock rows.
This detail is useful for audits. Jobs that need only the final result use
:class:`kitstock.plans.availability.Availability`, which produces the same feed without the join fan-out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions import parts
from kitstock.functions.numbers import null_to_zero
from kitstock.functions.quantities import apply_hold, kit_capacity, sellable_quantity
from kitstock.functions.text import KeyFunction, fold, null_to_empty
from kitstock.operators.conform import conform, conform_with_flags, union_conformed
from kitstock.operators.grouping import distinct_spellings, first_per_key, stack_columns
from kitstock.operators.joins import left_join_many, join_roles, lookup
from kitstock.operators.lineage import materialize
from kitstock.rules import Rules
from kitstock.schemas import RECIPE_PARTS, ROLES, SLOTS, Schema
from kitstock.sources.inputs import Inputs

STOCK_COLUMNS = tuple(f"{role}_stock" for role in ROLES)
STACKED_SCHEMA: Schema = {
    "name": "string",
    "quantity": "double",
    "cost": "double",
    "common_part": "string",
}

# Legacy database column types by stage. Applied only when ``Rules.declared_widths`` is enabled.
DECLARED_TYPES: dict[str, Schema] = {
    "active_inventory": {
        "item": "varchar(150)",
        "location": "varchar(25)",
        "quantity": "float",
    },
    "stock_levels": {
        "name": "varchar(75)",
        "item": "varchar(75)",
        "quantity": "float",
        "cost": "varchar(50)",
        "common_part": "varchar(50)",
    },
    "kit_variants": {"part": "varchar(75)", "base_part": "varchar(75)"},
    "kit_components": {
        **dict.fromkeys(("part", "base_part", *ROLES), "varchar(50)"),
        **dict.fromkeys(("assembled_cost", "base_quantity", *STOCK_COLUMNS), "float"),
        **{f"{role}_need": "float" for role in ROLES},
        "common_part": "varchar(100)",
    },
    "stacked_inventory": {
        "name": "varchar(150)",
        "cost": "float",
        "common_part": "varchar(100)",
    },
    "sku_inventory": {
        "sku": "varchar(60)",
        "listing_code": "varchar(250)",
        "name": "varchar(99)",
        "quantity": "float",
    },
    "channel_feed": {"quantity": "float", "escrow_quantity": "float"},
}


def active_rows(inventory: DataFrame) -> DataFrame:
    """Filter to active inventory, dropping rows where ``is_active`` is null, zero or negative."""
    return inventory.filter("is_active > 0")


def with_defaults(inventory: DataFrame) -> DataFrame:
    """Project inventory to ``item``, ``location`` and ``quantity``, filling nulls with ``''`` and 0."""
    return inventory.select(
        null_to_empty("name").alias("item"),
        null_to_empty("location_id").alias("location"),
        null_to_zero("quantity_available").alias("quantity"),
    )


def active_inventory(inventory: DataFrame) -> DataFrame:
    """Return active inventory with nulls filled, without aggregating or deduplicating."""
    return with_defaults(active_rows(inventory))


def named_products(products: DataFrame, key_func: KeyFunction = fold) -> DataFrame:
    """Drop products with a null name and add a join ``key`` derived from the name."""
    return products.filter("name is not null").withColumn(
        "key", key_func(null_to_empty("name"))
    )


def current_products(
    products: DataFrame, rules: Rules, key_func: KeyFunction = fold
) -> DataFrame:
    """Return :func:`named_products` excluding legacy kits, which assembled kits have superseded."""
    return named_products(products, key_func).filter(
        ~parts.is_legacy(fold(null_to_empty("name")), rules)
    )


def item_totals(active_stock: DataFrame) -> DataFrame:
    """Aggregate active stock by ``key``, taking the minimum ``item`` spelling and the total ``quantity``."""
    return active_stock.groupBy(fold("item").alias("key")).agg(
        F.min("item").alias("item"), F.sum("quantity").alias("quantity")
    )


def stock_levels(
    products: DataFrame, active_stock: DataFrame, rules: Rules
) -> DataFrame:
    """Left join current products to their stock rows. Unmatched products get a null item and quantity 0."""
    stock = (
        item_totals(active_stock)
        if rules.sum_locations
        else active_stock.withColumn("key", fold("item"))
    )
    return left_join_many(current_products(products, rules), stock).select(
        "name",
        "item",
        null_to_zero("quantity").alias("quantity"),
        "cost",
        parts.common_part("name", rules).alias("common_part"),
    )


def assembled_listings(listings: DataFrame, rules: Rules) -> DataFrame:
    """Filter listings to the product lines that are sold assembled."""
    return listings.filter(parts.is_assembled_line("product_line", rules))


def kit_mentions(assembled: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot listing slots to ``sku`` and ``part`` rows, keeping those that reference a kit."""
    return stack_columns(assembled, SLOTS, "part", keep=["sku"]).filter(
        parts.is_kit(fold("part"), rules)
    )


def kit_variants(
    assembled: DataFrame, rules: Rules, key_func: KeyFunction = fold
) -> DataFrame:
    """Return the distinct kits referenced by assembled listings, each with its base part."""
    kits = distinct_spellings(kit_mentions(assembled, rules), "part", key_func)
    return kits.select("part", parts.base_part("part", rules).alias("base_part"))


def role_keys(base_key: Column, key_func: KeyFunction = fold) -> dict[str, Column]:
    """Map each kit component's stock column to the join key used to look it up."""
    return {
        "base_quantity": base_key,
        **{f"{role}_stock": key_func(role) for role in ROLES},
    }


def kits_with_recipes(variants: DataFrame, recipes: DataFrame) -> DataFrame:
    """Left join kits to recipes on the base part. Unmatched kits get cost 0 and null mounts."""
    recipes_by_base = recipes.select(
        fold("base_part").alias("key"), "assembled_cost", *RECIPE_PARTS
    )
    kits = left_join_many(variants, recipes_by_base, fold("base_part"))
    return kits.withColumn("assembled_cost", null_to_zero("assembled_cost"))


def kit_components(
    variants: DataFrame, recipes: DataFrame, stock: DataFrame, rules: Rules
) -> DataFrame:
    """Join each kit to its recipe, its cost and the stock of its base, three mounts and two backups."""
    stock_by_name = stock.select(fold("name").alias("key"), "quantity")
    join_keys = role_keys(fold("base_part"))
    return join_roles(
        kits_with_recipes(variants, recipes),
        stock_by_name,
        "quantity",
        join_keys,
        default=0.0,
    ).select(
        "part",
        "base_part",
        "assembled_cost",
        "base_quantity",
        parts.common_part("part", rules).alias("common_part"),
        *RECIPE_PARTS,
        *STOCK_COLUMNS,
    )


def kit_buildable(components: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``buildable`` quantity. Stock is not allocated: kits that share a part each count its full stock."""
    return components.withColumn(
        "buildable", apply_hold(fold("part"), kit_capacity(rules), rules)
    )


def stacked_inventory(stock: DataFrame, buildable: DataFrame) -> DataFrame:
    """Union on-hand stock with buildable kits, parsing string costs as numbers."""
    kits = buildable.select("part", "buildable", "assembled_cost", "common_part")
    return union_conformed([stock.select(*STACKED_SCHEMA), kits], STACKED_SCHEMA)


def sellable_inventory(stacked: DataFrame, rules: Rules) -> DataFrame:
    """Withhold restricted bases and cap their variants. Names are trimmed only after these rules are applied."""
    quantity = sellable_quantity(F.col("_key"), F.col("quantity"), rules)
    keyed = stacked.withColumn("_key", fold("name"))
    return keyed.withColumns({"name": F.trim("name"), "quantity": quantity}).drop(
        "_key"
    )


def single_unit_listings(
    listings: DataFrame, rules: Rules, key_func: KeyFunction = fold
) -> DataFrame:
    """Filter to listings for one unit of one part, adding the part's join ``key`` and a ``sku_key``."""
    return listings.filter(parts.is_single_unit("listing_code", rules)).withColumns(
        {
            "key": key_func(parts.extract_listed_part("listing_code", rules)),
            "sku_key": key_func("sku"),
        }
    )


def best_offers(sellable: DataFrame, key_func: KeyFunction = fold) -> DataFrame:
    """Deduplicate sellable stock by ``key``, keeping the highest ``quantity`` and its ``name``."""
    keyed = sellable.select(
        key_func(null_to_empty("name")).alias("key"), "name", "quantity"
    )
    return first_per_key(keyed, ["key"], [F.negate("quantity"), "name"])


def listing_offers(
    listings: DataFrame, sellable: DataFrame, rules: Rules, key_func: KeyFunction = fold
) -> DataFrame:
    """Join each single-unit listing to its part's best offer, defaulting to ``''`` and 0 when unmatched."""
    return lookup(
        single_unit_listings(listings, rules, key_func), best_offers(sellable, key_func)
    ).select(
        "sku_key",
        "sku",
        "listing_code",
        null_to_empty("name").alias("name"),
        null_to_zero("quantity").alias("quantity"),
    )


def offer_order() -> list[Column | str]:
    """Return the sort keys for a SKU's offers: quantity descending, then deterministic string tie-breakers."""
    return [F.negate("quantity"), "name", "listing_code", "sku"]


def sku_inventory(
    listings: DataFrame, sellable: DataFrame, rules: Rules, key_func: KeyFunction = fold
) -> DataFrame:
    """Deduplicate single-unit listings by SKU, keeping the listing with the best offer."""
    offers = listing_offers(listings, sellable, rules, key_func)
    return first_per_key(offers, ["sku_key"], offer_order()).drop("sku_key")


def channel_feed(skus: DataFrame, rules: Rules) -> DataFrame:
    """Project the output of :func:`sku_inventory` to the channel's feed schema."""
    escrow = F.lit(rules.escrow_quantity).alias("escrow_quantity")
    return skus.select("sku", F.col("name").alias("part_number"), "quantity", escrow)


TableResolver = Callable[[str], DataFrame]

# Maps each stage to a function that builds it from the inputs and upstream stages.
STAGES: dict[str, Callable[[TableResolver, Rules], DataFrame]] = {
    "active_inventory": lambda resolve, rules: active_inventory(resolve("inventory")),
    "stock_levels": lambda resolve, rules: stock_levels(
        resolve("products"), resolve("active_inventory"), rules
    ),
    "assembled_listings": lambda resolve, rules: assembled_listings(
        resolve("listings"), rules
    ),
    "kit_variants": lambda resolve, rules: kit_variants(
        resolve("assembled_listings"), rules
    ),
    "kit_components": lambda resolve, rules: kit_components(
        resolve("kit_variants"), resolve("recipes"), resolve("stock_levels"), rules
    ),
    "kit_buildable": lambda resolve, rules: kit_buildable(
        resolve("kit_components"), rules
    ),
    "stacked_inventory": lambda resolve, rules: stacked_inventory(
        resolve("stock_levels"), resolve("kit_buildable")
    ),
    "sellable_inventory": lambda resolve, rules: sellable_inventory(
        resolve("stacked_inventory"), rules
    ),
    "sku_inventory": lambda resolve, rules: sku_inventory(
        resolve("listings"), resolve("sellable_inventory"), rules
    ),
    "channel_feed": lambda resolve, rules: channel_feed(
        resolve("sku_inventory"), rules
    ),
}


def build_stage(stage: str, resolve: TableResolver, rules: Rules) -> DataFrame:
    """Build one stage, using ``resolve`` to look up inputs and upstream stages by name."""
    rules.require_folded_keys()
    return apply_legacy_types(STAGES[stage](resolve, rules), stage, rules)


def build_with_dependencies(
    stage: str, inputs: Inputs, rules: Rules, **resolved: DataFrame
) -> DataFrame:
    """Build a stage and its dependencies, reusing any inputs or upstream stages passed as keyword arguments."""

    def resolve(name: str) -> DataFrame:
        if name not in resolved:
            if name not in STAGES:
                return inputs[name]
            df = build_stage(name, resolve, rules)
            # Materialize stock levels because downstream stages read them several times.
            resolved[name] = materialize(df) if name == "stock_levels" else df
        return resolved[name]

    return build_stage(stage, resolve, rules)


def apply_legacy_types(df: DataFrame, stage: str, rules: Rules) -> DataFrame:
    """Cast to the stage's legacy column types if ``rules.declared_widths`` is enabled."""
    return conform(df, DECLARED_TYPES.get(stage, {})) if rules.declared_widths else df


def conformed_stock_levels(stock: DataFrame) -> DataFrame:
    """Cast stock levels to the legacy column types with a numeric cost, flagging lossy conversions."""
    return conform_with_flags(
        conform_with_flags(stock, DECLARED_TYPES["stock_levels"]), {"cost": "float"}
    )
