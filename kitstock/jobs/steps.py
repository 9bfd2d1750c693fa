"""Jobs that run each transformation within a stage in isolation over a full table.

A stage applies several rules at once. Use these jobs to inspect a single rule when debugging an offer or
before changing the rule. They call the same functions as the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.functions import parts, quantities
from kitstock.functions.text import fold
from kitstock.operators.conform import union_conformed
from kitstock.operators.grouping import distinct_spellings, first_per_key, stack_columns
from kitstock.operators.joins import left_join_many
from kitstock.plans import stages
from kitstock.plans.availability import Availability
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.schemas import BACKUP_BY_MOUNT, MOUNTS, ROLES, SLOTS
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.store import Store


def table_scan(
    spark: SparkSession, source: Source, table: str = "inventory"
) -> DataFrame:
    """Read an input table as every job does, validating its columns and casting them to their declared types."""
    return Inputs(spark, source)[table]


def table_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    stage: str = "stock_levels",
) -> DataFrame:
    """Rebuild the given stage and overwrite its table."""
    return Store(spark, output).replace(
        stage, stages.build_with_dependencies(stage, Inputs(spark, source), rules)
    )


def schema_clone(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "inventory",
    condition: str = "is_active > 0",
) -> DataFrame:
    """Write the input rows matching a SQL condition to ``<table>_subset``, preserving the schema."""
    return Store(spark, output).replace(
        f"{table}_subset", Inputs(spark, source)[table].filter(condition)
    )


def positive_flag_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock rows with a positive ``is_active`` flag, leaving their values unchanged."""
    return stages.active_rows(Inputs(spark, source)["inventory"])


def null_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Fill nulls with defaults in all stock rows, including inactive ones."""
    return stages.with_defaults(Inputs(spark, source)["inventory"])


def fold_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product name with its normalized join key."""
    return Inputs(spark, source)["products"].select(
        "name", fold("name").alias("name_key")
    )


def common_part_number(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each product name with its common part number."""
    return Inputs(spark, source)["products"].select(
        "name", parts.common_part("name", rules).alias("common_part")
    )


def legacy_part_filter(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter unnamed products and legacy kits out of the catalog."""
    return stages.current_products(Inputs(spark, source)["products"], rules).drop("key")


def distinct_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the parts in listing slots by normalized key, keeping the spelling that sorts first."""
    return distinct_spellings(
        stack_columns(Inputs(spark, source)["listings"], SLOTS, "part"), "part"
    ).drop("key")


def one_row_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active stock row with the highest quantity per item, which is the row the feed uses."""
    active_df = stages.active_inventory(Inputs(spark, source)["inventory"]).withColumn(
        "key", fold("item")
    )
    return first_per_key(
        active_df, ["key"], [F.negate("quantity"), "item", "location"]
    ).drop("key")


def left_join_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Left join products to their active stock rows and locations; unmatched products get nulls."""
    inputs = Inputs(spark, source)
    active_df = stages.active_inventory(inputs["inventory"]).withColumn(
        "key", fold("item")
    )
    return left_join_many(inputs["products"].select("name"), active_df, fold("name"))


def extend_columns(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each listing is sold assembled, is a single unit and has a well-formed code."""
    flag_columns = {
        "is_assembled": parts.is_assembled_line("product_line", rules),
        "is_single_unit": parts.is_single_unit("listing_code", rules),
        "is_well_formed": parts.is_well_formed("listing_code"),
    }
    return (
        Inputs(spark, source)["listings"]
        .withColumns(flag_columns)
        .fillna(False, list(flag_columns))
    )


def all_keywords_filter(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the SKU and product line of listings whose product line matches all the assembly keywords."""
    return stages.assembled_listings(Inputs(spark, source)["listings"], rules).select(
        "sku", "product_line"
    )


def single_unit_filter(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the SKU and code of the single-unit listings eligible for the feed."""
    return stages.single_unit_listings(Inputs(spark, source)["listings"], rules).select(
        "sku", "listing_code"
    )


def unpivot_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot listings into one (SKU, part) row per non-empty slot."""
    return stack_columns(Inputs(spark, source)["listings"], SLOTS, "part", keep=["sku"])


def any_token_filter(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the listing slots that match any kit family token, across all product lines."""
    return stages.kit_mentions(Inputs(spark, source)["listings"], rules)


def base_part_number(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each slot that references a kit, with the kit's base part number."""
    return any_token_filter(spark, source, rules).withColumn(
        "base_part", parts.base_part("part", rules)
    )


def left_join_lookup(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join kits to recipes on base part; unmatched kits get a cost of 0 and null mounts."""
    inputs = Inputs(spark, source)
    return stages.kits_with_recipes(
        stages.build_with_dependencies("kit_variants", inputs, rules), inputs["recipes"]
    )


def left_join_multi_role(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct recipe with the maximum stock of its base part, three mounts and two backups."""
    return (
        Availability.of(Inputs(spark, source), rules)
        .stocked_options.filter("has_recipe")
        .drop("has_recipe")
    )


def component_capacity(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how many whole kits each mount and backup supports on its own, per distinct recipe."""
    unused_capacity = {
        role: rules.unused_slot_capacity if role in MOUNTS else 0.0 for role in ROLES
    }
    capacities = [
        quantities.part_capacity(role, unused_capacity[role]).alias(f"{role}_capacity")
        for role in ROLES
    ]
    return left_join_multi_role(spark, source, rules).select(
        "base_key", *ROLES, *capacities
    )


def substitute_capacity(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each recipe slot that has a backup part, compute its kit capacity with and without the backup."""
    slots = [
        F.struct(
            F.col(mount).alias("mount"),
            F.col(backup).alias("backup"),
            quantities.slot_capacity(mount, rules, backups=False).alias(
                "mount_capacity"
            ),
            quantities.slot_capacity(mount, rules).alias("slot_capacity"),
        )
        for mount, backup in BACKUP_BY_MOUNT.items()
    ]
    recipes_df = left_join_multi_role(spark, source, rules)
    return recipes_df.select("base_key", F.inline(F.array(*slots))).filter(
        "backup != ''"
    )


def bottleneck_quantity(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct recipe with its base stock, its three slot capacities and the minimum of the four."""
    slots = [
        quantities.slot_capacity(mount, rules).alias(f"slot_{i}")
        for i, mount in enumerate(MOUNTS, start=1)
    ]
    capacity = quantities.kit_capacity(rules).alias("capacity")
    return left_join_multi_role(spark, source, rules).select(
        "base_key", "base_quantity", *slots, capacity
    )


def hold_parts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each kit's component capacity and its buildable quantity after applying holds."""
    return Availability.of(Inputs(spark, source), rules).kits.select(
        "part", "capacity", "buildable"
    )


def destock_base_parts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each current product's maximum stock and its offered quantity after withholding restricted bases."""
    offered = quantities.apply_withholding(
        F.col("key"), F.col("quantity"), rules
    ).alias("offered")
    return Availability.of(Inputs(spark, source), rules).stock.select(
        "name", "quantity", offered
    )


def cap_variants(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each kit's buildable quantity and its offered quantity after applying the variant cap."""
    offered = quantities.apply_cap(F.col("key"), F.col("buildable"), rules).alias(
        "offered"
    )
    return Availability.of(Inputs(spark, source), rules).kits.select(
        "part", "buildable", offered
    )


def union_coerce(spark: SparkSession, source: Source) -> DataFrame:
    """Union free-text product costs with numeric recipe costs, coercing to double as ``stacked_inventory`` does."""
    inputs = Inputs(spark, source)
    cost_dfs = [
        inputs["products"].select("name", "cost"),
        inputs["recipes"].select("base_part", "assembled_cost"),
    ]
    return union_conformed(cost_dfs, {"name": "string", "cost": "double"})


def left_join_computed_key(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each single-unit listing to the best offer for its code, before deduplication by SKU."""
    availability = Availability.of(Inputs(spark, source), rules)
    return stages.listing_offers(
        availability.listings, availability.sellable, rules
    ).drop("sku_key")


def rename_with_constant(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the unpublished feed: selected offers with the channel's column names and a constant escrow quantity."""
    return Availability.of(Inputs(spark, source), rules).feed
