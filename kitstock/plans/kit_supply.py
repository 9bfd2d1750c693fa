"""Kit supply analysis: bottlenecks, purchase requirements and overcommitment of shared parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero, round_down
from kitstock.functions.parts import base_part
from kitstock.functions.quantities import (
    apply_hold,
    is_on_hold,
    kit_capacity,
    slot_capacity,
)
from kitstock.functions.text import fold
from kitstock.operators.allocation import allocate
from kitstock.operators.grouping import distinct_spellings, stack_columns
from kitstock.operators.joins import (
    distinct_keys,
    anti_join,
    join_on,
    semi_join,
    lookup,
)
from kitstock.operators.lineage import materialize
from kitstock.operators.ordered import OrderedGroups
from kitstock.plans.availability import Availability, aggregate_over_recipes
from kitstock.plans.recipes import kit_requirements, mount_needs, spellings
from kitstock.plans.stages import item_totals, kit_mentions
from kitstock.schemas import MOUNTS

LIMITING_FACTORS = ("base", "slot_1", "slot_2", "slot_3")


def bottlenecks(availability: Availability) -> DataFrame:
    """Return each kit's limiting factor under its best recipe and its buildable quantity without backups."""
    rules = availability.rules
    limits = F.array(
        "base_quantity", *[slot_capacity(mount, rules) for mount in MOUNTS]
    )
    options = availability.stocked_options.withColumns(
        {"limits": limits, "unaided": kit_capacity(rules, backups=False)}
    )
    # Pick the recipe with the highest capacity, breaking ties by the earliest limiting factor.
    recipe_rank = F.expr(
        "struct(array_min(limits) as capacity, -array_position(limits, array_min(limits)) as place)"
    )
    by_base = options.groupBy("base_key").agg(
        aggregate_over_recipes(F.max, recipe_rank).alias("best"),
        aggregate_over_recipes(F.max, F.col("unaided")).alias("unaided"),
    )
    key = F.col("key")
    limiting_factor = F.element_at(
        F.lit(list(LIMITING_FACTORS)), F.expr("int(-best.place)")
    )
    return availability.kits_with(by_base).select(
        "part",
        apply_hold(key, F.col("best.capacity"), rules).alias("buildable"),
        F.when(is_on_hold(key, rules), "hold")
        .otherwise(limiting_factor)
        .alias("limited_by"),
        apply_hold(key, F.col("unaided"), rules).alias("without_backups"),
    )


def kits_without_recipe(availability: Availability) -> DataFrame:
    """Return kits whose base has no recipe, with their buildable quantity and distinct SKU count."""
    recipe_keys = distinct_keys(availability.recipes, fold("base_part"))
    sku_counts = (
        kit_mentions(availability.assembled, availability.rules)
        .groupBy(fold("part").alias("key"))
        .agg(F.count_distinct(fold("sku")).alias("skus"))
    )
    kits = lookup(anti_join(availability.kits, recipe_keys, "base_key"), sku_counts)
    return kits.select(
        "part", "base_part", "buildable", null_to_zero("skus").alias("skus")
    )


def blocking_mounts(availability: Availability) -> DataFrame:
    """For each ``base_key`` with stock and kits, return every mount ``key`` whose slot cannot supply one kit."""
    slots = [
        F.struct(
            F.col(mount).alias("mount"),
            F.col(f"{mount}_stock").alias("stock"),
            (
                (F.col(f"{mount}_need") > 0)
                & (slot_capacity(mount, availability.rules) < 1)
            ).alias("blocks"),
        )
        for mount in MOUNTS
    ]
    blocked = (
        availability.stocked_options.filter("has_recipe and base_quantity >= 1")
        .select("base_key", F.inline(F.array(*slots)))
        .filter("blocks and mount != ''")
        .groupBy("base_key", fold("mount").alias("key"))
        .agg(F.min("mount").alias("mount"), F.max("stock").alias("stock"))
    )
    return join_on(
        blocked,
        availability.variants.groupBy("base_key").agg(F.count("*").alias("kits")),
        "base_key",
    )


def shortage_impact(availability: Availability) -> DataFrame:
    """Return mounts that prevent building any kit from an in-stock base, with affected kit and SKU counts.

    Most SKUs reference kits of a single base and cannot be double-counted, so they are pre-aggregated per
    base before the join to mounts. Only SKUs shared by several blocked bases are joined individually.
    """
    rules = availability.rules
    blocked = materialize(blocking_mounts(availability))
    base_skus = kit_mentions(
        availability.assembled.filter("sku is not null"), rules
    ).select(
        fold(base_part("part", rules)).alias("base_key"), fold("sku").alias("sku_key")
    )
    affected_skus = semi_join(
        base_skus, distinct_keys(blocked, "base_key"), "base_key"
    ).distinct()
    by_base = (
        join_on(
            affected_skus,
            affected_skus.groupBy("sku_key").agg(F.count("*").alias("bases")),
            "sku_key",
        )
        .groupBy("base_key", F.expr("if(bases > 1, sku_key, null) as shared_sku"))
        .agg(F.count("*").alias("skus"))
    )
    sku_counts = (
        join_on(by_base, blocked, "base_key")
        .groupBy("key")
        .agg(
            F.expr(
                "sum(if(shared_sku is null, skus, 0)) + count(distinct shared_sku) as skus"
            )
        )
    )
    mounts = blocked.groupBy("key").agg(
        F.min("mount").alias("mount"),
        F.max("stock").alias("stock"),
        F.count("*").alias("bases"),
        F.sum("kits").alias("kits"),
    )
    return lookup(mounts, sku_counts).fillna({"skus": 0}).drop("key")


def purchase_needs(availability: Availability) -> DataFrame:
    """Compare the mounts required to assemble all base stock of listed kits with the mounts on hand."""
    recipes = availability.recipes
    stock_totals = item_totals(availability.active).drop("item")
    needs = semi_join(
        mount_needs(recipes),
        distinct_keys(availability.variants, "base_key"),
        "base_key",
    )
    whole_bases = F.greatest(round_down(F.col("quantity")), F.lit(0.0))
    required = (
        lookup(needs, stock_totals, "base_key")
        .groupBy("key")
        .agg(
            F.count("*").alias("bases"),
            F.sum(F.col("need") * whole_bases).alias("required"),
        )
    )
    mounts = lookup(lookup(required, stock_totals), spellings(recipes, MOUNTS, "mount"))
    return mounts.withColumn("on_hand", null_to_zero("quantity")).selectExpr(
        "mount",
        "bases",
        "required",
        "on_hand",
        "greatest(required - on_hand, 0d) as to_buy",
    )


def overcommitment(availability: Availability) -> DataFrame:
    """Return bases and mounts whose total demand across all buildable kits exceeds their stock."""
    recipes = availability.recipes
    bases = materialize(
        availability.kits.filter("base_part != ''")
        .groupBy("base_key")
        .agg(
            F.min("base_part").alias("part"),
            F.expr("count_if(buildable > 0) as kits"),
            F.expr("sum(greatest(buildable, 0d)) as units"),
        )
    )
    demand = (
        kit_requirements(bases.filter("kits > 0"), recipes)
        .groupBy("key")
        .agg(F.sum("kits").alias("kits"), F.expr("sum(units * need) as claimed"))
    )
    demand_with_stock = lookup(demand, availability.part_stock).withColumn(
        "stock", null_to_zero("quantity")
    )
    names = distinct_spellings(
        stack_columns(recipes, MOUNTS, "part").union(bases.select("part")), "part"
    )
    return lookup(demand_with_stock.filter("claimed > stock"), names).selectExpr(
        "part", "kits", "claimed", "stock", "claimed - stock as excess"
    )


def allocate_stock(availability: Availability) -> DataFrame:
    """Allocate a quantity to each kit so that all can be built at once and no quantity can be increased.

    Kits with the same base use the same parts, so stock is first allocated to bases. Each base's units are
    then distributed evenly across its buildable kits, to keep as many listings as possible in stock.
    """
    upper_limit = F.greatest(F.floor("buildable"), F.lit(0)).alias("upper_limit")
    kits = materialize(
        availability.kits.filter("base_part != ''").select(
            "part", "base_key", upper_limit
        )
    )
    bases = (
        kits.filter("upper_limit > 0")
        .groupBy("base_key")
        .agg(F.sum("upper_limit").alias("wanted"), F.count("*").alias("open_kits"))
    )
    claims = lookup(
        kit_requirements(bases, availability.recipes), availability.part_stock
    ).selectExpr(
        "base_key as claimant",
        "key as resource",
        "need",
        "greatest(quantity, 0d) as supply",
        "wanted",
    )
    base_allocations = join_on(
        allocate(claims), bases, "claimant", "base_key"
    ).selectExpr(
        "claimant as key",
        "allocated div open_kits as each",
        "allocated % open_kits as spare",
    )
    ranked_kits = OrderedGroups.of(kits, ["base_key"], ["part"]).with_running_sum(
        turn=F.expr("int(upper_limit > 0)")
    )
    return lookup(ranked_kits.rows, base_allocations, "base_key").selectExpr(
        "part",
        "upper_limit",
        "coalesce(if(upper_limit > 0, each + int(turn <= spare), 0), 0) as allocated",
    )
