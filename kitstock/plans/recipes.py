"""Recipe (bill of materials) analysis: multi-level mount requirements and substitute parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.text import fold, is_named, null_to_empty
from kitstock.operators.graphs import (
    connected_components,
    nearest_goals,
    reachable_pairs,
)
from kitstock.operators.grouping import distinct_spellings, stack_columns
from kitstock.operators.joins import (
    distinct_keys,
    anti_join,
    join_on,
    semi_join,
    lookup,
)
from kitstock.operators.lineage import materialize
from kitstock.plans.stages import item_totals
from kitstock.schemas import BACKUP_BY_MOUNT, MOUNTS


def mount_needs(recipes: DataFrame) -> DataFrame:
    """Return the required quantity (``need``) for each ``base_key`` and mount ``key``.

    Quantities for the same mount are summed within a recipe, then the maximum is taken across recipes.
    """
    mount_keys = {
        f"{mount}_key": F.when(
            is_named(mount) & (F.col(f"{mount}_need") > 0), fold(mount)
        )
        for mount in MOUNTS
    }
    total_need_sql = " + ".join(
        f"if({mount}_key = key, {mount}_need, 0)" for mount in MOUNTS
    )
    return (
        recipes.filter("base_part != ''")
        .withColumns({"base_key": fold(null_to_empty("base_part")), **mount_keys})
        .withColumn("key", F.explode(F.array(*mount_keys)))
        .filter("key is not null")
        .groupBy("base_key", "key")
        .agg(F.expr(f"max({total_need_sql}) as need"))
    )


def kit_requirements(bases: DataFrame, recipes: DataFrame) -> DataFrame:
    """Join ``bases`` (unique on ``base_key``) to its :func:`mount_needs` plus one unit of the base itself."""
    base_needs = bases.selectExpr("base_key", "base_key as key", "1d as need")
    needs = (
        base_needs.union(mount_needs(recipes))
        .groupBy("base_key", "key")
        .agg(F.sum("need").alias("need"))
    )
    return join_on(needs, bases, "base_key")


def spellings(df: DataFrame, columns: Sequence[str], output_column: str) -> DataFrame:
    """Return each ``key`` in ``columns`` with its lexicographically smallest spelling as ``output_column``."""
    return distinct_spellings(stack_columns(df, columns, output_column), output_column)


def explode_recipes(recipes: DataFrame) -> DataFrame:
    """Explode each base into its direct and transitive components, with the units required of each."""
    pairs = reachable_pairs(mount_needs(recipes).toDF("source", "target", "weight"))
    names = spellings(recipes, ["base_part", *MOUNTS], "name")
    with_base = lookup(pairs, names.withColumnRenamed("name", "base_part"), "source")
    with_component = lookup(
        with_base, names.withColumnRenamed("name", "component"), "target"
    )
    return with_component.selectExpr(
        "base_part", "component", "depth", "circular", "weight as units"
    )


def substitute_links(recipes: DataFrame) -> DataFrame:
    """Return one edge per recipe slot with a usable backup, from ``mount`` (``source``) to ``backup`` (``target``)."""
    slots = [
        F.expr(f"struct({mount} as mount, {backup} as backup, {backup}_need as need)")
        for mount, backup in BACKUP_BY_MOUNT.items()
    ]
    return (
        recipes.select(F.inline(F.array(*slots)))
        .filter("mount != '' and backup != '' and need > 0")
        .select(
            "mount",
            "backup",
            fold("mount").alias("source"),
            fold("backup").alias("target"),
        )
        .filter("source != target")
    )


def substitute_groups(recipes: DataFrame, active_stock: DataFrame) -> DataFrame:
    """Assign each part that has or is a backup to its connected component in the substitution graph."""
    edges = substitute_links(recipes)
    nodes = connected_components(edges).withColumnRenamed("node", "key")
    named_nodes = lookup(nodes, spellings(edges, ["mount", "backup"], "part"))
    members = materialize(lookup(named_nodes, item_totals(active_stock).drop("item")))
    groups = members.groupBy(F.col("component").alias("key")).agg(
        F.min("part").alias("group_part"),
        F.count("*").alias("group_size"),
        null_to_zero(F.sum("quantity")).alias("group_units"),
    )
    return lookup(members, groups, "component").select(
        "part", "group_part", "group_size", "group_units"
    )


def nearest_stocked_substitutes(recipes: DataFrame, part_stock: DataFrame) -> DataFrame:
    """For each mount with a backup and less than one unit, find the nearest substitute with at least one unit."""
    edges = substitute_links(recipes)
    parts = materialize(
        lookup(spellings(edges, ["mount", "backup"], "part"), part_stock)
    )
    in_stock = parts.filter("quantity >= 1").selectExpr(
        "key", "struct(-quantity as shortfall, part) as goal"
    )
    shortage_edges = anti_join(edges.select("source", "target"), in_stock, "source")
    nearest = nearest_goals(shortage_edges, in_stock).withColumnRenamed("source", "key")
    return lookup(
        semi_join(parts, distinct_keys(shortage_edges, "source")), nearest
    ).selectExpr(
        "part as mount",
        "goal.part as substitute",
        "int(hops) as hops",
        "-goal.shortfall as substitute_stock",
    )
