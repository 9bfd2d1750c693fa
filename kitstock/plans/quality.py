"""Data quality checks for input issues that distort the feed without failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import is_number, null_to_zero
from kitstock.functions.parts import common_part, is_legacy, is_well_formed, term_keys
from kitstock.functions.text import fold, is_named, null_to_empty
from kitstock.operators.grouping import stack_columns
from kitstock.operators.joins import distinct_keys, lookup
from kitstock.plans.stages import current_products, named_products
from kitstock.rules import Rules
from kitstock.schemas import BACKUP_BY_MOUNT, BACKUPS, MOUNTS, ROLES, SLOTS

# Maximum product name and SKU lengths that downstream systems store without truncation.
MAX_NAME_LENGTH = 75
MAX_SKU_LENGTH = 60

# Absolute tolerance when comparing counted and live stock totals.
COUNT_TOLERANCE = 0.000001


def input_checks() -> dict[str, dict[str, Column]]:
    """Return each table's validation rules as a mapping of rule name to failure condition."""
    name_checks = {"missing_name": _is_blank("name"), "padded_name": _is_padded("name")}
    return {
        "inventory": {
            **name_checks,
            "null_quantity": F.isnull("quantity_available"),
            "negative_quantity": F.col("quantity_available") < 0,
            "null_flag": F.isnull("is_active"),
        },
        "products": {
            **name_checks,
            "long_name": F.length("name") > MAX_NAME_LENGTH,
            "bad_cost": ~is_number(null_to_empty("cost")),
        },
        "listings": {
            "missing_sku": _is_blank("sku"),
            "long_sku": F.length("sku") > MAX_SKU_LENGTH,
            "missing_code": _is_blank("listing_code"),
            "padded_code": _is_padded("listing_code"),
        },
    }


def failing_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return each row that fails validation once, with the failed rule names in ``broken_rules``."""
    broken_rules = F.array_remove(
        F.array(
            *[
                F.when(condition, rule).otherwise("")
                for rule, condition in checks.items()
            ]
        ),
        "",
    )
    return df.withColumn("broken_rules", broken_rules).filter("size(broken_rules) > 0")


def failure_counts(
    failures: DataFrame, rule_names: list[str], table: str, total_rows: int
) -> DataFrame:
    """Count the :func:`failing_rows` for each rule, including rules with no failures."""
    counts = failures.agg(
        *[
            F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
            for rule in rule_names
        ]
    )
    return counts.unpivot([], rule_names, "rule", "failed_rows").select(
        F.lit(table).alias("table_name"),
        "*",
        F.lit(total_rows).cast("bigint").alias("total_rows"),
    )


def recipe_issues(recipes: DataFrame, products: DataFrame, rules: Rules) -> DataFrame:
    """Validate recipes and return one row per distinct ``base_part``, invalid ``field`` and ``issue``."""
    mount_by_backup = {backup: mount for mount, backup in BACKUP_BY_MOUNT.items()}
    fields = [("base_part", "double(null)", "string(null)")]
    fields += [
        (role, f"{role}_need", mount_by_backup.get(role, "string(null)"))
        for role in ROLES
    ]
    field_structs = [
        F.expr(
            f"struct('{field}' as field, {field} as part, {need} as need, {mount} as mount)"
        )
        for field, need, mount in fields
    ]
    product_keys = distinct_keys(current_products(products, rules), "key").withColumn(
        "is_product", F.lit(True)
    )
    duplicates = (
        recipes.groupBy(fold("base_part").alias("key"))
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    unpivoted = lookup(recipes, duplicates, fold("base_part")).select(
        "base_part", "copies", F.inline(F.array(*field_structs))
    )

    has_part = is_named("part")
    is_base = F.col("field") == "base_part"
    is_required = null_to_zero("need") > 0
    checks = {
        "unknown_part": has_part & F.isnull("is_product"),
        "missing_base": is_base & ~has_part,
        "repeated_base": is_base & has_part & F.isnotnull("copies"),
        "need_without_part": ~has_part & is_required,
        "part_without_need": ~is_base & has_part & ~is_required,
        "backup_is_mount": has_part & (fold("part") == fold("mount")),
    }
    issues = F.explode(
        F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    ).alias("issue")
    check_results = lookup(unpivoted, product_keys, fold("part")).select(
        "base_part", "field", issues
    )
    return check_results.filter("issue is not null").distinct()


def slot_mismatches(listings: DataFrame) -> DataFrame:
    """Return listings whose code is malformed or does not match the parts in their slots. Needs no shuffle."""
    slots = F.array(*[F.when(F.col(slot) != "", fold(slot)) for slot in SLOTS])
    listing_parts = listings.select(
        "sku",
        "listing_code",
        F.when(is_well_formed("listing_code"), term_keys("listing_code")).alias(
            "in_code"
        ),
        F.array_except(slots, F.expr("array(string(null))")).alias("in_slots"),
    )
    # The generator blocks predicate pushdown, which would duplicate the parsing expressions in the filter below.
    parsed = listing_parts.selectExpr(
        "sku", "listing_code", "inline(array(struct(in_code, in_slots)))"
    )
    return parsed.selectExpr(
        "sku",
        "listing_code",
        "if(in_code is null, 'malformed_code', 'mismatch') as issue",
        "array_size(array_except(in_code, in_slots)) as only_in_code",
        "array_size(array_except(in_slots, in_code)) as only_in_slots",
    ).filter("issue = 'malformed_code' or only_in_code + only_in_slots > 0")


def spelling_groups(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return names that have multiple spellings, with the variants and their row counts per table."""
    occurrences = products.selectExpr(
        "name", "1 as product_rows", "0 as inventory_rows"
    ).union(inventory.selectExpr("name", "0", "1"))
    totals = [
        F.sum(column).alias(column) for column in ("product_rows", "inventory_rows")
    ]
    by_spelling = occurrences.filter("name is not null").groupBy("name").agg(*totals)
    groups = by_spelling.groupBy(fold("name")).agg(
        F.sort_array(F.collect_list("name")).alias("spellings"), *totals
    )
    return groups.filter("size(spellings) > 1").selectExpr(
        "spellings[0] as name", "spellings", "product_rows", "inventory_rows"
    )


def common_part_collisions(products: DataFrame, rules: Rules) -> DataFrame:
    """Return common part numbers that multiple distinct product names map to."""
    names = products.select("name").filter("name is not null").distinct()
    groups = (
        names.withColumn("common_part", common_part("name", rules))
        .groupBy(fold("common_part").alias("key"))
        .agg(
            F.min("common_part").alias("common_part"),
            F.size(F.collect_set(fold("name"))).cast("bigint").alias("name_count"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
    )
    return groups.filter("name_count > 1").drop("key")


def where_used(listings: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return each part referenced by a listing or recipe, with the number of SKUs and bases that depend on it."""

    def extract_references(
        df: DataFrame, columns: tuple[str, ...], parent_column: str, kind: str
    ) -> DataFrame:
        return stack_columns(df, columns, "part", keep=[parent_column]).select(
            fold("part").alias("key"),
            F.lit(kind).alias("kind"),
            fold(parent_column).alias("user_key"),
            "part",
        )

    kinds = ("skus", "mount_of", "backup_of")
    by_parent = (
        extract_references(listings, SLOTS, "sku", "skus")
        .union(extract_references(recipes, MOUNTS, "base_part", "mount_of"))
        .union(extract_references(recipes, BACKUPS, "base_part", "backup_of"))
        .groupBy("key", "kind", "user_key")
        .agg(F.min("part").alias("part"), F.count("*").alias("mentions"))
    )
    by_part = by_parent.groupBy("key").agg(
        F.min("part").alias("part"),
        F.expr("sum(if(kind = 'skus', mentions, 0)) as listing_slots"),
        *[
            F.expr(f"count_if(kind = '{kind}' and user_key is not null) as {kind}")
            for kind in kinds
        ],
    )
    return by_part.drop("key")


def orphan_stock(
    active_stock: DataFrame, products: DataFrame, rules: Rules
) -> DataFrame:
    """Return stocked items excluded from the feed because they match no product, or only a legacy one."""
    stock = active_stock.select(fold("item").alias("key"), "item", "quantity")
    catalog = named_products(products).selectExpr("key", "true as is_product")
    items = (
        stock.unionByName(catalog, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.min("item").alias("item"),
            F.expr("if(max(is_product), 'legacy_part', 'no_product') as reason"),
            F.count("item").alias("stock_rows"),
            F.sum("quantity").alias("units"),
        )
    )
    is_orphan = (F.col("reason") == "no_product") | is_legacy(F.col("key"), rules)
    return items.filter("stock_rows > 0").filter(is_orphan).drop("key")


def count_differences(
    active_stock: DataFrame,
    counted_stock: DataFrame,
    tolerance: float = COUNT_TOLERANCE,
) -> DataFrame:
    """Reconcile a stock count against the live snapshot and return the mismatches by item and location."""
    live = active_stock.selectExpr("item", "location", "quantity as live_units")
    export = counted_stock.select(
        null_to_empty("item").alias("item"),
        null_to_empty("location").alias("location"),
        null_to_zero("quantity").cast("double").alias("export_units"),
    )
    by_item_location = (
        live.unionByName(export, allowMissingColumns=True)
        .groupBy(fold("item"), "location")
        .agg(
            F.min("item").alias("item"),
            *[F.sum(column).alias(column) for column in ("live_units", "export_units")],
        )
    )
    status = (
        F.when(F.isnull("export_units"), "live_only")
        .when(F.isnull("live_units"), "export_only")
        .when(F.expr("abs(live_units - export_units)") > tolerance, "differs")
    )
    differences = by_item_location.select(
        "item", "location", "live_units", "export_units", status.alias("status")
    )
    return differences.filter("status is not null")


def _is_blank(column: str) -> Column:
    return F.trim(null_to_empty(column)) == ""


def _is_padded(column: str) -> Column:
    return ~_is_blank(column) & (F.btrim(column, F.lit(" \t")) != F.col(column))
