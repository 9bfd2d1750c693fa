"""DuckDB SQL for the ten feed stages, enumerating every combination of stock rows."""

from __future__ import annotations

from kitstock.jobs.common_sql import (
    SLOT_LIST,
    common_part,
    contains_any,
    is_number,
    key,
    leading_number,
    same,
    slot,
)
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.schemas import ROLES


def active_rows(inventory: str = "inventory") -> str:
    return f"""
        SELECT coalesce(name, '') AS item, coalesce(location_id, '') AS location,
            coalesce(quantity_available, 0) AS quantity
        FROM {inventory} WHERE is_active > 0"""


def is_withheld(name_col: str, rules: Rules = DEFAULT_RULES) -> str:
    return f"{key(name_col)} LIKE 'bil%' AND {key(name_col)} NOT LIKE '%cc%' AND {contains_any(name_col, rules.withheld_tokens)}"


def is_capped(name_col: str, rules: Rules = DEFAULT_RULES) -> str:
    return contains_any(name_col, [f"{token}_cc" for token in rules.capped_tokens])


def build_stage_ctes(
    active: str = active_rows(), recipes: str = "recipes", rules: Rules = DEFAULT_RULES
) -> str:
    """Build the stages as CTEs. Only the token lists, variant cap and declared widths in ``rules`` are applied."""

    def truncate(expr: str, width: int) -> str:
        return f"substring({expr}, 1, {width})" if rules.declared_widths else expr

    def to_float(expr: str) -> str:
        return f"({expr})::FLOAT" if rules.declared_widths else f"({expr})::DOUBLE"

    recipe_columns = ", ".join(
        f"{truncate(role, 50)} AS {role}, {to_float(f'{role}_need')} AS {role}_need"
        for role in ROLES
    )
    role_stock = ", ".join(
        f"{to_float(f'coalesce(s_{role}.quantity, 0)')} AS {role}_stock"
        for role in ROLES
    )
    role_joins = " ".join(
        f"LEFT JOIN stock_levels s_{role} ON {same(f'r.{role}', f's_{role}.name')}"
        for role in ROLES
    )
    return f"""
    active_inventory AS (
        SELECT {truncate("item", 150)} AS item, location, {to_float("quantity")} AS quantity FROM ({active})
    ),
    current_products AS (
        SELECT * FROM products WHERE {key("name")} NOT LIKE 'bil%cc%'
    ),
    stock_levels AS (
        SELECT {truncate("p.name", 75)} AS name, item, coalesce(quantity, 0) AS quantity, cost,
            {common_part("p.name")} AS common_part
        FROM current_products p LEFT JOIN active_inventory ON {same("p.name", "item")}
    ),
    assembled_listings AS (
        SELECT * FROM listings WHERE {key("product_line")} LIKE '%assem%' AND product_line LIKE '%6112%'
    ),
    kit_mentions AS (
        SELECT * FROM (SELECT sku, unnest({SLOT_LIST}) AS part FROM assembled_listings)
        WHERE {contains_any("part", rules.family_tokens)}
    ),
    kit_variants AS (
        SELECT {truncate("spelling", 75)} AS part, {truncate("regexp_extract(spelling, '^([^_]*)_', 1)", 75)} AS base_part
        FROM (SELECT min(part) AS spelling FROM kit_mentions GROUP BY {key("part")})
    ),
    kit_components AS (
        SELECT {truncate("k.part", 50)} AS part, k.base_part, coalesce(r.assembled_cost, 0) AS assembled_cost,
            {to_float("coalesce(base.quantity, 0)")} AS base_quantity, {common_part("k.part")} AS common_part,
            {recipe_columns}, {role_stock}
        FROM kit_variants k
        LEFT JOIN {recipes} r ON {same("k.base_part", "r.base_part")}
        LEFT JOIN stock_levels base ON {same("k.base_part", "base.name")}
        {role_joins}
    ),
    kit_buildable AS (
        SELECT *, CASE WHEN {contains_any("part", rules.hold_tokens)} THEN 0
            ELSE least(base_quantity, {slot(1)}, {slot(2)}, {slot(3)}) END AS buildable
        FROM kit_components
    ),
    stacked_inventory AS (
        SELECT name, quantity::DOUBLE AS quantity, {leading_number("cost")} AS cost, common_part FROM stock_levels
        UNION ALL
        SELECT part, buildable, assembled_cost, common_part FROM kit_buildable
    ),
    sellable_inventory AS (
        SELECT trim(s.name, ' ') AS name,
            CASE WHEN {is_withheld("s.name", rules)} THEN 0
                WHEN {is_capped("s.name", rules)} THEN least(s.quantity, {rules.variant_cap})
                ELSE s.quantity END AS quantity,
            cost, common_part
        FROM stacked_inventory s
    ),
    single_units AS (
        SELECT * FROM listings WHERE listing_code LIKE '%.1' AND listing_code NOT LIKE '% %'
    ),
    candidates AS (
        SELECT sku, listing_code, coalesce(s.name, '') AS name, coalesce(s.quantity, 0) AS quantity
        FROM single_units LEFT JOIN sellable_inventory s ON {same("listing_code", "s.name || '.1'")}
    ),
    sku_inventory AS (
        SELECT {truncate("c.sku", 60)} AS sku, listing_code, name, {to_float("c.quantity")} AS quantity
        FROM candidates c
        QUALIFY row_number() OVER (
            PARTITION BY {key("c.sku")} ORDER BY c.quantity DESC, name, listing_code, c.sku) = 1
    ),
    channel_feed AS (
        SELECT sku, name AS part_number, quantity, {to_float("0")} AS escrow_quantity FROM sku_inventory
    ),
    part_stock AS (
        SELECT {key("name")} AS k, min(name) AS name, max(quantity) AS quantity FROM stock_levels GROUP BY 1
    )"""


def with_max_stock(relation: str) -> str:
    """Build a query that adds the maximum stock of ``base_part`` and each of the five recipe parts to ``relation``."""
    aliases = {
        "base_part": "base_quantity",
        **{role: f"{role}_stock" for role in ROLES},
    }
    stock_columns = ", ".join(
        f"coalesce((SELECT quantity FROM part_stock WHERE k = {key(f'r.{part}')}), 0) AS {alias}"
        for part, alias in aliases.items()
    )
    return f"SELECT r.*, {stock_columns} FROM {relation} r"


STAGES = build_stage_ctes()

ACTIVE_INVENTORY_SQL = active_rows()
STOCK_LEVELS_SQL = f"WITH {STAGES} SELECT * FROM stock_levels"
ASSEMBLED_LISTINGS_SQL = f"WITH {STAGES} SELECT * FROM assembled_listings"
KIT_VARIANTS_SQL = f"WITH {STAGES} SELECT * FROM kit_variants"
KIT_COMPONENTS_SQL = f"WITH {STAGES} SELECT * FROM kit_components"
KIT_BUILDABLE_SQL = f"WITH {STAGES} SELECT * FROM kit_buildable"
STACKED_INVENTORY_SQL = f"WITH {STAGES} SELECT * FROM stacked_inventory"
SELLABLE_INVENTORY_SQL = f"WITH {STAGES} SELECT * FROM sellable_inventory"
SKU_INVENTORY_SQL = f"WITH {STAGES} SELECT * FROM sku_inventory"

CONFORM_TO_SCHEMA_SQL = f"""
WITH {STAGES}
SELECT substring(s.name, 1, 75) AS name, substring(s.item, 1, 75) AS item, quantity::FLOAT AS quantity,
    ({leading_number("substring(s.cost, 1, 50)")})::FLOAT AS cost,
    substring(s.common_part, 1, 50) AS common_part,
    greatest(length(s.name), length(s.item)) > 75 OR greatest(length(s.cost), length(s.common_part)) > 50 AS was_cut,
    coalesce(NOT {is_number("substring(s.cost, 1, 50)")}, false) AS was_coerced
FROM stock_levels s
"""
