"""DuckDB SQL for the individual feed transformations."""

from kitstock.jobs.common_sql import (
    RECIPE_PART_COLUMNS,
    SLOT_LIST,
    capacity,
    common_part,
    contains_any,
    key,
    leading_number,
    same,
    slot,
)
from kitstock.jobs.feed_sql import CHANNEL_FEED_SQL
from kitstock.jobs.quality_sql import IS_WELL_FORMED
from kitstock.jobs.stages_sql import (
    STAGES,
    STOCK_LEVELS_SQL,
    active_rows,
    is_capped,
    is_withheld,
    with_max_stock,
)
from kitstock.rules import DEFAULT_RULES
from kitstock.schemas import MOUNTS, ROLES

TABLE_SCAN_SQL = (
    "SELECT name, location_id, quantity_available, is_active FROM inventory"
)
TABLE_REFRESH_SQL = STOCK_LEVELS_SQL
SCHEMA_CLONE_SQL = f"{TABLE_SCAN_SQL} WHERE is_active > 0"
POSITIVE_FLAG_FILTER_SQL = f"{TABLE_SCAN_SQL} WHERE is_active > 0"

NULL_DEFAULTS_SQL = """
SELECT coalesce(name, '') AS item, coalesce(location_id, '') AS location, coalesce(quantity_available, 0) AS quantity
FROM inventory
"""

FOLD_KEY_SQL = f"SELECT name, {key('name')} AS name_key FROM products"
COMMON_PART_NUMBER_SQL = (
    f"SELECT name, {common_part('name')} AS common_part FROM products"
)
LEGACY_PART_FILTER_SQL = f"WITH {STAGES} SELECT * FROM current_products"

UNPIVOT_SLOTS_SQL = f"SELECT * FROM (SELECT sku, unnest({SLOT_LIST}) AS part FROM listings) WHERE part <> ''"
DISTINCT_KEYS_SQL = (
    f"SELECT min(part) AS part FROM ({UNPIVOT_SLOTS_SQL}) s GROUP BY {key('s.part')}"
)
ANY_TOKEN_FILTER_SQL = (
    f"{UNPIVOT_SLOTS_SQL} AND {contains_any('part', DEFAULT_RULES.family_tokens)}"
)
BASE_PART_NUMBER_SQL = f"SELECT *, regexp_extract(part, '^([^_]*)_', 1) AS base_part FROM ({ANY_TOKEN_FILTER_SQL})"

ONE_ROW_PER_KEY_SQL = f"""
SELECT * FROM ({active_rows()})
QUALIFY row_number() OVER (PARTITION BY {key("item")} ORDER BY quantity DESC, item, location) = 1
"""

LEFT_JOIN_FANOUT_SQL = f"""
SELECT name, item, location, quantity FROM products LEFT JOIN ({active_rows()}) ON {same("name", "item")}
"""

EXTEND_COLUMNS_SQL = f"""
WITH {STAGES}
SELECT *, coalesce(product_line IN (SELECT product_line FROM assembled_listings), false) AS is_assembled,
    coalesce(listing_code IN (SELECT listing_code FROM single_units), false) AS is_single_unit,
    {IS_WELL_FORMED} AS is_well_formed
FROM listings
"""

ALL_KEYWORDS_FILTER_SQL = (
    f"WITH {STAGES} SELECT sku, product_line FROM assembled_listings"
)
SINGLE_UNIT_FILTER_SQL = f"WITH {STAGES} SELECT sku, listing_code FROM single_units"

LEFT_JOIN_LOOKUP_SQL = f"""
WITH {STAGES}
SELECT part, v.base_part, coalesce(assembled_cost, 0) AS assembled_cost, {RECIPE_PART_COLUMNS}
FROM kit_variants v LEFT JOIN recipes r ON {same("v.base_part", "r.base_part")}
"""

_DISTINCT_RECIPES = f"""(
    SELECT DISTINCT {key("recipes.base_part")} AS base_part, {RECIPE_PART_COLUMNS}
    FROM recipes WHERE recipes.base_part IS NOT NULL
)"""

LEFT_JOIN_MULTI_ROLE_SQL = f"""
WITH {STAGES} SELECT * RENAME (base_part AS base_key) FROM ({with_max_stock(_DISTINCT_RECIPES)})
"""

COMPONENT_CAPACITY_SQL = f"""
SELECT base_key, {", ".join(ROLES)},
    {", ".join(f"{capacity(role, 999 if role in MOUNTS else 0)} AS {role}_capacity" for role in ROLES)}
FROM ({LEFT_JOIN_MULTI_ROLE_SQL})
"""

SUBSTITUTE_CAPACITY_SQL = f"WITH stocked AS ({LEFT_JOIN_MULTI_ROLE_SQL}) " + " UNION ALL ".join(
    f"""SELECT base_key, mount_{i} AS mount, backup_{i} AS backup, {capacity(f"mount_{i}", 999)} AS mount_capacity,
        {slot(i)} AS slot_capacity FROM stocked WHERE backup_{i} <> ''"""
    for i in (1, 2)
)

BOTTLENECK_QUANTITY_SQL = f"""
SELECT base_key, base_quantity, {slot(1)} AS slot_1, {slot(2)} AS slot_2, {slot(3)} AS slot_3,
    least(base_quantity, slot_1, slot_2, slot_3) AS capacity
FROM ({LEFT_JOIN_MULTI_ROLE_SQL})
"""

HOLD_PARTS_SQL = f"""
WITH {STAGES}
SELECT part, max(least(base_quantity, {slot(1)}, {slot(2)}, {slot(3)})) AS capacity, max(buildable) AS buildable
FROM kit_buildable GROUP BY part
"""

DESTOCK_BASE_PARTS_SQL = f"""
WITH {STAGES} SELECT name, quantity, if({is_withheld("name")}, 0, quantity) AS offered FROM part_stock
"""

CAP_VARIANTS_SQL = f"""
SELECT part, buildable, if({is_capped("part")}, least(buildable, 4), buildable) AS offered FROM ({HOLD_PARTS_SQL})
"""

UNION_COERCE_SQL = f"""
SELECT name, {leading_number("cost")} AS cost FROM products UNION ALL SELECT base_part, assembled_cost FROM recipes
"""

LEFT_JOIN_COMPUTED_KEY_SQL = f"""
WITH {STAGES},
best AS (
    SELECT listing_code, name, quantity FROM candidates
    QUALIFY row_number() OVER (PARTITION BY listing_code ORDER BY quantity DESC, name) = 1
)
SELECT sku, listing_code, name, quantity FROM single_units JOIN best USING (listing_code)
"""

RENAME_WITH_CONSTANT_SQL = CHANNEL_FEED_SQL
