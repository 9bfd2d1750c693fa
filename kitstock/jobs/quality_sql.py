"""DuckDB SQL equivalents of the data quality reports."""

from kitstock.jobs.common_sql import SLOT_LIST, common_part, is_number, key, same
from kitstock.jobs.files_sql import CSV_STOCK_LOAD_SQL
from kitstock.jobs.stages_sql import STAGES, active_rows

LISTING_CODE_TERMS = (
    "[piece FOR piece IN string_split(listing_code, ' ') IF piece <> '']"
)
IS_WELL_FORMED = rf"""coalesce(list_bool_and([
    regexp_full_match(term, '(?s).+\.[0-9]{{1,9}}') AND NOT regexp_matches(term, '\.0+$') FOR term IN {LISTING_CODE_TERMS}
]), false)"""
TERM_PART_KEY = key(r"regexp_replace(term, '\.[0-9]+$', '')")


def _is_blank(column: str) -> str:
    return f"({column} IS NULL OR regexp_full_match({column}, ' *'))"


def _is_padded(column: str) -> str:
    return rf"NOT {_is_blank(column)} AND regexp_matches({column}, '^[ \t]|[ \t]$')"


INPUT_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule,
        count(*) FILTER (WHERE {failure_condition}) AS failed_rows, count(*) AS total_rows FROM {table}"""
    for table, rule, failure_condition in [
        ("inventory", "missing_name", _is_blank("name")),
        ("inventory", "padded_name", _is_padded("name")),
        ("inventory", "null_quantity", "quantity_available IS NULL"),
        ("inventory", "negative_quantity", "quantity_available < 0"),
        ("inventory", "null_flag", "is_active IS NULL"),
        ("products", "missing_name", _is_blank("name")),
        ("products", "padded_name", _is_padded("name")),
        ("products", "long_name", "length(name) > 75"),
        ("products", "bad_cost", f"cost IS NULL OR NOT {is_number('cost')}"),
        ("listings", "missing_sku", _is_blank("sku")),
        ("listings", "long_sku", "length(sku) > 60"),
        ("listings", "missing_code", _is_blank("listing_code")),
        ("listings", "padded_code", _is_padded("listing_code")),
    ]
)

RECIPE_VALIDATION_SQL = f"""
WITH {STAGES},
fields (base_part, field, part, need, mount) AS (
    SELECT base_part, 'base_part', base_part, NULL, NULL FROM recipes
    UNION ALL SELECT base_part, 'mount_1', mount_1, mount_1_need, NULL FROM recipes
    UNION ALL SELECT base_part, 'mount_2', mount_2, mount_2_need, NULL FROM recipes
    UNION ALL SELECT base_part, 'mount_3', mount_3, mount_3_need, NULL FROM recipes
    UNION ALL SELECT base_part, 'backup_1', backup_1, backup_1_need, mount_1 FROM recipes
    UNION ALL SELECT base_part, 'backup_2', backup_2, backup_2_need, mount_2 FROM recipes
)
SELECT base_part, field, 'unknown_part' AS issue FROM fields
    WHERE part <> '' AND {key("part")} NOT IN (SELECT k FROM part_stock)
UNION SELECT base_part, field, 'missing_base' FROM fields WHERE field = 'base_part' AND coalesce(part, '') = ''
UNION SELECT base_part, 'base_part', 'repeated_base' FROM recipes WHERE base_part <> ''
    QUALIFY count(*) OVER (PARTITION BY {key("base_part")}) > 1
UNION SELECT base_part, field, 'need_without_part' FROM fields WHERE coalesce(part, '') = '' AND need > 0
UNION SELECT base_part, field, 'part_without_need' FROM fields
    WHERE field <> 'base_part' AND part <> '' AND (need IS NULL OR need <= 0)
UNION SELECT base_part, field, 'backup_is_mount' FROM fields WHERE part <> '' AND {same("part", "mount")}
"""

LISTING_SLOT_MISMATCHES_SQL = f"""
WITH sets AS (
    SELECT sku, listing_code, {IS_WELL_FORMED} AS well_formed,
        list_distinct([{TERM_PART_KEY} FOR term IN {LISTING_CODE_TERMS}]) AS in_code,
        list_distinct([{key("part")} FOR part IN {SLOT_LIST} IF part <> '']) AS in_slots
    FROM listings
)
SELECT sku, listing_code, 'mismatch' AS issue,
    (len(in_code) - len(list_intersect(in_code, in_slots)))::INTEGER AS only_in_code,
    (len(in_slots) - len(list_intersect(in_code, in_slots)))::INTEGER AS only_in_slots
FROM sets WHERE well_formed AND list_sort(in_code) <> list_sort(in_slots)
UNION ALL
SELECT sku, listing_code, 'malformed_code', NULL, NULL FROM sets WHERE NOT well_formed
"""

NAME_SPELLING_GROUPS_SQL = f"""
SELECT min(name) AS name, list_sort(list(DISTINCT name)) AS spellings,
    count(*) FILTER (WHERE is_product) AS product_rows, count(*) FILTER (WHERE NOT is_product) AS inventory_rows
FROM (SELECT name, true AS is_product FROM products UNION ALL SELECT name, false FROM inventory) u
GROUP BY {key("u.name")} HAVING count(DISTINCT u.name) > 1
"""

COMMON_PART_COLLISIONS_SQL = f"""
SELECT min({common_part("name")}) AS common_part, count(DISTINCT {key("name")}) AS name_count,
    list_sort(list(DISTINCT name)) AS names
FROM products GROUP BY {key(common_part("name"))} HAVING name_count > 1
"""

PART_WHERE_USED_SQL = f"""
SELECT min(part) AS part, count(*) FILTER (WHERE kind = 'slot') AS listing_slots,
    count(DISTINCT {key("owner")}) FILTER (WHERE kind = 'slot') AS skus,
    count(DISTINCT {key("owner")}) FILTER (WHERE kind = 'mount') AS mount_of,
    count(DISTINCT {key("owner")}) FILTER (WHERE kind = 'backup') AS backup_of
FROM (
    SELECT 'slot' AS kind, sku AS owner, unnest({SLOT_LIST}) AS part FROM listings
    UNION ALL SELECT 'mount', base_part, unnest([mount_1, mount_2, mount_3]) FROM recipes
    UNION ALL SELECT 'backup', base_part, unnest([backup_1, backup_2]) FROM recipes
) u
WHERE u.part <> '' GROUP BY {key("u.part")}
"""

ORPHAN_STOCK_SQL = f"""
WITH {STAGES},
items AS (
    SELECT {key("a.item")} AS k, min(item) AS item, count(*) AS stock_rows, sum(quantity) AS units
    FROM active_inventory a GROUP BY 1
)
SELECT item,
    CASE WHEN k IN (SELECT {key("name")} FROM products) THEN 'legacy_part' ELSE 'no_product' END AS reason,
    stock_rows, units
FROM items ANTI JOIN part_stock USING (k)
"""

STOCK_EXPORT_RECONCILIATION_SQL = f"""
WITH live AS (
    SELECT {key("item")} AS k, location, min(item) AS spelling, sum(quantity) AS units
    FROM ({active_rows()}) GROUP BY 1, 2
),
counted AS (
    SELECT {key("coalesce(item, '')")} AS k, coalesce(location, '') AS location,
        min(coalesce(item, '')) AS spelling, sum(coalesce(quantity, 0))::DOUBLE AS units
    FROM ({CSV_STOCK_LOAD_SQL}) GROUP BY 1, 2
)
SELECT least(l.spelling, c.spelling) AS item, location, l.units AS live_units, c.units AS export_units,
    CASE WHEN c.units IS NULL THEN 'live_only' WHEN l.units IS NULL THEN 'export_only' ELSE 'differs' END AS status
FROM live l FULL JOIN counted c USING (k, location)
WHERE coalesce(abs(l.units - c.units) > 0.000001, true)
"""
