"""DuckDB SQL equivalents of the kit and mount reports."""

from kitstock.jobs.common_sql import RECIPE_PART_COLUMNS, capacity, key, same, slot
from kitstock.jobs.stages_sql import STAGES, with_max_stock

MOUNT_NEEDS_CTES = f"""
recipe_mounts AS (
    SELECT recipe_no, base_part, unnest([mount_1, mount_2, mount_3]) AS mount,
        unnest([mount_1_need, mount_2_need, mount_3_need]) AS need
    FROM (SELECT *, row_number() OVER () AS recipe_no FROM recipes)
),
mount_needs AS (
    SELECT base_key, k, max(need) AS need
    FROM (
        SELECT recipe_no, {key("base_part")} AS base_key, {key("mount")} AS k, sum(need) AS need
        FROM recipe_mounts WHERE base_part <> '' AND mount <> '' AND need > 0 GROUP BY 1, 2, 3
    ) GROUP BY 1, 2
)"""

_KITS_CTE = f"""
kits AS (
    SELECT part, base_part, {key("base_part")} AS base_key, max(buildable) AS buildable
    FROM kit_buildable GROUP BY ALL
)"""

_KIT_OPTIONS_CTE = "options AS ({})".format(
    with_max_stock(
        f"""(SELECT part, v.base_part, {RECIPE_PART_COLUMNS}
        FROM kit_variants v LEFT JOIN recipes ON {same("v.base_part", "recipes.base_part")})"""
    )
)

_UNITS_CTE = f"units AS (SELECT {key('item')} AS k, sum(quantity) AS units FROM active_inventory GROUP BY 1)"

_SUBSTITUTE_LINKS_CTES = f"""
links AS (
    SELECT mount, backup, {key("mount")} AS a, {key("backup")} AS b
    FROM (
        SELECT unnest([mount_1, mount_2]) AS mount, unnest([backup_1, backup_2]) AS backup,
            unnest([backup_1_need, backup_2_need]) AS need
        FROM recipes
    ) WHERE mount <> '' AND backup <> '' AND need > 0 AND a <> b
),
linked AS (
    SELECT {key("spelling")} AS k, min(spelling) AS part
    FROM (SELECT unnest([mount, backup]) AS spelling FROM links) GROUP BY 1
)"""

KIT_BOTTLENECKS_SQL = f"""
WITH {STAGES}, {_KIT_OPTIONS_CTE},
results AS (
    SELECT part, contains(part, '999999999') AS held, [base_quantity, {slot(1)}, {slot(2)}, {slot(3)}] AS limits,
        list_min(limits) AS result, max(result) OVER (PARTITION BY part) AS best,
        least(base_quantity, {capacity("mount_1", 999)}, {capacity("mount_2", 999)}, {slot(3)}) AS unaided
    FROM options
)
SELECT part, if(held, 0, best) AS buildable,
    if(held, 'hold', ['base', 'slot_1', 'slot_2', 'slot_3'][
        min(list_position(limits, best)) FILTER (WHERE result = best)]) AS limited_by,
    if(held, 0, max(unaided)) AS without_backups
FROM results GROUP BY part, held, best
"""

KITS_WITHOUT_RECIPE_SQL = f"""
WITH {STAGES}, {_KITS_CTE}
SELECT part, base_part, buildable,
    (SELECT count(DISTINCT {key("sku")}) FROM kit_mentions m WHERE {same("m.part", "kits.part")}) AS skus
FROM kits ANTI JOIN recipes ON base_key = {key("recipes.base_part")}
"""

MOUNT_SHORTAGE_IMPACT_SQL = f"""
WITH {STAGES}, {_KIT_OPTIONS_CTE},
slots AS (
    SELECT part, base_part, unnest([mount_1, mount_2, mount_3]) AS spelling,
        unnest([mount_1_need, mount_2_need, mount_3_need]) AS need,
        unnest([mount_1_stock, mount_2_stock, mount_3_stock]) AS on_hand,
        unnest([{slot(1)}, {slot(2)}, {slot(3)}]) AS capacity
    FROM options WHERE base_quantity >= 1
)
SELECT min(spelling) AS mount, max(on_hand) AS stock, count(DISTINCT {key("base_part")}) AS bases,
    count(DISTINCT s.part) AS kits, count(DISTINCT {key("sku")}) AS skus
FROM slots s JOIN kit_mentions m ON {same("s.part", "m.part")}
WHERE spelling <> '' AND need > 0 AND capacity < 1 GROUP BY {key("spelling")}
"""

MOUNT_PURCHASE_NEEDS_SQL = f"""
WITH {STAGES}, {MOUNT_NEEDS_CTES}, {_UNITS_CTE},
demand AS (
    SELECT n.k, count(*) AS bases, sum(need * greatest(floor(coalesce(units, 0)), 0)) AS required
    FROM mount_needs n LEFT JOIN units ON base_key = units.k
    WHERE base_key IN (SELECT {key("base_part")} FROM kit_variants) GROUP BY 1
)
SELECT (SELECT min(m.mount) FROM recipe_mounts m WHERE {key("m.mount")} = k) AS mount, bases, required,
    coalesce(units, 0) AS on_hand, greatest(required - on_hand, 0) AS to_buy
FROM demand LEFT JOIN units USING (k)
"""

SHARED_STOCK_OVERCOMMITMENT_SQL = f"""
WITH {STAGES}, {MOUNT_NEEDS_CTES}, {_KITS_CTE},
offered AS (SELECT * FROM kits WHERE base_part <> '' AND buildable > 0),
claims AS (
    SELECT k, count(DISTINCT part) AS kits, sum(units) AS claimed
    FROM (
        SELECT part, base_key AS k, buildable AS units FROM offered
        UNION ALL SELECT part, k, buildable * need FROM offered JOIN mount_needs USING (base_key)
    ) GROUP BY 1
),
names AS (
    SELECT {key("spelling")} AS k, min(spelling) AS part
    FROM (SELECT base_part AS spelling FROM kit_variants UNION ALL SELECT mount FROM recipe_mounts) GROUP BY 1
)
SELECT part, kits, claimed, coalesce(quantity, 0) AS stock, claimed - stock AS excess
FROM claims JOIN names USING (k) LEFT JOIN part_stock USING (k) WHERE claimed > stock
"""

# Allocation constraints: each kit's required quantity per part, the part's supply, and the kit's upper limit.
KIT_CLAIMS_SQL = f"""
WITH {STAGES}, {MOUNT_NEEDS_CTES}, {_KITS_CTE},
needs AS (SELECT DISTINCT base_key, base_key AS k, 1 AS need FROM kits UNION ALL FROM mount_needs)
SELECT part, k, need, greatest(coalesce(quantity, 0), 0) AS supply, greatest(floor(buildable), 0)::BIGINT AS upper_limit
FROM kits JOIN needs USING (base_key) LEFT JOIN part_stock USING (k) WHERE base_part <> ''
"""

# ``reached`` computes the transitive closure, ``steps`` the depth of each pair, and ``routes`` every path
# from a base part that reaches no cycle.
RECIPE_EXPLOSION_SQL = f"""
WITH RECURSIVE {MOUNT_NEEDS_CTES},
reached (base_key, k) AS (
    SELECT base_key, k FROM mount_needs
    UNION SELECT r.base_key, n.k FROM reached r JOIN mount_needs n ON r.k = n.base_key
),
sizes AS (SELECT base_key, count(*) AS components FROM reached GROUP BY 1),
steps (base_key, k, depth) AS (
    SELECT base_key, k, 1 FROM mount_needs
    UNION SELECT s.base_key, n.k, depth + 1
    FROM steps s JOIN sizes USING (base_key) JOIN mount_needs n ON s.k = n.base_key WHERE depth < components
),
endless AS (SELECT DISTINCT base_key FROM reached WHERE k IN (SELECT k FROM reached WHERE base_key = k)),
routes (base_key, k, units) AS (
    SELECT base_key, k, need FROM mount_needs ANTI JOIN endless USING (base_key)
    UNION ALL SELECT r.base_key, n.k, units * need FROM routes r JOIN mount_needs n ON r.k = n.base_key
),
names AS (
    SELECT {key("spelling")} AS k, min(spelling) AS name
    FROM (SELECT unnest([base_part, mount]) AS spelling FROM recipe_mounts) GROUP BY 1
)
SELECT base.name AS base_part, part.name AS component, depth, base_key IN (FROM endless) AS circular, units
FROM (SELECT base_key, k, min(depth) AS depth FROM steps GROUP BY ALL) d
LEFT JOIN (SELECT base_key, k, sum(units) AS units FROM routes GROUP BY ALL) USING (base_key, k)
JOIN names base ON base.k = d.base_key JOIN names part ON part.k = d.k
"""

SUBSTITUTE_GROUPS_SQL = f"""
WITH RECURSIVE {STAGES}, {_SUBSTITUTE_LINKS_CTES}, {_UNITS_CTE},
family (k, member) AS (
    SELECT k, k FROM linked
    UNION SELECT k, b FROM family JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON member = a
)
SELECT own.part, min(other.part) AS group_part, count(*) AS group_size, coalesce(sum(units), 0) AS group_units
FROM family JOIN linked own USING (k) JOIN linked other ON member = other.k LEFT JOIN units ON member = units.k
GROUP BY own.part
"""

NEAREST_STOCKED_SUBSTITUTE_SQL = f"""
WITH RECURSIVE {STAGES}, {_SUBSTITUTE_LINKS_CTES},
parts AS (SELECT k, part, coalesce(quantity, 0) AS stock FROM linked LEFT JOIN part_stock USING (k)),
open_links AS (SELECT DISTINCT a, b FROM links JOIN parts ON a = k WHERE stock < 1),
walks (origin, k, hops) AS (
    SELECT a, b, 1 FROM open_links
    UNION SELECT origin, b, hops + 1 FROM walks JOIN open_links ON k = a
    WHERE hops < (SELECT count(DISTINCT a) FROM open_links)
),
nearest AS (
    SELECT origin, part AS substitute, hops, stock AS substitute_stock FROM walks JOIN parts USING (k)
    WHERE stock >= 1 QUALIFY row_number() OVER (PARTITION BY origin ORDER BY hops, stock DESC, part) = 1
)
SELECT part AS mount, substitute, hops, substitute_stock
FROM parts LEFT JOIN nearest ON k = origin WHERE k IN (SELECT a FROM open_links)
"""
