"""DuckDB SQL for the per-site reports, recomputing every kit and SKU for each site."""

from kitstock.jobs.common_sql import RECIPE_PART_COLUMNS, key, same, slot
from kitstock.jobs.kits_sql import MOUNT_NEEDS_CTES
from kitstock.jobs.stages_sql import STAGES, is_capped, is_withheld
from kitstock.schemas import ROLES


def _build_site_ctes(stock_filter: str) -> str:
    """Build CTEs for product and kit quantities per ``site``, using the stock rows matching ``stock_filter``."""
    aliases = {
        "base_part": "base_quantity",
        **{role: f"{role}_stock" for role in ROLES},
    }
    max_stock_prefix = (
        "SELECT max(quantity) FROM site_stock s WHERE s.site = r.site AND k"
    )
    stock_columns = ", ".join(
        f"coalesce(({max_stock_prefix} = {key(f'r.{part}')}), 0) AS {alias}"
        for part, alias in aliases.items()
    )
    return f"""
    sites AS (SELECT list(DISTINCT location) AS sites FROM active_inventory WHERE location <> ''),
    site_stock AS (
        SELECT site, name, {key("name")} AS k, coalesce(max(quantity) FILTER (WHERE {stock_filter}), 0) AS quantity
        FROM (SELECT name, unnest((FROM sites)) AS site FROM current_products)
        LEFT JOIN active_inventory ON {same("name", "item")} GROUP BY site, name
    ),
    site_kits AS (
        SELECT site, part, max(base_quantity) AS base_quantity,
            max(if(contains(part, '999999999'), 0, least(base_quantity, {slot(1)}, {slot(2)}, {slot(3)}))) AS buildable
        FROM (
            SELECT r.*, {stock_columns} FROM (
                SELECT part, v.base_part, {RECIPE_PART_COLUMNS}, unnest((FROM sites)) AS site
                FROM kit_variants v LEFT JOIN recipes ON {same("v.base_part", "recipes.base_part")}
            ) r
        ) GROUP BY site, part
    )"""


KIT_SITE_AVAILABILITY_SQL = f"""
WITH {STAGES}, {_build_site_ctes("location = site")}
SELECT part, site AS location, coalesce(buildable, 0) AS buildable, all_sites_buildable
FROM (SELECT part, max(buildable) AS all_sites_buildable FROM kit_buildable GROUP BY part)
LEFT JOIN (FROM site_kits WHERE base_quantity > 0) USING (part)
"""

SITE_OUTAGE_IMPACT_SQL = f"""
WITH {STAGES}, {_build_site_ctes("location <> site")},
site_offers AS (
    SELECT site, {key("trim(name, ' ') || '.1'")} AS code,
        CASE WHEN {is_withheld("name")} THEN 0 WHEN {is_capped("name")} THEN least(quantity, 4)
            ELSE quantity END AS offer
    FROM (SELECT site, name, quantity FROM site_stock UNION ALL SELECT site, part, buildable FROM site_kits)
),
site_feeds AS (
    SELECT site, sku_key, max(coalesce(offer, 0)) AS outage_quantity
    FROM (SELECT {key("sku")} AS sku_key, {key("listing_code")} AS code, unnest((FROM sites)) AS site FROM single_units)
    LEFT JOIN site_offers USING (site, code) GROUP BY site, sku_key
)
SELECT site AS location, sku, part_number, quantity, outage_quantity
FROM channel_feed JOIN site_feeds ON {key("sku")} IS NOT DISTINCT FROM sku_key WHERE quantity <> outage_quantity
"""

# The balances that a transfer plan must settle: each mount's surplus (positive) or shortage (negative) per site.
MOUNT_BALANCES_SQL = f"""
WITH {STAGES}, {MOUNT_NEEDS_CTES},
site_units AS (
    SELECT {key("item")} AS k, location, greatest(floor(sum(quantity)), 0) AS units
    FROM active_inventory WHERE location <> '' GROUP BY 1, 2
),
required AS (
    SELECT n.k, location, -ceil(need * units) AS units FROM mount_needs n JOIN site_units s ON base_key = s.k
    WHERE base_key IN (SELECT {key("base_part")} FROM kit_variants)
),
mounts AS (SELECT {key("mount")} AS k, min(mount) AS mount FROM recipe_mounts GROUP BY 1)
SELECT mount, location, sum(units)::BIGINT AS balance
FROM (FROM required UNION ALL FROM site_units) JOIN mounts USING (k) GROUP BY 1, 2
"""
