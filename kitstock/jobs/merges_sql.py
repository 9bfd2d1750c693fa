"""DuckDB SQL for the expected results of the merge jobs."""

from kitstock.jobs.common_sql import key, upserted_inventory
from kitstock.jobs.feed_sql import feed
from kitstock.jobs.stages_sql import active_rows

INVENTORY_UPSERT_SQL = f"SELECT * FROM {upserted_inventory()}"

PRODUCT_CATALOG_MERGE_SQL = f"""
WITH latest AS (
    SELECT *, {key("name")} AS k FROM product_changes WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT p.name, if(k IS NULL, p.cost, latest.cost) AS cost, category, description, weight_kg
FROM products p LEFT JOIN latest ON k = {key("p.name")} WHERE k IS NULL OR NOT is_deleted
UNION ALL
SELECT name, cost, NULL, NULL, NULL FROM latest ANTI JOIN products p ON k = {key("p.name")} WHERE NOT is_deleted
"""

FEED_INCREMENTAL_REFRESH_SQL = f"""
SELECT later.sku, later.part_number, earlier.quantity AS old_quantity, later.quantity AS new_quantity
FROM ({feed(active=active_rows(upserted_inventory("logged_at < TIMESTAMPTZ '2025-04-27 00:00:00+00'")))}) earlier
JOIN ({feed(active=active_rows(upserted_inventory()))}) later ON {key("earlier.sku")} IS NOT DISTINCT FROM {key("later.sku")}
WHERE earlier.quantity <> later.quantity
"""
