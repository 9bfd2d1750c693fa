"""DuckDB reference queries for the channel feed and its variants."""

from __future__ import annotations

from kitstock.jobs.common_sql import key, same, upserted_inventory
from kitstock.jobs.files_sql import CSV_RECIPE_LOAD_SQL, CSV_STOCK_LOAD_SQL
from kitstock.jobs.stages_sql import STAGES, active_rows, build_stage_ctes
from kitstock.plans.stages import STAGES as STAGE_ORDER
from kitstock.rules import STRICT_RULES, Rules


def feed(**overrides) -> str:
    return f"WITH {build_stage_ctes(**overrides)} SELECT * FROM channel_feed"


CHANNEL_FEED_SQL = feed()
CHANNEL_FEED_STRICT_RULES_SQL = feed(rules=STRICT_RULES)
CHANNEL_FEED_DECLARED_WIDTHS_SQL = feed(rules=Rules(declared_widths=True))
FEED_EXPORT_SQL = CHANNEL_FEED_SQL

FEED_PUBLISH_SQL = f"""
SELECT unnest([1, 2]) AS run_no, * FROM ({CHANNEL_FEED_SQL})
UNION ALL SELECT 3, * FROM ({feed(active=active_rows(upserted_inventory()))})
"""

CHANNEL_FEED_SUMMED_LOCATIONS_SQL = feed(active=f"""
    SELECT min(item) AS item, '' AS location, sum(quantity) AS quantity
    FROM ({active_rows()}) GROUP BY {key("item")}""")

CHANNEL_FEED_FROM_FILES_SQL = feed(
    active=f"SELECT item, location, coalesce(quantity, 0) AS quantity FROM ({CSV_STOCK_LOAD_SQL})",
    recipes=f"({CSV_RECIPE_LOAD_SQL})",
)

CHANNEL_FEED_WITH_ESCROW_SQL = f"""
WITH sites AS (SELECT location_id FROM stock_locations WHERE site_kind = 'escrow'),
escrow AS ({active_rows("inventory SEMI JOIN sites USING (location_id)")})
SELECT sku, part_number, quantity,
    (SELECT coalesce(sum(e.quantity), 0) FROM escrow e WHERE part_number <> '' AND {same("item", "part_number")})
        AS escrow_quantity
FROM ({feed(active=active_rows("inventory ANTI JOIN sites USING (location_id)"))})
"""

STAGED_REFRESH_RESTART_SQL = f"WITH {STAGES} " + " UNION ALL ".join(
    f"SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count FROM {stage}"
    for stage_no, stage in enumerate(STAGE_ORDER, start=1)
)
