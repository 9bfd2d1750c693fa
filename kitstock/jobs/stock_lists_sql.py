"""DuckDB SQL for the sellable inventory reports."""

from kitstock.jobs.common_sql import common_part, contains_any, key, same
from kitstock.jobs.stages_sql import STAGES
from kitstock.jobs.stock_lists import SPOT_CHECK_PARTS

SORT_BY_NAME_SQL = f"""
WITH {STAGES}
SELECT rank() OVER (ORDER BY {key("name")} COLLATE en) AS name_rank, *
FROM sellable_inventory ORDER BY name_rank
"""

KEYED_TABLE_WRITE_SQL = f"""
WITH {STAGES}
SELECT part, count(DISTINCT {key("name")}) AS names_found, max(quantity) AS quantity
FROM (SELECT DISTINCT part_1 AS part FROM listings WHERE part_1 <> '')
LEFT JOIN sellable_inventory ON {same("common_part", common_part("part"))}
GROUP BY part
"""

AUDIT_PART_LOOKUP_SQL = f"""
SELECT * EXCLUDE (name_rank) FROM ({SORT_BY_NAME_SQL})
WHERE {contains_any("name", SPOT_CHECK_PARTS)} ORDER BY name_rank
"""

AUDIT_MISSING_COST_SQL = (
    f"WITH {STAGES} SELECT * FROM sellable_inventory WHERE cost < 1"
)
