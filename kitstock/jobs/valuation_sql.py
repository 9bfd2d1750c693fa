"""DuckDB SQL for the valuation reports."""

from kitstock.jobs.common_sql import key, leading_number
from kitstock.jobs.stages_sql import active_rows

UNIT_COSTS_CTE = f"""
unit_costs AS (
    SELECT k, max(amount) AS unit_cost
    FROM (SELECT {key("name")} AS k, {leading_number("cost")} AS amount FROM products) WHERE amount > 0 GROUP BY 1
)"""

KIT_COST_ROLLUP_SQL = f"""
WITH {UNIT_COSTS_CTE},
components AS (
    SELECT recipe_no, base_part, assembled_cost, unnest([base_part, mount_1, mount_2, mount_3]) AS part,
        unnest([1, mount_1_need, mount_2_need, mount_3_need]) AS need
    FROM (SELECT *, row_number() OVER () AS recipe_no FROM recipes)
)
SELECT base_part, assembled_cost, (count(*) - count(unit_cost))::INTEGER AS unpriced,
    CASE WHEN unpriced = 0 THEN sum(need * unit_cost) END AS parts_cost, assembled_cost / parts_cost AS markup
FROM components LEFT JOIN unit_costs ON k = {key("part")}
WHERE need > 0 GROUP BY recipe_no, base_part, assembled_cost
"""

STOCK_VALUATION_ROLLUP_SQL = f"""
WITH {UNIT_COSTS_CTE},
valued AS (
    SELECT coalesce(territory, 'unknown') AS territory, location, item, quantity, unit_cost
    FROM ({active_rows()})
    LEFT JOIN unit_costs ON k = {key("item")} LEFT JOIN stock_locations ON location = location_id
    WHERE quantity > 0
)
SELECT CASE grouping(territory, location) WHEN 0 THEN 'location' WHEN 1 THEN 'territory' ELSE 'total' END AS scope,
    territory, location, count(DISTINCT {key("item")}) AS distinct_items, coalesce(sum(quantity), 0) AS units,
    coalesce(sum(quantity) FILTER (WHERE unit_cost IS NULL), 0) AS unpriced_units,
    coalesce(sum(quantity * unit_cost), 0) AS stock_value
FROM valued GROUP BY ROLLUP (territory, location)
"""

STOCK_ABC_CLASSES_SQL = f"""
WITH {UNIT_COSTS_CTE},
items AS (SELECT {key("a.item")} AS k, min(item) AS item, sum(quantity) AS units FROM ({active_rows()}) a GROUP BY 1),
ranked AS (
    SELECT item, units, stock_value, row_number() OVER by_value AS value_rank,
        sum(stock_value) OVER by_value / sum(stock_value) OVER () AS running_share,
        coalesce(sum(stock_value) OVER (by_value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            / sum(stock_value) OVER () AS share_before
    FROM (SELECT *, units * unit_cost AS stock_value FROM items JOIN unit_costs USING (k) WHERE units > 0)
    WINDOW by_value AS (ORDER BY stock_value DESC, item)
)
SELECT * EXCLUDE (share_before),
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
