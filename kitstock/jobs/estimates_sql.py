"""DuckDB reference queries for the estimation jobs: ground-truth values and the rows each estimate must cover."""

from kitstock.jobs.common_sql import key, leading_number, utc_day
from kitstock.jobs.history_sql import movements
from kitstock.jobs.stages_sql import active_rows

EXACT_DISTINCT_ITEMS_SQL = f"""
SELECT site, week_start, count(*) AS log_rows, count(DISTINCT {key("name")}) AS items
FROM (
    SELECT name, coalesce(location_id, '') AS site, date_trunc('week', {utc_day("changed_at")})::DATE AS week_start
    FROM stock_updates WHERE name <> ''
) GROUP BY CUBE (site, week_start)
"""

SORTED_QUANTITIES_SQL = f"""
SELECT location, list(quantity ORDER BY quantity) AS quantities FROM ({active_rows()}) GROUP BY ROLLUP (location)
"""

UPDATES_PER_ITEM_SQL = f"""
SELECT {key("name")} AS item, count(*) AS updates FROM stock_updates WHERE name <> '' GROUP BY 1
"""

KNOWN_COSTS_SQL = f"""
SELECT name, max(amount) FILTER (WHERE amount >= 1) AS known_cost,
    CASE WHEN known_cost IS NULL THEN 'missing' WHEN name[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS row_use
FROM (SELECT name, {leading_number("cost")} AS amount FROM products WHERE name IS NOT NULL) GROUP BY name
"""

KNOWN_LINES_SQL = """
SELECT sku, listing_code, product_line,
    CASE WHEN coalesce(product_line, '') = '' THEN 'missing' WHEN sku[-1] IN ('0', '5') THEN 'test' ELSE 'train' END
        AS row_use
FROM listings
"""

_CUTOFF = "TIMESTAMPTZ '2025-04-21 00:00:00+00'"
_FORECAST_CTES = f"""
{movements()},
past AS (FROM movements WHERE changed_at < {_CUTOFF}),
coming AS (FROM movements WHERE changed_at >= {_CUTOFF} AND changed_at < {_CUTOFF} + INTERVAL 168 HOUR)"""

ACTUAL_STOCKOUTS_SQL = f"""
WITH {_FORECAST_CTES}
SELECT update_id, coalesce(name, '') AS name, site AS location_id, stock_level,
    EXISTS (FROM coming c WHERE c.k = past.k AND c.site = past.site AND c.stock_level <= 0) AS ran_out
FROM past
QUALIFY row_number() OVER (PARTITION BY k, site ORDER BY changed_at DESC, update_id DESC) = 1 AND stock_level > 0
"""

ACTUAL_OUTFLOW_SQL = f"""
WITH {_FORECAST_CTES}
SELECT name, (SELECT coalesce(sum(outflow), 0) FROM coming c WHERE c.k = past.k) AS actual
FROM past WHERE name <> '' QUALIFY row_number() OVER (PARTITION BY k ORDER BY changed_at DESC, update_id DESC) = 1
"""
