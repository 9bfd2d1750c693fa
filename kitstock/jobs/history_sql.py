"""DuckDB SQL equivalents of the stock history reports, using plain window functions and a full recompute per day."""

from kitstock.jobs.common_sql import (
    RECIPE_PART_COLUMNS,
    ITEM_LOCATION_KEY_COLUMNS,
    key,
    leading_number,
    same,
    slot,
    upserted_inventory,
    utc_day,
)
from kitstock.jobs.feed_sql import feed
from kitstock.jobs.stages_sql import STAGES, active_rows
from kitstock.jobs.valuation_sql import UNIT_COSTS_CTE
from kitstock.schemas import ROLES


def movements(condition: str = "true") -> str:
    """Build a CTE of deduplicated updates matching ``condition``, with stock level, previous level and outflow."""
    return f"""
    movements AS (
        SELECT *, lag(stock_level) OVER (PARTITION BY k, site ORDER BY changed_at, update_id) AS level_before,
            if(level_before > stock_level, level_before - stock_level, 0) AS outflow
        FROM (
            SELECT DISTINCT *, {ITEM_LOCATION_KEY_COLUMNS}, if(is_active > 0, coalesce(quantity_available, 0), 0) AS stock_level,
                {utc_day("changed_at")} AS change_day
            FROM stock_updates WHERE {condition}
        )
    )"""


_DAILY_ROWS_CTES = f"""
{movements()},
days AS (SELECT DISTINCT change_day AS day FROM movements),
latest AS (
    SELECT * FROM days JOIN movements ON change_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, k, site ORDER BY changed_at DESC, update_id DESC) = 1
),
opening AS (SELECT *, {ITEM_LOCATION_KEY_COLUMNS}, unnest((SELECT list(day) FROM days)) AS day FROM inventory),
daily_rows AS (
    SELECT day, k, site, coalesce(quantity_available, 0) AS quantity
    FROM (FROM latest UNION ALL BY NAME FROM opening ANTI JOIN latest USING (day, k, site)) WHERE is_active > 0
)"""

STOCK_HISTORY_INTERVALS_SQL = f"""
WITH {movements()},
numbered AS (
    SELECT *, count(*) FILTER (WHERE level_before IS DISTINCT FROM stock_level)
        OVER (PARTITION BY k, site ORDER BY changed_at, update_id) AS run_no
    FROM movements
),
sized AS (SELECT *, count(*) OVER (PARTITION BY k, site, run_no) AS updates FROM numbered)
SELECT update_id, coalesce(name, '') AS name, site AS location_id, stock_level, outflow, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY k, site ORDER BY run_no) AS valid_to, updates
FROM sized WHERE level_before IS DISTINCT FROM stock_level
"""

DAILY_LOCATION_STOCK_SQL = f"""
WITH {_DAILY_ROWS_CTES},
grid AS (
    SELECT site, unnest((SELECT list(day) FROM days)) AS day
    FROM (SELECT site FROM movements UNION SELECT coalesce(location_id, '') FROM inventory)
)
SELECT site AS location_id, day, coalesce(sum(quantity), 0) AS units,
    count(*) FILTER (WHERE quantity > 0) AS stocked_rows, count(*) FILTER (WHERE quantity <= 0) AS empty_rows
FROM grid LEFT JOIN daily_rows USING (site, day) GROUP BY site, day
"""

STOCKOUT_EPISODES_SQL = f"""
WITH {movements()},
opening AS (SELECT DISTINCT {ITEM_LOCATION_KEY_COLUMNS}, true AS was_stocked FROM inventory WHERE is_active > 0 AND quantity_available > 0),
flips AS (
    SELECT *, (stock_level > 0)::INTEGER - coalesce(level_before > 0, was_stocked, false)::INTEGER AS flip
    FROM movements LEFT JOIN opening USING (k, site) WHERE flip <> 0
),
counted AS (
    SELECT *, (SELECT count(*) FROM opening WHERE opening.k = flips.k) + sum(flip) OVER by_name AS stocked,
        lead(changed_at) OVER by_name AS ended_at
    FROM flips WINDOW by_name AS (PARTITION BY k ORDER BY changed_at, update_id)
)
SELECT update_id, coalesce(name, '') AS name, changed_at AS started_at, ended_at,
    (epoch_us(ended_at) - epoch_us(changed_at)) // 1000000 AS seconds
FROM counted WHERE stocked = 0
"""

_MOVED_ITEMS_CTE = """
moved AS (
    SELECT k, last(coalesce(name, '') ORDER BY changed_at, update_id) AS name,
        sum(outflow) FILTER (WHERE change_day > (SELECT max(change_day) - 28 FROM movements)) AS outflow
    FROM movements GROUP BY k
)"""

DAYS_OF_COVER_SQL = f"""
WITH {movements()}, {_MOVED_ITEMS_CTE},
stock AS (
    SELECT {key("coalesce(name, '')")} AS k, sum(quantity_available) AS on_hand
    FROM {upserted_inventory()} WHERE is_active > 0 GROUP BY 1
)
SELECT name, outflow, coalesce(on_hand, 0) AS units, if(units < 0, 0, 28 * units / outflow) AS cover_days
FROM moved LEFT JOIN stock USING (k) WHERE outflow > 0
"""

IDLE_STOCK_SQL = f"""
WITH {movements()}, {UNIT_COSTS_CTE},
stock AS (
    SELECT {key("coalesce(name, '')")} AS k, max(coalesce(name, '')) AS spelling, sum(quantity_available) AS units
    FROM {upserted_inventory()} WHERE is_active > 0 GROUP BY 1
),
{_MOVED_ITEMS_CTE}
SELECT coalesce(name, spelling) AS name, units, units * unit_cost AS idle_value
FROM stock LEFT JOIN moved USING (k) LEFT JOIN unit_costs USING (k) WHERE units > 0 AND coalesce(outflow, 0) = 0
"""

QUANTITY_SLIP_AUDIT_SQL = f"""
WITH {movements()}
SELECT update_id, coalesce(name, '') AS name, site AS location_id, level_before, stock_level,
    lead(stock_level) OVER by_shelf AS level_after, changed_at, lead(changed_at) OVER by_shelf AS corrected_at
FROM movements WINDOW by_shelf AS (PARTITION BY k, site ORDER BY changed_at, update_id)
QUALIFY level_before > 0 AND level_after > 0 AND stock_level >= 20 * level_before AND stock_level >= 20 * level_after
"""

OUTFLOW_AT_HISTORIC_COST_SQL = f"""
WITH {movements()}, {UNIT_COSTS_CTE},
priced AS (
    SELECT site, change_day, outflow,
        CASE WHEN change_id IS NULL THEN unit_cost WHEN NOT is_deleted THEN {leading_number("cost")} END AS price
    FROM movements m
    LEFT JOIN product_changes c ON {same("m.name", "c.name")} AND c.changed_at <= m.changed_at
    LEFT JOIN unit_costs ON unit_costs.k = {key("m.name")}
    WHERE outflow > 0
    QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY c.changed_at DESC, change_id DESC) = 1
)
SELECT site AS location_id, change_day AS day, sum(outflow) AS units,
    sum(if(price > 0, 0, outflow)) AS unpriced_units, sum(if(price > 0, outflow * price, 0)) AS cost_value
FROM priced GROUP BY 1, 2
"""

CHANNEL_FEED_AS_OF_SQL = feed(active=active_rows(upserted_inventory()))

_DAILY_STOCK_COLUMNS = ", ".join(
    f"coalesce((SELECT quantity FROM daily_stock s WHERE s.day = r.day AND s.k = {key(f'r.{part}')}), 0) AS {column}"
    for part, column in {
        "base_part": "base_quantity",
        **{role: f"{role}_stock" for role in ROLES},
    }.items()
)

KIT_DAILY_AVAILABILITY_SQL = f"""
WITH {STAGES}, {_DAILY_ROWS_CTES},
daily_stock AS (SELECT day, k, max(quantity) AS quantity FROM daily_rows SEMI JOIN part_stock USING (k) GROUP BY ALL),
options AS (
    SELECT r.*, {_DAILY_STOCK_COLUMNS}
    FROM (
        SELECT part, v.base_part, {RECIPE_PART_COLUMNS}, unnest((SELECT list(day) FROM days)) AS day
        FROM kit_variants v LEFT JOIN recipes ON {same("v.base_part", "recipes.base_part")}
    ) r
),
daily_kits AS (
    SELECT part, day,
        max(if(contains(part, '999999999'), 0, least(base_quantity, {slot(1)}, {slot(2)}, {slot(3)}))) AS buildable
    FROM options GROUP BY part, day
)
SELECT part, count(*) FILTER (WHERE buildable >= 1) AS days_available, min(buildable) AS low_buildable,
    max(buildable) AS high_buildable, avg(buildable) AS mean_buildable
FROM kit_variants LEFT JOIN daily_kits USING (part) GROUP BY part
"""

PHANTOM_STOCK_PERIODS_SQL = f"""
WITH {movements()},
updates AS (
    SELECT *, greatest(changed_at, logged_at) AS known_at,
        row_number() OVER (PARTITION BY k, site ORDER BY changed_at, update_id) AS place
    FROM movements
),
opening AS (SELECT DISTINCT {ITEM_LOCATION_KEY_COLUMNS}, true AS was_stocked FROM inventory WHERE is_active > 0 AND quantity_available > 0),
moments AS (
    SELECT DISTINCT k, site, moment, max(place) OVER so_far AS true_place,
        max(place) FILTER (WHERE moment = known_at) OVER so_far AS known_place
    FROM (SELECT *, unnest([changed_at, known_at]) AS moment FROM updates)
    WINDOW so_far AS (PARTITION BY k, site ORDER BY moment)
),
turns AS (
    SELECT m.*, t.update_id, t.name, coalesce(r.stock_level > 0, was_stocked, false) AND t.stock_level <= 0 AS phantom
    FROM moments m LEFT JOIN opening USING (k, site)
    JOIN updates t ON (t.k, t.site, t.place) = (m.k, m.site, true_place)
    LEFT JOIN updates r ON r.k = m.k AND r.site = m.site AND r.place = known_place
    QUALIFY phantom <> lag(phantom, 1, false) OVER (PARTITION BY m.k, m.site ORDER BY moment)
)
SELECT update_id, coalesce(name, '') AS name, site AS location_id, moment AS started_at,
    lead(moment) OVER (PARTITION BY k, site ORDER BY moment) AS ended_at,
    (epoch_us(ended_at) - epoch_us(moment)) // 1000000 AS seconds
FROM turns QUALIFY phantom
"""

STOCK_AGING_SQL = f"""
WITH {movements()},
levels AS (
    SELECT k, site, coalesce(name, '') AS name, update_id, changed_at, greatest(stock_level, 0) AS units FROM movements
    UNION ALL
    SELECT {ITEM_LOCATION_KEY_COLUMNS}, min(coalesce(name, '')), NULL, NULL, greatest(coalesce(sum(quantity_available), 0), 0)
    FROM inventory WHERE is_active > 0 GROUP BY 1, 2
),
steps AS (
    SELECT *, units - lag(units, 1, 0) OVER (PARTITION BY k, site ORDER BY changed_at NULLS FIRST, update_id) AS step
    FROM levels
),
lots AS (
    SELECT min(name) OVER shelf AS name, site AS location_id, update_id,
        coalesce(changed_at, TIMESTAMPTZ '2025-03-03 00:00:00+00') AS received_at,
        least(step, sum(greatest(step, 0)) OVER (shelf ORDER BY changed_at NULLS FIRST, update_id)
            + sum(least(step, 0)) OVER shelf) AS units
    FROM steps WINDOW shelf AS (PARTITION BY k, site)
)
SELECT *, coalesce((SELECT max(change_day) FROM movements) - {utc_day("received_at")}, 0)::INTEGER AS age_days
FROM lots WHERE units > 0.000001
"""
