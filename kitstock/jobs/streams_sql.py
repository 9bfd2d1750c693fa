"""DuckDB SQL for the final results of the streaming jobs, computed in one batch over the full log."""

from kitstock.jobs.common_sql import upserted_inventory, utc_day
from kitstock.jobs.feed_sql import feed
from kitstock.jobs.files_sql import parse_csv_lines
from kitstock.jobs.history_sql import movements
from kitstock.jobs.stages_sql import active_rows
from kitstock.schemas import STOCK_EXPORT

_DELAY_SECONDS = "((epoch_us(logged_at) - epoch_us(changed_at)) / 1000000)"
_WITHIN_ALLOWED_LATENESS = f"{_DELAY_SECONDS} <= 24 * 3600"

STREAM_UPDATE_INGEST_SQL = f"""
SELECT {utc_day("changed_at")} AS day, count(*) FILTER (WHERE usable) AS stored_rows,
    count(*) FILTER (WHERE NOT usable) AS rejected_rows,
    count(*) FILTER (WHERE usable AND {_DELAY_SECONDS} > 3600) AS late_rows
FROM (
    SELECT DISTINCT *, coalesce(name, '') <> '' AND quantity_available IS NOT NULL AND is_active IS NOT NULL AS usable
    FROM stock_updates
) GROUP BY 1
"""

STREAM_CURRENT_STOCK_SQL = f"""
WITH {movements()},
latest AS (
    FROM movements QUALIFY row_number() OVER (PARTITION BY k, site ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT last(coalesce(l.name, '') ORDER BY l.changed_at, update_id) AS name, max(l.changed_at) AS changed_at,
    count(*) AS shelves, sum(stock_level) AS units, max(stock_level) AS best_quantity
FROM latest l GROUP BY k
"""

STREAM_CHANNEL_FEED_SQL = feed(active=active_rows(upserted_inventory()))

STREAM_LOCATION_ACTIVITY_SQL = f"""
SELECT coalesce(location_id, '') AS location_id, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) AS updates, count(*) FILTER (WHERE coalesce(quantity_available, 0) <= 0) AS empty_updates,
    floor(max({_DELAY_SECONDS}))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM stock_updates WHERE {_WITHIN_ALLOWED_LATENESS}) GROUP BY 1, 2
"""

STREAM_STOCKOUT_ALERTS_SQL = f"""
WITH {movements(_WITHIN_ALLOWED_LATENESS)}
SELECT update_id, coalesce(name, '') AS name, site AS location_id, changed_at,
    if(level_before > 0, 'out', 'back') AS alert, stock_level
FROM movements WHERE (level_before > 0 AND stock_level <= 0) OR (level_before <= 0 AND stock_level > 0)
"""

STREAM_EXPORT_FILES_SQL = f"""
SELECT coalesce(location, '') AS location, count(DISTINCT file_name) AS files, count(*) AS stock_rows,
    coalesce(sum(quantity), 0)::BIGINT AS units, count(*) - count(quantity) AS null_quantities
FROM ({parse_csv_lines("stock_export_lines", STOCK_EXPORT)}) GROUP BY 1
"""
