"""DuckDB reference queries for the channel sync jobs."""

from kitstock.jobs.stages_sql import STAGES

FEED_DELTA_SQL = f"""
WITH {STAGES}, feed AS (SELECT * FROM channel_feed WHERE sku IS NOT NULL)
SELECT coalesce(f.sku, o.sku) AS sku,
    CASE WHEN o.sku IS NULL THEN 'new' WHEN f.sku IS NULL THEN 'gone' ELSE 'changed' END AS action,
    o.quantity AS old_quantity, f.quantity AS new_quantity
FROM feed f FULL JOIN channel_offers o ON f.sku = o.sku
WHERE f.sku IS NULL OR o.quantity IS DISTINCT FROM f.quantity
"""

CHANNEL_OFFERS_UPSERT_SQL = f"""
WITH sent AS (SELECT * FROM ({FEED_DELTA_SQL}) WHERE action <> 'gone')
SELECT sku, quantity, sent_at FROM channel_offers ANTI JOIN sent USING (sku)
UNION ALL
SELECT sku, new_quantity, TIMESTAMPTZ '2025-03-03 00:00:00+00' FROM sent
"""

LIVE_CHANNEL_SYNC_SQL = (
    f"WITH {STAGES} SELECT * FROM channel_feed WHERE sku IS NOT NULL"
)
