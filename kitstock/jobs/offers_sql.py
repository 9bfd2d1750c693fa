"""DuckDB SQL equivalents of the feed diagnostic and coverage reports."""

from kitstock.jobs.common_sql import SLOT_LIST, common_part, key, same
from kitstock.jobs.feed_sql import feed
from kitstock.jobs.quality_sql import LISTING_CODE_TERMS, IS_WELL_FORMED, TERM_PART_KEY
from kitstock.jobs.stages_sql import STAGES
from kitstock.rules import Rules

SKU_CONFLICT_AUDIT_SQL = f"""
WITH {STAGES},
spread AS (
    SELECT {key("sku")} AS k, count(DISTINCT {key("listing_code")}) AS codes,
        min(quantity) AS low_quantity, max(quantity) AS high_quantity
    FROM candidates GROUP BY 1
)
SELECT sku, codes, low_quantity, high_quantity
FROM spread JOIN sku_inventory ON k IS NOT DISTINCT FROM {key("sku")}
WHERE codes > 1 OR low_quantity <> high_quantity
"""

RULE_IMPACT_SQL = f"""
SELECT ruled.sku, ruled.part_number, ruled.quantity, unruled.quantity AS unruled_quantity
FROM ({feed()}) ruled
JOIN ({feed(rules=Rules(hold_tokens=(), withheld_tokens=(), capped_tokens=()))}) unruled
    ON {key("ruled.sku")} IS NOT DISTINCT FROM {key("unruled.sku")}
WHERE ruled.quantity <> unruled.quantity
"""


def _name_keys_subquery(column: str, relation: str) -> str:
    return f"""(SELECT {key(f"trim({column}, ' ')")} FROM {relation})"""


ZERO_OFFER_REASONS_SQL = f"""
WITH {STAGES}
SELECT sku, listing_code, quantity,
    CASE WHEN p IN {_name_keys_subquery("part", "kit_variants")} AND contains(p, '999999999') THEN 'kit_held'
        WHEN p IN {_name_keys_subquery("part", "kit_variants WHERE base_part <> ''")} THEN 'kit_short'
        WHEN p NOT IN {_name_keys_subquery("name", "products WHERE name IS NOT NULL")} THEN 'unknown_part'
        WHEN p NOT IN {_name_keys_subquery("name", "stock_levels")} THEN 'legacy_part'
        WHEN p IN {_name_keys_subquery("name", "stock_levels WHERE quantity > 0")} THEN 'withheld'
        WHEN p NOT IN {_name_keys_subquery("name", "stock_levels WHERE item IS NOT NULL")} THEN 'no_active_stock'
        ELSE 'sold_out' END AS reason
FROM (SELECT *, {key("listing_code[:-3]")} AS p FROM sku_inventory WHERE quantity <= 0)
"""

UNLISTED_STOCK_SQL = f"""
WITH {STAGES},
names AS (SELECT min(name) AS name, max(quantity) AS quantity FROM sellable_inventory s GROUP BY {key("s.name")})
SELECT name, quantity,
    coalesce({key("name")} IN (SELECT {key(f"unnest({SLOT_LIST})")} FROM listings), false) AS in_slots
FROM names ANTI JOIN single_units ON {same("name || '.1'", "listing_code")}
WHERE quantity > 0
"""

# DuckDB's ``levenshtein`` counts bytes, so it only prefilters pairs; the edit is then checked by character position.
UNMATCHED_LISTING_SUGGESTIONS_SQL = f"""
WITH {STAGES},
names AS (SELECT DISTINCT name, {common_part(key("name"))} AS b FROM sellable_inventory),
codes AS (
    SELECT DISTINCT listing_code, {common_part(key("listing_code[:-3]"))} AS a
    FROM single_units ANTI JOIN names ON {same("name || '.1'", "listing_code")}
),
pairs AS (
    SELECT listing_code, name, (a <> b)::INTEGER AS distance
    FROM codes JOIN names ON abs(length(a) - length(b)) <= 1
    WHERE CASE WHEN levenshtein(a, b) <= 4 THEN list_bool_or([
        left(a, i - 1) = left(b, i - 1) AND (a[i + 1:] = b[i + 1:] OR a[i:] = b[i + 1:] OR a[i + 1:] = b[i:])
        FOR i IN generate_series(1, length(a) + 1)
    ]) END
    QUALIFY distance = min(distance) OVER (PARTITION BY listing_code)
)
SELECT listing_code, min(name) AS suggestion, distance, count(*) AS candidates FROM pairs GROUP BY ALL
"""

BUNDLE_AVAILABILITY_SQL = f"""
WITH {STAGES},
bundles AS (
    SELECT DISTINCT sku, listing_code FROM listings ANTI JOIN single_units USING (listing_code)
    WHERE {IS_WELL_FORMED}
),
contents AS (
    SELECT sku, listing_code, {TERM_PART_KEY} AS k, sum(regexp_extract(term, '[0-9]+$')::BIGINT) AS units
    FROM (SELECT *, unnest({LISTING_CODE_TERMS}) AS term FROM bundles) GROUP BY ALL
),
stock AS (SELECT {key("name")} AS k, max(quantity) AS highest FROM sellable_inventory GROUP BY 1)
SELECT sku, listing_code, count(*)::INTEGER AS parts, (count(*) - count(highest))::INTEGER AS unknown_parts,
    min(floor(coalesce(highest, 0) / units)) AS quantity
FROM contents LEFT JOIN stock USING (k) GROUP BY sku, listing_code
"""

PRODUCT_LINE_AVAILABILITY_SQL = f"""
WITH {STAGES},
members AS (
    SELECT {key("product_line")} AS line_key, {key("sku")} AS sku_key, min(product_line) AS spelling
    FROM single_units WHERE sku IS NOT NULL GROUP BY 1, 2
)
SELECT min(spelling) AS product_line, count(*) AS skus, count(*) FILTER (WHERE quantity > 0) AS in_stock,
    count(*) FILTER (WHERE quantity < 0) AS oversold, count(*) FILTER (WHERE part_number = '') AS unmatched,
    coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS units, in_stock / skus AS in_stock_share
FROM members JOIN channel_feed ON sku_key = {key("sku")} GROUP BY line_key
"""
