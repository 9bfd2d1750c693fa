"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
SLOT_LIST = "[part_1, part_2, part_3, part_4, part_5]"
RECIPE_PART_COLUMNS = """mount_1, mount_1_need, mount_2, mount_2_need, mount_3, mount_3_need,
    backup_1, backup_1_need, backup_2, backup_2_need"""


def key(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


def same(left: str, right: str) -> str:
    return f"{key(left)} = {key(right)}"


def contains_any(expr: str, tokens: Iterable[str]) -> str:
    return f"({' OR '.join(f'contains({key(expr)}, {token!r})' for token in tokens) or 'false'})"


def common_part(expr: str) -> str:
    return f"regexp_replace({expr}, '[- ]', '', 'g')"


def leading_number(expr: str) -> str:
    parsed_number = (
        f"try_cast(regexp_extract({expr}, '^ *({NUMBER_PATTERN})', 1) AS DOUBLE)"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce({parsed_number}, 0) END"


def is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, ' *{NUMBER_PATTERN} *')"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def capacity(role: str, default: float) -> str:
    return f"CASE WHEN {role}_need > 0 THEN floor({role}_stock::DOUBLE / {role}_need::DOUBLE) ELSE {default} END"


def slot(slot_number: int) -> str:
    """Build the SQL expression for a recipe slot's capacity, including its backup."""
    mount = f"mount_{slot_number}"
    backup = f"backup_{slot_number}"
    if slot_number == 3:
        return capacity(mount, 999)
    return f"({capacity(mount, 999)} + CASE WHEN {same(mount, backup)} THEN 0 ELSE {capacity(backup, 0)} END)"


ITEM_LOCATION_KEY_COLUMNS = (
    f"""{key("coalesce(name, '')")} AS k, coalesce(location_id, '') AS site"""
)


def upserted_inventory(condition: str = "true") -> str:
    """Build a subquery for the inventory snapshot after upserting the stock updates that match ``condition``."""
    return f"""(
    WITH latest AS (
        SELECT *, {ITEM_LOCATION_KEY_COLUMNS} FROM stock_updates WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY k, site ORDER BY changed_at DESC, update_id DESC) = 1
    )
    SELECT name, location_id, quantity_available, is_active, update_id FROM latest
    UNION ALL
    SELECT name, location_id, quantity_available, is_active, NULL
    FROM (SELECT *, {ITEM_LOCATION_KEY_COLUMNS} FROM inventory) ANTI JOIN latest USING (k, site))"""
