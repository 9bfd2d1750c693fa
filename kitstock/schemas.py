"""Schemas for the input tables and files. All columns are nullable."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

SLOTS = ("part_1", "part_2", "part_3", "part_4", "part_5")
MOUNTS = ("mount_1", "mount_2", "mount_3")
BACKUP_BY_MOUNT = {"mount_1": "backup_1", "mount_2": "backup_2"}
BACKUPS = tuple(BACKUP_BY_MOUNT.values())
ROLES = MOUNTS + BACKUPS

# Two columns for each recipe role: the part and the quantity required per kit.
RECIPE_PARTS: Schema = {
    column: dtype
    for role in ROLES
    for column, dtype in ((role, "string"), (f"{role}_need", "double"))
}

INVENTORY: Schema = {
    "name": "string",
    "location_id": "string",
    "quantity_available": "double",
    "is_active": "int",
}
RECIPES: Schema = {"base_part": "string", "assembled_cost": "double", **RECIPE_PARTS}
STOCK_UPDATES: Schema = {
    "update_id": "bigint",
    **INVENTORY,
    "changed_at": "timestamp",
    "logged_at": "timestamp",
}
FILE_LINES: Schema = {"file_name": "string", "line_no": "bigint", "raw_text": "string"}

TABLES: Mapping[str, Schema] = {
    "inventory": INVENTORY,
    "products": {
        "name": "string",
        "cost": "string",
        "category": "string",
        "description": "string",
        "weight_kg": "double",
    },
    "listings": dict.fromkeys(
        ("sku", "product_line", "listing_code", *SLOTS, "title"), "string"
    ),
    "recipes": RECIPES,
    "stock_export_lines": FILE_LINES,
    "recipe_sheet_lines": FILE_LINES,
    "stock_updates": STOCK_UPDATES,
    "product_changes": {
        "change_id": "bigint",
        "name": "string",
        "cost": "string",
        "is_deleted": "boolean",
        "changed_at": "timestamp",
    },
    "channel_offers": {"sku": "string", "quantity": "double", "sent_at": "timestamp"},
    "stock_locations": dict.fromkeys(
        ("location_id", "site_name", "territory", "site_kind"), "string"
    ),
}

FEED_INPUTS = ("inventory", "products", "listings", "recipes")

# Descriptive columns that default to null when missing from a source.
OPTIONAL_COLUMNS = frozenset(
    {"category", "description", "weight_kg", "title", "site_name"}
)

# The fields of a stock export file, in order.
STOCK_EXPORT: Schema = {
    "item": "string",
    "location": "string",
    "sublocation": "string",
    "serial": "string",
    "quantity": "int",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
