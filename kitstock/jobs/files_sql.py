"""DuckDB SQL equivalents of the CSV load jobs, reading directly from the archived lines."""

from __future__ import annotations

from kitstock.jobs.common_sql import leading_number
from kitstock.schemas import RECIPES, STOCK_EXPORT, Schema


def parse_csv_lines(lines_table: str, schema: Schema) -> str:
    """Build a query that returns ``file_name`` and the typed fields of each non-header line."""

    def cast_field(field: str, dtype: str) -> str:
        if dtype == "int":
            clamped = f"round(greatest(least({leading_number(field)}, 2147483647), -2147483648))::INTEGER"
            return f"CASE WHEN {field} IS NOT NULL THEN {clamped} END"
        return leading_number(field) if dtype == "double" else field

    columns = [
        f"{cast_field(f'fields[{i}]', dtype)} AS {name}"
        for i, (name, dtype) in enumerate(schema.items(), start=1)
    ]
    return rf"""
    SELECT file_name, {", ".join(columns)}
    FROM (
        SELECT file_name, [
            CASE WHEN piece[2:] IN ('\N', '"\N"', 'NULL') THEN NULL
                WHEN piece LIKE ',"%' THEN replace(piece[3:-2], '""', '"')
                ELSE piece[2:] END
            FOR piece IN regexp_extract_all(',' || raw_text, ',(?:(?:"[^"]*")+|[^,]*)')
        ] AS fields
        FROM {lines_table}
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
    )"""


CSV_STOCK_LOAD_SQL = f"SELECT * EXCLUDE (file_name) FROM ({parse_csv_lines('stock_export_lines', STOCK_EXPORT)})"
CSV_RECIPE_LOAD_SQL = f"SELECT * EXCLUDE (file_name) FROM ({parse_csv_lines('recipe_sheet_lines', RECIPES)})"
