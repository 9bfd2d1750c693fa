"""Data quality reports for maintainers of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kitstock.plans import quality
from kitstock.plans.stages import active_inventory
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.schemas import STOCK_EXPORT
from kitstock.sources.csv_files import parse_line_table, read_csv
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.store import Store


def input_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count validation failures per rule for inventory, products and listings, and quarantine invalid rows.

    Each invalid row is written once to ``quarantine_<table>`` for correction, along with the rules it violates.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    reports = []
    for table, checks in quality.input_checks().items():
        invalid_df = store.replace(
            f"quarantine_{table}", quality.failing_rows(inputs[table], checks)
        )
        reports.append(
            quality.failure_counts(
                invalid_df, list(checks), table, inputs[table].count()
            )
        )
    return reduce(DataFrame.union, reports)


def recipe_validation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find errors in the manually maintained recipes that silently inflate or zero out a kit's quantity."""
    inputs = Inputs(spark, source)
    return quality.recipe_issues(inputs["recipes"], inputs["products"], rules)


def listing_slot_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find listings whose code is malformed or does not match the parts in their five slots."""
    return quality.slot_mismatches(Inputs(spark, source)["listings"])


def name_spelling_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group item names that differ only in case or accents so they can be standardized."""
    inputs = Inputs(spark, source)
    return quality.spelling_groups(inputs["inventory"], inputs["products"])


def common_part_collisions(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find likely duplicate products whose names differ only in hyphens and spaces."""
    return quality.common_part_collisions(Inputs(spark, source)["products"], rules)


def part_where_used(spark: SparkSession, source: Source) -> DataFrame:
    """Count the listings and recipes that reference each part."""
    inputs = Inputs(spark, source)
    return quality.where_used(inputs["listings"], inputs["recipes"])


def orphan_stock(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find active stock excluded from the feed because it matches no product or only a legacy one."""
    inputs = Inputs(spark, source)
    return quality.orphan_stock(
        active_inventory(inputs["inventory"]), inputs["products"], rules
    )


def stock_export_reconciliation(
    spark: SparkSession, source: Source, stock_folder: str | None = None
) -> DataFrame:
    """Return discrepancies between the exported stock counts and the live snapshot, per item and location.

    Counts are read from the CSV files in ``stock_folder``, defaulting to those archived in ``stock_export_lines``.
    """
    inputs = Inputs(spark, source)
    if stock_folder:
        export_df = read_csv(spark, stock_folder, STOCK_EXPORT)
    else:
        export_df = parse_line_table(inputs["stock_export_lines"], STOCK_EXPORT)
    return quality.count_differences(active_inventory(inputs["inventory"]), export_df)
