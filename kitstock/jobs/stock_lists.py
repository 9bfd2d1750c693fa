"""Reports and spot checks on sellable inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kitstock.jobs.stages import sellable_inventory
from kitstock.plans import stock_lists
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.store import Store

# Two restricted parts whose rows exercise both the withholding rule and the variant cap.
SPOT_CHECK_PARTS = ("46-241627", "46-206084")


def sort_by_name(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all sellable inventory sorted and ranked by name."""
    return stock_lists.rank_by_name(sellable_inventory(spark, source, rules))


def keyed_table_write(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write sellable inventory clustered by common part number, then look up each listing's first part in it."""
    clustered_df = stock_lists.cluster_by_part(sellable_inventory(spark, source, rules))
    stored_df = Store(spark, output).replace("sellable_inventory", clustered_df)
    return stock_lists.find_parts(
        stored_df, Inputs(spark, source)["listings"].selectExpr("part_1 as part"), rules
    )


def limit_preview(
    spark: SparkSession, source: Source, table: str = "listings", rows: int = 1000
) -> DataFrame:
    """Preview up to ``rows`` arbitrary rows of an input table, scanning only as much as needed."""
    return Inputs(spark, source)[table].limit(rows)


def audit_part_lookup(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    parts: Sequence[str] = SPOT_CHECK_PARTS,
) -> DataFrame:
    """Return all sellable rows for the given parts, sorted by name, for manual review of the selling rules."""
    return stock_lists.filter_by_part_tokens(
        stock_lists.build_sellable_for_parts(Inputs(spark, source), rules, parts), parts
    )


def audit_missing_cost(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    threshold: float = 1.0,
) -> DataFrame:
    """Return the sellable rows whose cost is blank, unparseable or below ``threshold``."""
    return stock_lists.filter_below_cost(
        sellable_inventory(spark, source, rules), threshold
    )
