"""Stock valuation and kit cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitstock.plans import valuation
from kitstock.plans.stages import active_inventory
from kitstock.sources.inputs import Inputs, Source


def kit_cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each recipe's manually maintained assembled cost with the current costs of its base and mounts."""
    inputs = Inputs(spark, source)
    return valuation.recipe_costs(inputs["recipes"], inputs["products"])


def stock_valuation_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the value of on-hand stock by location, by territory and in total."""
    inputs = Inputs(spark, source)
    active_df = active_inventory(inputs["inventory"])
    return valuation.stock_valuation(
        active_df, inputs["products"], inputs["stock_locations"]
    )


def stock_abc_classes(
    spark: SparkSession, source: Source, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank items by stock value and assign ABC classes to prioritize stock counts and purchasing."""
    inputs = Inputs(spark, source)
    return valuation.abc_classes(
        active_inventory(inputs["inventory"]), inputs["products"], a_share, b_share
    )
