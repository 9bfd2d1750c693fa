"""Estimation jobs: approximate aggregates from sketches, and predictions and forecasts from trained models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kitstock.plans import catalog_models, demand_models, sketches
from kitstock.plans.stages import active_inventory
from kitstock.sources.inputs import Inputs, Source

# One week before the end of the log, so actuals are available for backtesting. Pass the current time to forecast.
FORECAST_CUTOFF = datetime(2025, 4, 21, tzinfo=UTC)


def approx_distinct_items(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct items with stock updates, per location and week and in total."""
    return sketches.distinct_items(Inputs(spark, source)["stock_updates"])


def approx_stock_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of the stock quantities at each location."""
    return sketches.stock_percentiles(
        active_inventory(Inputs(spark, source)["inventory"])
    )


def approx_busiest_items(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: items that each account for at least ``share`` of all stock updates."""
    return sketches.busiest_items(Inputs(spark, source)["stock_updates"], share)


def missing_cost_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Predict every product's cost from the catalog, to impute costs that are blank, unparseable or below 1."""
    return catalog_models.estimate_costs(Inputs(spark, source)["products"])


def product_line_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a product line for every listing, since a missing product line prevents a kit from being built."""
    return catalog_models.classify_product_lines(Inputs(spark, source)["listings"])


def stockout_risk(
    spark: SparkSession, source: Source, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return the one-week stockout probability and actual outcome for each item-location in stock at the cutoff."""
    return demand_models.stockout_risk(Inputs(spark, source)["stock_updates"], cutoff)


def outflow_forecast(
    spark: SparkSession, source: Source, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return each item's forecast and actual outflow for the week after the cutoff."""
    return demand_models.outflow_forecast(
        Inputs(spark, source)["stock_updates"], cutoff
    )
