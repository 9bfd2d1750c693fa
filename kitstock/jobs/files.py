"""Jobs that load stock exports and recipe sheets from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitstock.folders import create_scratch_folder
from kitstock.schemas import RECIPES, STOCK_EXPORT
from kitstock.sources.csv_files import read_csv, write_csv_files
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.store import Store


def csv_stock_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    stock_folder: str | None = None,
) -> DataFrame:
    """Load the stock export files into the typed table ``stock_export`` without rejecting any rows."""
    return Store(spark, output).replace(
        "stock_export", read_stock_export(spark, source, stock_folder)
    )


def csv_recipe_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    recipe_folder: str | None = None,
) -> DataFrame:
    """Load the manually maintained recipe sheets into the typed table ``recipes`` without rejecting any rows."""
    return Store(spark, output).replace(
        "recipes", read_recipe_sheets(spark, source, recipe_folder)
    )


def read_stock_export(
    spark: SparkSession, source: Source, stock_folder: str | None = None
) -> DataFrame:
    """Read stock exports from ``stock_folder``, defaulting to the files archived in ``stock_export_lines``."""
    return read_csv(
        spark,
        stock_folder or _unpack_archived_files(spark, source, "stock_export_lines"),
        STOCK_EXPORT,
    )


def read_recipe_sheets(
    spark: SparkSession, source: Source, recipe_folder: str | None = None
) -> DataFrame:
    """Read recipe sheets from ``recipe_folder``, defaulting to the files archived in ``recipe_sheet_lines``."""
    return read_csv(
        spark,
        recipe_folder or _unpack_archived_files(spark, source, "recipe_sheet_lines"),
        RECIPES,
    )


def _unpack_archived_files(spark: SparkSession, source: Source, table: str) -> str:
    folder = create_scratch_folder(spark, table).path
    write_csv_files(Inputs(spark, source)[table], folder)
    return folder
