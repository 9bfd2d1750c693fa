"""Input tables, validated against their schemas before processing starts."""

from __future__ import annotations

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from kitstock.schemas import OPTIONAL_COLUMNS, TABLES, Schema
from kitstock.session import apply_defaults

Source = str | PathLike | Mapping[str, str | DataFrame]


class MissingInput(ValueError):
    """Raised when a required table or column is missing."""


class Inputs:
    """The tables of one source, loaded lazily on first access: ``inputs["inventory"]``.

    The source is either a folder containing ``<table>.parquet`` for each table, or a mapping from table
    names to Parquet paths or DataFrames, such as ``spark.table(...)``.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = apply_defaults(spark)
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = with_schema(self._open(table), table)
        return self._opened[table]

    def _open(self, table: str) -> DataFrame:
        if not isinstance(self._source, Mapping):
            return self._spark.read.parquet(f"{self._source}/{table}.parquet")
        if table not in self._source:
            raise MissingInput(f"The source has no table {table}")
        path_or_df = self._source[table]
        return (
            path_or_df
            if isinstance(path_or_df, DataFrame)
            else self._spark.read.parquet(str(path_or_df))
        )


def with_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, raising if a required column is missing."""
    schema = TABLES[table]
    input_columns = {name.lower() for name in df.columns}
    missing = [
        name
        for name in schema
        if name not in input_columns and name not in OPTIONAL_COLUMNS
    ]
    if missing:
        raise MissingInput(f"Table {table} lacks the columns: {', '.join(missing)}")
    return df.selectExpr(
        *[
            f"cast({name if name in input_columns else 'null'} as {dtype}) as {name}"
            for name, dtype in schema.items()
        ]
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune joins and unions with it from the plan."""
    return (
        spark.range(1)
        .selectExpr(
            *[f"cast(null as {dtype}) as {name}" for name, dtype in schema.items()]
        )
        .limit(0)
    )
