"""Coercion of columns to their declared types without rejecting any rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import is_number, leading_number, nearest_int
from kitstock.schemas import Schema

_NUMERIC_TYPES = ("int", "float", "double")


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns of ``df`` that appear in ``schema`` to their declared types; leave the others unchanged.

    Strings are truncated to ``n`` code points for ``varchar(n)``. Strings in a numeric column are parsed
    by their numeric prefix. Numbers take the nearest value of the target type. Nulls are preserved.
    """
    return df.withColumns(
        {
            name: _convert_column(name, dtype, schema[name])
            for name, dtype in df.dtypes
            if name in schema
        }
    )


def conform_with_flags(df: DataFrame, schema: Schema) -> DataFrame:
    """Apply :func:`conform` and flag lossy conversions in ``was_cut`` and ``was_coerced``.

    Flags already set on the input stay set, so that conversions can be chained.
    """
    target_types = {
        name: schema[name]
        for name, dtype in df.dtypes
        if name in schema and dtype == "string"
    }
    checks = {
        "was_cut": [
            F.length(name) > _varchar_length(dtype)
            for name, dtype in target_types.items()
            if _varchar_length(dtype)
        ],
        "was_coerced": [
            ~is_number(name)
            for name, dtype in target_types.items()
            if dtype in _NUMERIC_TYPES
        ],
    }
    flags = {
        flag: F.array_max(
            F.array(F.col(flag) if flag in df.columns else F.lit(False), *conditions)
        )
        for flag, conditions in checks.items()
    }
    return conform(df.withColumns(flags), schema)


def union_conformed(dfs: Sequence[DataFrame], schema: Schema) -> DataFrame:
    """Map each DataFrame's columns to ``schema`` by position, conform them and union the results."""
    return reduce(DataFrame.union, [conform(df.toDF(*schema), schema) for df in dfs])


def _convert_column(name: str, source_type: str, target_type: str) -> Column:
    if max_length := _varchar_length(target_type):
        return F.substring(F.col(name).cast("string"), 1, max_length)
    value = (
        leading_number(name)
        if source_type == "string" and target_type in _NUMERIC_TYPES
        else F.col(name)
    )
    return nearest_int(value) if target_type == "int" else value.cast(target_type)


def _varchar_length(dtype: str) -> int | None:
    match = re.fullmatch(r"varchar\((\d+)\)", dtype)
    return int(match[1]) if match else None
