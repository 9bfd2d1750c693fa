"""Grouping helpers that use map-side aggregation, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.text import ColumnOrName, KeyFunction, fold


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by``. The remaining columns break ties."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order_by``. The remaining columns break ties."""
    return _one_per_key(df, keys, order_by, F.max)


def distinct_spellings(
    df: DataFrame, column: str, key_func: KeyFunction = fold
) -> DataFrame:
    """Deduplicate a column by its normalized ``key``, keeping the spelling that sorts first."""
    return df.groupBy(key_func(column).alias("key")).agg(F.min(column).alias(column))


def stack_columns(
    df: DataFrame, columns: Sequence[str], output_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot several string columns into one in a single scan, dropping null and empty values."""
    return df.select(*keep, F.explode(F.array(*columns)).alias(output_col)).filter(
        F.col(output_col) != ""
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that an aggregation has a group even when the input is empty."""
    null_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    return df.unionByName(null_row, allowMissingColumns=True)


def subtotals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Compute subtotals for each of ``grouping_sets`` and a grand total in one pass.

    The grouping columns must not contain nulls, since null marks a rolled-up column in the output. Unlike a
    rollup, this returns a grand total even for empty input. It does so by appending an all-null row, which
    the aggregates must ignore.
    """
    group_cols = list(
        dict.fromkeys(name for grouping_set in grouping_sets for name in grouping_set)
    )
    padded = append_null_row(df.withColumn("_real", F.lit(True)))
    is_grand_total = F.grouping_id() == 2 ** len(group_cols) - 1
    grouped = padded.groupingSets([*grouping_sets, []], *group_cols)
    return (
        grouped.agg(*aggregates, (F.max("_real") | is_grand_total).alias("_kept"))
        .filter("_kept")
        .drop("_kept")
    )


def quantile_range_filters(
    df: DataFrame, value: Column, num_ranges: int
) -> list[Column]:
    """Return predicates that split ``value`` into up to ``num_ranges`` ascending ranges with similar row counts.

    ``value`` must be a non-null integer or timestamp. Every value falls in exactly one range.
    """
    if num_ranges < 1:
        raise ValueError(f"Rows cannot be cut into {num_ranges} ranges")
    dtype = df.select(value).schema[0].dataType
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(value.cast("bigint"), probabilities, 1000)).first()[
            0
        ]
        or []
    )
    above_bound = [value > F.lit(bound).cast(dtype) for bound in upper_bounds[:-1]]
    return [
        above_low & ~above_high
        for above_low, above_high in pairwise([F.lit(True), *above_bound, F.lit(False)])
    ]


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    order_cols = {column for column in order_by if isinstance(column, str)}
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    # Group by a hash first: this sort-based aggregate is fastest when keys differ in their first eight bytes,
    # but SKUs share a prefix. Skip collated columns, whose equal values may have different hashes.
    hash_cols = [
        name for name, dtype in df.select(*keys).dtypes if "collate" not in dtype
    ]
    deduped = df.groupBy(F.hash(F.lit(0), *hash_cols), *keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return deduped.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
