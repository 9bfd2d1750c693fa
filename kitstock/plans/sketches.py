"""Single-pass approximate aggregations using mergeable sketches. Shuffle size does not grow with row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.text import fold, null_to_empty
from kitstock.functions.times import utc_week
from kitstock.operators.grouping import subtotals, append_null_row

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MERGE_GROUPS = 512


def distinct_items(updates: DataFrame) -> DataFrame:
    """Estimate the distinct count of updated items by location and week, with subtotals and a grand total."""
    by_location_week = (
        updates.filter("name != ''")
        .groupBy(
            null_to_empty("location_id").alias("location_id"),
            utc_week("changed_at").alias("week_start"),
        )
        .agg(
            F.count("*").alias("log_rows"),
            F.hll_sketch_agg(fold("name"), HLL_BITS).alias("sketch"),
        )
    )
    return subtotals(
        by_location_week,
        [["location_id", "week_start"], ["location_id"], ["week_start"]],
        null_to_zero(F.sum("log_rows")).alias("log_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("item_estimate"),
    )


def stock_percentiles(active_stock: DataFrame) -> DataFrame:
    """Compute approximate stock quantity percentiles, per location and overall."""
    percentiles = subtotals(
        active_stock,
        [["location"]],
        F.count("quantity").alias("stock_rows"),
        F.percentile_approx(
            "quantity", list(PERCENTILES.values()), PERCENTILE_ACCURACY
        ).alias("found"),
    )
    return percentiles.withColumns(
        {name: F.get("found", i) for i, name in enumerate(PERCENTILES)}
    ).drop("found")


def busiest_items(updates: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: every item with at least ``min_share`` of the named updates, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized for
    an error under a quarter of ``min_share``, with the threshold set at three quarters. The sketches are large
    and the input has many partitions, so they are merged in two stages rather than in a single task.
    """
    num_counters = math.ceil(16 / min_share)
    max_items = math.ceil(2 / min_share)
    merged = (
        append_null_row(updates.filter("name != ''"))
        .select(
            fold("name").alias("key"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {num_counters}) as sketch"),
            F.count("key").alias("all_rows"),
        )
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
            F.sum("all_rows").alias("all_rows"),
        )
    )
    items = merged.selectExpr(
        "all_rows", f"inline(approx_top_k_estimate(sketch, {max_items}))"
    )
    heavy_hitters = items.filter("item is not null").filter(
        F.col("count") >= F.col("all_rows") * (0.75 * min_share)
    )
    return heavy_hitters.selectExpr("item as name", "count as row_estimate")
