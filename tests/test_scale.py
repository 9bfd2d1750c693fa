"""Tests that query plans split hot keys, prune unused columns and avoid Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from kitstock import DEFAULT_RULES
from kitstock.jobs import history, offers, stages, steps, valuation
from kitstock.jobs.kits import mount_shortage_impact
from kitstock.operators.joins import left_join_many, join_roles, lookup
from kitstock.plans.availability import Availability
from kitstock.schemas import RECIPES, TABLES
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    get_executed_plan,
    make_dataframe,
    collect_rows,
    settings,
    write_source,
)

ROWS = 90_000

# Simulate tables too large to broadcast, with the AQE size thresholds scaled down to match the test data.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def cluster(spark):
    with settings(spark, CLUSTER_SETTINGS):
        yield spark


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame in which a third of the rows share one hot key."""
    ids_df = cluster.range(ROWS, numPartitions=16)
    return ids_df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as key", "md5(string(id)) as note"
    )


def largest_task_share(df):
    row_counts = [
        count
        for _, count in collect_rows(
            df.groupBy(F.spark_partition_id()).agg(F.count_if(F.hash("*") != 0))
        )
    ]
    return max(row_counts) / sum(row_counts)


def test_lookup_against_unmaterialized_aggregate_splits_hot_key(skewed):
    totals_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(totals_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup(skewed, totals_df)) < 0.1


def test_left_join_many_handles_right_side_skew(cluster, skewed):
    keys_df = cluster.range(ROWS).selectExpr("if(id = 0, 'hot', string(id)) as key")
    assert largest_task_share(left_join_many(keys_df, skewed)) < 0.1


@pytest.mark.parametrize(
    "kit", ["md5(string(id))", "'a copy'"], ids=["distinct rows", "exact copies"]
)
def test_fan_out_joins_distribute_output_across_partitions(cluster, kit):
    kits_df = cluster.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as mount", f"{kit} as kit"
    )
    stock_df = cluster.range(20).selectExpr("'hot' as key", "double(id) as quantity")
    joined_df = join_roles(
        kits_df,
        stock_df,
        "quantity",
        {"first": F.col("mount"), "second": F.col("mount")},
        default=0.0,
    )
    assert joined_df.count() == 1000 * 20 * 20 + 2000
    assert largest_task_share(joined_df) < 0.15


def test_feed_avoids_join_fan_out_on_hot_part(cluster):
    ids_df = cluster.range(5000)
    parts_df = ids_df.select("id", F.explode(F.lit(["X46-1", "M"])).alias("name"))
    kits_df = ids_df.selectExpr(
        "'S' as sku", "'assem 6112' as product_line", "concat('X46-1_', id) as part_1"
    )
    listings_df = kits_df.withColumn("listing_code", F.expr("part_1 || '.1'"))
    recipes_df = ids_df.selectExpr(
        "'X46-1' as base_part", "'M' as mount_1", "id + 10d as mount_1_need"
    )
    feed_df = Availability(
        parts_df.selectExpr("name as item", "double(id) as quantity"),
        parts_df,
        make_dataframe(cluster, [], TABLES["listings"]).unionByName(
            listings_df, allowMissingColumns=True
        ),
        make_dataframe(cluster, [], RECIPES).unionByName(
            recipes_df, allowMissingColumns=True
        ),
        DEFAULT_RULES,
    ).feed
    assert_rows_equal(feed_df, [("S", "X46-1_0", 499, 0)])


def test_mount_shortage_impact_avoids_cross_joining_skus_and_mounts(spark, tmp_path):
    source = write_source(
        tmp_path,
        products=[("X46-1",)],
        inventory=[("X46-1", "L1", 5, 1)],
        listings=[(f"S{i}", "assem 6112", "", "X46-1_a") for i in range(100_000)],
        recipes=[("X46-1", 1, f"M{i}", 1) for i in range(30_000)],
    )
    assert_rows_equal(
        mount_shortage_impact(spark, source).groupBy("kits", "skus").count(),
        [(1, 100_000, 30_000)],
    )


def test_feed_scans_stock_once_with_column_pruning(cluster):
    plan = get_executed_plan(
        steps.rename_with_constant(cluster, get_data_folder("sf0.001"))
    )
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert sum("quantity_available" in columns for columns in scans) == 1
    assert not re.search("title|description|cost|location_id", " ".join(scans))
    assert "GreaterThan(is_active,0)" in plan


@pytest.mark.parametrize(
    "job",
    [
        stages.sku_inventory,
        offers.bundle_availability,
        history.stock_history_intervals,
        history.daily_location_stock,
        valuation.stock_abc_classes,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, job):
    assert not re.search(
        "Python|Pandas|NestedLoop|Cartesian",
        get_executed_plan(job(spark, get_data_folder("sf0.001"))),
    )
