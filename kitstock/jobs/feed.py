"""Jobs for the channel feed and its variants: the quantity to offer for every single-unit SKU."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.folders import Folder
from kitstock.functions.numbers import null_to_zero
from kitstock.jobs.files import read_recipe_sheets, read_stock_export
from kitstock.operators.lineage import materialize
from kitstock.plans.availability import Availability, feed_with_escrow
from kitstock.plans.shelves import stock_state
from kitstock.plans.staged_refresh import StagedRefresh
from kitstock.plans.stages import active_inventory
from kitstock.rules import DEFAULT_RULES, STRICT_RULES, Rules
from kitstock.sources.csv_files import LOSSLESS_CSV
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.published import PreparedTable, prepared
from kitstock.sources.store import Store


def channel_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the quantity to offer for every single-unit SKU, counting kits that could be assembled.

    Overwrites the ``sku_inventory`` and ``channel_feed`` tables in ``output`` and returns the stored feed.
    """
    return _publish(
        Availability.for_feed(Inputs(spark, source), rules), Store(spark, output)
    )


def channel_feed_strict_rules(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the feed with three kit families on hold and every base withheld from standalone sale."""
    return channel_feed(spark, source, output, STRICT_RULES)


def channel_feed_summed_locations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the feed with stock summed across locations, for sellers who ship from every site."""
    return channel_feed(spark, source, output, replace(rules, sum_locations=True))


def channel_feed_declared_widths(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the feed using the legacy database's column width limits, for comparison during a migration."""
    return channel_feed(spark, source, output, replace(rules, declared_widths=True))


def channel_feed_exact_collation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the feed using the legacy database's collation, under which Straße matches STRASSE."""
    return channel_feed(spark, source, output, replace(rules, exact_collation=True))


def channel_feed_from_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    stock_folder: str | None = None,
    recipe_folder: str | None = None,
) -> DataFrame:
    """Publish the feed from CSV stock exports and recipe sheets.

    Every exported row is treated as active. If a folder is omitted, its files are rebuilt from the source's lines.
    """
    inputs = Inputs(spark, source)
    products_df = inputs["products"]
    listings_df = inputs["listings"]
    stock_df = read_stock_export(spark, source, stock_folder)
    active_df = stock_df.withColumn(
        "quantity", null_to_zero(F.col("quantity").cast("double"))
    )
    recipes_df = read_recipe_sheets(spark, source, recipe_folder)
    return _publish(
        Availability(active_df, products_df, listings_df, recipes_df, rules),
        Store(spark, output),
    )


def channel_feed_with_escrow(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the feed with stock at escrow sites excluded from the offer and reported as ``escrow_quantity``."""
    return feed_with_escrow(Inputs(spark, source), rules)


def feed_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the feed as CSV files for the channel's sender, and return the rows read back from them.

    The ``<output>/feed_export`` folder always contains exactly the latest export.
    """
    feed_df = Availability.for_feed(Inputs(spark, source), rules).feed
    with prepared(
        feed_df, Store(spark, output).folder, "feed_export", LOSSLESS_CSV
    ) as export:
        return export.publish()


def publish_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish ``sku_inventory`` and ``channel_feed`` as plain Parquet folders with stable paths across runs.

    Both are fully written before either is replaced. Use a dedicated ``output`` folder for this job.
    """
    with _prepare_results(
        Availability.for_feed(Inputs(spark, source), rules), Store(spark, output).folder
    ) as tables:
        return [table.publish() for table in tables][-1]


def feed_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate three runs of ``publish_feed`` and return the feed visible to the sender after each ``run_no``.

    The first run publishes the snapshot. The second uses the updated stock but stops after computing its rows,
    before publishing them. The third retries the second and runs to completion.
    """
    inputs = Inputs(spark, source)
    root = Store(spark, output).folder
    snapshot = Availability.for_feed(inputs, rules)
    updated = replace(
        snapshot,
        active=active_inventory(
            stock_state(inputs["inventory"], inputs["stock_updates"])
        ),
    )
    run_results = []
    for run_no, (availability, should_publish) in enumerate(
        [(snapshot, True), (updated, False), (updated, True)], start=1
    ):
        with _prepare_results(availability, root) as tables:
            for table in tables if should_publish else ():
                table.publish()
        published_df = spark.read.parquet((root / "channel_feed").path)
        run_results.append(
            materialize(published_df.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return reduce(DataFrame.union, run_results)


def staged_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the feed, checkpointing every stage, and report each stage's row count.

    To resume an interrupted run, pass the name of its ``staging-*`` folder as ``run_id``.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    run = (
        StagedRefresh.resume(inputs, store, run_id)
        if run_id
        else StagedRefresh.start(inputs, store, rules)
    )
    return run.finish()


def staged_refresh_restart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    stop_after: str = "kit_components",
) -> DataFrame:
    """Simulate failure recovery: interrupt the staged refresh, then resume it from its checkpoints."""
    store = Store(spark, output)
    interrupted_run = StagedRefresh.start(Inputs(spark, source), store, rules)
    interrupted_run.run_through(stop_after)
    return staged_refresh(
        spark, source, store.folder.path, run_id=interrupted_run.run_id
    )


@contextmanager
def _prepare_results(
    availability: Availability, root: Folder
) -> Iterator[tuple[PreparedTable, PreparedTable]]:
    with (
        prepared(availability.sku_inventory, root, "sku_inventory") as sku_table,
        prepared(
            availability.feed_from(sku_table.rows), root, "channel_feed"
        ) as feed_table,
    ):
        yield sku_table, feed_table


def _publish(availability: Availability, store: Store) -> DataFrame:
    sku_inventory_df = store.replace("sku_inventory", availability.sku_inventory)
    return store.replace("channel_feed", availability.feed_from(sku_inventory_df))
