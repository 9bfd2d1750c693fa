"""Streaming jobs. Each processes the available new data, stops, and returns its cumulative result.

With ``landing``, a job reads the files that upstream systems write to that directory; rerun it with the same
``output`` to resume from its checkpoint. Otherwise it backfills by replaying the source's archive in
``batches`` batches, stopping and restarting the stream between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitstock.plans.incremental_feed import IncrementalFeed
from kitstock.plans.shelves import stock_state
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.sources.inputs import Inputs, Source
from kitstock.sources.store import Store
from kitstock.streaming.activity import LocationActivity
from kitstock.streaming.alerts import StockoutAlerts
from kitstock.streaming.consumer import Consumer
from kitstock.streaming.export_files import ExportTotals
from kitstock.streaming.ingest import UpdateIngest
from kitstock.streaming.replay import replay_files, replay_updates
from kitstock.streaming.stock import CurrentFeed, CurrentStock

BATCHES = 3


def stream_update_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest each stock update exactly once into a table partitioned by day, quarantining invalid updates."""
    return _run_consumer(
        UpdateIngest(Store(spark, output)), Inputs(spark, source), landing, batches
    ).result()


def stream_current_stock(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each item's latest reported stock across all locations as updates arrive."""
    return _run_consumer(
        CurrentStock(Store(spark, output)), Inputs(spark, source), landing, batches
    ).result()


def stream_channel_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    landing: str | None = None,
    batches: int = BATCHES,
    recompute: bool = False,
) -> DataFrame:
    """Incrementally update the published feed, including kits and selling rules, as stock updates arrive.

    A new output is initialized from the stock snapshot. Set ``recompute`` if anything other than stock has changed.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    feed = IncrementalFeed(inputs, store, rules)
    feed.open(lambda: stock_state(inputs["inventory"]))
    if recompute:
        feed.recompute()
    return _run_consumer(CurrentFeed(store, feed), inputs, landing, batches).result()


def stream_location_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the stock stream: hourly update counts and reporting delay for every location."""
    return _run_consumer(
        LocationActivity(Store(spark, output)), Inputs(spark, source), landing, batches
    ).result()


def stream_stockout_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit stockout and restock alerts per item and location. A backfill evaluates the log through its last update."""
    alerts = StockoutAlerts(Store(spark, output))
    _run_consumer(alerts, Inputs(spark, source), landing, batches)
    if not landing:
        alerts.close()
    return alerts.result()


def stream_export_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest stock export files as they arrive and maintain running totals per location."""
    totals = ExportTotals(Store(spark, output))
    if landing:
        totals.catch_up(landing)
    else:
        replay_files(totals, Inputs(spark, source)["stock_export_lines"], batches)
    return totals.result()


def _run_consumer(
    consumer: Consumer, inputs: Inputs, landing: str | None, batches: int
) -> Consumer:
    if landing:
        consumer.catch_up(landing)
    else:
        replay_updates(consumer, inputs["stock_updates"], batches)
    return consumer
