"""Jobs that sync the feed to the sales channel: change detection, offer upserts and the live sync."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kitstock.jobs.feed import channel_feed
from kitstock.operators.lineage import materialize
from kitstock.plans import merges
from kitstock.plans.availability import Availability
from kitstock.plans.shelves import SNAPSHOT_TIME
from kitstock.rules import DEFAULT_RULES, Rules
from kitstock.schemas import FEED_INPUTS, TABLES
from kitstock.sources.inputs import Inputs, Source, with_schema
from kitstock.sources.live import LiveSystems, to_messages
from kitstock.sources.store import Store


def feed_delta(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the changes to send to the channel: SKUs that were added, removed or updated in the feed."""
    inputs = Inputs(spark, source)
    return merges.feed_delta(
        Availability.for_feed(inputs, rules).feed, inputs["channel_offers"]
    )


def channel_offers_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert the feed into the stored ``channel_offers`` table, writing only new and changed rows.

    The table is initialized from the source's ``channel_offers``.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, output)
    feed_df = Availability.for_feed(inputs, rules).feed
    offers_df = store.read_or_create("channel_offers", lambda: inputs["channel_offers"])
    store.merge(
        "channel_offers", merges.offers_to_send(feed_df, offers_df, run_time), ["sku"]
    )
    return store.read("channel_offers")


def live_channel_sync(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    systems: LiveSystems | None = None,
) -> DataFrame:
    """Read the inputs from the live systems, write both result tables back and send the feed to the channel.

    Each live input is snapshotted once, so the whole run has a consistent view of it. Messages are written to
    the ``channel_outbox`` table before sending; if no channel is configured, they remain there for a sender. The
    channel keys offers by SKU, so the row with a null SKU is not sent. Returns the offers in the messages.
    """
    systems = systems or LiveSystems()
    fallback_inputs = Inputs(spark, source)
    store = Store(spark, output)

    def snapshot_input(table: str) -> DataFrame:
        if table not in systems.inputs:
            return fallback_inputs[table]
        return materialize(
            with_schema(systems.inputs[table].read(spark, TABLES[table]), table)
        )

    feed_df = channel_feed(
        spark,
        {table: snapshot_input(table) for table in FEED_INPUTS},
        store.folder.path,
        rules,
    )
    for table, sink in systems.results.items():
        sink.write(store.read(table))
    messages_df = to_messages(
        feed_df.filter("sku is not null"),
        "sku",
        systems.rows_per_message,
        uuid.uuid4().hex,
    )
    outbox_df = store.replace("channel_outbox", messages_df)
    if systems.channel:
        systems.channel.send(outbox_df)
    return outbox_df.select(F.inline(F.from_json("body", ArrayType(feed_df.schema))))
