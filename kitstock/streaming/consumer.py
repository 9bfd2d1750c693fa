"""Base class for streaming consumers that read a landing folder and process micro-batches idempotently."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kitstock.folders import scratch_scope
from kitstock.schemas import STOCK_UPDATES, to_ddl
from kitstock.sources.store import Store

log = logging.getLogger(__name__)

# Allowed lateness: event-time streams drop updates logged more than this long after the change.
MAX_DELAY = timedelta(hours=24)


class Consumer(ABC):
    """Streams data from a landing folder into the tables of a store.

    The checkpoint is stored alongside the tables, so the two stay in sync and a new consumer on the same
    store resumes where the previous one stopped. Use a separate store for each consumer.
    """

    name: str
    output_mode = "append"

    def __init__(self, store: Store) -> None:
        self.store = store

    def source(self, landing: str, **options: str) -> DataFrame:
        """Return the streaming DataFrame. By default, read Parquet stock updates recursively from ``landing``."""
        reader = self.store.spark.readStream.schema(to_ddl(STOCK_UPDATES))
        return reader.options(recursiveFileLookup="true", **options).parquet(
            str(landing)
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. An interrupted batch is retried with the same rows and batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(
        self, landing: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted.

        ``options`` are passed to the file source. Use ``maxBytesPerTrigger`` to limit the micro-batch size.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source(landing, **options)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                (self.store.folder / "checkpoints" / self.name).path,
            )
            .foreachBatch(self._process_in_scope)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing: str, **options: str) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing, **options).awaitTermination()

    def step(self, batch_id: int | str) -> Store:
        """Return a view of the store that makes retries of this micro-batch idempotent."""
        return self.store.step(f"{self.name}-{batch_id}")

    def _process_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, batch_id)
        log.info("Stream %s took in batch %d", self.name, batch_id)
