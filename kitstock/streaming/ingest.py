"""Exactly-once ingestion of stock updates, with invalid records quarantined in a separate table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.text import is_named
from kitstock.functions.times import exceeds_duration, utc_day
from kitstock.operators.lineage import materialize
from kitstock.schemas import STOCK_UPDATES, to_ddl
from kitstock.sources.inputs import empty_dataframe
from kitstock.streaming.consumer import Consumer

STORED_TABLE = "stored_updates"
REJECTED_TABLE = "rejected_updates"
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

_PARTITION_SCHEMA = {"day": "date", "load_id": "string"}
_SCHEMAS = {
    STORED_TABLE: {**STOCK_UPDATES, **_PARTITION_SCHEMA},
    REJECTED_TABLE: {**STOCK_UPDATES, "reason": "string", **_PARTITION_SCHEMA},
}


def rejection_reason() -> Column:
    """Return the reason an update fails validation, or null if it is valid."""
    return (
        F.when(~is_named("name"), "missing_name")
        .when(F.isnull("quantity_available"), "null_quantity")
        .when(F.isnull("is_active"), "null_flag")
    )


class UpdateIngest(Consumer):
    """Appends each update exactly once to one of two plain Parquet tables, partitioned by change date and load ID.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. However, a
    duplicate has the same date as its original, so each batch is anti-joined against the IDs already written
    for its dates. This keeps the stream stateless and also makes batch retries idempotent.
    """

    name = "update_ingest"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = F.lit(f"{batch_id}-{uuid.uuid4().hex}")
        metadata_columns = {
            "reason": rejection_reason(),
            "day": utc_day("changed_at"),
            "load_id": load_id,
        }
        updates = materialize(batch_df.distinct().withColumns(metadata_columns))
        days = updates.agg(F.collect_set("day")).first()[0]
        for table, predicate in (
            (STORED_TABLE, "reason is null"),
            (REJECTED_TABLE, "reason is not null"),
        ):
            existing_ids = self.table(table, days).select("update_id")
            self._add(
                table,
                updates.filter(predicate).join(existing_ids, "update_id", "left_anti"),
            )

    def table(self, name: str, days: Sequence[date] | None = None) -> DataFrame:
        """Read ``STORED_TABLE`` or ``REJECTED_TABLE``. If ``days`` is given, prune partitions before listing files."""
        folder = self.store.folder / name
        spark = self.store.spark
        partitions = {entry for entry in folder.names() if entry.startswith("day=")}
        if days is not None:
            partitions &= {f"day={day}" for day in days}
        if not partitions:
            return empty_dataframe(spark, _SCHEMAS[name])
        reader = spark.read.schema(to_ddl(_SCHEMAS[name])).option(
            "basePath", folder.path
        )
        return reader.parquet(
            *[(folder / partition).path for partition in sorted(partitions)]
        )

    def result(self) -> DataFrame:
        """Return counts of stored, rejected, and stored but late updates per change date."""
        all_updates = self.table(REJECTED_TABLE).unionByName(
            self.table(STORED_TABLE), allowMissingColumns=True
        )
        is_stored = F.isnull("reason")
        return all_updates.groupBy("day").agg(
            F.count_if(is_stored).alias("stored_rows"),
            F.count("reason").alias("rejected_rows"),
            F.count_if(
                is_stored
                & exceeds_duration("changed_at", "logged_at", LATE_ARRIVAL_THRESHOLD)
            ).alias("late_rows"),
        )

    def _add(self, table: str, df: DataFrame) -> None:
        """Write the partitions of a new load.

        The partitions are new, so nothing is overwritten. Dynamic partition overwrite is used for its isolated
        staging folder; a plain append would also commit files left in the shared staging folder by a failed job.
        """
        writer = (
            df.select(*_SCHEMAS[table])
            .hint("rebalance", "day")
            .write.partitionBy(*_PARTITION_SCHEMA)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            (self.store.folder / table).path, "overwrite"
        )
