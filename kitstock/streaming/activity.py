"""Hourly update counts and reporting delay per location, as a watermarked streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.text import null_to_empty
from kitstock.functions.times import SECOND, elapsed_units, exceeds_duration, utc_hour
from kitstock.sources.inputs import empty_dataframe
from kitstock.streaming.consumer import MAX_DELAY, Consumer

HOURS_TABLE = "location_hours"

_KEY_SCHEMA = {
    "location_id": "string",
    "hour_start": "timestamp",
    "window_start": "timestamp",
}
_HOURS_SCHEMA = {
    **_KEY_SCHEMA,
    "updates": "bigint",
    "empty_updates": "bigint",
    "max_delay_seconds": "bigint",
}


class LocationActivity(Consumer):
    """Counts deduplicated updates per location and hour. Files must arrive in log order.

    The watermark limits state to about a day. Event time is the earlier of ``changed_at`` and ``logged_at``, so
    clock skew at one location cannot advance the watermark and cause other locations' updates to be dropped.
    """

    name = "location_activity"
    output_mode = "update"

    def source(self, landing: str, **options: str) -> DataFrame:
        updates = super().source(landing, **options)
        return (
            updates.filter(~exceeds_duration("changed_at", "logged_at", MAX_DELAY))
            .withColumn("event_time", F.least("changed_at", "logged_at"))
            .withWatermark("event_time", f"{MAX_DELAY // SECOND + 1} seconds")
            .dropDuplicates(["update_id", "event_time"])
            .groupBy(
                null_to_empty("location_id").alias("location_id"),
                utc_hour("changed_at").alias("hour_start"),
                F.window("event_time", "1 hour"),
            )
            .agg(
                F.count("*").alias("updates"),
                F.count_if(null_to_zero("quantity_available") <= 0).alias(
                    "empty_updates"
                ),
                F.max(elapsed_units("changed_at", "logged_at")).alias(
                    "max_delay_seconds"
                ),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each batch contains updated totals, so the merge is idempotent. Skipping a retry would lose Spark's state.
        hourly_stats = batch_df.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        self.store.merge(HOURS_TABLE, hourly_stats, list(_KEY_SCHEMA))

    def result(self) -> DataFrame:
        """Return one row per location and hour, including windows that are still open."""
        hourly_stats = self.store.read(
            HOURS_TABLE, default=empty_dataframe(self.store.spark, _HOURS_SCHEMA)
        )
        return hourly_stats.groupBy("location_id", "hour_start").agg(
            F.sum("updates").alias("updates"),
            F.sum("empty_updates").alias("empty_updates"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
