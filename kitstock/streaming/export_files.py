"""Running totals per location, computed from the stock export files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.functions.numbers import null_to_zero
from kitstock.functions.text import null_to_empty
from kitstock.operators.lineage import materialize
from kitstock.schemas import STOCK_EXPORT
from kitstock.sources.csv_files import stream_csv
from kitstock.sources.inputs import empty_dataframe
from kitstock.streaming.consumer import Consumer

TOTALS_TABLE = "location_totals"
FILES_TABLE = "location_files"

_COUNT_COLUMNS = ("files", "stock_rows", "units", "null_quantities")
_TOTALS_SCHEMA = {"location": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}


class ExportTotals(Consumer):
    """Adds each file to the totals exactly once.

    A large file can span several micro-batches, so a small state table tracks which files have already been
    counted for each location.
    """

    name = "export_totals"

    def source(self, landing: str, **options: str) -> DataFrame:
        return stream_csv(self.store.spark, landing, STOCK_EXPORT, **options)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self.step(batch_id)
        file_stats = materialize(
            batch_df.groupBy(null_to_empty("location").alias("location"), "file").agg(
                F.count("*").alias("stock_rows"),
                null_to_zero(F.sum("quantity")).alias("units"),
                F.count_if(F.isnull("quantity")).alias("null_quantities"),
            )
        )
        files = file_stats.select("location", "file")
        new_files = files.join(
            store.read(FILES_TABLE, default=files.limit(0)), files.columns, "left_anti"
        )
        deltas = file_stats.unionByName(
            new_files.withColumn("files", F.lit(1)), allowMissingColumns=True
        )
        totals = store.read(
            TOTALS_TABLE, default=empty_dataframe(store.spark, _TOTALS_SCHEMA)
        ).unionByName(deltas.drop("file"))
        store.replace(
            TOTALS_TABLE,
            totals.groupBy("location").agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
            ),
        )
        store.append(FILES_TABLE, new_files)

    def result(self) -> DataFrame:
        return self.store.read(
            TOTALS_TABLE, default=empty_dataframe(self.store.spark, _TOTALS_SCHEMA)
        )
