"""Backfill a stream by replaying an archived log or archived files as they would have arrived.

Progress is derived from the landing folder itself, and each batch is published there atomically. Delivery is
therefore exactly-once even if a replay is interrupted and resumes with different batching, on another cluster,
or after the archive has grown.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.folders import Folder
from kitstock.operators.grouping import quantile_range_filters
from kitstock.operators.joins import anti_join
from kitstock.operators.lineage import materialize
from kitstock.plans.shelves import split_log_into_batches
from kitstock.sources.csv_files import file_key, write_csv_files, written_file_keys
from kitstock.streaming.consumer import Consumer


def replay_updates(consumer: Consumer, updates: DataFrame, num_batches: int) -> None:
    """Replay updates in log order, running the stream to completion after each batch."""
    landing = _get_landing_folder(consumer)
    if landing.names():
        landed_ids = updates.sparkSession.read.schema("update_id bigint").parquet(
            landing.path, recursiveFileLookup=True
        )
        updates = materialize(updates.join(landed_ids, "update_id", "left_anti"))
    batches = split_log_into_batches(updates, num_batches)
    _replay_batches(
        consumer, batches, lambda df, path: df.write.parquet(path, compression="zstd")
    )


def replay_files(consumer: Consumer, lines: DataFrame, num_batches: int) -> None:
    """Replay a table of lines as complete CSV files, with roughly the same number of files per batch."""
    landing = _get_landing_folder(consumer)
    if landing.names():
        landed_keys = written_file_keys(lines.sparkSession, landing.path)
        lines = materialize(anti_join(lines, landed_keys, file_key("file_name")))
    predicates = quantile_range_filters(
        lines.select("file_name").distinct(), F.hash("file_name"), num_batches
    )
    _replay_batches(
        consumer, [lines.filter(predicate) for predicate in predicates], write_csv_files
    )


def _get_landing_folder(consumer: Consumer) -> Folder:
    return consumer.store.folder / "landing"


def _replay_batches(
    consumer: Consumer,
    batches: Sequence[DataFrame],
    write: Callable[[DataFrame, str], None],
) -> None:
    landing = _get_landing_folder(consumer)
    landing.create()
    for batch_df in batches:
        with consumer.store.folder.draft("batch") as staging:
            write(batch_df, staging.path)
            staging.move_to(landing / staging.name)
        consumer.catch_up(landing.path)
