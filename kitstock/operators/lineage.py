"""Truncate lineage by materializing DataFrames in the shared checkpoint folder.

A materialized table survives executor loss. Unlike ``DataFrame.checkpoint``, it also gives Spark accurate
size statistics for join planning and supports column pruning downstream.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kitstock.folders import Folder, OwnedFolder, create_scratch_folder

log = logging.getLogger(__name__)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to Parquet and return a DataFrame that scans the written files."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect aggregate metrics of bounded size during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized, observation.get


def with_row_id(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but add a row ID that distinguishes even exact duplicates.

    The ID is a hash of the file name and row index, so it is stable across task retries.
    """
    return materialize(rows).withColumn(
        name, F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )


class LoopState:
    """The materialized state of an iterative algorithm, with metrics collected on each write.

    Only the latest iteration is retained, so storage does not grow with the number of iterations.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        self._measures = [metric.alias(name) for name, metric in metrics.items()]
        self._folder: OwnedFolder | None = None
        self.figures: dict[str, Any] = {}
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Replace the state. DataFrames derived from the previous state can no longer be evaluated."""
        observation = Observation()
        folder = create_scratch_folder(rows.sparkSession, "pass")
        self.rows = _write_and_read(rows.observe(observation, *self._measures), folder)
        self._earlier_figures, self.figures = self.figures, observation.get
        log.info("Finished a pass with %s", self.figures)
        if self._folder:
            self._folder.remove()
        self._folder = folder

    def changed(self, metric_name: str) -> bool:
        """Return whether the last iteration changed a metric. Always true before the first iteration."""
        return (
            not self._earlier_figures
            or self._earlier_figures[metric_name] != self.figures[metric_name]
        )


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
