"""Versioned result tables stored as immutable folders of Parquet files.

Each write creates a new version folder, ``<root>/<table>/v00000007-<id>``, which becomes visible only once
its commit marker is written. Readers therefore always see a complete snapshot, a job can read the table it
is overwriting, and a partial write has no effect.

A write is either a full snapshot or a delta of changed rows that is merged on read, so the cost of a merge
is proportional to the size of the change. Periodic compaction rewrites the table to keep the number of
folders bounded. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import copy
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.folders import Folder, OwnedFolder, create_scratch_folder
from kitstock.operators.grouping import last_per_key
from kitstock.operators.joins import upsert

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"

# Maximum number of merges or appends on top of a full snapshot before the next one triggers compaction.
MAX_MERGES = 8
MAX_APPENDS = 64


@dataclass(frozen=True)
class FileFormat:
    name: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat()


@dataclass(frozen=True)
class _Version:
    """Metadata for a committed write, as recorded in its commit marker."""

    folder: Folder
    mode: str
    key: list[str]
    step: str | None
    schema: str
    format: str
    options: dict[str, str]


class Store:
    """Versioned tables under a root folder, by default a scratch folder that lasts until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            Folder(spark.sparkContext, root)
            if root
            else create_scratch_folder(spark, "output")
        )
        self._step: str | None = None
        self._written: dict[str, OwnedFolder] = {}
        self._known: dict[str, _Version] = {}

    def step(self, step_id: str) -> Store:
        """Return an idempotent view of the store for a retryable unit of work, such as a micro-batch.

        The view reads each table as it was before the step and skips writes committed by an earlier attempt.
        """
        view = copy.copy(self)
        view._step = step_id
        return view

    def exists(self, table: str) -> bool:
        return bool(self._current(table, without_last=self.is_written(table)))

    def is_written(self, table: str) -> bool:
        """Return whether this step has already committed its write to the table."""
        return bool(self._step) and any(
            version.step == self._step for version in self._current(table)[-1:]
        )

    def read(self, table: str, default: DataFrame | None = None) -> DataFrame:
        """Read a table, or return ``default`` if it does not exist yet."""
        versions = self._current(table, without_last=self.is_written(table))
        if versions:
            return self._combine(versions)
        if default is None:
            raise FileNotFoundError(f"No table {table} under {self.folder.path}")
        return default

    def read_or_create(
        self, table: str, build_initial_df: Callable[[], DataFrame]
    ) -> DataFrame:
        return (
            self.read(table)
            if self.exists(table)
            else self.replace(table, build_initial_df())
        )

    def replace(
        self, table: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self._write(table, df, "replace", file_format=file_format)
        return self._combine(self._current(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table. Appends and merges cannot be mixed on the same table."""
        versions = self._current(table)
        if len(versions) > MAX_APPENDS:
            self._write(table, self._combine(versions).unionByName(df), "replace")
        else:
            self._write(table, df, "append")

    def merge(
        self,
        table: str,
        changes: DataFrame,
        key: Sequence[str],
        file_format: FileFormat = PARQUET,
    ) -> None:
        """Upsert ``changes`` into the table, replacing all stored rows with a matching key.

        Keys must be unique in ``changes``. Key matching is null-safe.
        """
        versions = self._current(table)
        if not versions:
            self._write(table, changes, "replace", file_format=file_format)
        elif len(versions) > MAX_MERGES:
            self._write(
                table,
                upsert(self._combine(versions), changes, key),
                "replace",
                file_format=file_format,
            )
        else:
            self._write(table, changes, "merge", key, file_format)

    def layers(self, table: str) -> DataFrame:
        """Return the union of the table's active versions, including rows superseded by a later merge.

        ``layer`` is the zero-based version index. Unlike :meth:`read`, this needs no shuffle, so callers can
        filter and project before resolving the latest row for each key.
        """
        versions = self._current(table, without_last=self.is_written(table))
        if not versions:
            raise FileNotFoundError(f"No table {table} under {self.folder.path}")
        layer_dfs = [
            self._load([version]).withColumn("layer", F.lit(i))
            for i, version in enumerate(versions)
        ]
        return reduce(DataFrame.unionByName, layer_dfs)

    def last_written(self, table: str) -> DataFrame:
        """Return only the rows from the table's latest write."""
        return self._load(self._current(table)[-1:])

    def paths(self, table: str) -> list[str]:
        """Return the paths of the table's active versions. There is only one after :meth:`replace`."""
        return [version.folder.path for version in self._current(table)]

    def superseded(self, table: str) -> list[str]:
        """Return paths that are safe to delete because neither the current nor the previous snapshot uses them.

        A store deletes only the versions it wrote. Those from earlier runs are left for their owner to clean up.
        """
        retained = [*self._current(table), *self._current(table, without_last=True)]
        names = set(self._version_names(table)) - {
            version.folder.name for version in retained
        }
        return [(self.folder / table / name).path for name in sorted(names)]

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        key: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> None:
        if self.is_written(table):
            return
        previous_versions = self._current(table)
        names = self._version_names(table)
        version_number = int(names[-1][1:9]) + 1 if names else 1
        folder = (self.folder / table).fresh(f"v{version_number:08d}")
        df.write.save(folder.path, file_format.name, **file_format.write_options)
        metadata = {
            "mode": mode,
            "key": list(key),
            "step": self._step,
            "schema": df.schema.toNullable().toDDL(),
            "format": file_format.name,
            "options": dict(file_format.read_options),
        }
        folder.write_note(COMMIT_MARKER, json.dumps(metadata))
        log.info("Wrote %s (%s) to %s", table, mode, folder.path)
        self._written[folder.name] = folder
        self._known[folder.name] = _Version(folder, **metadata)
        # Retain the previous snapshot for in-flight readers and step retries.
        self._remove_own(
            set(names) - {version.folder.name for version in previous_versions}
        )

    def _remove_own(self, names: set[str]) -> None:
        for name in names & self._written.keys():
            self._written.pop(name).remove()
            del self._known[name]

    def _version_names(self, table: str) -> list[str]:
        return [
            name
            for name in (self.folder / table).names()
            if name[0] == "v" and name[1:9].isdigit()
        ]

    def _current(self, table: str, without_last: bool = False) -> list[_Version]:
        """Return the committed versions from the last full snapshot onward, optionally as of the previous commit."""
        newest_first = (
            self._version(self.folder / table / name)
            for name in reversed(self._version_names(table))
        )
        versions: list[_Version] = []
        for version in islice(filter(None, newest_first), int(without_last), None):
            versions.insert(0, version)
            if version.mode == "replace":
                break
        return versions

    def _version(self, folder: Folder) -> _Version | None:
        if folder.name not in self._known and (
            metadata_json := folder.read_note(COMMIT_MARKER)
        ):
            self._known[folder.name] = _Version(folder, **json.loads(metadata_json))
        return self._known.get(folder.name)

    def _combine(self, versions: list[_Version]) -> DataFrame:
        base_df = self._load(
            [version for version in versions if version.mode != "merge"]
        )
        merges = [version for version in versions if version.mode == "merge"]
        if not merges:
            return base_df
        key = merges[-1].key
        if len(merges) == 1:
            return upsert(base_df, self._load(merges), key)
        delta_dfs = [
            self._load([merge]).withColumn("_merge_no", F.lit(i))
            for i, merge in enumerate(merges)
        ]
        latest_changes = last_per_key(
            reduce(DataFrame.unionByName, delta_dfs), key, ["_merge_no"]
        )
        return upsert(base_df, latest_changes.drop("_merge_no"), key)

    def _load(self, versions: list[_Version]) -> DataFrame:
        latest = versions[-1]
        paths = [version.folder.path for version in versions]
        return self.spark.read.load(
            paths, latest.format, latest.schema, **latest.options
        )
