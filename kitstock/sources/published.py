"""Publish tables to fixed paths, for consumers that simply read every file in a directory.

A table consists of the files ``part-00000``, ``part-00001`` and so on. A run writes all its rows to a staging
directory before replacing each of these files. Leftover part files are replaced with empty ones. As a result, no
stale rows or copies remain, no path is ever deleted, and other files in the directory are untouched.

The publish step is fast and copies no data, but it is not atomic across files: start consumers after the job
finishes, and rerun a job that stopped while publishing. Concurrent writers to one directory are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kitstock.folders import Folder, OwnedFolder
from kitstock.sources.store import PARQUET, FileFormat


@dataclass(frozen=True)
class PreparedTable:
    """A fully staged table that is not yet visible to readers of the target path."""

    rows: DataFrame
    _draft: OwnedFolder
    _place: Folder
    _format: FileFormat

    def publish(self) -> DataFrame:
        """Move the staged files to the target path and return the published table."""
        self._place.create()
        existing_names = {
            name
            for name in self._place.names()
            if re.fullmatch(rf"part-\d+\.{self._format.name}", name)
        }
        staged_parts = {
            f"part-{index:05d}.{self._format.name}": part
            for index, part in enumerate(_parts(self._draft))
        }
        for name, part in staged_parts.items():
            self._draft.install(part, self._place / name)
        if stale_names := existing_names - staged_parts.keys():
            _write(self.rows.limit(0), self._draft, self._format)
            (empty_part,) = _parts(self._draft)
            for name in stale_names:
                self._draft.copy(empty_part, name)
                self._draft.install(name, self._place / name)
        return _read(self.rows, self._place, self._format)


@contextmanager
def prepared(
    rows: DataFrame, root: Folder, table: str, file_format: FileFormat = PARQUET
) -> Iterator[PreparedTable]:
    """Stage the rows for ``<root>/<table>``. They are discarded unless published within the ``with`` block."""
    with root.draft(f"draft-of-{table}") as staging_dir:
        _write(rows, staging_dir, file_format)
        yield PreparedTable(
            _read(rows, staging_dir, file_format),
            staging_dir,
            root / table,
            file_format,
        )


def _parts(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith("part-")]


def _write(rows: DataFrame, folder: Folder, file_format: FileFormat) -> None:
    rows.write.save(
        folder.path, file_format.name, "append", **file_format.write_options
    )


def _read(template_df: DataFrame, folder: Folder, file_format: FileFormat) -> DataFrame:
    schema = template_df.schema.toNullable()
    return template_df.sparkSession.read.load(
        folder.path, file_format.name, schema, **file_format.read_options
    )
