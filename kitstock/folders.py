"""Folder utilities for the cluster's shared file system, built on the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


class Folder:
    """A path with operations that need no Spark job, such as listing it and reading or writing small files."""

    def __init__(self, context: SparkContext, path: str) -> None:
        self._context = context
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._context, f"{self.path}/{name}")

    def fresh(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self._context, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def draft(self, prefix: str) -> Iterator[OwnedFolder]:
        """Yield a staging folder from :meth:`fresh`, and delete it with any remaining contents on exit."""
        folder = self.fresh(prefix)
        try:
            yield folder
        finally:
            folder.remove()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def qualified_path(self) -> str:
        """Return the path with its scheme and host, for code unaware of Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def write_note(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically."""
        fs, path = (self / name)._resolve()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not write {self.path}/{name}")

    def read_note(self, name: str) -> str | None:
        fs, path = (self / name)._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self._context)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


class OwnedFolder(Folder):
    """A folder created by the current run. Only these folders can be deleted."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must be on the same file system and must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def install(self, name: str, target: Folder) -> None:
        """Atomically move the file ``name`` from this folder to ``target``, overwriting any existing file."""
        hadoop, (fs, path) = (
            self._context._jvm.org.apache.hadoop.fs,
            (self / name)._resolve(),
        )
        options = self._context._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            path, target._resolve()[1], options
        )

    def copy(self, name: str, new_name: str) -> None:
        """Copy a file within this folder."""
        (fs, path), (_, new_path) = (self / name)._resolve(), (
            self / new_name
        )._resolve()
        self._context._jvm.org.apache.hadoop.fs.FileUtil.copy(
            fs, path, fs, new_path, False, fs.getConf()
        )

    def remove_on_exit(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)


def get_application_folder(spark: SparkSession) -> Folder:
    """Return the application's temporary folder, shared by all executors and deleted when the application exits."""
    return _create_application_folder(
        spark.sparkContext, spark.conf.get(CHECKPOINT_DIR_KEY, None)
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new scratch folder under the application folder."""
    folder = get_application_folder(spark).fresh(prefix)
    if (tracked_folders := _scratch_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they don't accumulate in a long-running application."""
    tracked_folders: list[OwnedFolder] = []
    token = _scratch_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@cache
def _create_application_folder(
    context: SparkContext, configured: str | None
) -> OwnedFolder:
    shared_root = configured or context.getCheckpointDir()
    if not shared_root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_root = f"file://{tempfile.gettempdir()}"
    folder = Folder(context, shared_root).fresh("kitstock")
    folder.remove_on_exit()
    return folder


@cache
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
