"""Spark utilities for the corpus operators: configuration, shipping code to executors, and skew-aware joins."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas import types as pandas_types
from pyspark.sql.types import StructType

from kitstock.folders import Folder, get_application_folder
from kitstock.operators.lineage import materialize
from kitstock.session import RUNTIME_SETTINGS, apply_defaults

# Vectorized code uses tens of bytes of memory per byte of text, so Python workers process text in small batches.
PORTION_BYTES = 1 << 20
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2000000"}

# Number of 64-bit words in the bitmap that prefilters documents by id. This caps the broadcast size.
SCREEN_WORDS = 1 << 20

_SALTS = 64
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE = Path(__file__).parents[1]


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<source>/<table>.parquet``."""
    return apply_defaults(spark).read.parquet(f"{source}/{table}.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers and limit their Arrow batch size."""
    apply_defaults(spark, RUNTIME_SETTINGS | ARROW_SETTINGS)
    _ship_package(spark.sparkContext, get_application_folder(spark))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes, which Spark accepts but Python rejects, with U+FFFD."""
    return F.make_valid_utf8(text)


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` from the rows where neither is null."""
    non_null_docs = docs.where("doc_id is not null and text is not null")
    return non_null_docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    )


def iter_batch_slices(texts: pa.Array, size: int = PORTION_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(texts),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    )


def map_text_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``function`` to batches sized by their ``text``. It must return a dict of the columns in ``schema``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    function(batch[batch_slice]), arrow_schema
                )

    return rows.mapInArrow(process_batches, schema)


def skew_join(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can split a skewed key across tasks.

    AQE only does so when both sides come directly from a shuffle, so any existing partitioning is hidden from
    the planner.
    """
    apply_defaults(rows.sparkSession)
    first_key, *other_keys = [keys] if isinstance(keys, str) else keys
    left, right = (
        side.withColumn(first_key, F.greatest(first_key, first_key))
        for side in (rows, table)
    )
    return left.join(right, [first_key, *other_keys], how)


def salt_bitmask() -> Column:
    """Aggregate the salts of a group's documents into the ``salts`` bitmask used by :func:`salted_join`."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _salt())).alias(
        "salts"
    )


def salted_join(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join per-group aggregates using :func:`skew_join`, salting the key to spread groups of any size across tasks.

    A group is replicated only for the salts in its :func:`salt_bitmask`, so a small group never has more copies
    than it has rows.
    """
    salted_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    salted_groups = salted_groups.where(F.getbit("salts", "salt") == 1).drop("salts")
    return skew_join(
        rows.withColumn("salt", _salt()), salted_groups, [key, "salt"]
    ).drop("salt")


def join_result_column(
    docs: DataFrame, results: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join ``column`` from ``results`` (unique by ``doc_id``). Return the DataFrame and the column's alias."""
    temp_col = private_name(column)
    joined = skew_join(
        docs, results.select("doc_id", F.col(column).alias(temp_col)), "doc_id", "left"
    )
    return joined.select(*map(quoted, docs.columns), temp_col), temp_col


def split_by_key_filter(
    docs: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling them, into rows whose integer ``key`` may be in ``keys_df`` and the rest.

    Only the possible matches need to be shuffled for an exact join. Keys are hashed into a bitmap of bounded size,
    so a very large key set sends more false positives to that join but never changes its result.
    """
    word_col = private_name("word")
    bits_col = private_name("bits")
    bit_index = F.pmod(
        F.xxhash64(F.col(key).cast("long")), F.lit(64 * SCREEN_WORDS)
    ).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = keys_df.groupBy(F.shiftright(bit_index, 6).alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    is_set = (
        (F.shiftright(bit_index, 6) == F.col(word_col))
        & (F.col(bits_col).bitwiseAND(mask) != 0)
        & F.isnotnull(key)
    )
    return docs.join(F.broadcast(bitmap), is_set, "left_semi"), docs.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared scratch folder and let Spark clean up the upstream shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query in the block ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def private_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_arrow_schema(schema: str) -> pa.Schema:
    return pandas_types.to_arrow_schema(StructType.fromDDL(schema))


def _salt() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int")


@cache
def _ship_package(context: SparkContext, shared: Folder) -> None:
    if not _PACKAGE.is_dir():
        return  # The package was imported from an archive that spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(_PACKAGE.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = shared.fresh("code")
    folder.write_note(f"{folder.name}.zip", archive.getvalue())
    context.addPyFile(f"{folder.path}/{folder.name}.zip")
