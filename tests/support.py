"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import importlib
import math
import os
import pkgutil
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kitstock import jobs
from kitstock.folders import Folder
from kitstock.operators import lineage
from kitstock.schemas import TABLES

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(days: float = 0, hours: float = 0, seconds: float = 0) -> datetime:
    return START_TIME + timedelta(days=days, hours=hours, seconds=seconds)


def make_arrow_table(rows: Sequence[Sequence], schema: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table from rows, padding short rows with nulls."""
    columns = {
        name: pa.array(
            [row[i] if i < len(row) else None for row in rows], ARROW_TYPES[dtype]
        )
        for i, (name, dtype) in enumerate(schema.items())
    }
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from rows. The schema is a mapping or a DDL string such as ``"name string, units int"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_source(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the source tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(table, []), schema), folder / f"{table}.parquet"
        )
    return str(folder)


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{source}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def find_jobs_with_sql() -> dict[str, tuple]:
    """Return ``{name: (job, sql)}`` for each job with a ``<JOB>_SQL`` constant in its companion ``_sql`` module."""
    jobs_with_sql = {}
    for module in pkgutil.iter_modules(jobs.__path__):
        if module.name.endswith("_sql") and module.name != "common_sql":
            sql_module = importlib.import_module(f"kitstock.jobs.{module.name}")
            job_module = importlib.import_module(
                sql_module.__name__.removesuffix("_sql")
            )
            for name, job in vars(job_module).items():
                if getattr(job, "__module__", None) == job_module.__name__ and hasattr(
                    sql_module, f"{name.upper()}_SQL"
                ):
                    jobs_with_sql[name] = job, getattr(
                        sql_module, f"{name.upper()}_SQL"
                    )
    return jobs_with_sql


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Sequence[Sequence] | DataFrame | pa.Table
) -> None:
    """Assert rows match in any order, including duplicates. Doubles use a tolerance, as summation order can vary."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else list(map(tuple, expected))
    )
    actual_rows = sorted(collect_rows(result), key=_order)
    expected_rows = sorted(expected_rows, key=_order)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_agree, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    actual = result.toArrow()
    expected = run_sql(source, sql)
    assert [(field.name, _base_type_name(field.type)) for field in actual.schema] == [
        (field.name, _base_type_name(field.type)) for field in expected.schema
    ]
    assert_rows_equal(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scratch_tables() -> Iterator[list[int]]:
    """Yield a list that records the row count of each scratch table written inside the block."""
    row_counts = []
    write_and_read = lineage._write_and_read

    def write_and_count(df: DataFrame, folder: Folder) -> DataFrame:
        written_df = write_and_read(df, folder)
        row_counts.append(written_df.count())
        return written_df

    with mock.patch.object(lineage, "_write_and_read", write_and_count):
        yield row_counts


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    row_counts = []
    tag = uuid4().hex
    sc = spark.sparkContext
    sc.addJobTag(tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark may already have evicted skipped stages from its status store.
    for stage in filter(tracker.getStageInfo, stages):
        row_counts.append(
            jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        )


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Fail a write to the table after its data files are written but before they are committed."""
    write_note = Folder.write_note

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if Path(folder.path).parent.name == table:
            raise Stopped(table)
        write_note(folder, name, text)

    with mock.patch.object(Folder, "write_note", fail_on_commit):
        yield


def _base_type_name(arrow_type: pa.DataType) -> str:
    return str(arrow_type).split("[")[0].split("<")[0]


def _order(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _agree(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-9)
    return ours == theirs
