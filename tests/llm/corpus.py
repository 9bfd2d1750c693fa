"""Helpers for the corpus tests. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.llm.runtime import to_arrow_schema
from tests.support import get_data_folder

SAMPLE = "sf0.01"

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "position",
    "line",
    "key",
    "high",
    "count",
    "spans",
    "start",
    "class_id",
    "item_id",
    "draw",
    "a.b`c",
]


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang``, adding ``CONFLICTING_COLUMNS``."""
    docs = table(spark, rows, "doc_id long, text string, lang string")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))


def assert_columns_preserved(result: DataFrame, *added_columns: str) -> None:
    """Assert that the result has the columns of :func:`documents` followed by ``added_columns``."""
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        *CONFLICTING_COLUMNS,
        *added_columns,
    ]


def words(seed, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def sample_rows(table_name: str, size: str = SAMPLE) -> list[dict]:
    return pq.read_table(f"{get_data_folder(size)}/{table_name}.parquet").to_pylist()


def run_sql(source: str, table_name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{source}/{table_name}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def assert_no_python_udfs_or_cross_joins(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
