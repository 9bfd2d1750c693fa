"""CSV I/O for inbound stock exports and recipe sheets, and for the outbound feed.

Input files are UTF-8 with one header line, CRLF line endings, comma delimiters and optional double
quotes. They distinguish values that Spark's CSV reader conflates: an empty field is ``''``; ``\\N``, an unquoted
``NULL`` and a missing field are null; a quoted ``"NULL"`` is a string. They are therefore read as splittable
text files and parsed into the declared schema with column expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitstock.operators.conform import conform
from kitstock.operators.joins import join_on
from kitstock.schemas import Schema
from kitstock.session import shuffle_partitions
from kitstock.sources.store import FileFormat

# Field values that are parsed as null.
NULL_FIELDS = ("\\N", '"\\N"', "NULL")

MIN_LINES_PER_PART = 10_000

_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# RFC 4180 quoting. Null is written as an empty field and an empty string as ``""``. The reader distinguishes them
# only if ``nullValue`` is a non-empty sentinel that never occurs in the data.
_SENTINEL = uuid.uuid4().urn
_EXPORT_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
LOSSLESS_CSV = FileFormat(
    "csv",
    write_options={
        **_EXPORT_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_EXPORT_DIALECT,
        "multiLine": "true",
        "nullValue": _SENTINEL,
        "mode": "FAILFAST",
    },
)


def read_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read the CSV files under a folder into ``schema``, keeping malformed lines and skipping empty ones."""
    raw_records = spark.read.text(str(folder), lineSep="\r", recursiveFileLookup=True)
    return parse_lines(_body_lines(raw_records), schema)


def stream_csv(
    spark: SparkSession, folder: str, schema: Schema, **options: str
) -> DataFrame:
    """Stream CSV files, parsed as in :func:`read_csv`, adding each row's source ``file``.

    Part files that :func:`write_csv_files` splits from one large file share the same ``file`` value.
    """
    raw_records = spark.readStream.options(**options).text(
        str(folder), lineSep="\r", recursiveFileLookup=True
    )
    source_file = F.regexp_replace(
        "_metadata.file_path", r"/file_part=[^/]*/[^/]*$", ""
    )
    return parse_lines(_body_lines(raw_records.withColumn("file", source_file)), schema)


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Replace ``raw_text`` with its parsed fields, mapped to ``schema`` by position."""
    line = F.col("raw_text")
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    tokenized = lines.withColumn(
        "_fields",
        F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ",")),
    )
    fields = {
        name: _parse_field(F.get("_fields", position))
        for position, name in enumerate(schema)
    }
    return conform(tokenized.withColumns(fields).drop("raw_text", "_fields"), schema)


def parse_line_table(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse CSV files stored as a table of ``file_name``, ``line_no`` and ``raw_text``, skipping their headers."""
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    data_lines = join_on(lines, headers, ["file_name", "line_no"], how="left_anti")
    return parse_lines(data_lines.select("raw_text"), schema)


def write_csv_files(
    lines: DataFrame, folder: str, lines_per_part: int | None = None
) -> None:
    """Append a table of lines to a folder as CSV files.

    To avoid write skew, a file with more than one task's share of the lines is split into part files,
    each starting with the header. The output is partitioned by each file's :func:`file_key`.
    """
    part_size = lines_per_part or max(
        lines.count() // shuffle_partitions(lines.sparkSession), MIN_LINES_PER_PART
    )
    chunked_lines = lines.withColumn("file_part", F.expr(f"line_no div {part_size}"))
    repeated_headers = (
        chunked_lines.groupBy("file_name", "file_part")
        .agg(F.min(F.struct("line_no", "raw_text")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .filter("first.line_no > header.line_no")
        .select("file_name", "file_part", "header.*")
    )
    (
        chunked_lines.unionByName(repeated_headers)
        .withColumn("file_name", file_key("file_name"))
        .repartition("file_name", "file_part")
        .sortWithinPartitions("file_name", "file_part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "file_part")
        .text(str(folder), lineSep="\r\n")
    )


def file_key(file_name: Column | str) -> Column:
    """Hash a file name of any length into a directory name that is valid on any file system."""
    return F.sha2(file_name, 256)


def written_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``key`` of each file that :func:`write_csv_files` wrote under a folder, without opening any files."""
    files = spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True)
    return files.select(
        F.regexp_extract("path", r"/file_name=(\w+)/[^/]+/[^/]+$", 1).alias("key")
    ).distinct()


def _body_lines(raw_records: DataFrame) -> DataFrame:
    """Extract non-empty data lines from CR-delimited records. Every line except the header follows a line feed."""
    lines = raw_records.selectExpr(
        "*", r"posexplode(split(value, '\n')) as (line_feeds, raw_text)"
    )
    return lines.filter("line_feeds > 0 and raw_text != ''").drop("value", "line_feeds")


def _parse_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
    return F.when(~field.isin(*NULL_FIELDS), text)
