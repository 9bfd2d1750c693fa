"""Cross-document line deduplication for boilerplate such as menus and licence notices. Uses only Spark expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.llm.runtime import (
    skew_join,
    private_name,
    checkpoint_to_scratch,
    join_result_column,
)

WHITESPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared by :func:`line_key`. A key of at least ``min_length`` characters is common if it occurs in at
    least ``min_documents`` distinct documents. It is then kept only in the one with the largest ``doc_id``.
    Null or empty text counts as one empty line and is left unchanged; text with every line removed becomes empty.
    All rows are preserved, and an empty input returns an empty DataFrame.

    Finding common lines shuffles only 128-bit hashes and positions. Text is shuffled once, to join the positions.
    """
    return _rewrite_documents(
        docs, min_documents, min_length, ["text", "n_lines", "n_dropped"]
    )


def without_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Apply :func:`drop_common_lines` without adding the count columns. Only ``text`` changes."""
    return _rewrite_documents(docs, min_documents, min_length, ["text"])


def line_key(line: Column) -> Column:
    """Normalize a line by trimming whitespace and lowercasing ASCII letters."""
    # ``lower`` is several times faster than ``translate``, but would also change non-ASCII letters.
    is_ascii = F.length(line) == F.octet_length(line)
    lowercased = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return F.btrim(lowercased, F.lit(WHITESPACE))


def _rewrite_documents(
    docs: DataFrame, min_documents: int, min_length: int, output_cols: list[str]
) -> DataFrame:
    joined, dropped_positions = join_result_column(
        docs, _find_common_line_positions(docs, min_documents, min_length), "positions"
    )
    lines_col = private_name("lines")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    exprs = {
        "text": F.when(F.isnull(dropped_positions), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast("long"),
    }
    output_exprs = {name: exprs[name] for name in output_cols}
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_exprs)
        .drop(lines_col, dropped_positions)
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the ``positions`` of the lines to drop for each affected document."""
    lines = docs.filter("doc_id is not null").select(
        "doc_id", F.posexplode(_split_lines()).alias("position", "line")
    )
    # Wrap the key in a generator (explode) so the filter below does not evaluate it a second time.
    line_keys = lines.select(
        "doc_id", "position", F.explode(F.array(line_key(F.col("line")))).alias("key")
    )
    hash_cols = F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias(
        "low"
    )
    line_hashes = checkpoint_to_scratch(
        line_keys.filter(F.length("key") >= min_length).select(
            "doc_id", "position", *hash_cols
        )
    )
    common_lines = (
        line_hashes.groupBy("high", "low")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    duplicate_lines = skew_join(line_hashes, common_lines, ["high", "low"]).filter(
        "doc_id != keeper"
    )
    return duplicate_lines.groupBy("doc_id").agg(
        F.collect_set("position").alias("positions")
    )
