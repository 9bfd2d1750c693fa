"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_within_one_edit(
    probes: DataFrame, probe_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Join rows whose strings have a Levenshtein ``distance`` of 0 or 1.

    Each target is indexed by its exact value and by every pattern that replaces one character with a wildcard.
    Each probe looks up only the patterns within one edit, so, barring hash collisions, every candidate is a
    true match: common prefixes and clusters of similar strings produce no false positives. Each index entry
    is shuffled as two hashes, and the strings are joined back and compared only for candidate pairs.
    ``targets`` should be the larger side.
    """
    index = _explode_patterns(
        targets,
        target_col,
        first=0,
        beyond=0,
        patterns=[f"if(at = 0, xxhash64(text), {_wildcard_hash(1)})"],
    )
    # Deleting past the last character is a no-op, which covers the exact match.
    deletion_hash = "xxhash64(concat(left(text, at - 1), substring(text, at + 1)))"
    queries = _explode_patterns(
        probes,
        probe_col,
        first=1,
        beyond=1,
        patterns=[deletion_hash, _wildcard_hash(1), _wildcard_hash(0)],
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode fan-out and could trigger a broadcast.
    matches = queries.toDF("_probe", "pattern").join(
        index.toDF("_target", "pattern").hint("merge"), "pattern"
    )
    candidates = matches.drop("pattern").distinct()
    pairs = candidates.join(probes, F.col("_probe") == F.xxhash64(probe_col)).join(
        targets, F.col("_target") == F.xxhash64(target_col)
    )
    return (
        pairs.drop(*candidates.columns)
        .withColumn("distance", F.levenshtein(probe_col, target_col, 1))
        .filter("distance >= 0")
    )


def _explode_patterns(
    df: DataFrame, column: str, first: int, beyond: int, patterns: list[str]
) -> DataFrame:
    """Pair each string's hash with its patterns for every position ``at`` from ``first`` to length + ``beyond``."""
    positions = df.selectExpr(
        f"{column} as text",
        f"explode(sequence({first}, length({column}) + {beyond})) as at",
    )
    return positions.selectExpr(
        "xxhash64(text)", f"explode(array({', '.join(patterns)}))"
    )


def _wildcard_hash(num_replaced: int) -> str:
    """Return SQL that hashes the string with a wildcard replacing ``num_replaced`` characters at position ``at``."""
    return f"xxhash64(at, left(text, at - 1), substring(text, at + {num_replaced}))"
