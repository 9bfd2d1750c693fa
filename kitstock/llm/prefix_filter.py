"""Prefix filtering: prune candidate pairs in large buckets without enumerating them or losing matches.

Shingles are sorted globally by ascending document frequency. The overlap of two texts then lies in their suffixes
starting at their first shared shingle. For a similar pair, that shingle must be in the *prefix* of both: the positions
whose suffix mass is at least the threshold. Variants of a template differ in rare shingles, so few prefixes overlap.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), for the unweighted case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitstock.llm.probminhash import Shingles
from kitstock.llm.runtime import salted_join, map_text_batches, salt_bitmask

# Tolerance applied to every bound to allow for floating-point error when summing masses.
_EPSILON = 1e-6
_SUFFIX_STAT_FIELDS = ("mass", "shingles", "lightest", "surplus")


def find_shared_prefixes(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per ``doc_id`` and prefix ``shingle`` that also occurs in another text.

    The ``rest`` struct describes the suffix starting at that shingle: total mass (``mass``), shingle count
    (``shingles``), minimum shingle mass (``lightest``) and mass in excess of ``shingles * lightest`` (``surplus``).
    """

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        shingles = Shingles.of(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"].take(shingles.owners),
            "shingle": shingles.keys.view(np.int64),
            "mass": shingles.masses,
        }

    doc_shingles = map_text_batches(
        texts, extract_shingles, "doc_id long, shingle long, mass double"
    )
    doc_freqs = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), salt_bitmask()
    )
    shared_shingles = salted_join(
        doc_shingles, doc_freqs.filter("holders > 1"), "shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    suffix_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_mass, num_shingles, min_mass = (
        agg_func("mass").over(suffix_window) for agg_func in (F.sum, F.count, F.min)
    )
    suffix_stats = _build_suffix_stats(
        total_mass, num_shingles, min_mass, total_mass - num_shingles * min_mass
    )
    return shared_shingles.select(
        "doc_id", "shingle", suffix_stats.alias("rest")
    ).filter(F.col("rest.mass") >= threshold - _EPSILON)


def filter_candidate_prefixes(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Keep the rows from :func:`find_shared_prefixes` that could be the first shared shingle of a similar pair.

    Two texts that are both ``is_main`` for a shingle need no comparison. Each text is checked against the field-wise
    maximum of its candidates' suffix statistics, so a single aggregation replaces the pairwise checks.
    """

    def max_stats(suffix_stats: Column) -> Column:
        return _build_suffix_stats(
            *[F.max(suffix_stats[field]) for field in _SUFFIX_STAT_FIELDS]
        )

    suffix_stats = F.col("rest")
    is_main = F.col("is_main")
    agg_exprs = max_stats(suffix_stats).alias("any"), max_stats(
        F.when(~is_main, suffix_stats)
    ).alias("stray")
    joined = salted_join(
        prefixes, prefixes.groupBy("shingle").agg(*agg_exprs, salt_bitmask()), "shingle"
    )
    candidate_stats = F.when(is_main, F.col("stray")).otherwise(F.col("any"))
    return joined.filter(
        _may_reach_threshold(suffix_stats, candidate_stats, threshold)
    ).drop("any", "stray")


def is_faint(suffix_mass: Column, threshold: float) -> Column:
    """Check whether the suffix mass is so low that no two texts flagged by this check can reach the threshold."""
    return suffix_mass < 2 * threshold / (1 + threshold) - _EPSILON


def _build_suffix_stats(*stats: Column) -> Column:
    return F.struct(
        *[stat.alias(name) for stat, name in zip(stats, _SUFFIX_STAT_FIELDS)]
    )


def _may_reach_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Check the similarity upper bound ab / (a + b - ab), where a and b bound each text's mass on shared shingles."""
    max_overlap = F.least(left["shingles"], right["shingles"])
    a, b = (
        F.least(stats["mass"], stats["surplus"] + max_overlap * stats["lightest"])
        for stats in (left, right)
    )
    return a * b >= (threshold - _EPSILON) * (a + b - a * b)
