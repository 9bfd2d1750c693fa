"""Near-duplicate detection: ProbMinHash signatures, LSH banding, exact verification and connected components.

1. Exact duplicates are collapsed to one representative, so they need no pairwise comparison.
2. Texts that share a band are assigned to a *candidate group* keyed by the bucket's smallest id, its pivot.
3. Each group is partitioned into tiles of bounded size. Verifying the texts within a tile emits fewer edges
   than the tile has texts; candidate pairs are never materialized.
4. If a group spans multiple tiles and still contains multiple clusters, its texts are regrouped by their rarest
   shingles (:mod:`kitstock.llm.prefix_filter`). Only texts that could still match are compared again.

Bucket sizes are therefore uncapped, and every sufficiently similar pair that shares a band ends up in one cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.llm.prefix_filter import (
    is_faint,
    find_shared_prefixes,
    filter_candidate_prefixes,
)
from kitstock.llm.probminhash import Shingles
from kitstock.llm.runtime import (
    skew_join,
    salted_join,
    select_valid_texts,
    map_text_batches,
    quoted,
    split_by_key_filter,
    checkpoint_to_scratch,
    salt_bitmask,
    join_result_column,
)
from kitstock.operators.graphs import connected_components

# Minimum size in bytes that a text counts towards a tile. This bounds the number of texts per tile.
MIN_LOAD = 1024

# Load of a full tile. Loads are integers so that tile assignment is deterministic across task retries.
_TILE_LOAD = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no band; it drops sharply above it.
    ``band_rows`` and ``tile_bytes`` affect only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    band_rows: int = 6
    tile_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its transitive near-duplicate cluster.

    Case and whitespace differences are ignored. Texts shorter than a shingle match only exact duplicates, texts
    without words all match each other, and each null text forms its own cluster. The threshold is inclusive.
    An empty input returns an empty DataFrame.
    """
    joined, class_id_col = join_result_column(
        docs.select("doc_id"), _find_non_canonical_docs(docs, similarity), "class_id"
    )
    return joined.select("doc_id", F.coalesce(class_id_col, "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each cluster found by :func:`cluster_near_duplicates`."""
    non_canonical_ids = _find_non_canonical_docs(docs, similarity).select("doc_id")
    repeated_ids = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    possible_duplicates, unaffected_docs = split_by_key_filter(
        docs, non_canonical_ids.union(repeated_ids)
    )
    deduplicated = possible_duplicates.join(
        non_canonical_ids, "doc_id", "left_anti"
    ).dropDuplicates(["doc_id"])
    return unaffected_docs.union(deduplicated.select(*map(quoted, docs.columns)))


def _find_non_canonical_docs(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for documents that do not have the smallest id in their cluster."""
    texts = select_valid_texts(docs)
    sketches = checkpoint_to_scratch(_compute_sketches(texts, similarity))
    representatives = checkpoint_to_scratch(
        sketches.groupBy("high", "low").agg(
            F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
        )
    )
    bucket_entries = representatives.select(
        F.col("node").alias("doc_id"), F.explode("buckets").alias("bucket")
    )
    members = checkpoint_to_scratch(
        _with_pivot(bucket_entries, "bucket").select("pivot", "doc_id").distinct()
    )
    member_texts = split_by_key_filter(texts, members)[0].join(
        members, "doc_id", "left_semi"
    )
    candidates = checkpoint_to_scratch(
        member_texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    )
    clusters = representatives.join(
        _find_components(members, candidates, similarity), "node", "left"
    )
    clusters = clusters.select(
        "high", "low", F.coalesce("component", "node").alias("class_id")
    )
    non_canonical = skew_join(
        sketches.drop("buckets"), clusters, ["high", "low"]
    ).filter("class_id < doc_id")
    return checkpoint_to_scratch(
        non_canonical.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        buckets = shingles.buckets(similarity.bands, similarity.band_rows)
        high, low = shingles.digests
        return {
            "doc_id": batch["doc_id"],
            "high": high,
            "low": low,
            "buckets": list(buckets),
        }

    return map_text_batches(
        texts, sketch_batch, "doc_id long, high long, low long, buckets array<long>"
    )


def _with_pivot(entries: DataFrame, group_col: str) -> DataFrame:
    """Drop single-row groups and add each remaining group's smallest ``doc_id`` as ``pivot``."""
    group_stats = entries.groupBy(group_col).agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("texts")
    )
    return skew_join(entries, group_stats.filter("texts > 1").drop("texts"), group_col)


def _find_components(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` that has a verified match, with its connected ``component``."""
    tile_fraction = F.least(
        F.greatest(F.octet_length("text"), F.lit(MIN_LOAD)) / similarity.tile_bytes,
        F.lit(0.5),
    )
    members = members.join(
        candidates.select("doc_id", F.ceil(tile_fraction * _TILE_LOAD).alias("load")),
        "doc_id",
    )
    members = checkpoint_to_scratch(
        skew_join(
            members,
            members.groupBy("pivot").agg(_parts(F.col("load")).alias("parts")),
            "pivot",
        )
    )
    tile_ids = F.expr(
        "if(doc_id = pivot, sequence(0, parts - 1), array(pmod(xxhash64(pivot, doc_id), parts)))"
    )
    tiles = members.select(
        "pivot",
        "doc_id",
        F.col("doc_id").alias("component"),
        F.explode(tile_ids).alias("tile"),
    )
    components = connected_components(_verify(tiles, candidates, similarity))

    multi_tile_members = members.filter("parts > 1").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = multi_tile_members.withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    unresolved = checkpoint_to_scratch(
        _with_largest_cluster_flag(labelled, "pivot")
        .select("doc_id", "component", "load")
        .distinct()
    )
    if unresolved.isEmpty():
        return components
    edges = _verify(
        _cross_tiles(_regroup_members(unresolved, candidates, similarity)),
        candidates,
        similarity,
    )
    return connected_components(edges.union(components))


def _parts(load: Column) -> Column:
    return F.ceil(F.sum(load) / _TILE_LOAD)


def _with_largest_cluster_flag(members: DataFrame, group_col: str) -> DataFrame:
    """Keep groups with multiple clusters and flag members of each group's largest cluster (by load) as ``is_main``."""
    cluster_loads = members.groupBy(group_col, "component").agg(
        F.sum("load").alias("load"), salt_bitmask()
    )
    largest_clusters = cluster_loads.groupBy(group_col).agg(
        F.max(F.struct("load", "component")).alias("main"),
        F.count("*").alias("n"),
        F.bit_or("salts").alias("salts"),
    )
    joined = salted_join(members, largest_clusters.filter("n > 1"), group_col)
    return joined.withColumn("is_main", F.expr("component = main.component")).drop(
        "main", "n"
    )


def _regroup_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup by prefix shingle so that any two similar members of different clusters share at least one group."""
    texts = candidates.join(members, "doc_id", "left_semi")
    prefixes = checkpoint_to_scratch(
        find_shared_prefixes(
            texts, similarity.shingle_words, similarity.threshold
        ).join(members, "doc_id")
    )
    candidate_prefixes = checkpoint_to_scratch(
        filter_candidate_prefixes(
            _with_largest_cluster_flag(prefixes, "shingle"), similarity.threshold
        )
    )
    grouped = _with_pivot(candidate_prefixes, "shingle").groupBy(
        "pivot", *members.columns
    )
    return checkpoint_to_scratch(
        grouped.agg(
            is_faint(F.max("rest.mass"), similarity.threshold).alias("is_faint")
        )
    )


def _cross_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each group, except pairs within one large set that need no comparison.

    This *idle* set is the largest cluster or the members with low suffix mass (``is_faint``), whichever is larger.
    Active members are hashed to the first partitions and idle members to the rest. Each tile pairs two partitions,
    at least one of which is active.
    """
    flagged = _with_largest_cluster_flag(members, "pivot")
    load = F.col("load")
    active_partition_counts = [
        _parts(F.when(F.col(f"is_{flag}"), 0).otherwise(load)).alias(flag)
        for flag in ("main", "faint")
    ]
    layout = (
        flagged.groupBy("pivot")
        .agg(*active_partition_counts, _parts(load).alias("total"))
        .selectExpr(
            "pivot",
            "main <= faint as main_is_idle",
            "least(main, faint) as busy",
            "total + 1 as parts",
        )
        .filter("busy > 0")
    )
    is_idle = "if(main_is_idle, is_main, is_faint)"
    row_hash = "xxhash64(pivot, doc_id)"
    partition_id = F.expr(
        f"if({is_idle}, busy + pmod({row_hash}, parts - busy), pmod({row_hash}, busy))"
    )
    partner_ids = F.expr(f"explode(sequence(0, if({is_idle}, busy, parts) - 1))")
    assignments = (
        skew_join(flagged, layout, "pivot")
        .withColumn("part", partition_id)
        .withColumn("partner", partner_ids)
    )
    tile_expr = "least(part, partner) * parts + greatest(part, partner) as tile"
    return assignments.filter("part != partner").selectExpr(
        "pivot", "doc_id", "component", tile_expr
    )


def _verify(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
        pairs = list(
            shingles.spanning_links(tile["component"].to_numpy(), similarity.threshold)
        )
        source, target = tile["doc_id"].to_numpy()[
            np.array(pairs, np.intp).reshape(-1, 2).T
        ]
        return pa.table({"source": source, "target": target})

    tiles_with_text = skew_join(tiles, candidates, "doc_id")
    return tiles_with_text.groupBy("pivot", "tile").applyInArrow(
        find_edges, "source long, target long"
    )
