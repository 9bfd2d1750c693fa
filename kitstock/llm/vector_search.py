"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The centroid graph is small enough to broadcast; the posting lists are a DataFrame. A vector near a cluster boundary
is replicated to several lists. A query probes the lists whose centroid is within a distance ratio of its nearest
centroid, and that ratio is tuned by measuring recall against brute force. Lists and queries are cogrouped in tiles
of bounded size, so neither a large list nor a hot one lands in a single task. Duplicate vectors are indexed once,
under their smallest id: no choice of centroids could separate them, and every probe of their list would scan them all.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kitstock.llm.centroid_graph import CentroidGraph, l2_normalize
from kitstock.llm.runtime import skew_join, prepare_workers, checkpoint_to_scratch
from kitstock.llm.words import ranges
from kitstock.session import shuffle_partitions

log = logging.getLogger(__name__)

MIN_LISTS_READ = 4
SAMPLE_ROWS_PER_LIST = 16

# Candidate distance ratios for tuning. The last one selects every list.
_RATIOS = [*(1 + 0.01 * 1.1**step for step in range(160)), math.inf]
_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. ``sample_rows`` caps the training sample, and hence the centroid count. Every row is indexed."""

    sample_rows: int = 65_536
    replicas: int = 4
    boundary_ratio: float = 1.05
    tile_rows: int = 2048


@dataclass(frozen=True)
class _MipsTransform:
    """Reduces MIPS to nearest-neighbour search by adding a dimension that gives all vectors the same norm."""

    dimensions: int
    longest: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = pc.list_slice(vectors, 0, self.dimensions)
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix.ravel()[ranges(np.arange(len(vectors)) * self.dimensions, lengths)] = (
            pc.list_flatten(vectors)
        )
        return matrix

    def stored_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = self.matrix(vectors) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.pad(l2_normalize(self.matrix(vectors)), ((0, 0), (0, 1)))


@dataclass(frozen=True)
class VectorIndex:
    """An index over the ``vec_id`` and ``embedding`` columns of a DataFrame; other columns are ignored.

    Rows with a null id, and vectors that are null, all zero or contain a null or non-finite value, are dropped
    from both the index and the queries. For duplicate ids, the lexicographically smallest vector is kept.
    Shorter vectors are zero-padded. An empty index returns no results.

    ``vectors`` holds the distinct vectors, and ``copies`` maps each duplicate's ``vec_id`` to its ``original``.
    """

    vectors: DataFrame
    copies: DataFrame
    postings: DataFrame
    space: _MipsTransform
    graph: CentroidGraph
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        prepare_workers(embeddings.sparkSession)
        valid = checkpoint_to_scratch(_select_valid_vectors(embeddings, "vec_id"))
        distinct = checkpoint_to_scratch(
            valid.groupBy("embedding").agg(
                F.min("vec_id").alias("original"), F.count("*").alias("n")
            )
        )
        duplicates = skew_join(valid, distinct.filter("n > 1"), "embedding")
        copies = checkpoint_to_scratch(
            duplicates.filter("vec_id > original").select("original", "vec_id")
        )
        vectors = distinct.selectExpr("original as vec_id", "embedding")
        norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        num_vectors, dimensions, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        space = _MipsTransform(dimensions or 1, max_norm or 1.0)
        sample = space.stored_points(
            _sample_by_hash(
                vectors, "vec_id", num_vectors, settings.sample_rows
            ).toArrow()["embedding"]
        )
        target_lists = max(
            math.isqrt(num_vectors),
            num_vectors * settings.replicas // settings.tile_rows,
        )
        num_lists = max(min(target_lists, len(sample) // SAMPLE_ROWS_PER_LIST), 1)
        graph = CentroidGraph.fit(
            sample if len(sample) else np.zeros((1, space.dimensions + 1)), num_lists
        )

        def assign_replicas(
            graph: CentroidGraph, batch: pa.Array
        ) -> tuple[np.ndarray, np.ndarray]:
            return graph.assign(
                space.stored_points(batch), settings.replicas, settings.boundary_ratio
            )

        return cls(
            vectors,
            copies,
            _assign_lists(vectors, graph, assign_replicas),
            space,
            graph,
            settings,
        )

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.96, pilot_queries: int = 256
    ) -> DataFrame:
        """Return the approximate top ``k`` ``vec_id`` values per ``query_id`` and ``embedding``, with a 1-based ``rank``.

        ``score`` is the double-precision inner product of the original vectors, and ties go to the smaller id.
        A query never matches the row with its own id, and gets fewer than ``k`` results only if no more exist.
        Enough lists are probed to reach ``recall`` against an exact search of up to ``pilot_queries`` queries.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = _select_valid_vectors(queries, "query_id")
        # Search duplicate queries once, and fetch k + 1 results because each query must exclude its self-match.
        distinct = checkpoint_to_scratch(
            queries.groupBy("embedding").agg(F.min("query_id").alias("query_id"))
        )
        pilot_sample = _sample_by_hash(
            distinct, "query_id", distinct.count(), pilot_queries
        ).toArrow()
        space = self.space
        min_probes = self._lists_that_hold(k + 1)
        ratio = self._ratio_for(
            pilot_sample, k + 1, min_probes, 1 - (1 - recall) * k / (k + 1)
        )

        def select_probes(
            graph: CentroidGraph, batch: pa.Array
        ) -> tuple[np.ndarray, np.ndarray]:
            return graph.select(space.query_points(batch), min_probes, ratio)

        top_k = _merge_top_k(
            self._scan(_assign_lists(distinct, self.graph, select_probes), k + 1), k + 1
        )
        hits_by_embedding = (
            self._with_copies(top_k, k + 1).join(distinct, "query_id").drop("query_id")
        )
        non_self_hits = F.filter(
            "found", lambda hit: hit["vec_id"] != F.col("query_id")
        )
        ranked = skew_join(queries, hits_by_embedding, "embedding").select(
            "query_id", F.posexplode(F.slice(non_self_hits, 1, k))
        )
        return ranked.selectExpr(
            "query_id", "pos + 1 as rank", "col.vec_id", "col.score"
        )

    def _with_copies(self, top_k: DataFrame, k: int) -> DataFrame:
        """Expand hits to their duplicates and return each query's top ``k`` as ``found``.

        Ties are broken by id, so only a vector's lowest-id duplicates can qualify.
        """
        copies = self.copies
        salt = F.pmod(
            F.xxhash64("vec_id"), F.lit(shuffle_partitions(top_k.sparkSession))
        )
        for partition_keys in ["original", salt], ["original"]:
            row_number = F.row_number().over(
                Window.partitionBy(*partition_keys).orderBy("vec_id")
            )
            copies = copies.withColumn("place", row_number).filter(F.col("place") < k)
        first_copies = copies.groupBy("original").agg(
            F.collect_list("vec_id").alias("copies")
        )
        hits = top_k.select(
            "query_id",
            F.inline(F.arrays_zip("vec_ids", "scores")).alias("original", "score"),
        )
        ids = F.concat(F.array("original"), F.coalesce("copies", F.array()))
        expanded_hits = skew_join(hits, first_copies, "original", "left").withColumn(
            "vec_id", F.explode(ids)
        )
        sorted_hits = F.sort_array(
            F.collect_list(F.struct(F.negate("score"), "vec_id", "score"))
        )
        return expanded_hits.groupBy("query_id").agg(
            F.slice(sorted_hits, 1, k).alias("found")
        )

    def _lists_that_hold(self, num_vectors: int) -> int:
        """Return how many lists must be probed to cover ``num_vectors`` distinct vectors in the worst case."""
        sizes = np.zeros(len(self.graph.centroids), np.int64)
        for list_id, size in (
            self.postings.filter("replica = 0").groupBy("list").count().collect()
        ):
            sizes[list_id] = size
        return max(
            int(np.searchsorted(np.cumsum(np.sort(sizes)), num_vectors)) + 1,
            MIN_LISTS_READ,
        )

    def _ratio_for(
        self, pilot_sample: pa.Table, k: int, min_probes: int, target_recall: float
    ) -> float:
        """Find the smallest distance ratio at which the pilot queries reach ``target_recall``."""
        space = self.space

        def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_top_k(space, pilot_sample, batch, k).to_batches()

        ground_truth = _merge_top_k(
            self.vectors.mapInArrow(search_exact, _TOP_K_SCHEMA), k
        )
        ground_truth = ground_truth.select(
            "query_id", F.explode("vec_ids").alias("vec_id")
        )
        neighbours = self.postings.join(F.broadcast(ground_truth), "vec_id").groupBy(
            "query_id", "vec_id"
        )
        neighbours = neighbours.agg(F.collect_list("list").alias("lists")).collect()
        if not neighbours:
            return _RATIOS[0]
        query_ids = pilot_sample["query_id"].to_numpy()
        points = space.query_points(pilot_sample["embedding"])

        def recall_at(ratio: float) -> float:
            query_indices, list_ids = self.graph.select(points, min_probes, ratio)
            probed = set(zip(query_ids[query_indices].tolist(), list_ids.tolist()))
            return np.mean(
                [
                    any((row.query_id, list_id) in probed for list_id in row.lists)
                    for row in neighbours
                ]
            )

        ratio = _RATIOS[
            bisect_left(_RATIOS, target_recall, hi=len(_RATIOS) - 1, key=recall_at)
        ]
        log.info(
            "A distance ratio of %.3f gives the pilot queries a recall of %.3f",
            ratio,
            recall_at(ratio),
        )
        return ratio

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` per tile. A tile pairs one bucket of a list with one bucket of its queries."""
        space = self.space
        num_buckets = F.ceil(F.count("*") / self.settings.tile_rows)
        vec_bucket_counts = self.postings.groupBy("list").agg(
            num_buckets.alias("vec_parts")
        )
        # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
        layout = F.broadcast(
            vec_bucket_counts.join(
                probes.groupBy("list").agg(num_buckets.alias("query_parts")), "list"
            )
        )

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            return (
                df.join(layout, "list")
                .withColumn(
                    f"{side}_part", F.expr(f"pmod(xxhash64({side}_id), {side}_parts)")
                )
                .withColumn(
                    f"{other_side}_part",
                    F.expr(f"explode(sequence(0, {other_side}_parts - 1))"),
                )
                .select("list", "vec_part", "query_part", f"{side}_id", "embedding")
                .groupBy("list", "vec_part", "query_part")
            )

        tiles = group_by_tile(probes, "query", "vec").cogroup(
            group_by_tile(self.postings, "vec", "query")
        )
        return tiles.applyInArrow(
            lambda queries, vectors: _search_top_k(space, queries, vectors, k),
            _TOP_K_SCHEMA,
        )


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = (
        F.isnotnull(id_column)
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col(id_column).cast("long").alias(id_column))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_by_hash(
    df: DataFrame, id_column: str, row_count: int, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of the ``row_count`` rows by id hash, filtering out most rows before the sort."""
    id_hash = F.xxhash64(id_column)
    return (
        df.filter(F.pmod(id_hash, F.lit(max(row_count // (2 * max_rows), 1))) == 0)
        .orderBy(id_hash)
        .limit(max_rows)
    )


def _assign_lists(
    df: DataFrame,
    graph: CentroidGraph,
    assign_fn: Callable[[CentroidGraph, pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Explode each row into one row per assigned ``list``, with ``replica`` numbering the lists nearest first."""
    broadcast_graph = df.sparkSession.sparkContext.broadcast(graph)

    @F.arrow_udf("array<int>")
    def choose_lists(vectors: pa.Array) -> pa.Array:
        row_indices, list_ids = assign_fn(broadcast_graph.value, vectors)
        offsets = np.searchsorted(row_indices, np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), list_ids.astype(np.int32)
        )

    assigned = checkpoint_to_scratch(df.withColumn("lists", choose_lists("embedding")))
    return assigned.select(*df.columns, F.posexplode("lists").alias("replica", "list"))


def _search_top_k(
    space: _MipsTransform, queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's exact top ``k`` among ``vectors``, with schema ``_TOP_K_SCHEMA``.

    Rounding in a matrix product varies by position, so the product is only used to shortlist candidates. These
    are then rescored pair by pair, so that identical vectors tie exactly.
    """
    query_matrix = space.matrix(queries["embedding"])
    vec_matrix = space.matrix(vectors["embedding"])
    k = min(k, len(vec_matrix))
    approx_scores = query_matrix @ vec_matrix.T
    tolerance = (
        1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(vec_matrix).max(initial=0)
    )
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance if k else tolerance
    )
    query_indices, vec_indices = np.nonzero(~(approx_scores < threshold[:, None]))
    scores = np.empty(len(query_indices))
    for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
        pairs = slice(start, start + _PAIR_BATCH_SIZE)
        scores[pairs] = (
            query_matrix[query_indices[pairs]] * vec_matrix[vec_indices[pairs]]
        ).sum(axis=1)

    ids = vectors["vec_id"].to_numpy()[vec_indices]
    query_offsets = np.searchsorted(query_indices, np.arange(len(query_matrix)))
    top_indices = np.lexsort((ids, -scores, query_indices))[
        (query_offsets[:, None] + np.arange(k)).ravel()
    ]
    return _build_top_k_table(
        queries["query_id"], ids[top_indices], scores[top_indices], k
    )


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results into its top ``k``, streaming the batches to bound memory use."""

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            ids, unique_indices = np.unique(
                np.append(ids, batch["vec_ids"].flatten()), return_index=True
            )
            scores = np.append(scores, batch["scores"].flatten())[unique_indices]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        yield from _build_top_k_table(
            pa.array([key[0]]), ids, scores, len(ids)
        ).to_batches()

    return partial_results.groupBy("query_id").applyInArrow(merge, _TOP_K_SCHEMA)


def _build_top_k_table(
    query_ids: pa.Array | pa.ChunkedArray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    offsets = np.arange(len(query_ids) + 1, dtype=np.int32) * k
    columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in (("vec_ids", ids), ("scores", scores))
    }
    return pa.table({"query_id": query_ids, **columns})
