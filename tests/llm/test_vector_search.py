"""Test the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitstock.llm import jobs, jobs_sql
from kitstock.llm.centroid_graph import CentroidGraph, l2_normalize
from kitstock.llm.vector_search import IndexSettings, VectorIndex
from tests.llm.corpus import run_sql, table
from tests.support import assert_rows_equal, get_data_folder, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def as_queries(vectors_df):
    return vectors_df.withColumnRenamed("vec_id", "query_id")


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(1)
    points = l2_normalize(
        np.concatenate(
            [rng.normal(size=(4000, 8)), 3 + 0.01 * rng.normal(size=(2000, 8))]
        )
    )
    graph = CentroidGraph.fit(points, 200)
    nearest_centroids = (
        np.square(points[:, None] - graph.centroids).sum(axis=2).argmin(axis=1)
    )
    assert np.bincount(nearest_centroids).max() < 2.5 * len(points) / 200

    point_indices, list_ids = graph.assign(points, replicas=3, ratio=1.3)
    assert (
        np.mean(
            list_ids[np.searchsorted(point_indices, np.arange(len(points)))]
            == nearest_centroids
        )
        > 0.99
    )
    assert set(np.bincount(point_indices)) == {1, 2, 3}
    probe_counts = [
        len(graph.select(points[:50], 2, ratio)[0]) for ratio in (1, 3, math.inf)
    ]
    assert 50 * 2 == probe_counts[0] < probe_counts[1] < probe_counts[2] == 50 * 200


def test_recall_ranking_and_scores_on_sample_vectors(spark):
    source = get_data_folder("sf0.1")
    exact_pdf = run_sql(source, "embeddings", jobs_sql.EXACT_NEIGHBOURS_SQL).to_pandas()
    result_pdf = (
        jobs.nearest_neighbours(spark, source)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    assert result_pdf.dtypes.equals(exact_pdf.dtypes)
    assert (
        result_pdf["rank"].tolist() == list(range(1, 21)) * exact_pdf.query_id.nunique()
    )
    assert result_pdf.groupby("query_id").score.is_monotonic_decreasing.all()
    matched_pdf = exact_pdf.merge(result_pdf, on=["query_id", "vec_id"], validate="1:1")
    assert len(matched_pdf) >= 0.93 * len(exact_pdf)
    assert matched_pdf.score_x.tolist() == pytest.approx(
        matched_pdf.score_y.tolist(), abs=1e-14
    )


def test_recall_with_varying_norms_skewed_duplicates_and_small_tiles(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))
    vectors[::3] = 4 * vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, IndexSettings(sample_rows=600, tile_rows=40))
    indexed_ids_df = (
        index.postings.select("vec_id").distinct().union(index.copies.select("vec_id"))
    )
    assert_rows_equal(indexed_ids_df, [(vec_id,) for vec_id in range(len(vectors))])
    result_pdf = (
        index.search(as_queries(vectors_df.where("vec_id % 10 = 0")), k=10)
        .toPandas()
        .sort_values("rank")
    )

    hits = []
    for query_id, neighbours in result_pdf.groupby("query_id"):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        exact_ids = ranked_ids[ranked_ids != query_id][:10].tolist()
        hits.append(len(set(exact_ids) & set(neighbours.vec_id)))
        assert query_id % 3 or neighbours.vec_id.tolist() == exact_ids
    assert len(hits) == 150 and np.mean(hits) >= 9.3


def test_duplicate_vectors_rank_by_id_and_do_not_skew_posting_lists(spark):
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(1500, 12)))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df)
    list_sizes = [size for _, size in index.postings.groupBy("list").count().collect()]
    assert max(list_sizes) < 2 * np.mean(list_sizes)
    result_df = index.search(
        as_queries(vectors_df.where("vec_id in (0, 6, 900)")), k=3
    ).drop("score")
    expected = {0: [3, 6, 9], 6: [0, 3, 9], 900: [0, 3, 6]}
    assert_rows_equal(
        result_df,
        [
            (query_id, rank, vec_id)
            for query_id, ids in expected.items()
            for rank, vec_id in enumerate(ids, 1)
        ],
    )


def test_handles_edge_cases(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [3.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 4),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["list", "lists", "score", "rank"], F.lit("own"))
    )
    expected = [
        (1, 1, 2, 3),
        (1, 2, 3, 3),
        (2, 1, 3, 9),
        (2, 2, 1, 3),
        (3, 1, 2, 9),
        (3, 2, 1, 3),
    ]
    index = VectorIndex.build(vectors_df)
    assert_rows_equal(index.search(as_queries(vectors_df), k=20), expected)
    assert_rows_equal(index.search(as_queries(vectors_df.limit(0)), k=20), [])


def test_empty_index_returns_no_results(spark):
    queries_df = as_queries(table(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA))
    assert not collect_rows(
        VectorIndex.build(table(spark, [], VECTORS_SCHEMA)).search(queries_df, k=3)
    )
