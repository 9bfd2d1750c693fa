"""Test near-duplicate clustering against a brute-force pairwise probability Jaccard reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kitstock.llm import jobs, near_dedup
from kitstock.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from kitstock.llm.probminhash import Shingles
from tests.llm.corpus import (
    SAMPLE,
    assert_columns_preserved,
    documents,
    sample_rows,
    words,
)
from tests.support import assert_rows_equal, get_data_folder


def shingles(text):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def probability_jaccard(left, right):
    x, y = (
        np.array([counts[key] for key in left | right], float)
        for counts in (left, right)
    )
    return sum(
        count / np.maximum(x / a, y / b).sum()
        for (a, b), count in Counter(zip(x, y)).items()
        if a and b
    )


def group_into_classes(rows):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, counts in doc_shingles.items():
        for key in counts:
            inverted_index[key].append(doc_id)
    labels = {doc_id: doc_id for doc_id in doc_shingles}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        is_candidate = (
            sum(
                doc_shingles[left][key]
                for key in doc_shingles[left].keys() & doc_shingles[right].keys()
            )
            >= 0.79 * doc_shingles[left].total()
        )
        if (
            is_candidate
            and probability_jaccard(doc_shingles[left], doc_shingles[right])
            >= 0.8 - 1e-9
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return list(labels.items())


def apply_random_edits(tokens, num_edits, seed):
    tokens, rng = list(tokens), random.Random(seed)
    for replacement in words(("edit", seed), num_edits):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("repeats", "edits"), [(1, 0), (1, 3), (1, 25), (4, 0), (30, 3)]
)
def test_signatures_estimate_similarity_and_edges_use_exact_similarity(repeats, edits):
    base = words("base", 120)
    texts = [
        " ".join(base),
        apply_random_edits(base + base[:20] * (repeats - 1), edits, seed=1),
    ]
    expected = probability_jaccard(*map(shingles, texts))
    shingle_batch = Shingles.of(pa.array(texts), 5)
    assert np.mean(np.equal(*shingle_batch.signatures(4096))) == pytest.approx(
        expected, abs=0.03
    )
    assert len(list(shingle_batch.spanning_links(np.arange(2), expected))) == 1
    assert not list(shingle_batch.spanning_links(np.arange(2), expected + 1e-6))


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["one", " ".join(words(1, 900)), "", "two words"]
    unbatched_signatures = [
        Shingles.of(pa.array([text]), 5).signatures(64)[0] for text in texts
    ]
    assert np.array_equal(
        Shingles.of(pa.array(texts), 5).signatures(64), unbatched_signatures
    )


def test_sample_document_clusters_match_reference(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    assert_rows_equal(
        jobs.near_duplicates(spark, get_data_folder(SAMPLE)), group_into_classes(rows)
    )


def test_finds_all_edges_when_neighbourhoods_span_many_tiles(spark, monkeypatch):
    """With two single-register LSH bands, most texts are assigned to a pivot that is similar to none of them."""
    template = words("template", 200)
    variants = [template + words(i, 30 if i < 28 else 60) for i in range(40)]
    rows = list(
        enumerate(
            [
                *map(" ".join, variants),
                *[" ".join([*tokens, "again"]) for tokens in variants[5:25]],
            ]
        )
    )
    monkeypatch.setattr(SimilarityConfig, "bands", 2)
    cross_tile_inputs = []
    cross_tiles = near_dedup._cross_tiles
    monkeypatch.setattr(
        near_dedup,
        "_cross_tiles",
        lambda members: cross_tile_inputs.append(members) or cross_tiles(members),
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(band_rows=1, tile_bytes=10_000)
    )
    assert_rows_equal(clusters_df, group_into_classes(rows))
    # Over 20% of each longer variant is unique to it, so these can be pruned before pairwise comparison.
    assert {row.doc_id for row in cross_tile_inputs[0].collect()}.isdisjoint(
        range(28, 40)
    )


def test_template_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    template = words("template", 120)
    rows = [(i, apply_random_edits(template, i % 6, seed=i)) for i in range(240)]
    verify_inputs, verify = [], near_dedup._verify
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda tiles, *args: verify_inputs.append(tiles) or verify(tiles, *args),
    )
    expected = group_into_classes(rows)
    assert_rows_equal(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(tile_bytes=20_000)
        ),
        expected,
    )
    # A third of the variants are below the threshold, but very few rows reach the second verification pass.
    assert len({class_id for _, class_id in expected}) > len(rows) / 3
    assert verify_inputs[1].count() < len(rows) / 10


def test_prefix_filter_finds_all_edges_across_text_lengths_and_weights(
    spark, monkeypatch
):
    """The first verification pass gets empty tiles, so every edge must come from the prefix filter."""
    rng, rows = random.Random(3), []
    for i in range(180):
        template = words(("template", i % 6), 50)
        tokens = template[rng.randrange(9) : 50 - rng.randrange(9)] + template[
            10:16
        ] * rng.randrange(5)
        rows.append((i, apply_random_edits(tokens, rng.randrange(2), seed=i % 4)))
    row_limits = iter([0, 10**6])
    verify = near_dedup._verify
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda tiles, *args: verify(tiles.limit(next(row_limits)), *args),
    )
    monkeypatch.setattr(SimilarityConfig, "bands", 8)
    expected = group_into_classes(rows)
    assert 30 < len({class_id for _, class_id in expected}) < 150
    assert_rows_equal(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(band_rows=1, tile_bytes=3000)
        ),
        expected,
    )


def test_handles_edge_cases_transitive_matches_and_skewed_duplicates(spark):
    short_tokens = words("short", 13)
    long_tokens = words("long", 150_000)
    rows = [
        *[(1, None), (2, None), (None, "no id"), (None, "no id"), (3, ""), (4, " \n")],
        *[
            (5, "Two Words"),
            (6, "two\twords"),
            (6, "two\twords"),
            (7, "two other"),
            (7, "two other"),
        ],
        # Adjacent texts share 8 of 10 shingles, which is exactly the threshold; the first and last fall below it.
        *[
            (12, " ".join(short_tokens)),
            (10, " ".join([*short_tokens[1:], "x"])),
            (11, " ".join([*short_tokens[2:], "x", "y"])),
        ],
        *[
            (20, " ".join(long_tokens)),
            (21, apply_random_edits(long_tokens, 500, seed=2)),
        ],
        *[
            (100 + i, "the same text in a third of all rows and more")
            for i in range(500)
        ],
    ]
    docs = documents(spark, rows)
    canonical_ids = {
        4: 3,
        6: 5,
        11: 10,
        12: 10,
        21: 20,
        **dict.fromkeys(range(100, 600), 100),
    }
    assert_rows_equal(
        cluster_near_duplicates(docs),
        [(doc_id, canonical_ids.get(doc_id, doc_id)) for doc_id, _ in rows],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "class_id"),
        [(doc_id, "own") for doc_id in (None, None, 1, 2, 3, 5, 7, 10, 20, 100)],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(cluster_near_duplicates(documents(spark, [])), [])
