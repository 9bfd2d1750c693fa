"""Test jump consistent hashing against a pure-Python implementation of the published algorithm."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kitstock.llm import jobs
from kitstock.llm.sharding import MULTIPLIER, assign_shards, jump_hash, rows_to_move
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_no_python_udfs_or_cross_joins,
    documents,
    sample_rows,
    table,
)
from tests.support import assert_rows_equal, get_data_folder


def jump_consistent_hash(key, num_shards):
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *[rng.randrange(-(2**63), 2**63) for _ in range(500)],
    ]
    result_df = table(spark, list(zip(keys)), "key long").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert_rows_equal(
        result_df, [(key, jump_consistent_hash(key, shards)) for key in keys]
    )


def test_assigns_sample_documents_to_balanced_shards(spark):
    result_df = jobs.shard_assignments(spark, get_data_folder("sf0.1"))
    assert_no_python_udfs_or_cross_joins(result_df)
    rows = result_df.collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in sample_rows("documents", "sf0.1")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert_contiguous_slots(rows)
    shard_sizes = Counter(row.shard for row in rows)
    assert [shard_sizes[shard] for shard in range(24)] == pytest.approx(
        [len(rows) / 24] * 24, rel=0.2
    )
    moved_counts = Counter(
        row.grown_shard for row in rows if row.grown_shard != row.shard
    )
    assert moved_counts == {24: pytest.approx(len(rows) / 25, rel=0.2)}


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_rows = rows_to_move(spark.range(6000), 10, 15, key="id").collect()
    assert len(moved_rows) == pytest.approx(2000, rel=0.1)
    assert {row.new_shard for row in moved_rows} == set(range(10, 15))


def test_handles_edge_cases_and_skewed_key(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, "x" * 10**6),
        *[(2, "twice")] * 2,
        *[(3, str(i)) for i in range(900)],
    ]
    sharded_df = assign_shards(documents(spark, rows), 3)
    assert_columns_preserved(sharded_df, "shard", "slot")
    resharded_rows = assign_shards(sharded_df, 4).collect()
    assert (
        len(resharded_rows) == len(rows)
        and len({(row.doc_id, row.shard) for row in resharded_rows}) == 4
    )
    assert_contiguous_slots(resharded_rows)
    assert_rows_equal(assign_shards(documents(spark, []), 3), [])
    with pytest.raises(ValueError):
        assign_shards(sharded_df, 0)
