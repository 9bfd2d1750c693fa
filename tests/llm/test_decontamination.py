"""Test benchmark passage matching against a reference dynamic programming implementation of edit distance."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitstock.llm import jobs
from kitstock.llm.decontamination import drop_contaminated, find_benchmark_passages
from kitstock.llm.edit_embedding import find_best_match
from kitstock.llm.passage_index import PassageIndex, MatchTolerance
from tests.llm.corpus import (
    SAMPLE,
    assert_columns_preserved,
    documents,
    sample_rows,
    table,
    words,
)
from tests.support import assert_rows_equal, get_data_folder

ITEMS_SCHEMA = "item_id long, text string, doc_id string"


def find_best_match_dp(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for i in sorted(rng.sample(range(len(tokens)), num_edits), reverse=True):
        tokens[i : i + 1] = rng.choice([[], ["new"], ["new", tokens[i]]])
    return tokens


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == find_best_match_dp(pattern, text)


@pytest.mark.parametrize(
    "lengths",
    [range(7, 20), range(20, 65), range(65, 200)],
    ids=["short", "usual", "long"],
)
def test_high_recall_at_edit_limit_and_no_matches_above_limit(lengths):
    rng = random.Random(7)
    tolerance = MatchTolerance()
    items = [words(i, rng.choice(lengths)) for i in range(200)]
    index = PassageIndex(pa.array(map(" ".join, items)), tolerance)
    texts = [
        words(-i, rng.randrange(9))
        + apply_random_edits(item, tolerance.edits(len(item)), rng)
        + ["end"] * rng.randrange(9)
        for i, item in enumerate(items)
    ]
    matches = list(index.search(pa.array(map(" ".join, texts))))
    assert len(matches) >= 0.97 * len(items)
    for text_idx, item_idx, _, *best_match in matches[:25]:
        assert (text_idx, tuple(best_match)) == (
            item_idx,
            find_best_match_dp(items[item_idx], texts[text_idx]),
        )
    truncated_items = [item[tolerance.edits(len(item)) + 1 :] for item in items]
    assert not list(index.search(pa.array(map(" ".join, truncated_items))))


def test_sample_documents_are_flagged_iff_they_contain_a_benchmark_item(spark):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(row["text"]) for row in sample_rows("benchmark")]
    counts = {
        row["doc_id"]: sum(map(normalize(row["text"]).__contains__, items))
        for row in sample_rows("documents")
    }
    expected = [
        (doc_id, count > 0, count, 0 if count else None)
        for doc_id, count in counts.items()
    ]
    assert any(counts.values())
    assert_rows_equal(
        jobs.benchmark_contamination(spark, get_data_folder(SAMPLE)), expected
    )


def test_edge_case_rows_with_multi_block_benchmark(spark):
    question = " ".join(words("question", 20))
    long_text = " ".join(words("long", 150_000))
    first_half = question[:110]
    second_half = question[110:]
    items = [
        (1, question),
        (1, question),
        (2, question.upper()),
        (None, "Lone"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, question),
            (3, first_half),
            (4, second_half),
            (5, "a LONE, word"),
        ],
        *[(6, f"{question} and “{question}”")] * 2,
        (7, f"{long_text} {question.replace(' ', ' gap ', 2)}"),
    ]
    docs = documents(spark, rows)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    expected = [
        (5, None, 1, 0, 2),
        *[row for i in (1, 2) for row in ((6, i, 20, 0, 20), (7, i, 20, 2, 150_022))],
    ]
    assert_rows_equal(
        find_benchmark_passages(docs, benchmark, block_bytes=200), expected
    )
    decontaminated = drop_contaminated(docs, benchmark)
    assert_columns_preserved(decontaminated)
    assert_rows_equal(
        decontaminated.select("doc_id", "item_id"),
        [(doc_id, "own") for doc_id in (None, 1, 2, 3, 4)],
    )


def test_long_line_of_benchmark_item_matches_independently(spark):
    long_line = " ".join(words(1, 8))
    short_line = " ".join(words(2, 7))
    item = f"{long_line}\n{short_line}"
    docs = documents(
        spark, [(1, long_line), (2, short_line), (3, item.replace("\n", " and "))]
    )
    assert_rows_equal(
        find_benchmark_passages(docs, table(spark, [(9, item)], ITEMS_SCHEMA)),
        [(1, 9, 8, 0, 8), (3, 9, 15, 1, 16)],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        find_benchmark_passages(
            documents(spark, [(1, "text")]), table(spark, [], ITEMS_SCHEMA)
        ),
        [],
    )
    assert_rows_equal(
        find_benchmark_passages(
            documents(spark, []), table(spark, [(1, "text")], ITEMS_SCHEMA)
        ),
        [],
    )
