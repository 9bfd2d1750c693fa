"""Test substring deduplication against a reference that tracks all previously seen token windows in a set."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kitstock.llm import jobs, jobs_sql
from kitstock.llm.relative_lz import ReferenceBlock
from kitstock.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import SAMPLE, assert_columns_preserved, documents, run_sql, words
from tests.support import assert_rows_equal, get_data_folder, collect_rows

SMALL_VOCAB_TOKENS = st.lists(st.sampled_from("aabc"), max_size=50)


def windows(tokens, size):
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def deduplicate_substrings_reference(texts, window_size):
    seen = set()
    for tokens in map(str.split, texts):
        removed_positions = set()
        for start, window in enumerate(windows(tokens, window_size)):
            removed_positions.update(
                range(start, start + window_size) if window in seen else ()
            )
            seen.add(window)
        yield [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(SMALL_VOCAB_TOKENS, SMALL_VOCAB_TOKENS, st.integers(1, 6), st.booleans())
def test_repeated_spans_cover_exactly_the_duplicate_windows(
    reference, tokens, window_size, is_self_match
):
    tokens = reference if is_self_match else tokens
    reference_windows = windows(reference, window_size)
    expected_starts = [
        start
        for start, window in enumerate(windows(tokens, window_size))
        if window in reference_windows[: start if is_self_match else None]
    ]
    spans = ReferenceBlock(reference).repeated_spans(tokens, window_size, is_self_match)
    assert {
        window_start
        for start, stop in spans
        for window_start in range(start, stop - window_size + 1)
    } == set(expected_starts)


@pytest.mark.parametrize(("window", "block_windows"), [(1, 512), (7, 5), (20, 16)])
def test_matches_reference_on_documents_with_shared_passages(
    spark, window, block_windows
):
    rng = random.Random(window)
    corpus = [words(0, 200)]
    for i in range(1, 120):
        fragments = [
            words(i, rng.randrange(30)),
            rng.choices("ab", k=rng.randrange(30)),
            ["z"] * rng.randrange(24),
        ]
        for source in rng.choices(corpus, k=3):
            start = rng.randrange(len(source) + 1)
            fragments.append(source[start : start + rng.randrange(60)])
        corpus.append(sum(rng.sample(fragments, 4), []))
    texts = [
        rng.choice([" ", "\n", " \t"]).join(tokens)
        for tokens in rng.sample(corpus, len(corpus))
    ]
    docs = documents(
        spark, [(i - 50, text) for i, text in enumerate(texts)]
    ).repartition(5)
    actual_rows = (
        remove_repeated_passages(docs, window, block_windows)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, expected_tokens in zip(
        actual_rows, texts, deduplicate_substrings_reference(texts, window), strict=True
    ):
        assert (row.text.split(), row.n_words, row.n_removed) == (
            expected_tokens,
            len(text.split()),
            row.n_words - len(expected_tokens),
        )


def test_sample_document_digests_match_sql_reference(spark):
    source = get_data_folder(SAMPLE)
    expected = run_sql(source, "documents", jobs_sql.SUBSTRING_DEDUP_DIGESTS_SQL)
    assert_rows_equal(jobs.substring_dedup_digests(spark, source), expected)


def test_handles_edge_cases_and_heavily_duplicated_passage(spark):
    passage = " ".join(words("passage", 20))
    long_text = " ".join(words("long", 120_000))
    truncated_passage = passage.rpartition(" ")[0]
    cases = [
        *[(1, None, None, 0, 0), (2, "", "", 0, 0), (None, passage, passage, 20, 0)],
        *[(3, f" {passage}\n", f" {passage}\n", 20, 0)] * 2,
        (4, f"\tÉté\n{passage} \r\nla\xa0fin ", "\tÉté\nla\xa0fin ", 22, 20),
        (5, truncated_passage, truncated_passage, 19, 0),
        (6, passage.upper(), passage.upper(), 20, 0),
        (7, "ha " * 50_000, "ha ", 50_000, 49_999),
        *[
            (8, long_text, long_text, 120_000, 0),
            (9, f"new {long_text}", "new ", 120_001, 120_000),
        ],
        *[(100 + i, passage, "", 20, 20) for i in range(300)],
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, [case[:2] for case in cases])
    )
    assert_columns_preserved(deduplicated_df, "n_words", "n_removed")
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_words", "n_removed"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_handles_empty_input(spark):
    assert not collect_rows(remove_repeated_passages(documents(spark, [])))
