import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kitstock.llm.runtime import iter_batch_slices
from kitstock.llm.words import Words, merge_spans

PIECES = st.sampled_from(
    ["a", "b", "é", "前", "\0", " ", "\t", "\r\n", "\x1c", "\xa0", "a" * 7, "b" * 61]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=6)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_match_only_for_identical_words(texts):
    words = Words.split(pa.array([None, *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert (tokens, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_normalization_lowercases_and_strips_punctuation():
    data, offsets = Words.plain(
        pa.array(["«ÉTÉ», l’an 2—b。", None, "x1y"]), digits=False
    ).single_spaced()
    assert [part.tobytes().decode() for part in np.split(data, offsets[1:-1])] == [
        "été l an b ",
        "",
        "x y ",
    ]


def test_batch_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * size for size in (3, 3, 50, 0, 3, 3)])
    assert [
        (batch.start, batch.stop) for batch in iter_batch_slices(texts, size=10)
    ] == [(0, 2), (2, 3), (3, 6)]
    assert not list(iter_batch_slices(texts[:0]))


def test_merges_overlapping_and_adjacent_spans():
    assert merge_spans([(5, 6), (0, 2), (2, 3), (1, 2)]) == [(0, 3), (5, 6)]
