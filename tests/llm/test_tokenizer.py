"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from kitstock.llm import jobs, prefix_table
from kitstock.llm.piece_model import PieceModel, UnsupportedModelError
from kitstock.llm.prefix_table import PieceCodec
from kitstock.llm.tokenizer import DEFAULT_MODEL, FOLDER_VARIABLE, Tokenizer
from tests.llm.corpus import SAMPLE, documents, sample_rows, table
from tests.support import assert_rows_equal, get_data_folder, collect_rows

MODEL_BYTES = Path(os.environ[FOLDER_VARIABLE], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_proto=MODEL_BYTES, add_bos=True, add_eos=True
)
CODEC = PieceCodec(PieceModel.parse(MODEL_BYTES))

many_examples = settings(
    deadline=None, derandomize=True, database=None, max_examples=400
)
FRAGMENTS = (
    st.integers(259, 31_999).map(REFERENCE_TOKENIZER.id_to_piece)
    | st.text(max_size=3)
    | st.tuples(st.sampled_from(" ▁a=-.0\r\n"), st.integers(1, 40)).map(
        lambda pair: pair[0] * pair[1]
    )
)


@many_examples
@given(st.lists(FRAGMENTS, max_size=12).map("".join))
def test_encode_matches_reference(text):
    assert CODEC.encode(text).tolist() == REFERENCE_TOKENIZER.encode(text)


def test_encodes_full_vocabulary_and_consecutive_spaces():
    texts = [
        *map(REFERENCE_TOKENIZER.id_to_piece, range(len(REFERENCE_TOKENIZER))),
        *[" " * n + suffix for n in range(70) for suffix in ("", "the")],
    ]
    assert [
        ids.tolist() for ids in CODEC.encode_all(texts)
    ] == REFERENCE_TOKENIZER.encode(texts, num_threads=1)


def test_encodes_batch_with_mixed_word_lengths():
    texts = [
        (pattern * 120)[:length]
        for pattern in ("a", "=", "thein", "ость", "ñre")
        for length in range(120)
    ]
    assert [
        ids.tolist() for ids in CODEC.encode_all(texts)
    ] == REFERENCE_TOKENIZER.encode(texts, num_threads=1)


@many_examples
@given(
    st.lists(
        st.integers(0, 4) | st.integers(120, 270) | st.integers(0, 31_999), max_size=10
    )
)
def test_decode_matches_reference(ids):
    assert CODEC.decode(np.array(ids, np.int32)) == REFERENCE_TOKENIZER.decode(ids)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(prefix_table, "REMEMBERED_WORDS", 2)
    monkeypatch.setattr(prefix_table, "REMEMBERED_PAIRS", 3)
    monkeypatch.setattr(prefix_table, "_VERDICT_SLOT_BITS", 2)
    text = sample_rows("documents")[0]["text"]
    assert PieceCodec(PieceModel.parse(MODEL_BYTES)).encode(
        text
    ).tolist() == REFERENCE_TOKENIZER.encode(text)


def test_rejects_unsupported_model_type():
    # Append a second trainer spec with no model type, which defaults to unigram.
    with pytest.raises(UnsupportedModelError, match="merge type"):
        PieceModel.parse(MODEL_BYTES + b"\x12\x00")


def test_sample_document_digests_match_reference(spark):
    def compute_expected_digests(row):
        ids = REFERENCE_TOKENIZER.encode(row["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    assert_rows_equal(
        jobs.token_digests(spark, get_data_folder(SAMPLE)),
        list(map(compute_expected_digests, sample_rows("documents"))),
    )


def test_handles_edge_cases(spark):
    tokenizer = Tokenizer(spark)
    texts = [None, "", " ", "a▁b\0🦩<s>", "same", "same", "前é" * 100_000]
    docs = documents(spark, list(enumerate(texts)))
    expected_ids = REFERENCE_TOKENIZER.encode(
        [text or "" for text in texts], num_threads=1
    )
    result_df = docs.select(
        tokenizer.encode("text", begin_and_end=False),
        tokenizer.decode(tokenizer.encode("text")),
    )
    assert collect_rows(result_df) == [
        (ids[1:-1], REFERENCE_TOKENIZER.decode(ids)) for ids in expected_ids
    ]

    ids_df = table(
        spark, [(None,), ([],), ([1, None],), ([32_000],), ([-1],)], "ids array<long>"
    )
    assert collect_rows(ids_df.select(tokenizer.decode("ids"))) == [
        (None,),
        ("",),
        (None,),
        (None,),
        (None,),
    ]
    assert_rows_equal(documents(spark, []).select(tokenizer.round_trip("text")), [])
