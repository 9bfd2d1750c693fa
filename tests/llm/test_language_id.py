"""Test cross-parsing against brute-force substring search, and language predictions against held-out labels."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kitstock.llm import jobs
from kitstock.llm.cross_parsing import CrossParser, Lanes
from kitstock.llm.language_id import (
    LanguageModel,
    identify_language,
    filter_by_language_score,
)
from kitstock.llm.runtime import read_table
from tests.llm.corpus import SAMPLE, assert_columns_preserved, documents, sample_rows
from tests.support import assert_rows_equal, get_data_folder, collect_rows

REPETITIVE_TEXTS = st.tuples(st.text("abcd", max_size=40), st.integers(1, 60)).map(
    lambda pair: pair[0] * pair[1]
)


def count_phrases_brute_force(text, reference):
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        count, start = count + 1, stop
    return count


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.text("abc", max_size=60) | REPETITIVE_TEXTS,
    st.lists(REPETITIVE_TEXTS, max_size=4),
)
def test_phrase_counts_match_brute_force_across_lanes(reference, texts):
    lanes = Lanes.of(
        np.frombuffer("".join(texts).encode(), np.uint8),
        np.cumsum([0, *map(len, texts)]),
    )
    counts = CrossParser.of(reference.encode()).count_phrases(lanes)
    assert counts.tolist() == [
        count_phrases_brute_force(text, reference) for text in texts
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = collect_rows(
        jobs.language_predictions(spark, get_data_folder(SAMPLE))
    )
    assert sorted(row[:2] for row in predictions) == [
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )
    assert all(0 <= score <= 1 for *_, score in predictions)

    corrupted_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs = read_table(spark, get_data_folder(SAMPLE), "documents").withColumn(
        "lang", corrupted_label
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(jobs.language_predictions(spark, str(tmp_path)), predictions)


def test_edge_case_rows(spark):
    training_rows = [
        (1, "aba abba", "aa"),
        (2, "xyx xyyx", "xx"),
        (3, "xyx", None),
        (4, None, "nn"),
        (5, "12 !", "nn"),
    ]
    model = LanguageModel.fit(documents(spark, training_rows * 2))
    texts = [None, "", "42 ?! ½", "ABBA aba " * 200_000, "Xyx, xyyx!", "前"]
    docs = documents(spark, [*enumerate(texts), (None, "xyyx xyx"), (None, "xyyx xyx")])
    predictions = identify_language(docs, model)
    assert_columns_preserved(predictions, "lang_pred", "score")
    expected = [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "aa", 1),
        (4, "xx", 1),
        (5, "aa", 0.5),
    ]
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred", F.round("score", 1)),
        [*expected, *[(None, "xx", 1)] * 2],
    )
    assert_columns_preserved(filter_by_language_score(docs, model))
    assert_rows_equal(
        filter_by_language_score(docs, model).select("doc_id"),
        [(3,), (4,), (None,), (None,)],
    )


def test_empty_tables_and_invalid_utf8(spark):
    model = LanguageModel.fit(documents(spark, []))
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_docs = spark.range(1).selectExpr("string(x'61ff') as text")
    assert_rows_equal(
        identify_language(malformed_docs, model).drop("text"), [("und", 0)]
    )
    assert_rows_equal(identify_language(documents(spark, []), model), [])


def test_fit_limits_reference_size_and_language_count(spark):
    docs = read_table(spark, get_data_folder(SAMPLE), "documents")
    model = LanguageModel.fit(docs, sample_rows=20, reference_bytes=500)
    assert [parser.reference_bytes for parser in model.parsers] == [500] * 4
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(docs.withColumn("lang", F.col("doc_id")))
