"""Detect verbatim or lightly edited benchmark items in training documents.

Item-sized windows of every text are embedded by random walks and looked up by repeated position sampling
(:mod:`kitstock.llm.edit_embedding`). Each collision is then verified by its exact edit distance, so there are
no false positives. The texts are scanned once per benchmark block, without being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitstock.llm.passage_index import PassageIndex, MatchTolerance
from kitstock.llm.runtime import (
    select_valid_texts,
    map_text_batches,
    quoted,
    split_by_key_filter,
    checkpoint_to_scratch,
    sanitize_utf8,
)

# Bytes of text per benchmark block. The block's broadcast index is about 15 times this size.
BLOCK_BYTES = 8 << 20

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where the document contains the item's ``text`` or one of its lines.

    ``words`` is the length of the longest matching passage. ``edits`` is the word-level edit distance of its
    closest match, and ``end_word`` is the number of document words up to the end of that match; ties go to the
    earliest match. Case and punctuation are ignored. Texts and items that are null or have no words never match,
    a null ``item_id`` is treated as a regular id, and duplicate rows are reported once. The result is empty if
    either input is empty.
    """
    texts = select_valid_texts(docs)
    passages = _extract_passages(benchmark, tolerance.min_line_words)
    block_matches = (
        _search(texts, block, tolerance)
        for block in _iter_passage_blocks(passages, block_bytes)
    )
    best_match = F.expr("min(struct(-words, edits, end_word, words)) as best")
    matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return matches.select(
        "doc_id", "item_id", "best.words", "best.edits", "best.end_word"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_passages`, leaving the other rows unchanged."""
    contaminated_ids = checkpoint_to_scratch(
        find_benchmark_passages(docs, benchmark, tolerance).select("doc_id")
    )
    candidate_docs, clean_docs = split_by_key_filter(docs, contaminated_ids)
    return clean_docs.union(
        candidate_docs.join(contaminated_ids, "doc_id", "left_anti").select(
            *map(quoted, docs.columns)
        )
    )


def _extract_passages(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    """Return ``item_id`` and ``text`` for each full item and each line with at least ``min_line_words`` words."""
    text = sanitize_utf8()
    lines = F.filter(
        F.split(text, "\n"),
        lambda line: F.regexp_count(line, F.lit(_WORD_PATTERN)) >= min_line_words,
    )
    passage = F.explode(F.array_append(lines, text)).alias("text")
    return benchmark.select(F.col("item_id").cast("long"), passage).distinct()


def _iter_passage_blocks(passages: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the passages into blocks of about ``block_bytes``. Always yields at least one block."""
    n_blocks = (
        passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block_id in range(n_blocks):
        yield passages.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()


def _search(
    texts: DataFrame, passages: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    item_ids, item_texts = (column.combine_chunks() for column in passages.columns)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (item_ids, PassageIndex(item_texts, tolerance))
    )

    def search_batch(batch: pa.RecordBatch) -> dict:
        ids, index = broadcast_index.value
        doc_idx, item_idx, *metrics = (
            np.array(list(index.search(batch["text"])), np.int64).reshape(-1, 5).T
        )
        id_columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "item_id": ids.take(item_idx),
        }
        return id_columns | dict(zip(("words", "edits", "end_word"), metrics))

    return map_text_batches(
        texts,
        search_batch,
        "doc_id long, item_id long, words long, edits long, end_word long",
    )
