"""Deduplicate passages by relative Lempel-Ziv parsing against the earlier part of the corpus.

Documents are split into blocks, and each block is factorized against the earlier blocks that could yield a long
factor. Other blocks would add no matches, so two steps prune the candidate pairs without losing any:

1. Identical windows share an *anchor* (minimizer), the smallest fingerprint of the shorter n-grams they contain.
   Adjacent windows usually share one too, so one row per seven windows is enough to filter out all text whose
   anchors occur only once.
2. For the blocks of the remaining text, an index maps each window to the earliest block that contains it.

Fingerprints only select candidates. Factors are computed from the actual words, so there are no false positives;
at worst, a 64-bit fingerprint collision leaves a duplicate in place.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitstock.llm.relative_lz import ReferenceBlock
from kitstock.llm.runtime import (
    skew_join,
    select_valid_texts,
    map_text_batches,
    private_name,
    split_by_key_filter,
    checkpoint_to_scratch,
    sanitize_utf8,
    join_result_column,
)
from kitstock.llm.words import GOLDEN_RATIO_64, Words, ngram_hashes, merge_spans, mix64

WINDOW = 20

# Maximum number of windows per block. It bounds row and index sizes and does not affect the result.
BLOCK_WINDOWS = 512

_SPAN_SCHEMA = "doc_id long, start int, stop int"
_DEDUP_RESULT_FIELDS = ["text", "n_words", "n_removed"]


def repeated_spans(
    docs: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Return the word spans ``[start, stop)`` that cover duplicated text in each ``doc_id``. Spans may overlap.

    Words are split on ASCII whitespace and are not normalized. A sequence of ``window`` words is a duplicate if it
    also occurs in a document with a smaller id, or starts earlier in the same document.
    """
    if window < 1 or block_windows < 1:
        raise ValueError("Windows and blocks must not be empty")
    texts = select_valid_texts(docs)
    blocks = checkpoint_to_scratch(
        _split_into_blocks(
            texts,
            checkpoint_to_scratch(_find_candidate_runs(texts, window)),
            window,
            block_windows,
        )
    )
    # Among identical blocks, only the earliest needs parsing; the others are duplicates in full.
    earliest = blocks.groupBy(F.sha2("text", 256)).agg(
        F.min(F.struct("doc_id", "start", "text")).alias("block")
    )
    unique_blocks = checkpoint_to_scratch(earliest.select("block.*"))
    duplicate_blocks = blocks.join(
        unique_blocks, ["doc_id", "start"], "left_anti"
    ).select("doc_id", "start", "stop")
    return checkpoint_to_scratch(
        _find_duplicate_spans(
            checkpoint_to_scratch(_find_reference_blocks(unique_blocks, window)),
            unique_blocks,
            window,
        ).union(duplicate_blocks)
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove the words in :func:`repeated_spans`, adding ``n_words`` (the original count) and ``n_removed``.

    Each word is removed with its trailing whitespace; all other formatting is preserved. The first occurrence of a
    passage is kept. Texts that are null, empty or shorter than a window are unchanged, and a fully duplicated text
    loses all its words. No rows are dropped, and empty input produces empty output.
    """
    spans = repeated_spans(docs, window, block_windows).groupBy("doc_id")
    with_spans, spans_col = join_result_column(
        docs, spans.agg(F.collect_set(F.array("start", "stop")).alias("spans")), "spans"
    )
    result_col = private_name("cut")
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "struct<text: string, n_words: long, n_removed: long>"
    )
    output_cols = {name: F.col(result_col)[name] for name in _DEDUP_RESULT_FIELDS}
    output_cols["text"] = F.coalesce(output_cols["text"], "text")
    return (
        with_spans.withColumn(result_col, remove_spans_udf(sanitize_utf8(), spans_col))
        .withColumns(output_cols)
        .drop(result_col, spans_col)
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``doc_id``, the ``runs`` of window starts whose anchor occurs more than once in the corpus."""
    ngram_size = max(2 * window // 5, 1)

    def extract_anchor_runs(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"])
        hashes = ngram_hashes(words.hashes, ngram_size)
        min_hashes = hashes.copy()
        for shift in range(1, window - ngram_size + 1):
            np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
        starts = words.window_starts(window)
        run_starts = np.flatnonzero(
            (min_hashes[starts] != min_hashes[starts - 1])
            | (starts == words.bounds[words.owners[starts]])
        )
        anchors = min_hashes[starts[run_starts]]
        row_indices = words.owners[starts[run_starts]]
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        word_offsets = starts[run_starts] - words.bounds[row_indices]

        # An anchor that repeats within this batch needs no global count. Emit it once and give its other runs
        # synthetic keys, so that a very common passage does not skew the shuffle toward one task.
        hashes.sort()
        repeats_in_batch = np.isin(anchors, hashes[1:][hashes[1:] == hashes[:-1]])
        shuffle_keys = mix64(
            mix64(doc_ids.view(np.uint64))
            + word_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        _, first_indices = np.unique(anchors, return_index=True)
        shuffle_keys[first_indices] = anchors[first_indices]
        run_columns = {
            "doc_id": doc_ids,
            "first": word_offsets,
            "windows": np.diff(run_starts, append=len(starts)),
        }
        return {
            "anchor": shuffle_keys.view(np.int64),
            "repeats": repeats_in_batch,
            **run_columns,
        }

    runs = map_text_batches(
        texts,
        extract_anchor_runs,
        "anchor long, repeats boolean, doc_id long, first int, windows int",
    )
    with_counts = runs.withColumn(
        "occurrences", F.count("*").over(Window.partitionBy("anchor"))
    )
    candidates_by_doc = with_counts.filter("repeats or occurrences > 1").groupBy(
        "doc_id"
    )
    return candidates_by_doc.agg(
        F.expr("collect_set(array(first, first + windows)) as runs")
    )


def _split_into_blocks(
    texts: DataFrame, candidates: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Split candidate text into single-spaced blocks that overlap just enough for every window to fit in one."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        blocks = []
        for row in batch.to_pylist():
            words = row["text"].encode().split()
            for run_start, run_stop in merge_spans(row["runs"]):
                for start in range(run_start, run_stop, block_windows):
                    stop = min(start + block_windows, run_stop) + window - 1
                    blocks.append(
                        (row["doc_id"], start, stop, b" ".join(words[start:stop]))
                    )
        return _rows_to_columns(blocks, "doc_id", "start", "stop", "text")

    return map_text_batches(
        split_by_key_filter(texts, candidates)[0].join(candidates, "doc_id"),
        split_batch,
        f"{_SPAN_SCHEMA}, text string",
    )


def _find_reference_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Pair each block with reference blocks (possibly itself) that hold earlier copies of all its repeated windows."""

    def fingerprint_windows(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words = Words.split(batch["text"])
        starts = words.window_starts(window)
        fingerprints = ngram_hashes(words.hashes, window)[starts]
        row_indices = words.owners[starts]
        unique_fingerprints, first_indices, inverse = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )

        # Only a window's first occurrence in this batch goes to the global index, which limits skew from common
        # windows. Later occurrences use that one as their reference, and each such pair gets a synthetic key.
        duplicate_indices = np.flatnonzero(
            first_indices[inverse] < np.arange(len(fingerprints))
        )
        pairs = np.unique(
            row_indices[duplicate_indices] * len(batch)
            + row_indices[first_indices[inverse[duplicate_indices]]]
        )
        block_indices, reference_indices = np.divmod(pairs, len(batch))
        synthetic_keys = mix64(
            mix64(batch["doc_id"].to_numpy()[block_indices].view(np.uint64))
            + pairs.view(np.uint64)
        )
        block_indices = np.append(row_indices[first_indices], block_indices)
        reference_indices = pa.concat_arrays(
            [pa.nulls(len(first_indices), pa.int64()), pa.array(reference_indices)]
        )
        return {
            "fingerprint": np.append(unique_fingerprints, synthetic_keys).view(
                np.int64
            ),
            "doc_id": batch["doc_id"].take(block_indices),
            "start": batch["start"].take(block_indices),
            "near_id": batch["doc_id"].take(reference_indices),
            "near_start": batch["start"].take(reference_indices),
        }

    windows = map_text_batches(
        blocks,
        fingerprint_windows,
        "fingerprint long, doc_id long, start int, near_id long, near_start int",
    )
    earliest = F.min(F.struct("doc_id", "start")).over(
        Window.partitionBy("fingerprint")
    )
    return (
        windows.withColumn("earliest", earliest)
        .filter("near_id is not null or earliest != struct(doc_id, start)")
        .selectExpr(
            "doc_id",
            "start",
            "coalesce(near_id, earliest.doc_id) as reference_id",
            "coalesce(near_start, earliest.start) as reference_start",
        )
        .distinct()
    )


def _find_duplicate_spans(
    pairs: DataFrame, blocks: DataFrame, window: int
) -> DataFrame:
    def factorize_batch(batch: pa.RecordBatch) -> dict:
        spans = []
        for row in batch.to_pylist():
            doc_id, offset = row["doc_id"], row["start"]
            is_self_reference = (doc_id, offset) == (
                row["reference_id"],
                row["reference_start"],
            )
            matches = _index_reference(row["reference"]).repeated_spans(
                row["text"].split(" "), window, is_self_reference
            )
            spans.extend(
                (doc_id, offset + start, offset + stop)
                for start, stop in merge_spans(list(matches))
            )
        return _rows_to_columns(spans, "doc_id", "start", "stop")

    references = blocks.toDF("reference_id", "reference_start", "reference")
    pairs_with_text = skew_join(
        skew_join(pairs, blocks, ["doc_id", "start"]),
        references,
        ["reference_id", "reference_start"],
    )
    return map_text_batches(pairs_with_text, factorize_batch, _SPAN_SCHEMA)


@lru_cache(maxsize=32)
def _index_reference(reference: str) -> ReferenceBlock:
    return ReferenceBlock(reference.split(" "))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the remaining text (null if nothing was removed) with the original and removed word counts."""
    words = Words.split(texts)
    remaining_texts: list[bytes | None] = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.is_valid()):
        byte_offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]],
            words.offsets[row + 1] - 1,
        )
        merged_spans = np.minimum(merge_spans(spans[row].as_py()), words.counts[row])
        retained_ranges = np.concatenate(
            [
                [words.offsets[row]],
                byte_offsets[merged_spans].ravel(),
                byte_offsets[-1:],
            ]
        ).reshape(-1, 2)
        remaining_texts[row] = b"".join(
            words.data[start:stop].data for start, stop in retained_ranges
        )
        removed_counts[row] = np.diff(merged_spans).sum()
    return pa.StructArray.from_arrays(
        [pa.array(remaining_texts, pa.string()), words.counts, removed_counts],
        _DEDUP_RESULT_FIELDS,
    )


def _rows_to_columns(rows: list[tuple], *names: str) -> dict[str, list]:
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}
