"""Language identification by cross-parsing: pick the language whose reference parses a text in the fewest phrases."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.folders import scratch_scope
from kitstock.llm.cross_parsing import CrossParser, Lanes
from kitstock.llm.runtime import (
    iter_batch_slices,
    prepare_workers,
    private_name,
    checkpoint_to_scratch,
    sanitize_utf8,
)
from kitstock.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
# References are built from lines, or chunks of long lines, so that no single document dominates them.
_PASSAGE = r"[^\n]{1,160}"
_SHORT_PASSAGE_BYTES = 16


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one cross-parser per entry in ``languages``, which is sorted in ascending order."""

    languages: list[str]
    parsers: list[CrossParser]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_rows: int = 1000,
        reference_bytes: int = 32_000,
    ) -> LanguageModel:
        """Train on rows with a non-null ``lang`` and a ``text`` containing at least one letter.

        Up to ``sample_rows`` distinct texts per language are sampled by hash, and ``reference_bytes`` of their
        passages form its reference. This bounds the model size regardless of the corpus, at about 4 MB per
        language by default. Passages shared by several texts come first, so boilerplate appears in the reference
        of every language that contains it and does not bias the prediction.
        """
        with scratch_scope():
            passages = dict(
                _sample_passages(
                    labelled_docs,
                    sample_rows,
                    -(-reference_bytes // _SHORT_PASSAGE_BYTES),
                )
            )
        languages = sorted(passages)
        references = (
            _letters(pa.array(passages[lang]))[0][:reference_bytes].tobytes()
            for lang in languages
        )
        return cls(languages, [CrossParser.of(reference) for reference in references])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages:
            lanes = Lanes.of(*_letters(texts))
            # Weight each phrase by the bits in a pointer into the reference, so longer references have no advantage.
            pointer_bits = np.log2(
                [parser.reference_bytes + 2 for parser in self.parsers]
            )
            costs = (
                np.stack(
                    [parser.count_phrases(lanes) for parser in self.parsers], axis=1
                )
                * pointer_bits
                / pointer_bits.max()
            )
            confidence = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(
                axis=1
            )
            best_idx = np.where(has_letter, costs.argmin(axis=1), best_idx)
            score = np.where(has_letter, confidence, score)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and a confidence ``score`` from 0 to 1.

    The score is the predicted language's softmax probability over the negated, normalized phrase counts.
    Ties go to the first language in sort order, with a score of at most 0.5. A text that is null or has no
    letters is labelled ``und`` with a score of 0, as is every text if the model has no languages.
    """
    temp_col = private_name("prediction")
    predictions = docs.withColumn(temp_col, _predict_language(docs, model))
    return predictions.withColumns(
        {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    ).drop(temp_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Return the rows whose language score exceeds ``min_score``, unchanged. ``und`` rows are always dropped."""
    return docs.filter(_predict_language(docs, model)["score"] > max(min_score, 0))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def cross_parse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ]
        )

    return cross_parse(sanitize_utf8())


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return Words.plain(texts, digits=False).single_spaced()


def _sample_passages(
    labelled_docs: DataFrame, rows_per_lang: int, passages_per_lang: int
) -> Iterator[tuple[str, list[str]]]:
    """Yield each language with its sampled passages, in the order they are added to its reference."""
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    valid_docs = valid_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    ).withColumn("draw", F.xxhash64("text"))
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return
    # Pre-filter by hash to a few times the target sample size, so the full corpus is never sorted or shuffled.
    sampling_modulus = F.create_map(
        *[
            F.lit(item)
            for lang, count in lang_counts
            for item in (lang, count // (2 * rows_per_lang) or 1)
        ]
    )
    candidate_docs = checkpoint_to_scratch(
        valid_docs.filter(
            F.pmod("draw", sampling_modulus[F.col("lang")]) == 0
        ).distinct()
    )
    passage_col = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(_PASSAGE), 0))
    ).alias("passage")
    for lang, _ in lang_counts:
        texts = (
            candidate_docs.filter(F.col("lang") == lang)
            .orderBy("draw")
            .limit(rows_per_lang)
        )
        passage_counts = (
            texts.select(passage_col)
            .filter(F.col("passage").rlike(_LETTER_PATTERN))
            .groupBy("passage")
            .count()
        )
        top_passages = passage_counts.orderBy(
            F.desc("count"), F.xxhash64("passage")
        ).take(passages_per_lang)
        yield lang, [row.passage for row in top_passages]
