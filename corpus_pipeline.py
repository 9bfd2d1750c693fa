"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages
except the last preserve the input columns. Handling of null, empty and duplicate rows is left to each
stage's operator; every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.folders import OwnedFolder, create_scratch_folder, scratch_scope
from kitstock.llm.decontamination import drop_contaminated
from kitstock.llm.language_id import LanguageModel, filter_by_language_score
from kitstock.llm.line_dedup import without_common_lines
from kitstock.llm.near_dedup import drop_near_duplicates
from kitstock.llm.runtime import read_table, releasing_shuffles
from kitstock.llm.tokenizer import Tokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents whose language it cannot identify."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``."""
    return without_common_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the source's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether the ids decode losslessly to its text."""
    encoded_df = docs.select(
        "doc_id", "text", Tokenizer(spark).round_trip("text").alias("trip")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "trip.ids",
        "bigint(size(trip.ids)) as n_tokens",
        "trip.decoded = coalesce(text, '') as is_lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_common_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder for the next stage.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder: OwnedFolder | None = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                result_df.write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(folder.path)
        previous_folder = folder
    return docs
