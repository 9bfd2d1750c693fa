"""Jobs that wrap the corpus operators. Each reads full tables from a folder and returns per-row results."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.folders import create_scratch_folder
from kitstock.llm.decontamination import find_benchmark_passages
from kitstock.llm.language_id import LanguageModel, identify_language
from kitstock.llm.line_dedup import drop_common_lines
from kitstock.llm.near_dedup import cluster_near_duplicates
from kitstock.llm.runtime import read_table
from kitstock.llm.sharding import assign_shards, shard_of
from kitstock.llm.substring_dedup import remove_repeated_passages
from kitstock.llm.tokenizer import Tokenizer
from kitstock.llm.vector_search import VectorIndex
from kitstock.llm.warc import page_id_of, read_archives, write_archives

FOLDS, HELD_OUT_FOLD = 4, 2

# Size of a document id in bytes. A document's stored size is its text plus its id.
ID_BYTES = 8


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and minimum ``edits``."""
    docs = read_table(spark, source, "documents")
    matches = find_benchmark_passages(docs, read_table(spark, source, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min("edits").alias("edits")
    )
    doc_stats = (
        docs.select("doc_id").join(match_stats, "doc_id", "left").fillna({"n_items": 0})
    )
    return doc_stats.selectExpr(
        "doc_id", "n_items > 0 as contaminated", "n_items", "edits"
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document. The quarter marked ``held_out`` is excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = LanguageModel.fit(docs.filter("not held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_digests(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def compute_digests(round_trips: pa.Array) -> pa.Array:
        ids = round_trips.field("ids")
        decoded = round_trips.field("decoded")
        columns = [
            pc.list_value_length(ids).cast(pa.int64()),
            pa.array(
                [
                    hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                    for row in ids
                ],
                pa.string(),
            ),
            pa.array(
                [hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded],
                pa.string(),
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    round_trip = Tokenizer(spark, model_file).round_trip("text")
    doc_digests = read_table(spark, source, "documents").select(
        "doc_id", compute_digests(round_trip).alias("digests")
    )
    return doc_digests.select("doc_id", "digests.*")


def substring_dedup_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words that substring deduplication removes per document, with a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, source, "documents"))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def nearest_neighbours(
    spark: SparkSession, source: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0).selectExpr(
        "vec_id as query_id", "embedding"
    )
    return VectorIndex.build(embeddings).search(queries, k)


def line_dedup_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of common lines dropped per document, with a digest of the remaining text."""
    deduplicated = drop_common_lines(read_table(spark, source, "documents"))
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", text_digest.alias("kept_sha256")
    )


def archive_round_trip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and summarize each record."""
    output_path = output or create_scratch_folder(spark, "archives").path
    write_archives(read_table(spark, source, "pages"), output_path)
    header_digest = F.substring_index("payload_digest", ":", -1)
    return read_archives(spark, output_path).select(
        page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), header_digest).alias("payload_digest"),
        "record_type",
        page_id_of("refers_to").alias("refers_to"),
    )


def shard_assignments(spark: SparkSession, source: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned after adding one more shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, source, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + ID_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    assignments = assign_shards(docs.withColumn("law", F.lit("key")), shards)
    return assignments.withColumn("grown_shard", shard_of("doc_id", shards + 1))
