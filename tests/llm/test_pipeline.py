"""Test the pipeline end to end on the sample documents, with synthetic cases added for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from kitstock.llm.tokenizer import Tokenizer
from tests.llm.corpus import CONFLICTING_COLUMNS, sample_rows
from tests.support import assert_rows_equal, get_data_folder

SCALE_FACTOR = "sf0.001"


def write_source(folder, rows):
    schema = pq.read_schema(f"{get_data_folder(SCALE_FACTOR)}/documents.parquet")
    docs = pa.Table.from_pylist(
        rows,
        pa.schema(
            [
                *schema,
                *[(name, pa.string()) for name in [*CONFLICTING_COLUMNS, "score"]],
            ]
        ),
    )
    pq.write_table(docs, folder / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{get_data_folder(SCALE_FACTOR)}/benchmark.parquet"),
        folder / "benchmark.parquet",
    )
    return docs.column_names


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rows = sample_rows("documents", SCALE_FACTOR)
    english_words = sorted(
        {
            word
            for row in rows
            if row["lang"] == "en"
            for word in row["text"].split()
            if word.isalpha()
        }
    )
    text_a, text_b, text_c, text_d, boilerplate = (
        " ".join(english_words[start::5][:150]) for start in range(5)
    )
    synthetic_texts = {
        1001: None,
        1002: "12 345 !!!",
        1003: f"{boilerplate}\n{text_a}",
        1004: f"{text_a} the",
        1005: f"{text_b} {sample_rows('benchmark', SCALE_FACTOR)[0]['text'].replace('\n', ' ')}",
        1006: f"{text_c}\n{boilerplate}",
        1007: f"{text_d}\n{boilerplate}",
    }
    columns = write_source(
        tmp_path,
        [
            *rows,
            *[
                {"doc_id": doc_id, "text": text}
                for doc_id, text in synthetic_texts.items()
            ],
        ],
    )

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == columns
            stage_inputs[name] = {row.doc_id: row for row in docs.collect()}
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [
        sorted(synthetic_texts.keys() - docs.keys()) for docs in stage_inputs.values()
    ] == [
        [],
        [1001, 1002],
        [1001, 1002],
        [1001, 1002, 1004],
        [1001, 1002, 1004, 1005],
    ]
    assert stage_inputs["near_dedup"][1003].n_chars == len(text_a)
    decoded_df = result_df.filter("doc_id > 1000").select(
        "doc_id", Tokenizer(spark).decode("ids")
    )
    assert_rows_equal(
        decoded_df, [(1003, text_a), (1006, text_c), (1007, synthetic_texts[1007])]
    )
    lossless_count = result_df.filter("is_lossless and n_tokens = size(ids)").count()
    assert lossless_count == len(stage_inputs["sentencepiece"]) > 0.85 * len(rows)


def test_handles_empty_input(spark, tmp_path):
    write_source(tmp_path, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
