from kitstock.llm import jobs, jobs_sql
from kitstock.llm.line_dedup import drop_common_lines, without_common_lines
from tests.llm.corpus import (
    SAMPLE,
    assert_columns_preserved,
    assert_no_python_udfs_or_cross_joins,
    documents,
    run_sql,
)
from tests.support import assert_rows_equal, get_data_folder


def test_sample_document_digests_match_reference_sql(spark):
    source = get_data_folder(SAMPLE)
    digests = jobs.line_dedup_digests(spark, source)
    assert_no_python_udfs_or_cross_joins(digests)
    assert_rows_equal(
        digests, run_sql(source, "documents", jobs_sql.LINE_DEDUP_DIGESTS_SQL)
    )


def test_edge_case_rows(spark):
    common = "é" * 15 + " note"
    short = "🔧" * 19
    rare = "a line that only two documents hold"
    unique_lines = [f"line number {i} of a very long text" for i in range(40_000)]
    cases = [
        *[(1, None, None, 1, 0), (2, "", "", 1, 0), (None, common, common, 1, 0)],
        (3, f"\n\t {common[:15]} NOTE\r\v\n{short}\n", f"\n{short}\n", 4, 1),
        # Only ASCII letters are lowercased, and non-breaking spaces are not stripped.
        (
            4,
            f"{common.upper()}\n\xa0{common}\n{short}",
            f"{common.upper()}\n\xa0{common}\n{short}",
            3,
            0,
        ),
        *[(5, f"{rare}\n{common}\n{rare}", f"{rare}\n{rare}", 3, 1)] * 2,
        (6, f"{common}\n{common}", "", 2, 2),
        (
            7,
            f"\n{common}\n".join(unique_lines),
            "\n".join(unique_lines),
            79_999,
            39_999,
        ),
        (
            8,
            f"{common}\n{rare}\n{short}\n{common}",
            f"{common}\n{rare}\n{short}\n{common}",
            4,
            0,
        ),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    cleaned = drop_common_lines(docs)
    assert_columns_preserved(cleaned, "n_lines", "n_dropped")
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_columns_preserved(stripped := without_common_lines(docs))
    assert_rows_equal(
        stripped.select("text", "line"), [(case[2], "own") for case in cases]
    )


def test_empty_table(spark):
    assert_rows_equal(drop_common_lines(documents(spark, [])), [])
