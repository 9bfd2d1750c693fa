"""Test WARC round trips, file split boundaries and corruption handling. All pages and corrupt data are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kitstock.llm import jobs, jobs_sql, runtime
from kitstock.llm.warc import page_id_of, read_archives, write_archives
from kitstock.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    encode_record,
)
from tests.llm.corpus import SAMPLE, run_sql, table
from tests.support import assert_rows_equal, get_data_folder

PAGES_SCHEMA = "page_id long, url string, html string"


def encode_resource_record(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content, split_size):
    reader = ArchiveReader(pa.BufferReader(content), "made-up.warc.gz")
    return [
        record.block
        for start in range(0, len(content), split_size)
        for record in reader.records(start, start + split_size)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 61, 10**6])
def test_splits_read_each_record_once_despite_gzip_magic_in_payload(size):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        encode_resource_record(b"nested") * 2,
        b"\r\n\r\nWARC/1.1\r\n",
    ]
    assert (
        read_in_ranges(
            b"".join(encode_resource_record(block, level=0) for block in blocks), size
        )
        == blocks
    )


def test_reads_nested_archive_as_single_record():
    rng = random.Random(1)
    blocks = [
        b"before",
        b"".join(encode_resource_record(rng.randbytes(3000)) for _ in range(70)),
        b"after",
    ]
    assert (
        read_in_ranges(
            b"".join(encode_resource_record(block, level=0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("size", [50, 10**6])
def test_corrupt_archive_raises_error(size):
    valid_record = encode_resource_record(b"payload" * 9)
    bad_length_record = gzip.compress(
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 99\r\n\r\nshort\r\n\r\n"
    )
    for corrupt_bytes in (
        valid_record[:-3],
        valid_record[:-6] + b"\0\0" + valid_record[-4:] + valid_record,
        b"junk" + valid_record,
        bad_length_record,
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(valid_record * 3 + corrupt_bytes, size)


def test_sample_pages_round_trip(spark):
    source = get_data_folder(SAMPLE)
    assert_rows_equal(
        jobs.archive_round_trip(spark, source),
        run_sql(source, "pages", jobs_sql.ARCHIVE_ROUND_TRIP_SQL),
    )


def test_handles_edge_cases(spark, tmp_path):
    at_dedup_threshold = "é" * 50
    below_dedup_threshold = "x" * 99
    large_payload = random.Random(2).randbytes(1_500_000).hex()
    rows = [
        *[
            (1, None, None),
            (2, "http://a.invalid/\r\nWARC-Type: x", ""),
            (3, "u", below_dedup_threshold),
            (4, "u", below_dedup_threshold),
        ],
        *[
            (-5, "first", at_dedup_threshold),
            (-5, "first", at_dedup_threshold),
            (None, "u", at_dedup_threshold),
            (6, "u", large_payload),
        ],
        *[(100 + i, "u", at_dedup_threshold) for i in range(200)],
    ]
    pages = table(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["digest", "size", "original"], F.lit("own"))
    )
    folder = tmp_path / "crawl 100% é"
    files = write_archives(
        pages, str(folder), fetched_at=datetime(2025, 3, 3, tzinfo=UTC)
    )
    assert files.agg(F.sum("records")).first()[0] == len(rows)

    records = read_archives(spark, str(folder), split_bytes=30_000)
    sanitized_urls = {
        None: "about:blank",
        rows[1][1]: "http://a.invalid/%0D%0AWARC-Type:%20x",
    }
    expected = [
        (
            page_id,
            sanitized_urls.get(url, url),
            *((None, -5) if (page_id or 0) >= 100 else ((html or "").encode(), None)),
        )
        for page_id, url, html in rows
    ]
    assert_rows_equal(
        records.select(
            page_id_of("record_id"), "url", "payload", page_id_of("refers_to")
        ),
        expected,
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Date: 2025-03-03T00:00:00Z\r\n") == len(rows)
    assert decompressed.count(b"\r\nWARC-Refers-To-Target-URI: first\r\n") == 200
    with pytest.raises(FileExistsError):
        write_archives(pages, str(folder))

    pages.filter("page_id is not null").write.parquet(str(tmp_path / "pages.parquet"))
    expected = run_sql(str(tmp_path), "pages", jobs_sql.ARCHIVE_ROUND_TRIP_SQL)
    assert_rows_equal(jobs.archive_round_trip(spark, str(tmp_path)), expected)


def test_pages_with_same_id_are_deduplicated_by_payload(spark, tmp_path):
    duplicate_payload = "c" * 100
    unique_payload = "o" * 100
    pages = table(
        spark,
        [
            (1, "u", duplicate_payload),
            (2, "u", duplicate_payload),
            (2, "u", unique_payload),
            (2, "u", None),
        ],
        PAGES_SCHEMA,
    )
    write_archives(pages, str(tmp_path))
    records = read_archives(spark, str(tmp_path)).select(
        page_id_of("record_id"), "payload", page_id_of("refers_to")
    )
    assert_rows_equal(
        records,
        [
            (1, duplicate_payload.encode(), None),
            (2, None, 1),
            (2, unique_payload.encode(), None),
            (2, b"", None),
        ],
    )


def test_saturated_bitmap_filter_does_not_change_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "SCREEN_WORDS", 1)
    write_archives(
        table(
            spark,
            [(page_id, "u", f"{page_id % 500:0100d}") for page_id in range(1000)],
            PAGES_SCHEMA,
        ),
        str(tmp_path),
    )
    records = read_archives(spark, str(tmp_path)).select(
        page_id_of("record_id"), page_id_of("refers_to")
    )
    assert_rows_equal(
        records,
        [
            (page_id, page_id - 500 if page_id >= 500 else None)
            for page_id in range(1000)
        ],
    )


def test_handles_empty_input(spark, tmp_path):
    assert_rows_equal(
        write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl")), []
    )
    assert_rows_equal(read_archives(spark, str(tmp_path / "crawl")), [])
