"""A sink and a splittable source for web archive (WARC) files.

Spark lists the files and distributes the splits. Its own readers cannot give a task a byte range of a binary
file, so tasks open files through Arrow's file systems: local or mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitstock.folders import Folder
from kitstock.llm.runtime import (
    PORTION_BYTES,
    skew_join,
    prepare_workers,
    split_by_key_filter,
    checkpoint_to_scratch,
    to_arrow_schema,
    sanitize_utf8,
)
from kitstock.llm.warc_format import (
    ArchiveReader,
    Record,
    parse_content_length,
    encode_record,
)
from kitstock.session import shuffle_partitions

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to string, url string, date string, "
    "payload_digest string, payload_bytes long, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_FILE_SCHEMA = "file string, records long, bytes long"
_PAGE_URN = "urn:page:"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty folder and return the file listing.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response``
    and the others are ``revisit`` records. A null ``html`` becomes an empty payload, a null ``url`` becomes
    ``about:blank``, and a page with a null id is always a response. Duplicate rows each get a record. Other
    columns are ignored, and empty input produces no files.

    Each task writes one hidden temporary file and then renames it, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    target = Folder(spark.sparkContext, folder)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    target.create()
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_path = target.qualified_path()
    schema = to_arrow_schema(_FILE_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(page, date, level)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first := next(members, None):
            name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_write_file(output_path, name, chain([first], members))], schema
            )

    return checkpoint_to_scratch(
        _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            write_partition, _FILE_SCHEMA
        )
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read every record of the ``*.warc.gz`` files under a folder exactly once, with schema ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes``. A task scans its split for the first top-level gzip member and
    reads the records that start inside the split. A revisit has a null ``payload`` and takes ``payload_bytes`` from
    its HTTP header. A folder without archives yields no rows; a corrupt file raises ``CorruptArchiveError``.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    prepare_workers(spark)
    listing = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = listing.filter("length > 0").select(
        "path", F.explode(split_offsets).alias("start")
    )
    schema = to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            for rows in _read_range(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(shuffle_partitions(spark), "path", "start").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; return null for any other id."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with either its ``payload`` or, for a revisit, the ``original`` it refers to.

    Revisits are detected from digests alone. Pages that are definitely not revisits are written without a shuffle.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    revisits = _find_revisits(_with_digest(payloads).drop("payload"), min_revisit_bytes)
    candidates, non_revisits = map(
        _with_digest, split_by_key_filter(payloads, revisits, "page_id")
    )
    # Rows with the same id may have different payloads, in which case only some of them are revisits.
    join_keys = ["page_id", "digest"]
    responses = non_revisits.unionByName(
        skew_join(
            candidates, revisits.select(join_keys).distinct(), join_keys, "left_anti"
        )
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _with_digest(payloads: DataFrame) -> DataFrame:
    return payloads.withColumns(
        {"size": F.length("payload"), "digest": F.sha2("payload", 256)}
    )


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id, with the lowest-id page as ``original``."""
    eligible = checkpoint_to_scratch(
        digests.filter(F.isnotnull("page_id") & (F.col("size") >= min_bytes))
    )
    first_page = F.min(F.struct("page_id", "url")).alias("original")
    originals = (
        eligible.groupBy("digest")
        .agg(first_page, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return checkpoint_to_scratch(
        skew_join(eligible, originals, "digest").filter("original.page_id < page_id")
    )


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _header_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"]),
            "WARC-Refers-To-Target-URI": _header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return encode_record(
        headers, http_headers.encode() + (page["payload"] or b""), level
    )


def _record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid4().urn}>" if page_id is None else f"<{_PAGE_URN}{page_id}>"


def _header_url(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or UNKNOWN_URL)


def _write_file(folder: str, name: str, members: Iterable[bytes]) -> dict:
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=PORTION_BYTES
    ) as stream:
        for member in members:
            stream.write(member)
            record_count += 1
        size = stream.tell()
    fs.move(temp_path, f"{path}/{name}")
    return {"file": f"{folder}/{name}", "records": record_count, "bytes": size}


def _read_range(hadoop_path: str, start: int, stop: int) -> Iterator[list[dict]]:
    fs, path = _resolve_file_system(hadoop_path)
    rows, batch_bytes = [], 0
    with fs.open_input_file(path) as file:
        for record in ArchiveReader(file, hadoop_path).records(start, stop):
            rows.append(_record_to_row(hadoop_path, record))
            batch_bytes += len(record.block) + record.end - record.start
            if batch_bytes >= PORTION_BYTES:
                yield rows
                rows, batch_bytes = [], 0
    if rows:
        yield rows


def _record_to_row(hadoop_path: str, record: Record) -> dict:
    http_headers, payload = record.http_parts()
    is_revisit = record.headers["warc-type"] == "revisit"
    return {
        "file": hadoop_path,
        "offset": record.start,
        "record_type": record.headers["warc-type"],
        "record_id": record.headers.get("warc-record-id"),
        "refers_to": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "date": record.headers.get("warc-date"),
        "payload_digest": record.headers.get("warc-payload-digest"),
        "payload_bytes": (
            parse_content_length(http_headers) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, which has a scheme and is not percent-encoded."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_path), safe="/:@")
    )
