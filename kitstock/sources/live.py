"""Connectors for the feed's live systems: the database, the stock service and the sales channel.

Data is transferred by the executors in batches of bounded size. The settings never contain secrets,
only the names of the environment variables that hold them.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kitstock.schemas import Schema, to_ddl

# Retryable HTTP status codes.
RETRY_STATUSES = frozenset({408, 429, 500, 502, 503, 504})


@dataclass(frozen=True)
class SparkTable:
    """A table accessed through any Spark data source, such as ``jdbc``.

    Set the ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` options
    to read a database table in parallel.

    Attributes:
        secrets: Mapping from option names, such as ``password``, to the environment variables that hold their values.
        mode: Spark's save mode. ``overwrite`` with the ``truncate`` option replaces a database table's rows.
        is_small: Allow a database table to be read by a single task.
    """

    format: str
    options: Mapping[str, str]
    secrets: Mapping[str, str] = field(default_factory=dict)
    mode: str = "errorifexists"
    is_small: bool = False

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        options = {name.lower(): value for name, value in self.options.items()}
        is_partitioned = (
            "partitioncolumn" in options and int(options.get("numpartitions", 1)) > 1
        )
        if self.format.lower() == "jdbc" and not (is_partitioned or self.is_small):
            raise ValueError(
                "One task would read this whole table; set partitionColumn and numPartitions, or is_small"
            )
        return spark.read.load(format=self.format, **self._all_options())

    def write(self, df: DataFrame) -> None:
        df.write.save(format=self.format, mode=self.mode, **self._all_options())

    def _all_options(self) -> dict[str, str]:
        return {
            **self.options,
            **{option: os.environ[env_var] for option, env_var in self.secrets.items()},
        }


@dataclass(frozen=True)
class WebEndpoint:
    """An HTTP endpoint with bearer token authentication. Transient failures are retried with exponential backoff."""

    url: str
    token_variable: str | None = None
    attempts: int = 5
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 60.0
    max_connections: int = 16
    opener: Callable = urllib.request.urlopen

    def call(
        self,
        url: str,
        body: str | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> str:
        auth_header = (
            {"Authorization": f"Bearer {os.environ[self.token_variable]}"}
            if self.token_variable
            else {}
        )
        request = urllib.request.Request(
            url, body.encode() if body else None, {**auth_header, **(headers or {})}
        )
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in RETRY_STATUSES
                ):
                    raise
            time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> str:
        with self.opener(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


@dataclass(frozen=True)
class PagedService(WebEndpoint):
    """A paginated API that returns ``{"pages": n, "rows": [...]}``. ``url`` has a 1-based ``{page}`` placeholder."""

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        page_count = json.loads(self._page(1))["pages"]
        page_numbers = spark.range(
            1,
            page_count + 1,
            numPartitions=max(min(page_count, self.max_connections), 1),
        )
        fetch_page = F.udf(
            lambda page_number: self._page(page_number), "string"
        ).asNondeterministic()
        response = F.from_json(
            fetch_page("id"),
            f"rows array<struct<{to_ddl(schema)}>>",
            {"mode": "FAILFAST"},
        )
        return page_numbers.select(response["rows"].alias("rows")).select(
            F.inline("rows")
        )

    def _page(self, page_number: int) -> str:
        return self.call(self.url.format(page=page_number))


@dataclass(frozen=True)
class Channel(WebEndpoint):
    """A sales channel that accepts JSON messages via POST.

    A retried task resends its messages with the same ``Idempotency-Key``.
    """

    def send(self, messages: DataFrame) -> None:
        messages.coalesce(self.max_connections).foreachPartition(self._post_all)

    def _post_all(self, messages: Iterable[Row]) -> None:
        for message in messages:
            headers = {
                "Content-Type": "application/json",
                "Idempotency-Key": message.message_id,
            }
            self.call(self.url, message.body, headers)


@dataclass(frozen=True)
class LiveSystems:
    """The sources, sinks and channel for a live run. Tables not configured here are read from the job's source."""

    inputs: Mapping[str, SparkTable | PagedService] = field(default_factory=dict)
    results: Mapping[str, SparkTable] = field(default_factory=dict)
    channel: Channel | None = None
    rows_per_message: int = 500

    @classmethod
    def from_json(cls, text: str) -> LiveSystems:
        """Parse JSON settings. An input with a ``url`` is a :class:`PagedService`, otherwise a :class:`SparkTable`."""
        settings = json.loads(text)
        inputs, results, channel = (
            settings.pop(section, None) or {}
            for section in ("inputs", "results", "channel")
        )
        return cls(
            {
                table: (PagedService if "url" in config else SparkTable)(**config)
                for table, config in inputs.items()
            },
            {table: SparkTable(**config) for table, config in results.items()},
            Channel(**channel) if channel else None,
            **settings,
        )


def to_messages(
    df: DataFrame, key: str, rows_per_message: int, run_id: str
) -> DataFrame:
    """Batch persisted rows with a unique ``key`` into bounded JSON arrays, returning ``message_id`` and ``body``.

    Rows are hashed into buckets of a few messages each to avoid a global sort.
    """
    num_buckets = df.count() // (8 * rows_per_message) + 1
    row_index = F.row_number().over(Window.partitionBy("lot").orderBy(key)) - 1
    batched = df.withColumn(
        "lot", F.pmod(F.xxhash64(key), F.lit(num_buckets))
    ).withColumn("message_no", F.floor(row_index / rows_per_message))
    body = F.to_json(
        F.sort_array(F.collect_list(F.struct(*df.columns))),
        {"ignoreNullFields": "false"},
    )
    messages = batched.groupBy("lot", "message_no").agg(body.alias("body"))
    return messages.select(
        F.concat_ws("-", F.lit(run_id), "lot", "message_no").alias("message_id"), "body"
    )
