"""Tests for the live sync, using local files to stub the service and the channel. URLs and tokens are fake."""

import io
import json
import urllib.error
from unittest import mock

import pytest

from kitstock.jobs.channel import live_channel_sync
from kitstock.schemas import INVENTORY
from kitstock.sources.live import (
    Channel,
    LiveSystems,
    PagedService,
    SparkTable,
    WebEndpoint,
)
from tests import worked_example
from tests.support import assert_rows_equal, write_source

ENDPOINT_URL = "https://channel.invalid/offers"


def test_live_sync_writes_results_and_sends_each_offer_once(spark, shop, tmp_path):
    pages = [worked_example.INVENTORY[start::3] for start in range(3)]
    for page_number, rows in enumerate(pages, start=1):
        response = {
            "pages": len(pages),
            "rows": [dict(zip(INVENTORY, row)) for row in rows],
        }
        (tmp_path / f"page{page_number}.json").write_text(json.dumps(response))

    def record_request(request, timeout):
        (tmp_path / f"{request.get_header('Idempotency-key')}.sent").write_bytes(
            request.data
        )
        return io.BytesIO(b"")

    systems = LiveSystems(
        inputs={
            "inventory": PagedService(
                f"file://{tmp_path}/page{{page}}.json", max_connections=2
            ),
            "products": SparkTable("parquet", {"path": f"{shop}/products.parquet"}),
        },
        results={
            name: SparkTable("orc", {"path": str(tmp_path / name)})
            for name in ("sku_inventory", "channel_feed")
        },
        channel=Channel(ENDPOINT_URL, opener=record_request, max_connections=2),
        rows_per_message=4,
    )
    source = write_source(
        tmp_path / "others",
        listings=worked_example.LISTINGS,
        recipes=worked_example.RECIPES,
    )
    assert_rows_equal(
        live_channel_sync(spark, source, str(tmp_path / "output"), systems=systems),
        worked_example.EXPECTED_FEED,
    )

    messages = [json.loads(path.read_text()) for path in tmp_path.glob("*.sent")]
    assert sorted(map(len, messages)) == [2, 4, 4, 4]
    assert (
        sorted(tuple(offer.values()) for message in messages for offer in message)
        == worked_example.EXPECTED_FEED
    )
    assert_rows_equal(
        spark.read.orc(str(tmp_path / "channel_feed")), worked_example.EXPECTED_FEED
    )
    assert spark.read.orc(str(tmp_path / "sku_inventory")).count() == len(
        worked_example.EXPECTED_FEED
    )


def make_failing_endpoint(statuses, requests, **endpoint_kwargs):
    def fake_opener(request, timeout):
        requests.append(request)
        if statuses:
            raise urllib.error.HTTPError(
                ENDPOINT_URL, statuses.pop(0), "refused", None, None
            )
        return io.BytesIO(b"accepted")

    return WebEndpoint(
        ENDPOINT_URL,
        attempts=3,
        first_pause_seconds=0,
        opener=fake_opener,
        **endpoint_kwargs,
    )


def test_retries_transient_errors_with_bearer_token(monkeypatch):
    monkeypatch.setenv("CHANNEL_TOKEN", "made-up")
    requests = []
    assert (
        make_failing_endpoint(
            [503, 429], requests, token_variable="CHANNEL_TOKEN"
        ).call(ENDPOINT_URL)
        == "accepted"
    )
    assert [request.get_header("Authorization") for request in requests] == [
        "Bearer made-up"
    ] * 3


@pytest.mark.parametrize(("statuses", "tries"), [([400], 1), ([503, 503, 503], 3)])
def test_raises_on_non_retryable_error_or_exhausted_retries(statuses, tries):
    requests = []
    with pytest.raises(urllib.error.HTTPError):
        make_failing_endpoint(list(statuses), requests).call(ENDPOINT_URL)
    assert len(requests) == tries


def test_parses_live_systems_from_json():
    jdbc_config = {
        "format": "jdbc",
        "options": {"dbtable": "feed"},
        "secrets": {"password": "DB_PASSWORD"},
    }
    config_json = json.dumps(
        {
            "inputs": {"inventory": {"url": ENDPOINT_URL}},
            "results": {"channel_feed": jdbc_config},
            "channel": {"url": ENDPOINT_URL},
        }
    )
    inputs = {"inventory": PagedService(ENDPOINT_URL)}
    results = {"channel_feed": SparkTable(**jdbc_config)}
    assert LiveSystems.from_json(config_json) == LiveSystems(
        inputs, results, Channel(ENDPOINT_URL)
    )


@pytest.mark.parametrize("split", [{}, {"partitionColumn": "id", "numPartitions": "1"}])
def test_jdbc_read_requires_partitioning_unless_marked_small(split):
    mock_spark = mock.Mock()
    options = {"dbtable": "products", **split}
    with pytest.raises(ValueError, match="partitionColumn"):
        SparkTable("jdbc", options).read(mock_spark, INVENTORY)
    SparkTable("jdbc", options, is_small=True).read(mock_spark, INVENTORY)
    SparkTable("jdbc", {**options, "partitionColumn": "id", "numPartitions": "8"}).read(
        mock_spark, INVENTORY
    )
    assert mock_spark.read.load.call_count == 2


def test_live_sync_keeps_empty_sku_and_drops_null_sku(spark, tmp_path):
    source = write_source(tmp_path, listings=[("", "", "A.1"), (None, "", "A.1")])
    assert_rows_equal(live_channel_sync(spark, source), [("", "", 0, 0)])
