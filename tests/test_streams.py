"""Tests for streaming jobs with late data, duplicate updates and failures during a micro-batch."""

import uuid
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kitstock.folders import OwnedFolder, create_scratch_folder
from kitstock.jobs import streams, streams_sql
from kitstock.schemas import FILE_LINES, STOCK_UPDATES
from kitstock.sources.csv_files import write_csv_files
from kitstock.sources.inputs import Inputs
from kitstock.sources.store import Store
from kitstock.streaming import alerts, export_files, ingest, stock
from kitstock.streaming.activity import LocationActivity
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_data_folder,
    make_dataframe,
    stop_before_commit,
)


class StreamHarness:
    """Manage a stream's landing and output folders. Each run creates a new consumer to simulate a restart."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.landing.mkdir()

    def deliver(self, *updates):
        """Write updates to a hidden Parquet file, then rename it so the stream never reads a partial file."""
        pq.write_table(
            make_arrow_table(updates, STOCK_UPDATES), self.landing / "_arriving"
        )
        (self.landing / "_arriving").rename(self.landing / f"{uuid.uuid4()}.parquet")

    def run(self, consumer_cls, **options):
        consumer = consumer_cls(Store(self.spark, self.output))
        consumer.catch_up(str(self.landing), **options)
        return consumer

    def stop_and_resume(self, consumer_cls, table):
        with stop_before_commit(table), pytest.raises(StreamingQueryException):
            self.run(consumer_cls)
        return self.run(consumer_cls)


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def update(update_id, quantity, changed, logged=None, name="A", location="L1", flag=1):
    """Build a stock update row. `changed` and `logged` are offsets in hours from the base timestamp."""
    return (
        update_id,
        name,
        location,
        quantity,
        flag,
        at(hours=changed),
        at(hours=changed if logged is None else logged),
    )


def test_ingest_deduplicates_late_duplicates_and_replayed_batches(site):
    class CrashAfterWriteIngest(ingest.UpdateIngest):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise Stopped

    valid_update = update(1, 5, 1)
    unnamed_update = update(2, 5, 1, name="")
    site.deliver(valid_update, valid_update, unnamed_update, update(3, 5, 2400))
    site.run(ingest.UpdateIngest)
    site.deliver(
        valid_update, unnamed_update, update(4, 5, 2, logged=2401), update(5, None, 3)
    )
    with pytest.raises(StreamingQueryException):
        site.run(CrashAfterWriteIngest)
    consumer = site.run(ingest.UpdateIngest)
    assert_rows_equal(
        consumer.result(), [(date(2025, 3, 3), 2, 2, 1), (date(2025, 6, 11), 1, 0, 0)]
    )
    rejected_df = consumer.table(ingest.REJECTED_TABLE).select("update_id", "reason")
    assert_rows_equal(rejected_df, [(2, "missing_name"), (5, "null_quantity")])


def test_current_stock_ignores_stale_late_update(site):
    site.deliver(
        update(2, 5, 2), update(3, 9, 3, location="L2"), update(4, 1, 1, name="B")
    )
    assert_rows_equal(
        site.run(stock.CurrentStock).result(),
        [("A", at(hours=3), 2, 14, 9), ("B", at(hours=1), 1, 1, 1)],
    )
    site.deliver(
        update(1, 70, 1, logged=500), update(5, 9, 4, name="á", location="L2", flag=0)
    )
    resumed = site.stop_and_resume(stock.CurrentStock, stock.STATE_TABLE)
    assert_rows_equal(
        resumed.result(), [("á", at(hours=4), 2, 5, 5), ("B", at(hours=1), 1, 1, 1)]
    )


def test_long_running_stream_cleans_up_scratch_tables(spark, site):
    scratch_root = Path(
        create_scratch_folder(spark, "probe").path.removeprefix("file:")
    ).parent
    initial_paths = set(scratch_root.iterdir())
    consumer = stock.CurrentStock(Store(spark, site.output))
    query = consumer.start(str(site.landing), every="100 milliseconds")
    try:
        for update_id in (1, 2):
            site.deliver(update(update_id, 10 * update_id, update_id))
            query.processAllAvailable()
            assert_rows_equal(consumer.result().select("units"), [(10 * update_id,)])
    finally:
        query.stop()
    assert set(scratch_root.iterdir()) == initial_paths


def test_micro_batches_use_adaptive_query_execution_to_handle_skew(site):
    class PlanCapturingConsumer(stock.CurrentStock):
        def process(self, batch_df, batch_id):
            self.plan = (
                batch_df.distinct()._jdf.queryExecution().executedPlan().toString()
            )

    site.deliver(update(1, 5, 1))
    assert "AdaptiveSparkPlan" in site.run(PlanCapturingConsumer).plan


def test_activity_counts_update_one_day_late_after_future_dated_update(site):
    on_time_update = update(1, 5, 24)
    site.deliver(on_time_update, update(2, 0, 900, logged=24))
    site.run(LocationActivity)
    site.deliver(
        on_time_update,
        update(3, None, 0, logged=24),
        update(4, 5, 0, logged=24.001),
        update(5, 5, 24.5, logged=25),
    )
    hourly_df = site.stop_and_resume(LocationActivity, "location_hours").result()
    expected = [
        (at(), 1, 1, 86400),
        (at(hours=24), 2, 0, 1800),
        (at(hours=900), 1, 1, -876 * 3600),
    ]
    assert_rows_equal(hourly_df.drop("location_id"), expected)


@pytest.mark.parametrize("clear_every", [1, alerts.CLEAR_EVERY])
def test_alerts_wait_for_late_updates_and_are_written_exactly_once(
    site, monkeypatch, clear_every
):
    monkeypatch.setattr(alerts, "CLEAR_EVERY", clear_every)

    def get_alerts(consumer):
        return consumer.result().select("update_id", "alert")

    site.deliver(update(1, 5, 0), update(3, 0, 10), update(4, 8, 30))
    assert_rows_equal(get_alerts(site.run(alerts.StockoutAlerts)), [])
    site.deliver(
        update(2, 0, 9, logged=31), update(5, 7, 9.5, logged=35), update(6, 0, 40)
    )
    consumer = site.stop_and_resume(alerts.StockoutAlerts, alerts.WAITING_TABLE)
    assert_rows_equal(get_alerts(consumer), [(2, "out")])
    for _ in range(2):
        consumer.close()
    assert_rows_equal(get_alerts(consumer), [(2, "out"), (4, "back"), (6, "out")])


def test_export_files_are_counted_exactly_once(spark, site):
    (site.landing / "first.csv").write_bytes(b"Item\r\nA,L1,,,5\r\nB,\\N,,,\\N\r\n")
    streams.stream_export_files(spark, {}, site.output, str(site.landing))
    (site.landing / "second.csv").write_bytes(b"Item\r\nA,L1,,,-2\r\nA,L1,,,-2\r\n")
    resumed = site.stop_and_resume(export_files.ExportTotals, export_files.FILES_TABLE)
    assert_rows_equal(resumed.result(), [("L1", 2, 3, 1, 0), ("", 1, 1, 0, 1)])


def test_multipart_file_counts_as_one_file_across_batches(spark, site):
    lines = [("long.csv", line_number, "A,L1,,,1") for line_number in range(1, 6)]
    write_csv_files(
        make_dataframe(spark, lines, FILE_LINES), str(site.landing), lines_per_part=3
    )
    assert_rows_equal(
        site.run(export_files.ExportTotals, maxFilesPerTrigger="1").result(),
        [("L1", 1, 4, 4, 0)],
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_update_ingest,
        streams.stream_current_stock,
        streams.stream_location_activity,
        streams.stream_stockout_alerts,
        streams.stream_export_files,
    ],
)
def test_stream_with_no_input_returns_no_rows(spark, site, job):
    assert_rows_equal(job(spark, {}, site.output, landing=str(site.landing)), [])


@pytest.mark.parametrize(
    "has_landed", [False, True], ids=["before_landing", "after_landing"]
)
@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            streams.stream_update_ingest,
            "stock_updates",
            streams_sql.STREAM_UPDATE_INGEST_SQL,
        ),
        (
            streams.stream_export_files,
            "stock_export_lines",
            streams_sql.STREAM_EXPORT_FILES_SQL,
        ),
    ],
    ids=["updates", "files"],
)
def test_backfill_resumes_with_different_batching_after_first_batch_crash(
    spark, site, job, table, sql, has_landed
):
    original_move_to = OwnedFolder.move_to
    source = get_data_folder("sf0.001")

    def failing_move_to(folder, target):
        if has_landed:
            original_move_to(folder, target)
        raise Stopped

    with mock.patch.object(OwnedFolder, "move_to", failing_move_to), pytest.raises(
        Stopped
    ):
        job(spark, source, site.output, batches=3)
    resumed_df = job(
        spark,
        {table: Inputs(spark, source)[table].repartition(5)},
        site.output,
        batches=2,
    )
    assert_matches_sql(resumed_df, source, sql)


def test_backfill_ingests_new_archive_rows_regardless_of_log_time(spark, site):
    for row_count in (9, 18):
        updates_df = make_dataframe(
            spark, [update(i, 5, i % 12) for i in range(row_count)], STOCK_UPDATES
        )
        result_df = streams.stream_update_ingest(
            spark, {"stock_updates": updates_df}, site.output, batches=1
        )
        assert_rows_equal(result_df.select("stored_rows"), [(row_count,)])
