"""Streams that are stopped at the worst moment, and the tables that they write."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from panelsmith.plans import streams
from panelsmith.presets.columns import INPUT_FILE_SCHEMA
from panelsmith.session import create_small_df
from panelsmith.streaming import reports
from panelsmith.streaming.deliveries import DeliveryWatcher
from panelsmith.streaming.replay import process_available_batches
from panelsmith.streaming.tables import AppendTable, UpsertTable
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, settings

STREAMING_JOBS = {
    streams.stream_clean_epidemic: reports.FirstReports,
    streams.stream_cumulative_repair: reports.RepairedSeries,
    streams.stream_quality_monitor: reports.QualityMonitor,
    streams.stream_continent_rollup: reports.MonthlyRollup,
    streams.stream_outlier_alerts: reports.OutlierAlerts,
}
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture
def scanned(monkeypatch):
    """The folders that stream tables have opened since the list was last cleared."""
    folders, scan = [], AppendTable._scan

    def recording_scan(self, runs):
        runs = list(runs)
        folders.extend(run["path"] for run in runs)
        return scan(self, runs)

    monkeypatch.setattr(AppendTable, "_scan", recording_scan)
    return folders


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_a_rerun_takes_in_what_the_feed_has_gained(spark, odd_tables, tmp_path, job):
    tables = made_up.odd_tables()
    job(
        spark,
        made_up.write_tables(
            {**tables, "report_feed": tables["report_feed"][::2]}, tmp_path
        ),
        tmp_path / "out",
    )
    assert_matches_sql(
        job(spark, odd_tables, tmp_path / "out").toArrow(), job.__name__, odd_tables
    )


def test_reports_without_a_key_are_quarantined(spark, odd_tables, tmp_path):
    streams.stream_clean_epidemic(spark, odd_tables, tmp_path)
    feed = made_up.odd_tables()["report_feed"].filter(
        pc.field("iso_code").is_null() | pc.field("date").is_null()
    )
    keyless = {
        row["report_id"] for row in feed.to_pylist() if row["iso_code"] != "OWID_WRL"
    }
    assert (
        set(pq.read_table(tmp_path / "quarantine")["report_id"].to_pylist())
        == keyless
        != set()
    )


def test_a_month_old_file_that_arrives_late_is_loaded_exactly_once(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    watcher = DeliveryWatcher(
        spark, str(inbox), str(tmp_path), INPUT_FILE_SCHEMA, "date"
    )
    for name, age_in_days in (("fresh.csv", 0), ("old [copy] {1}.csv", 31)):
        (inbox / name).write_text("iso_code,date\nAAA,2021-01-01\n")
        os.utime(inbox / name, (time.time() - 86_400 * age_in_days,) * 2)
        process_available_batches(spark, watcher.writer())
    process_available_batches(spark, watcher.writer())
    assert_same_rows(
        watcher.tables["raw"].read().select("file"),
        [("fresh.csv",), ("old [copy] {1}.csv",)],
    )


def test_a_batch_of_many_files_does_not_start_a_task_for_each(spark, tmp_path):
    context, job_groups = spark.sparkContext, []

    class RecordingWatcher(DeliveryWatcher):
        def process(self, arrivals, batch_id):
            job_groups.append(context.getLocalProperty("spark.jobGroup.id"))
            super().process(arrivals, batch_id)

    (inbox := tmp_path / "inbox").mkdir()
    names = [f"{number}.csv" for number in range(100 + 4 * context.defaultParallelism)]
    day = dt.date(2021, 1, 1)
    for name in names:
        (inbox / name).write_text(f"iso_code,date\nAAA,{day}\n")
    watcher = RecordingWatcher(
        spark, str(inbox), str(tmp_path), INPUT_FILE_SCHEMA, "date", len(names)
    )
    process_available_batches(spark, watcher.writer())
    tracker = context.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(*job_groups)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        < len(names) / 4
    )
    assert_same_rows(
        watcher.read(), [(name, "loaded", 1, 0, day, day) for name in names]
    )


@pytest.mark.parametrize("chosen", [None, "3"])
def test_a_failed_stream_leaves_the_number_of_listing_tasks_as_it_was(
    spark, tmp_path, chosen
):
    seen = []

    def stop(batch, batch_id):
        seen.append(spark.conf.get(LISTING_PARALLELISM_SETTING))
        raise InterruptedError

    spark.range(1).write.parquet(f"{tmp_path}/inbox")
    writer = (
        spark.readStream.schema("id bigint")
        .parquet(f"{tmp_path}/inbox")
        .writeStream.foreachBatch(stop)
    )
    with settings(spark, {LISTING_PARALLELISM_SETTING: chosen} if chosen else {}):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            process_available_batches(
                spark, writer.option("checkpointLocation", f"{tmp_path}/progress")
            )
        assert spark.conf.get(LISTING_PARALLELISM_SETTING, None) == chosen
    assert seen == [chosen or str(spark.sparkContext.defaultParallelism)]


@pytest.mark.parametrize(("job", "kind"), STREAMING_JOBS.items())
def test_a_stop_between_writing_and_saving_progress_doubles_nothing(
    spark, odd_tables, tmp_path, monkeypatch, job, kind
):
    process = kind.process

    def process_then_stop(self, batch, batch_id):
        process(self, batch, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(kind, "process", process_then_stop)
        job(spark, odd_tables, tmp_path)
    assert_matches_sql(
        job(spark, odd_tables, tmp_path).toArrow(), job.__name__, odd_tables
    )


def test_a_correction_lowers_the_days_after_it(spark, tmp_path):
    schema = "id int, arrived int, code string, day date, total double"
    first = dt.date(2021, 1, 1)
    second = dt.date(2021, 1, 2)

    def after(*arrivals):
        create_small_df(spark, arrivals, schema).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        feed = reports.Feed(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox"),
            "code",
            "day",
            "id",
            "arrived",
        )
        job = reports.RepairedSeries(feed, str(tmp_path), ["total"])
        process_available_batches(spark, job.writer())
        return job.read().select("day", "total")

    assert_same_rows(
        after((1, 1, "A", first, 900.0), (2, 2, "A", second, 12.0)),
        [(first, 900.0), (second, 900.0)],
    )
    assert_same_rows(after((3, 3, "A", first, 9.0)), [(first, 9.0), (second, 12.0)])
    assert_same_rows(after((1, 1, "A", first, 900.0)), [(first, 9.0), (second, 12.0)])


def test_half_written_batches_are_invisible_and_are_written_again(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    table.append(spark.range(2), 0)
    with pytest.raises(Exception, match="made to fail"):
        table.append(
            spark.range(2, 4).selectExpr(
                "IF(id = 3, raise_error('made to fail'), id) AS id"
            ),
            1,
        )
    assert table.read().count() == 2
    for _ in range(2):
        table.append(spark.range(2, 4), 1)
    assert_same_rows(table.read(), [(0,), (1,), (2,), (3,)])


def test_compaction_bounds_the_folders_and_leaves_untouched_sections_alone(
    spark, tmp_path, scanned
):
    schema = spark.range(0).selectExpr("id", "id AS value").schema
    log = AppendTable(spark, f"{tmp_path}/log", schema)
    keyed = UpsertTable(
        spark, f"{tmp_path}/keyed", schema, ["id"], section=col("id") % 2
    )
    batches = [
        [(0, 0), (1, 0)],
        *[[(0, number), (2 * number, number)] for number in range(1, 18)],
    ]
    for number, rows in enumerate(batches):
        log.append(create_small_df(spark, rows, schema), number)
        keyed.upsert(create_small_df(spark, rows, schema), number)
    assert len(scanned) == len(set(scanned)) == 28 and not any(
        "section=1" in folder for folder in scanned
    )
    assert (len(log.read().inputFiles()), len(keyed.read().inputFiles())) == (4, 5)
    assert_same_rows(log.read(), [row for rows in batches for row in rows])
    assert_same_rows(
        keyed.read(), dict(row for rows in batches for row in rows).items()
    )


def test_a_batch_reads_only_the_sections_that_it_touches(spark, tmp_path, scanned):
    schema = "id int, arrived date, code string, day date, figure double"
    days = [dt.date(2021, month, 1) for month in range(1, 13)]
    history = [
        (number, day, f"C{number}", day, 99.0) for number, day in enumerate(days)
    ]
    feed = reports.Feed(
        create_small_df(spark, history, schema), "code", "day", "id", "arrived"
    )
    known = feed.reports.selectExpr(
        "code", "'all' AS region", "'figure' AS column_name", "0D AS low", "1D AS high"
    )
    jobs = [
        reports.RepairedSeries(feed, str(tmp_path), ["figure"]),
        reports.MonthlyRollup(feed, str(tmp_path), known, "region", ["figure"]),
        reports.OutlierAlerts(feed, str(tmp_path), known, ["figure"]),
    ]
    for job in jobs:
        job.process(create_small_df(spark, history, schema), 0)
        scanned.clear()
        job.process(create_small_df(spark, history[:1], schema), 1)
        assert len({folder.split("/")[-1] for folder in scanned}) == 1
        assert job.read().count() == 12
