"""Streaming jobs run as backfills that replay stored reports or files in micro-batches.

To keep a table up to date in production, use the same classes with a live stream and a persistent folder.
When rerun with the same ``output_dir``, a backfill resumes from its checkpoint and ingests any new
data. Late reports are never dropped, and results do not depend on micro-batch boundaries or
arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators.duplicates import deduplicate
from panelsmith.operators.outliers import fences
from panelsmith.operators.relational import drop_null_rows
from panelsmith.operators.skew import compute_task_count
from panelsmith.plans.inputs import (
    national,
    read_national_panel,
    resolve_output_folder,
    report_feed,
    restore_archive,
    with_file_id,
)
from panelsmith.plans.outliers import WIDE_LIMITS
from panelsmith.presets.columns import (
    DAY,
    EPIDEMIC_FLOWS,
    EPIDEMIC_MEASURES,
    FLOWS,
    KEY,
    INPUT_FILE_SCHEMA,
    PLACE,
    TOTALS,
)
from panelsmith.presets.recipes import SINGLE_REPORT_RECIPE
from panelsmith.presets.rules import FEED_EXPECTATIONS
from panelsmith.presets.star import LOADED_STAR
from panelsmith.session import run_concurrently
from panelsmith.sources.tables import read_table
from panelsmith.storage import materialize
from panelsmith.streaming import reports
from panelsmith.streaming.deliveries import DeliveryWatcher
from panelsmith.streaming.replay import (
    process_available_batches,
    compute_files_per_trigger,
    replay_as_stream,
)

NUM_BATCHES = 3


class Backfill:
    """Replays selected measures of the stored feed as a stream from files under ``folder``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, measures: Sequence[str]
    ):
        feed_df = report_feed(spark, data_dir, measures)
        self.rows = feed_df.count()
        self.stream = replay_as_stream(
            feed_df, self.rows, "report_id", folder, NUM_BATCHES
        )

    def feed(self, with_aggregates: bool = False) -> reports.Feed:
        """Return the stream and its column mapping as a ``Feed``, filtered to national reports by default."""
        stream_df = self.stream if with_aggregates else national(self.stream)
        return reports.Feed(
            stream_df,
            entity=PLACE,
            day=DAY,
            report_id="report_id",
            received_at="received_at",
        )

    def run(self, job: reports.FeedJob) -> DataFrame:
        """Run a job over all available micro-batches and return its output table."""
        process_available_batches(
            job.spark, job.writer(), compute_task_count(job.spark, self.rows)
        )
        return job.read()


def stream_clean_epidemic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean table of daily cases and deaths, keeping the first report per place and day.

    Reports with a null place code or date are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_clean")
    backfill = Backfill(spark, data_dir, folder, EPIDEMIC_MEASURES)
    clean_df = backfill.run(
        reports.FirstReports(backfill.feed(), folder, SINGLE_REPORT_RECIPE)
    )
    return clean_df.select(*KEY, "report_id", *EPIDEMIC_MEASURES)


def stream_cumulative_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Keep each place's cumulative totals filled and non-decreasing as late reports and corrections arrive.

    The latest report for each day takes precedence and may revise later days up or down. Places are
    partitioned into ``buckets`` buckets; more buckets reduce the history read by a small micro-batch.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_repair")
    backfill = Backfill(spark, data_dir, folder, TOTALS)
    return backfill.run(
        reports.RepairedSeries(
            backfill.feed(), folder, TOTALS, ["people_vaccinated"], buckets
        )
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute data quality scores per arrival date for incoming reports, including aggregates."""
    folder = resolve_output_folder(spark, output_dir, "stream_quality")
    backfill = Backfill(spark, data_dir, folder, EPIDEMIC_MEASURES)
    scores_df = backfill.run(
        reports.QualityMonitor(
            backfill.feed(with_aggregates=True), folder, FEED_EXPECTATIONS
        )
    )
    return scores_df.withColumnRenamed("row_count", "reports").drop("overall_score")


def stream_continent_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate cases, deaths and tests by continent and month. Corrections replace earlier reports.

    Continents are looked up in the loaded place dimension; unmatched reports are excluded.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_rollup")
    dimension = LOADED_STAR.entity
    dimension_df = read_table(
        spark, data_dir, dimension.name, [dimension.surrogate_key, PLACE, "continent"]
    )
    backfill, places_df = run_concurrently(
        spark,
        lambda: Backfill(spark, data_dir, folder, FLOWS),
        lambda: materialize(
            deduplicate(dimension_df, [PLACE], [dimension.surrogate_key])
        ),
    )
    rollup_df = backfill.run(
        reports.MonthlyRollup(backfill.feed(), folder, places_df, "continent", FLOWS)
    )
    return rollup_df.withColumnRenamed("entity_days", "place_days")


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming case or death count outside its place's outlier bounds.

    The bounds are computed from the raw file and stay fixed. Places with no history produce no alerts.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_alerts")
    history_df = drop_null_rows(
        read_national_panel(spark, data_dir, EPIDEMIC_FLOWS), [PLACE]
    )
    backfill, bounds_df = run_concurrently(
        spark,
        lambda: Backfill(spark, data_dir, folder, EPIDEMIC_FLOWS),
        lambda: materialize(
            fences(history_df, EPIDEMIC_FLOWS, WIDE_LIMITS, by=[PLACE])
        ),
    )
    return backfill.run(
        reports.OutlierAlerts(backfill.feed(), folder, bounds_df, EPIDEMIC_FLOWS)
    )


def stream_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a folder for CSV files, append their records to a raw table exactly once, and return the ingestion log.

    Records with too many fields, no place code or no valid date are quarantined. The log has one row
    per non-empty file, with its status, record counts and loaded date range.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_deliveries")
    inbox_dir, file_count = restore_archive(spark, data_dir, "csv", f"{folder}/inbox")
    watcher = DeliveryWatcher(
        spark,
        inbox_dir,
        folder,
        INPUT_FILE_SCHEMA,
        DAY,
        compute_files_per_trigger(file_count, NUM_BATCHES),
    )
    process_available_batches(spark, watcher.writer())
    return with_file_id(watcher.read())
