"""Streaming jobs over a feed of reports keyed by entity and day.

Reports may be duplicated, be corrected, or arrive years late, so no watermark is used. Each batch
is pre-aggregated to keep a hot key or a burst of duplicates from overloading a task, and then
only the table partitions affected by the batch are read or written.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from panelsmith.functions.dates import month_label
from panelsmith.functions.numbers import clamp, sum_or_zero
from panelsmith.operators.cleaning import CleaningPipeline
from panelsmith.operators.duplicates import deduplicate
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.outliers import find_iqr_outliers
from panelsmith.operators.quality import Expectations, compute_scores_by_group
from panelsmith.operators.relational import (
    all_not_null,
    cells,
    drop_null_rows,
    union_all,
)
from panelsmith.operators.series import SeriesScanPlan, forward_fill, with_running_max
from panelsmith.session import run_concurrently, create_small_df
from panelsmith.storage import materialize, scratch_scope
from panelsmith.streaming.tables import BATCH_COLUMN, AppendTable, UpsertTable


@dataclass(frozen=True)
class Feed:
    """A stream of ``reports`` and its column mapping. Rows with the same ``report_id`` are duplicates."""

    reports: DataFrame
    entity: str
    day: str
    report_id: str
    received_at: str

    @property
    def key(self) -> list[str]:
        """The natural key columns of a report."""
        return [self.entity, self.day]

    @property
    def arrival(self) -> list[str]:
        """The columns that define arrival order, with the report ID as a tiebreaker."""
        return [self.received_at, self.report_id]

    def empty_batch(self) -> DataFrame:
        """Return an empty batch, which jobs use to derive their table schemas."""
        return create_small_df(self.reports.sparkSession, [], self.reports.schema)


class FeedJob(ABC):
    """Base class for jobs that store their output ``table`` and checkpoint in ``folder``."""

    table: AppendTable

    def __init__(self, feed: Feed, folder: str):
        self.feed = feed
        self.folder = folder
        self.spark = feed.reports.sparkSession

    def writer(self) -> DataStreamWriter:
        """Return the stream writer. The caller sets the trigger and starts it."""
        writer = (
            self.changes().writeStream.outputMode("update").foreachBatch(self.process)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def changes(self) -> DataFrame:
        """Return the stream whose micro-batches are passed to :meth:`process`."""
        return self.feed.reports

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Idempotent for a given batch."""

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.table.read()


class FirstReports(FeedJob):
    """Keeps the earliest report per entity and day, cleaned by a row-level pipeline.

    Deduplication uses Spark's state store, so the cost of a batch does not grow with the history.
    Reports with a null entity or day go to ``quarantine``.
    """

    def __init__(self, feed: Feed, folder: str, pipeline: CleaningPipeline):
        super().__init__(feed, folder)
        self.recipe = pipeline
        self.table = UpsertTable(
            self.spark, f"{folder}/clean", feed.reports.schema, feed.key
        )
        self.quarantine = UpsertTable(
            self.spark, f"{folder}/quarantine", feed.reports.schema, [feed.report_id]
        )

    def changes(self) -> DataFrame:
        feed = self.feed
        # Add the report ID to incomplete keys so that distinct reports are not deduplicated against each other.
        reports = feed.reports.withColumn(
            "_keyless", when(~all_not_null(feed.key), col(feed.report_id))
        )
        return deduplicate(reports, [*feed.key, "_keyless"], feed.arrival)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            earliest_df = materialize(batch_df)
            clean_df = self.recipe.apply(
                earliest_df.filter("_keyless IS NULL"), self.feed.report_id
            ).clean()
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(clean_df, batch_id),
                lambda: self.quarantine.upsert(
                    earliest_df.filter("_keyless IS NOT NULL"), batch_id
                ),
            )


class RepairedSeries(FeedJob):
    """Keeps the latest report per entity and day, with cumulative ``totals`` made non-decreasing.

    Nulls in the ``filled`` totals are forward-filled first, defaulting to 0. The table also stores the
    reported values, so a correction can lower the totals of later days. It is hash-partitioned by
    entity into ``num_buckets`` buckets; this number must not change for the lifetime of ``folder``.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        totals: Sequence[str],
        filled: Sequence[str] = (),
        num_buckets: int = 16,
    ):
        super().__init__(feed, folder)
        self.totals, self.filled = totals, filled
        self.reported = [*feed.key, *feed.arrival, *totals]
        schema = self._repair(feed.empty_batch().select(*self.reported)).schema
        bucket = pmod(xxhash64(feed.entity), lit(num_buckets))
        self.table = UpsertTable(
            self.spark, f"{folder}/series", schema, feed.key, section=bucket
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        feed = self.feed
        incoming_df = drop_null_rows(batch_df, feed.key).select(*self.reported)
        partitions = self.table.sections_of(incoming_df)
        history_df = self.table.stored(partitions).join(
            incoming_df.select(feed.entity).distinct(), feed.entity, "left_semi"
        )
        # The stored row takes precedence over a redelivered duplicate, so redelivery is a no-op.
        combined_df = union_all(
            [
                history_df.withColumnRenamed("repaired", "_written"),
                incoming_df.withColumn(BATCH_COLUMN, lit(-1)),
            ]
        )
        latest_df = deduplicate(
            combined_df, feed.key, [*feed.arrival, BATCH_COLUMN], keep="last"
        )
        self.table.upsert(
            self._repair(latest_df).filter("NOT (repaired <=> _written)"),
            batch_id,
            partitions,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.feed.key, self.feed.report_id, "repaired.*"
        )

    def _repair(self, reports: DataFrame) -> DataFrame:
        # With one row per day, no entity's series is large enough to need splitting into blocks.
        scan_plan = SeriesScanPlan((self.feed.entity,), (self.feed.day,))
        fill_columns = {f"_gapless_{name}": name for name in self.filled}
        filled_df = forward_fill(reports, scan_plan, fill_columns).fillna(
            0, list(fill_columns)
        )
        max_columns = {
            f"_peak_{name}": f"_gapless_{name}" if name in self.filled else name
            for name in self.totals
        }
        repaired = struct(*[col(f"_peak_{name}").alias(name) for name in self.totals])
        return with_running_max(filled_df, scan_plan, max_columns).select(
            *reports.columns, repaired.alias("repaired")
        )


class PeriodSummary(FeedJob):
    """Base class for per-period summaries, where each batch recomputes the periods it affects.

    Recomputing from the ``counted`` reports, rather than applying deltas, fully removes superseded values
    and leaves no rounding error behind. Reports are partitioned by month, and only affected months are read.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        report_key: Sequence[str],
        summary_key: Sequence[str],
    ):
        super().__init__(feed, folder)
        reports = self.prepare(feed.empty_batch())
        key = ["period", *report_key]
        month = _year_month_key("period")
        self.counted = UpsertTable(
            self.spark, f"{folder}/reports", reports.schema, key, feed.arrival, month
        )
        self.table = UpsertTable(
            self.spark, f"{folder}/summary", self.summarize(reports).schema, summary_key
        )

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Return the eligible reports with a ``period`` column holding the period's start date."""

    @abstractmethod
    def summarize(self, reports: DataFrame) -> DataFrame:
        """Aggregate ``reports``, which holds all reports for the periods it covers, into summary rows."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.prepare(batch_df)
        partitions = self.counted.sections_of(incoming_df)
        self.counted.upsert(
            deduplicate(incoming_df, self.counted.key, self.feed.arrival, keep="last"),
            batch_id,
            partitions,
        )
        # Safe to broadcast: there is at most one period per calendar day.
        periods = broadcast(incoming_df.select("period").distinct())
        self.table.upsert(
            self.summarize(
                self.counted.read(partitions).join(periods, "period", "left_semi")
            ),
            batch_id,
        )


class QualityMonitor(PeriodSummary):
    """Computes data quality scores per ``arrival_date``. Expectations may reference that column."""

    def __init__(self, feed: Feed, folder: str, expectations: Expectations):
        self.expected = expectations
        super().__init__(
            feed, folder, report_key=[feed.report_id], summary_key=["arrival_date"]
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("period", col(self.feed.received_at).cast("date"))

    def summarize(self, reports: DataFrame) -> DataFrame:
        return compute_scores_by_group(
            reports.withColumnRenamed("period", "arrival_date"),
            self.expected,
            ["arrival_date"],
        )


class MonthlyRollup(PeriodSummary):
    """Sums ``flows`` by entity ``level`` and ``month``, using the latest report per entity and day.

    ``entities`` is a lookup table with one row per entity and its level. Null and negative flows count as 0.
    """

    def __init__(
        self,
        feed: Feed,
        folder: str,
        entities: DataFrame,
        level: str,
        flows: Sequence[str],
    ):
        self.entities = drop_null_rows(entities, [level]).select(feed.entity, level)
        self.level, self.flows = level, flows
        super().__init__(
            feed, folder, report_key=feed.key, summary_key=[level, "month"]
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        feed = self.feed
        period = trunc(feed.day, "month").alias("period")
        return drop_null_rows(batch_df, feed.key).select(
            period, *feed.key, *feed.arrival, *self.flows
        )

    def summarize(self, reports: DataFrame) -> DataFrame:
        sum_exprs = [
            sum_or_zero(clamp(col(name), 0)).alias(name) for name in self.flows
        ]
        return (
            lookup_join(reports, self.entities, [self.feed.entity], "inner")
            .groupBy(self.level, "period")
            .agg(expr("count(*) AS entity_days"), *sum_exprs)
            .select(
                self.level,
                month_label("period").alias("month"),
                "entity_days",
                *self.flows,
            )
        )


class OutlierAlerts(FeedJob):
    """Emits one alert for each value in ``columns`` that falls outside its entity's IQR ``fences``.

    Duplicate reports share an arrival time, so only the batch's arrival months are checked for existing alerts.
    """

    def __init__(
        self, feed: Feed, folder: str, fences: DataFrame, columns: Sequence[str]
    ):
        super().__init__(feed, folder)
        self.fences, self.columns = fences, columns
        schema = self._alerts(feed.empty_batch()).schema
        self.table = AppendTable(
            self.spark, f"{folder}/alerts", schema, _year_month_key(feed.received_at)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            alerts = materialize(self._alerts(batch_df).distinct())
            partitions = self.table.sections_of(alerts)
            alerted_ids = self.table.read(partitions).select(self.feed.report_id)
            self.table.append(
                alerts.join(alerted_ids, self.feed.report_id, "left_anti"),
                batch_id,
                partitions,
            )

    def read(self) -> DataFrame:
        return self.table.read().drop(self.feed.received_at)

    def _alerts(self, reports: DataFrame) -> DataFrame:
        feed = self.feed
        outliers = find_iqr_outliers(
            cells(reports, self.columns, [*feed.arrival, *feed.key]),
            self.fences,
            [feed.entity],
        )
        return outliers.select(
            feed.report_id,
            "column_name",
            *feed.key,
            "value",
            "low",
            "high",
            feed.received_at,
        )


def _year_month_key(column: str) -> Column:
    return year(column) * 100 + F.month(column)
