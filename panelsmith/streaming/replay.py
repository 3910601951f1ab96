"""Replay existing data through a streaming job, e.g. for a backfill."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelsmith.operators.joins import lookup_join
from panelsmith.operators.skew import compute_task_count
from panelsmith.storage import exists, materialize

# By default, a file stream skips files a week older than the newest one, such as copies with preserved timestamps.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}
MAX_FILES_PER_BATCH = 1000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_query_start_lock = threading.Lock()


def replay_as_stream(
    df: DataFrame, row_count: int, id_column: str, folder: str, batch_count: int
) -> DataFrame:
    """Stage the ``row_count`` rows of ``df`` under ``folder`` and stream them back in about ``batch_count`` batches.

    Rows with the same ``id_column`` value are duplicates. If a previous run staged files, only rows with new IDs
    are appended, so its stream resumes and picks up the rows added since.
    """
    spark = df.sparkSession
    inbox = f"{folder}/replayed"
    rows_per_batch = math.ceil(row_count / batch_count)
    files_per_batch = min(
        compute_task_count(spark, rows_per_batch), MAX_FILES_PER_BATCH
    )
    if exists(spark, inbox):
        staged_ids = (
            spark.read.schema(df.schema).parquet(inbox).select(id_column).distinct()
        )
        df = lookup_join(df, materialize(staged_ids), [id_column], "left_anti")
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(inbox, mode="append")
    return (
        spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        .schema(df.schema)
        .parquet(inbox)
    )


def compute_files_per_trigger(file_count: int, batch_count: int) -> int:
    """Return the files per trigger needed to finish in ``batch_count`` batches, capped at ``MAX_FILES_PER_BATCH``."""
    return min(max(1, math.ceil(file_count / batch_count)), MAX_FILES_PER_BATCH)


def process_available_batches(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None = None
) -> None:
    """Process all available data in micro-batches, then stop.

    ``num_partitions`` overrides the session's shuffle partitions for this query. Spark does not
    coalesce state store partitions, and each one writes a file per batch even when empty.
    """
    with _limit_listing_parallelism(spark):
        query = _start_query(spark, writer.trigger(availableNow=True), num_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one task per core, unless the session already configures its parallelism.

    By default, Spark launches one task per file in a batch, and each returns far more task metadata than
    file metadata. A file stream reads this setting from the session on every batch, not from the query's copy.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_SETTING)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None
) -> StreamingQuery:
    """Start the query. It copies the session config at startup, so the partition override is reverted right after."""
    with _query_start_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, num_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
