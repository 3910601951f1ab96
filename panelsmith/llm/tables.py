"""Utilities for corpus jobs: checkpoints, document ID handling, skew-resistant aggregations and prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    first,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from panelsmith.functions.sql import identifier
from panelsmith.llm.batches import CHUNK_BYTES
from panelsmith.session import get_setting_bytes
from panelsmith.storage import materialize, create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Sending an Arrow batch to Python keeps several copies in memory, all outside the executor heap.
MAX_BATCH_BYTES = 4 * CHUNK_BYTES
# A hash table of this many IDs takes about 50 MB, far less than the texts that would otherwise be shuffled.
MAX_BROADCAST_IDS = 1_000_000


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size and enable immediate shuffle file cleanup for writes."""
    batch_bytes = min(get_setting_bytes(spark, BATCH_BYTES_SETTING), MAX_BATCH_BYTES)
    overrides = {SHUFFLE_CLEANUP_SETTING: "true", BATCH_BYTES_SETTING: str(batch_bytes)}
    original_settings = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with lean_writes(df.sparkSession):
        return materialize(df)


def checkpoint_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``build`` and delete the intermediate checkpoints it created."""
    checkpoint_dir = create_scratch_folder(spark)
    with scratch_scope(spark), lean_writes(spark):
        result = build()
        result.write.parquet(checkpoint_dir, mode="append")
    return spark.read.schema(result.schema).parquet(checkpoint_dir)


def summary(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate ``df`` by ``keys`` for joining back to rows whose keys may be skewed.

    The keys are also emitted as aggregates. This forces a dedicated shuffle on both sides of the join,
    which adaptive query execution needs in order to split a skewed key across tasks.
    """
    grouped = df.groupBy(*[col(key).alias(f"_{key}") for key in keys])
    columns = {key: first(key) for key in keys} | aggregates
    return grouped.agg(
        *[column.alias(name) for name, column in columns.items()]
    ).select(*columns)


def row_hash(df: DataFrame) -> Column:
    """Hash the entire row, for use as a deterministic tiebreaker between rows with the same key."""
    columns = [
        (col(identifier(name)), "map<" in dtype or "variant" in dtype)
        for name, dtype in df.dtypes
    ]
    values = [
        to_json(column) if unhashable else column for column, unhashable in columns
    ]
    return xxhash64(*values, *[value.isNull() for value in values])


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id``.

    Rows with a null ID are dropped. For duplicate IDs, the row with the greatest text is kept.
    If the IDs are already unique, only the ID column is shuffled to verify that.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    selected_row = max_by(struct("*"), struct("text", row_hash(docs)))
    return docs.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` per document (see :func:`deduplicate_by_doc_id`), treating null text as empty."""
    return deduplicate_by_doc_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and drop the IDs in ``excluded_df``, preserving all columns."""
    return filter_by_doc_ids(deduplicate_by_doc_id(docs), excluded_df, "anti")


def filter_by_doc_ids(
    docs: DataFrame, lookup_df: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi- or anti-join ``docs`` with ``lookup_df`` on ``doc_id``. ``lookup_df`` should be cheap to read twice.

    Broadcasts up to :data:`MAX_BROADCAST_IDS` IDs if the session allows it. Otherwise, both sides are shuffled.
    """
    doc_ids = lookup_df.select("doc_id").alias("_listed")
    broadcast_enabled = (
        get_setting_bytes(docs.sparkSession, "spark.sql.autoBroadcastJoinThreshold") > 0
    )
    if broadcast_enabled and doc_ids.count() <= MAX_BROADCAST_IDS:
        doc_ids = broadcast(doc_ids)
    return docs.alias("_docs").join(doc_ids, expr("_docs.doc_id = _listed.doc_id"), how)


def with_exclusive_prefix_sum(
    df: DataFrame, value: str, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of the integer column ``value`` over the preceding rows in each group.

    Rows are range-partitioned, so a large group spans many tasks. Each partition is offset by the totals of
    the preceding partitions. Range partitioning samples ``df`` first, so it should be cheap to read twice.
    """
    partitioned_df = checkpoint_table(
        df.repartitionByRange(*groups, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_totals = partitioned_df.groupBy(*groups, "_range").agg(
        F.sum(value).alias(value)
    )
    offset_window = (
        Window.partitionBy(*groups)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = partition_totals.withColumn(
        value, coalesce(F.sum(value).over(offset_window), lit(0))
    )
    combined_df = partitioned_df.unionByName(
        partition_offsets.withColumn("_opens", lit(True)), allowMissingColumns=True
    )
    partition_window = Window.partitionBy(*groups, "_range").orderBy(
        desc("_opens"), *order
    )
    prefix_sum = F.sum(value).over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined_df.withColumn("before", prefix_sum)
        .filter("_opens IS NULL")
        .drop("_range", "_opens")
    )
