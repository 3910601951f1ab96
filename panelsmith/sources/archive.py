"""Restore files archived as table rows, and resolve the original names and sizes of delivered files.

A delivery is either a plain file or a ``delivery=<name in hex>`` directory containing one file written by Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    substring_index,
    unhex,
    url_decode,
    when,
)

from panelsmith.storage import resolve_hadoop_path, qualify_path

# Make readers recurse into delivery directories without inferring them as partitions.
FOLDER_OPTIONS = {"recursiveFileLookup": "true"}
_DELIVERY_PARTITION_PATTERN = r"/delivery=([0-9A-F]++)/[^/]++\z"
# Spark ignores files whose names start with a dot or an underscore, and a slash would allow path traversal.
_VISIBLE_NAME_PATTERN = r"\A[^._/][^/]*\z"


def original_file_name(uri_column: str = "_metadata.file_path") -> Column:
    """Return the original file name, decoded from the URI in ``uri_column``."""
    hex_name = regexp_extract(uri_column, _DELIVERY_PARTITION_PATTERN, 1)
    base_name = url_decode(
        replace(substring_index(uri_column, "/", -1), lit("+"), lit("%2B"))
    )
    return when(hex_name == "", base_name).otherwise(unhex(hex_name).cast("string"))


def original_file_size() -> Column:
    """Return the file size in bytes, excluding the trailing newline that Spark's writer adds and readers ignore."""
    return col("_metadata.file_size") - col("_metadata.file_path").rlike(
        _DELIVERY_PARTITION_PATTERN
    ).cast("int")


def unpack_files(
    archive_df: DataFrame, name: Column, content: Column, folder: str
) -> int:
    """Write each row's ``content`` to ``folder`` as a delivery called ``name``, and return the file count.

    Files are written on the executors and renamed into place, so task retries and streaming readers
    never see a partial file. Unpacking is idempotent.
    """
    spark = archive_df.sparkSession
    invalid_name_error = raise_error(
        concat(name, lit(" is not the name of a visible file."))
    )
    validated_name = when(name.rlike(_VISIBLE_NAME_PATTERN), name).otherwise(
        invalid_name_error
    )
    files_df = archive_df.select(
        validated_name.alias("name"), content.cast("binary").alias("content")
    )
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    scheme, _, mount_point = qualify_path(spark, folder).partition(":")
    return (
        _unpack_to_mount(files_df, Path(mount_point))
        if scheme == "file"
        else _unpack_through_hadoop(files_df, folder)
    )


def _unpack_to_mount(files_df: DataFrame, folder: Path) -> int:
    """Write files directly from tasks to a file system that is mounted on every node."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                temp_path = folder / f"_draft-{uuid.uuid4().hex}"
                temp_path.write_bytes(content.as_buffer())
                temp_path.replace(folder / name)
            yield pa.record_batch({"files": [batch.num_rows]})

    return (
        files_df.mapInArrow(write_batches, "files bigint")
        .selectExpr("coalesce(sum(files), 0)")
        .first()[0]
    )


def _unpack_through_hadoop(files_df: DataFrame, folder: str) -> int:
    """Write to remote storage with Spark's text writer and the cluster's credentials, skipping existing files."""
    existing_df = files_df.sparkSession.read.load(
        folder, "binaryFile", **FOLDER_OPTIONS
    )
    new_df = files_df.join(
        existing_df.select(original_file_name().alias("name")), "name", "left_anti"
    )
    text_df = new_df.selectExpr("hex(name) AS delivery", "CAST(content AS STRING)")
    text_df.write.partitionBy("delivery").mode("append").text(folder)
    return files_df.count()
