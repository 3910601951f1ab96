"""Utilities for shared storage and for materializing intermediate tables that survive executor loss."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from panelsmith.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark's readers skip folders whose names start with an underscore.
REPLACED_FOLDER = "_replaced"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders made in the current scope"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_locally(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelsmith-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{shared_folder(spark)}/panelsmith/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, inside: str | None = None) -> str:
    """Create a folder that is deleted on application exit, in the shared folder or hidden under ``inside``."""
    folder = (
        f"{inside}/_scratch-{uuid.uuid4().hex}"
        if inside
        else generate_unique_path(spark, "scratch")
    )
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created within the block when it exits. Intended for long-running applications.

    DataFrames materialized inside the block cannot be read after it exits.
    """
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Downstream queries get column pruning and accurate size statistics, and the data survives executor loss.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` fully qualified with the scheme and authority Spark would use."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path that replaces ``location`` on success, or ``location`` itself if it does not exist.

    Existing data stays readable during the block and is untouched if the block fails. On success, it is
    backed up with :func:`move_to_backup`.
    """
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        yield location
        return
    staging_location = f"{path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging_path = resolve_hadoop_path(spark, staging_location)
    try:
        yield staging_location
    except BaseException:
        file_system.delete(staging_path, True)
        raise
    move_to_backup(spark, location)
    rename_atomically(spark, file_system, staging_path, path)
    spark.catalog.refreshByPath(location)


def move_to_backup(spark: SparkSession, location: str) -> None:
    """Move ``location``, if it exists, to a timestamped folder under the sibling ``_replaced`` folder."""
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        _, backup_path = resolve_hadoop_path(
            spark,
            f"{path.getParent().toString()}/{REPLACED_FOLDER}/{version}/{path.getName()}",
        )
        file_system.mkdirs(backup_path.getParent())
        rename_atomically(spark, file_system, path, backup_path)


def read_json(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a small JSON document, returning an empty dict if it does not exist."""
    file_system, path = _resolve_document_path(spark, location)
    if not file_system.exists(path):
        return {}
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: dict[str, Any]) -> None:
    """Write a small JSON document to a staging file and rename it, so readers never see a partial write."""
    file_system, path = _resolve_document_path(spark, location)
    staging_path = path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = file_system.create(staging_path)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()
    rename_atomically(spark, file_system, staging_path, path)


def rename_atomically(
    spark: SparkSession, file_system: JavaObject, draft: JavaObject, path: JavaObject
) -> None:
    """Atomically rename ``draft`` to ``path``, even on file systems whose plain rename cannot overwrite a file."""
    rename_overwrites = file_system.getUri().getScheme() == "file"
    if (rename_overwrites or not file_system.exists(path)) and file_system.rename(
        draft, path
    ):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(draft, path, options)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _resolve_document_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Like :func:`resolve_hadoop_path`, but skip checksum sidecars for local files so they can be edited by hand."""
    file_system, path = resolve_hadoop_path(spark, location)
    return (
        file_system.getRawFileSystem()
        if "getRawFileSystem" in dir(file_system)
        else file_system
    ), path
