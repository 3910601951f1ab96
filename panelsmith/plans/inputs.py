"""Input table readers, common views and output path resolution shared by the jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from panelsmith.operators.duplicates import first_per_entity
from panelsmith.operators.relational import exclude_prefix, nan_to_null, select_existing
from panelsmith.presets.columns import (
    AGGREGATE_PREFIX,
    DAILY_MEASURES,
    EPIDEMIC,
    FEED,
    FEED_COLUMNS,
    KEY,
    LOCATIONS,
    PLACE,
    PLACE_COLUMNS,
    PREVENTION,
    ROW_ID,
)
from panelsmith.presets.star import LOADED_STAR
from panelsmith.session import run_concurrently
from panelsmith.sources.archive import unpack_files
from panelsmith.sources.tables import TableFolder, read_table
from panelsmith.storage import generate_unique_path, create_scratch_folder

log = logging.getLogger(__name__)

RAW_PANEL = "daily_panel"
QUARANTINE = "quarantine"
ARCHIVES = {"csv": "panel_csv_files", "xlsx": "panel_workbooks"}
STAGED_TABLES = {
    LOCATIONS: "staged_locations",
    EPIDEMIC: "staged_epidemic",
    PREVENTION: "staged_prevention",
}


def raw_panel(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Read the raw panel's row ID, location code and date, plus any of ``columns`` that exist."""
    return read_table(
        spark, data_dir, RAW_PANEL, dict.fromkeys([ROW_ID, *KEY, *columns])
    )


def read_national_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the :func:`raw_panel`, excluding aggregate rows."""
    return national(raw_panel(spark, data_dir, columns))


def national(reports: DataFrame) -> DataFrame:
    """Filter out rows that aggregate other locations. Rows with a null location code are kept."""
    return exclude_prefix(reports, PLACE, AGGREGATE_PREFIX)


def places(panel: DataFrame, columns: Sequence[str] = PLACE_COLUMNS) -> DataFrame:
    """Return ``columns`` from the first row per location code. Null codes form a single group."""
    return first_per_entity(
        select_existing(panel, dict.fromkeys([PLACE, ROW_ID, *columns])), PLACE, ROW_ID
    )


def split_panel(panel: DataFrame) -> dict[str, DataFrame]:
    """Split the raw panel into a locations table and two daily tables, skipping missing columns."""
    daily_tables = {
        name: select_existing(panel, [ROW_ID, *KEY, *measures])
        for name, measures in DAILY_MEASURES.items()
    }
    return {LOCATIONS: places(panel), **daily_tables}


def report_feed(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    """Read the stored report feed with an explicit schema that includes ``measures``, converting NaN to null."""
    schema = StructType.fromDDL(
        ", ".join([FEED_COLUMNS, *[f"{measure} double" for measure in measures]])
    )
    return nan_to_null(TableFolder(spark, data_dir).read(FEED, schema))


def staged(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read the named staging tables, which were cleaned upstream. Defaults to all three."""
    names = names or tuple(STAGED_TABLES)
    return dict(
        zip(
            names,
            read_tables(spark, data_dir, [STAGED_TABLES[name] for name in names]),
            strict=True,
        )
    )


def read_loaded_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the fact and dimension tables of the loaded warehouse."""
    names = list(LOADED_STAR.keys())
    return dict(zip(names, read_tables(spark, data_dir, names), strict=True))


def restore_archive(
    spark: SparkSession,
    data_dir: str,
    extension: str,
    inbox: str | None = None,
    table: str | None = None,
) -> tuple[str, int]:
    """Extract archived files as ``<file_id>.<extension>`` into ``inbox`` or a scratch folder.

    Reads from ``table``, which defaults to the archive for ``extension``. Returns the folder and the file count.
    """
    archive = read_table(spark, data_dir, table or ARCHIVES[extension])
    inbox = inbox or create_scratch_folder(spark)
    return inbox, unpack_files(
        archive, concat("file_id", lit(f".{extension}")), col("content"), inbox
    )


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``file`` column with the archive ``file_id`` parsed from the file name."""
    return df.selectExpr("bigint(substring_index(file, '.', 1)) AS file_id", "*").drop(
        "file"
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the cluster's shared folder."""
    folder = str(output_dir) if output_dir else generate_unique_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )
