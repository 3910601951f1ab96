"""Jobs that ingest delivered CSV files and workbooks into typed tables.

Deliveries are archived as tables with one row per file. The jobs extract them to a folder and read
it exactly as they would a landing folder populated by a publisher.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, substring_index

from panelsmith.operators.relational import union_all
from panelsmith.operators.series import number_rows
from panelsmith.plans.inputs import (
    ARCHIVES,
    QUARANTINE,
    RAW_PANEL,
    resolve_output_folder,
    restore_archive,
    with_file_id,
)
from panelsmith.presets.columns import FULL_FILE_SCHEMA, INPUT_FILE_SCHEMA, ROW_ID
from panelsmith.session import run_concurrently
from panelsmith.sources.csv_files import check_headers, read_csv_folder
from panelsmith.sources.deliveries import Delivery
from panelsmith.sources.tables import TableFolder, compact_partitions, read_table
from panelsmith.sources.workbooks import read_workbook_folder

READERS = {"csv": read_csv_folder, "xlsx": read_workbook_folder}
CSV_EXPORTS_ARCHIVE = "panel_csv_exports"
# Numbers in file names are zero-padded to this width for natural sorting.
FILE_NAME_PAD_WIDTH = 20
_EXCESS_ZEROS_PATTERN = rf"(?<!\d)0+(?=\d{{{FILE_NAME_PAD_WIDTH}}})"


def delivery_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV header against the input schema before loading, reporting present, missing and extra columns."""
    return check_headers(
        read_table(spark, data_dir, ARCHIVES["csv"], ["file_id", "content"]),
        "content",
        INPUT_FILE_SCHEMA,
    )


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read a folder of CSV files with differing headers into one table conforming to the input schema.

    Files missing the code or date column are recorded as rejected, with the reason, and records
    with too many fields are quarantined. Values that cannot be cast become null.
    """
    return _ingest(spark, data_dir, output_dir, "csv")


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of every workbook in a folder into one table conforming to the input schema.

    Files that are unreadable or missing the code or date column are recorded as rejected, with the reason.
    """
    return _ingest(spark, data_dir, output_dir, "xlsx")


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the full-width CSV exports into one typed table with every column used by any job.

    Applies the same rules as :func:`ingest_csv_files`. Large exports are split across tasks, even when most
    of their line breaks are inside quoted fields.
    """
    landing_dir, _ = restore_archive(spark, data_dir, "csv", table=CSV_EXPORTS_ARCHIVE)
    target = TableFolder(spark, resolve_output_folder(spark, output_dir, "csv_exports"))
    return with_file_id(
        _quarantine_invalid_records(
            read_csv_folder(spark, landing_dir, FULL_FILE_SCHEMA), target, "csv"
        )
    )


def assemble_raw_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all archived CSV and workbook deliveries into the raw panel read by downstream jobs."""
    restored = run_concurrently(
        spark,
        *[
            partial(restore_archive, spark, data_dir, extension)
            for extension in ARCHIVES
        ],
    )
    input_paths = {
        extension: landing_dir
        for extension, (landing_dir, _) in zip(ARCHIVES, restored, strict=True)
    }
    return import_deliveries(
        input_paths,
        TableFolder(spark, resolve_output_folder(spark, output_dir, "raw_panel")),
    )


def import_deliveries(input_paths: Mapping[str, str], target: TableFolder) -> DataFrame:
    """Write ``daily_panel`` from ``input_paths``, which maps ``csv``, ``xlsx`` or both to a file or folder.

    ``row_no`` numbers the records by file name in natural sort order (delivery 2 before delivery 10),
    then by position within the file.
    """

    def ingest_format(extension: str) -> DataFrame:
        return _quarantine_invalid_records(
            READERS[extension](target.spark, input_paths[extension], FULL_FILE_SCHEMA),
            target,
            extension,
        )

    records = union_all(
        run_concurrently(
            target.spark,
            *[partial(ingest_format, extension) for extension in input_paths],
        )
    )
    padded_name = regexp_replace(
        regexp_replace("file", r"\d++", "0" * FILE_NAME_PAD_WIDTH + "$0"),
        _EXCESS_ZEROS_PATTERN,
        "",
    )
    natural_sort_keys = {
        "_id": substring_index("file", ".", 1).try_cast("bigint"),
        "_name": padded_name,
    }
    sort_columns = [*natural_sort_keys, "file", "record_no"]
    return target.store(
        RAW_PANEL,
        number_rows(records.withColumns(natural_sort_keys), sort_columns, ROW_ID).drop(
            *sort_columns
        ),
    )


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, extension: str
) -> DataFrame:
    landing_dir, _ = restore_archive(spark, data_dir, extension)
    target = TableFolder(
        spark, resolve_output_folder(spark, output_dir, f"{extension}_deliveries")
    )
    return with_file_id(
        _quarantine_invalid_records(
            READERS[extension](spark, landing_dir, INPUT_FILE_SCHEMA), target, extension
        )
    )


def _quarantine_invalid_records(
    delivery: Delivery, target: TableFolder, extension: str
) -> DataFrame:
    """Write invalid input to ``<extension>_rejected_files`` and ``<extension>_quarantine``, and return the valid records."""
    parsed = delivery.materialized()
    error_tables = {
        "rejected_files": parsed.rejected(),
        QUARANTINE: compact_partitions(parsed.quarantined()),
    }
    target.write_all(
        {f"{extension}_{name}": table for name, table in error_tables.items()}
    )
    return parsed.records()
