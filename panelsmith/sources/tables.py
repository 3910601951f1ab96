"""Read and write folders of named tables as Parquet or round-trip-safe CSV."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format
from pyspark.sql.types import StringType, StructType

from panelsmith.operators.relational import nan_to_null, select_existing
from panelsmith.session import run_concurrently
from panelsmith.storage import replacing

log = logging.getLogger(__name__)

FileFormat = Literal["csv", "parquet"]

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Multiline CSV files are not splittable (one task reads each file), so cap the rows per file.
CSV_ROWS_PER_FILE = 250_000


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with NaN converted to null. If given, select the ``columns`` that exist."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return nan_to_null(df if columns is None else select_existing(df, columns))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing many small files."""
    return df.hint("rebalance")


@dataclass(frozen=True)
class TableFolder:
    """A folder that stores each table as a directory of part files named ``<name>.csv`` or ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    file_format: FileFormat = "parquet"

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.{self.file_format}"

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table. Once the write completes, any previous version is backed up to ``_replaced`` and replaced."""
        with replacing(self.spark, self.path(name)) as location:
            if self.file_format == "parquet":
                df.write.parquet(location)
            else:
                rows_per_file = (
                    int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
                    or CSV_ROWS_PER_FILE
                )
                _format_timestamps(df).write.options(
                    **CSV_OPTIONS, maxRecordsPerFile=rows_per_file
                ).csv(location)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. ``schema`` is required for CSV."""
        if self.file_format == "parquet":
            return self.spark.read.load(self.path(name), "parquet", schema)
        if schema is None:
            raise ValueError("A CSV table can only be read with its schema.")
        # Only string columns can contain line breaks; without them, disable multiLine to keep files splittable.
        has_string_columns = any(
            isinstance(field.dataType, StringType) for field in schema
        )
        # With a null marker that never occurs in the data, unquoted empty fields are null and quoted ones are "".
        options = {
            **CSV_OPTIONS,
            "multiLine": has_string_columns,
            "nullValue": uuid.uuid4().hex,
        }
        return self.spark.read.load(self.path(name), "csv", schema, **options)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple Parquet tables, listing their files concurrently."""
        names = list(names)
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *[partial(self.read, name) for name in names]
                ),
                strict=True,
            )
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        self.write(name, df)
        return self.read(name, df.schema)

    def export(self, tables: Mapping[str, DataFrame], names: Iterable[str]) -> int:
        """Write the tables listed in ``names``, skipping unknown names. Log and return the total row count."""
        selected = {name: tables[name] for name in names if name in tables}
        _, *counts = run_concurrently(
            self.spark,
            partial(self.write_all, selected),
            *[df.count for df in selected.values()],
        )
        log.info(
            "Exported %d rows in %d tables to %s",
            sum(counts),
            len(selected),
            self.folder,
        )
        return sum(counts)


def _format_timestamps(df: DataFrame) -> DataFrame:
    """Format timestamp columns up front, so constants are formatted once instead of per row by the writer."""
    timestamp_columns = [column for column, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {column: date_format(column, TIMESTAMP_FORMAT) for column in timestamp_columns}
    )
