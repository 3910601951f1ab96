"""Shared ingestion logic for CSV and Excel deliveries: expected schema, type casting and record validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    size,
    when,
)

from panelsmith.functions.dates import parse_iso_date
from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.relational import all_not_null, coerce_numbers, union_all
from panelsmith.session import create_small_df
from panelsmith.sources.archive import original_file_name
from panelsmith.storage import materialize

# Strings that publishers use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")
# Parsing is expensive, so each task gets fewer bytes than it would for Parquet.
BYTES_PER_TASK = 16 * 2**20
SMALL_FILE_BYTES = 2**20


@dataclass(frozen=True)
class FileSchema:
    """Expected ``columns`` and their types (``string``, ``date`` or ``double``). Files must have all ``required`` ones."""

    columns: Mapping[str, str]
    required: tuple[str, ...]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast the expected columns to their types. Null markers and unparseable values become null."""
        markers = ", ".join(map(literal, NULL_MARKERS))
        nullify_template = f"IF({{0}} IN ({markers}), NULL, {{0}})"
        string_exprs = {
            name: expr(nullify_template.format(identifier(name)))
            for name in self._of("string")
        }
        date_exprs = {name: parse_iso_date(name) for name in self._of("date")}
        return coerce_numbers(
            raw_df.withColumns(string_exprs | date_exprs), self._of("double")
        )

    def rejection(self, header: Column) -> Column:
        """Return the rejection reason for a file's ``header`` (an array of column names), or null if it is valid."""
        missing_columns = array_except(lit(list(self.required)), header)
        reason = concat(lit("header lacks "), array_join(missing_columns, ", "))
        return when(header.isNull(), "no header").when(
            size(missing_columns) > 0, reason
        )

    def _of(self, dtype: str) -> list[str]:
        return [name for name in self.columns if self.columns[name] == dtype]


@dataclass(frozen=True)
class Delivery:
    """The parsed contents of the ``files`` in a folder.

    ``rows`` contains ``file``, ``record_no``, ``problem``, the raw ``text`` where it may be needed, and
    the typed columns. Record 0 represents the file itself; a problem on it rejects the whole file.
    """

    rows: DataFrame
    layout: FileSchema
    files: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, layout: FileSchema) -> Delivery:
        """Create a delivery with no files."""
        columns_ddl = ", ".join(
            f"{identifier(name)} {dtype}" for name, dtype in layout.columns.items()
        )
        rows = create_small_df(
            spark,
            [],
            f"file string, record_no bigint, problem string, text string, {columns_ddl}",
        )
        return cls(rows, layout, files=rows.select("file"))

    def materialized(self) -> Delivery:
        """Return a materialized copy, so callers that need several views parse the files only once."""
        is_invalid = isnotnull("problem") | ~all_not_null(self.layout.required)
        return replace(
            self,
            rows=materialize(
                self.rows.withColumn("text", when(is_invalid, col("text")))
            ),
        )

    def requiring_keys(self) -> Delivery:
        """Return a copy that also flags records with a null in any required column."""
        is_missing_key = (col("record_no") > 0) & ~all_not_null(self.layout.required)
        problem = coalesce(
            "problem",
            when(is_missing_key, f"no valid {' or '.join(self.layout.required)}"),
        )
        return replace(self, rows=self.rows.withColumn("problem", problem))

    def records(self) -> DataFrame:
        """Return the valid records with ``file``, ``record_no`` and the expected columns."""
        return self.rows.filter("record_no > 0 AND problem IS NULL").select(
            "file", "record_no", *self.layout.columns
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid records with their raw text."""
        return self.rows.filter("record_no > 0 AND problem IS NOT NULL").select(
            "file", "record_no", "problem", "text"
        )

    def rejected(self) -> DataFrame:
        """Return each rejected ``file`` and its ``problem``, including empty files, which Spark never opens."""
        opened_files = self.rows.filter("record_no = 0").select(
            "file", "record_no", "problem"
        )
        reason = expr("IF(count(record_no) = 0, 'empty file', max(problem)) AS problem")
        return (
            union_all([self.files, opened_files])
            .groupBy("file")
            .agg(reason)
            .filter("problem IS NOT NULL")
        )

    def ledger(self, date_column: str) -> DataFrame:
        """Summarize each non-empty ``file``: ``status``, loaded and quarantined row counts, and loaded date range."""
        is_loaded = "record_no > 0 AND problem IS NULL"
        return self.rows.groupBy("file").agg(
            expr(
                "IF(bool_or(record_no = 0 AND problem IS NOT NULL), 'rejected', 'loaded') AS status"
            ),
            expr(f"count_if({is_loaded}) AS loaded_rows"),
            expr("count_if(record_no > 0 AND problem IS NOT NULL) AS quarantined_rows"),
            expr(
                f"min(IF({is_loaded}, {identifier(date_column)}, NULL)) AS first_date"
            ),
            expr(f"max(IF({is_loaded}, {identifier(date_column)}, NULL)) AS last_date"),
        )


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame listing every input ``file`` of ``df``, including empty ones, and the file count."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    paths_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    paths_jdf = spark._jsparkSession.createDataset(
        paths_seq, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(paths_jdf, spark).select(
        original_file_name("value").alias("file")
    ), len(paths)


def repartition_small_files(
    df: DataFrame, file_count: int, total_bytes: int
) -> DataFrame:
    """Repartition ``df`` to balance parsing across tasks if its input files are small on average.

    Spark bin-packs files largest first, treating each as at least 4 MB. With small files, this produces
    a few full partitions and many nearly empty ones. Larger files are parsed without a shuffle.
    """
    if total_bytes >= file_count * SMALL_FILE_BYTES:
        return df
    return df.repartition(
        max(
            total_bytes // BYTES_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )
