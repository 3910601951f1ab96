"""Helpers for comparing results and for changing session settings within a test."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators.skew import MIN_ROWS_PER_TASK_SETTING
from panelsmith.plans import sql
from panelsmith.sources.csv_files import WHOLE_FILE_SETTING

# Settings that trigger the large-table code paths with only a few hundred rows.
LARGE_DATA_CONF = {
    MIN_ROWS_PER_TASK_SETTING: "1",
    WHOLE_FILE_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert row == other or (
            len(row) == len(other) and all(map(_is_close, row, other))
        ), f"{row} != {other}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_parts(table_dir: Path) -> list[dict[str, str]]:
    """Read the records from CSV part files in file name order, using Python's csv module."""
    records = []
    for part in sorted(table_dir.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def run_sql(job_name: str, input_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``input_dir``."""
    statement = sql.statement(job_name)
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: pa.Table, job_name: str, input_dir: str) -> None:
    """Assert that a job's result matches its reference SQL on every column the query returns."""
    expected = run_sql(job_name, input_dir)
    assert job_name in sql.PARTIAL or result.column_names == expected.column_names
    assert_same_rows(result.select(expected.column_names), collect_rows(expected))


def _sort_key(row: tuple) -> list:
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return [
        exact_key,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
