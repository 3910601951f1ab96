"""Projection, filter, reshape and sort helpers with consistent handling of missing columns and nulls."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr, inline

from panelsmith.functions.numbers import parse_numbers
from panelsmith.functions.sql import identifier, literal


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [column for column in columns if column in available]


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the listed columns, skipping any that are missing."""
    return df.selectExpr(*map(identifier, get_existing_columns(df, columns)))


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the listed columns, raising :class:`MissingColumnsError` if any are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(f"The input lacks the columns {', '.join(missing)}.")
    return select_existing(df, columns)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Spark treats NaN as larger than any other number."""
    columns = [
        (identifier(name), dtype in ("double", "float")) for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *[
            f"nanvl({name}, NULL) AS {name}" if is_float else name
            for name, is_float in columns
        ]
    )


def coerce_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the listed columns to double, skipping any that are missing. Non-numeric strings become null."""
    dtypes = dict(df.dtypes)
    columns_to_parse = [
        column
        for column in get_existing_columns(df, columns)
        if dtypes[column] != "double"
    ]
    if not columns_to_parse:
        return df
    raw_values = expr(
        f"array({', '.join(f'string({identifier(column)})' for column in columns_to_parse)})"
    )
    parsed_columns = {
        column: expr(f"_numbers[{index}]")
        for index, column in enumerate(columns_to_parse)
    }
    return (
        df.withColumn("_numbers", parse_numbers(raw_values))
        .withColumns(parsed_columns)
        .drop("_numbers")
    )


def has_prefix(column: str, prefix: str) -> Column:
    """Return a case-sensitive predicate testing whether ``column`` starts with ``prefix``; false for null."""
    return expr(
        f"{identifier(column)} IS NOT NULL AND startswith({identifier(column)}, {literal(prefix)})"
    )


def exclude_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop rows where ``column`` starts with ``prefix``. Rows where it is null are kept."""
    return df.filter(~has_prefix(column, prefix))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate testing that all columns are non-null, in a form that supports Parquet pushdown."""
    return expr(
        " AND ".join(f"{identifier(column)} IS NOT NULL" for column in columns)
        or "true"
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the listed columns."""
    return df.filter(all_not_null(columns))


def nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def sort_rows(
    df: DataFrame, by: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Sort by the given columns, ascending unless listed in ``descending``. Nulls always sort last."""
    return df.orderBy(
        *[
            (desc_nulls_last if column in descending else asc_nulls_last)(column)
            for column in by
        ]
    )


def head(df: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in the given order, without a full sort."""
    return sort_rows(df, by).limit(n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Like :func:`union_all`, with a leading ``label_column`` that identifies each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {identifier(label_column)}", "*")
        for name, df in dfs.items()
    )


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, with ``keep`` as ID columns. Null values are dropped."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )


def unpivot_differences(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]], value_names: tuple[str, str]
) -> DataFrame:
    """Emit each row once per labelled column pair whose values differ, using null-safe comparison.

    The label is added as ``column_name``, and the two values under ``value_names``.
    """
    stack_rows = [
        f"{literal(label)}, {', '.join(map(identifier, pair))}"
        for label, pair in pairs.items()
    ]
    left, right = map(identifier, value_names)
    stacked_df = df.selectExpr(
        "*",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, {left}, {right})",
    )
    return stacked_df.filter(f"NOT ({left} <=> {right})")


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same statistics for many columns in one pass, returning one row per group and ``column_name``.

    ``statistics`` maps output names to SQL aggregate templates, with ``{0}`` as the column placeholder.
    """

    def build_stats_struct(column: str) -> str:
        fields = [
            f"{sql.format(identifier(column))} AS {identifier(name)}"
            for name, sql in statistics.items()
        ]
        return f"struct({literal(column)} AS column_name, {', '.join(fields)})"

    aggregated_df = df.groupBy(*by).agg(
        expr(f"array({', '.join(map(build_stats_struct, columns))}) AS _rows")
    )
    return aggregated_df.select(*by, inline("_rows"))
