"""Missing-value profiling: null counts, completeness, missingness patterns and date gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    isnotnull,
    lag,
    trunc,
    when,
)

from panelsmith.functions.dates import explode_periods
from panelsmith.functions.numbers import round_half_even
from panelsmith.functions.sql import identifier
from panelsmith.operators.relational import (
    aggregate_columns,
    drop_null_rows,
    get_existing_columns,
)
from panelsmith.operators.sampling import sample_rows
from panelsmith.session import create_small_df


def null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and ``missing_count`` per group and ``column_name``, skipping columns not in ``df``."""
    agg_templates = {"row_count": "count(*)", "missing_count": "count(*) - count({0})"}
    return aggregate_columns(df, get_existing_columns(df, columns), agg_templates, by)


def completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``null_count`` and rounded ``completeness_pct`` for each column, including those without nulls."""
    completeness_pct = round_half_even(
        expr("(1 - try_divide(missing_count, row_count)) * 100"), 2
    )
    counts_df = null_counts(df, columns)
    return counts_df.select(
        "column_name",
        expr("missing_count AS null_count"),
        completeness_pct.alias("completeness_pct"),
    )


def missingness_by_table(
    df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return counts and rounded percentages for each table's columns that contain nulls, most nulls first."""
    missing_pct = round_half_even(expr("missing_count / row_count * 100"), 2)
    return (
        _null_counts_by_table(df, columns_by_table)
        .filter("missing_count > 0")
        .select(
            "table_name",
            "column_name",
            "missing_count",
            missing_pct.alias("missing_pct"),
            expr("row_count - missing_count AS present_count"),
            round_half_even(100 - missing_pct, 2).alias("present_pct"),
        )
        .orderBy("table_name", desc("missing_count"), "column_name")
    )


def gaps_side_by_side(
    df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each column's null percentage, pivoted by table; 0 where a table does not include the column."""
    missing_pct = expr("try_divide(missing_count, row_count) * 100")
    pivot_exprs = [
        F.max(when(col("table_name") == name, missing_pct)).alias(name)
        for name in columns_by_table
    ]
    return (
        _null_counts_by_table(df, columns_by_table)
        .groupBy("column_name")
        .agg(*pivot_exprs)
        .fillna(0.0)
    )


def _null_counts_by_table(
    df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    table_column_pairs = [
        (name, column)
        for name, columns in columns_by_table.items()
        for column in columns
    ]
    mapping_df = create_small_df(
        df.sparkSession, table_column_pairs, "table_name string, column_name string"
    )
    counts_df = null_counts(df, sorted({column for _, column in table_column_pairs}))
    return counts_df.join(broadcast(mapping_df), "column_name")


def missingness_by_period(
    df: DataFrame, columns: Sequence[str], date_col: str, grains: tuple[str, ...]
) -> DataFrame:
    """Return null counts and unrounded percentages per column, ``grain`` and ``period``, excluding null dates."""
    monthly_df = null_counts(
        drop_null_rows(df, [date_col]).withColumn("_month", trunc(date_col, "month")),
        columns,
        ["_month"],
    )
    return (
        monthly_df.select("*", explode_periods("_month", grains))
        .groupBy("column_name", "grain", "period")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(missing_count) AS missing_count"),
        )
        .selectExpr("*", "missing_count / row_count * 100 AS missing_pct")
        .selectExpr("*", "100 - missing_pct AS present_pct")
    )


def sample_presence_flags(
    df: DataFrame, columns: Sequence[str], row_id_col: str, size: int, seed: int
) -> DataFrame:
    """Return a deterministic sample of ``size`` rows with a ``has_<column>`` flag for each column."""
    flags_df = df.select(
        row_id_col,
        *[
            isnotnull(column).alias(f"has_{column}")
            for column in get_existing_columns(df, columns)
        ],
    )
    return sample_rows(flags_df, row_id_col, size, seed)


def missingness_patterns(
    df: DataFrame, columns: Sequence[str], entity_col: str, date_col: str
) -> DataFrame:
    """Return row and entity counts, row share and date range per ``pattern`` of non-null (1) and null (0) columns."""
    bits_sql = ", ".join(
        f"IF({identifier(column)} IS NULL, '0', '1')" for column in columns
    )
    patterns_df = df.groupBy(expr(f"concat({bits_sql}) AS pattern")).agg(
        count("*").alias("row_count"),
        count_distinct(entity_col).alias("entities"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    share = col("row_count") / df.selectExpr("count(*)").scalar()
    return patterns_df.select(
        "pattern",
        "row_count",
        "entities",
        share.alias("share"),
        "first_date",
        "last_date",
    )


def find_date_gaps(df: DataFrame, entity_col: str, date_col: str) -> DataFrame:
    """Return each gap between an entity's dates, with its ``first_day``, ``last_day`` and length in ``days``.

    Dates are deduplicated first, so each window partition has at most one row per calendar day.
    """
    dates_df = (
        drop_null_rows(df, [entity_col, date_col])
        .select(entity_col, date_col)
        .distinct()
    )
    previous_date = lag(date_col).over(Window.partitionBy(entity_col).orderBy(date_col))
    return dates_df.select(
        entity_col,
        date_add(previous_date, 1).alias("first_day"),
        date_sub(date_col, 1).alias("last_day"),
        (datediff(date_col, previous_date) - 1).alias("days"),
    ).filter("days > 0")
