"""Exploratory data profiling: row counts, frequencies, peak values and histograms."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from panelsmith.functions.numbers import sum_or_zero
from panelsmith.functions.sql import identifier
from panelsmith.operators.relational import (
    aggregate_columns,
    all_not_null,
    drop_null_rows,
    union_all,
)
from panelsmith.operators.skew import coalesce_for_sketching, with_range_bucket
from panelsmith.session import create_small_df

# 2^14 HyperLogLog registers give a relative standard error below 1%.
SKETCH_PRECISION = 14


def summarize_panel(df: DataFrame, entity_col: str, date_col: str) -> DataFrame:
    """Return one row with counts of rows, columns, distinct ``entities`` and ``days``, and the date range."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        count_distinct(entity_col).alias("entities"),
        count_distinct(date_col).alias("days"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )


def with_position(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small, already aggregated report and add a 1-based ``position`` column.

    Runs in a single partition. Use :func:`panelsmith.operators.series.number_rows` for tables that grow with the input.
    """
    return report_df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )


def value_counts(
    df: DataFrame, category_col: str, count_col: str = "count"
) -> DataFrame:
    """Count rows per non-null category, most frequent first, with ``position``."""
    counts_df = (
        drop_null_rows(df, [category_col])
        .groupBy(category_col)
        .agg(count("*").alias(count_col))
    )
    return with_position(counts_df, desc(count_col), category_col)


def totals_by(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per combination of non-null ``by`` values. An all-null measure sums to 0."""
    return (
        drop_null_rows(df, by)
        .groupBy(*by)
        .agg(*[sum_or_zero(measure).alias(measure) for measure in measures])
    )


def top_entities_by_peak(
    df: DataFrame, entity_col: str, measure: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` entities by a measure's ``peak``, with ``position``. Ties are broken by ascending key."""
    peaks_df = (
        drop_null_rows(df, [entity_col, measure])
        .groupBy(entity_col)
        .agg(F.max(measure).alias("peak"))
    )
    order_by = [desc("peak"), entity_col]
    return with_position(peaks_df.orderBy(*order_by).limit(top_n), *order_by).select(
        "position", entity_col, "peak"
    )


def measure_statistics(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, maximum and mean of each measure, both including and excluding zeros."""
    agg_templates = {
        "n": "count({0})",
        "max_value": "max({0})",
        "mean_value": "avg({0})",
        "nonzero_n": "count_if({0} != 0)",
        "nonzero_max": "max(IF({0} != 0, {0}, NULL))",
        "nonzero_mean": "avg(IF({0} != 0, {0}, NULL))",
    }
    return aggregate_columns(df, measures, agg_templates)


def estimate_cardinalities(
    df: DataFrame, combinations: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Return the exact ``filled_count`` and HyperLogLog ``approx_distinct`` for each column and listed combination.

    A combination is named by its columns joined with commas, and is null if any of them is null.
    """
    column_sets = [[column] for column in df.columns] + [
        list(columns) for columns in combinations
    ]
    hashes = [
        when(
            all_not_null(columns),
            expr(f"xxhash64({', '.join(map(identifier, columns))})"),
        )
        for columns in column_sets
    ]
    names = [",".join(columns) for columns in column_sets]
    agg_templates = {
        "filled_count": "count({0})",
        "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({{0}}, {SKETCH_PRECISION}))",
    }
    return aggregate_columns(
        coalesce_for_sketching(df).select(*hashes).toDF(*names), names, agg_templates
    )


def histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """Return counts ``n`` for equal-width bins spanning the finite values, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. A constant column gets a
    range of width 1, and infinite values are counted in the outermost bins.
    """
    spark = df.sparkSession
    schema = "bin int, bin_low double, bin_high double, n bigint"
    values_df = df.select(value.cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    low, high = (
        values_df.filter(F.abs("value") < math.inf)
        .selectExpr("min(value)", "max(value)")
        .first()
    )
    if low is None:
        return create_small_df(spark, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + index * ((high - low) / bins) for index in range(bins)] + [high]
    binned_df = with_range_bucket(
        values_df, "bin", col("value"), [json.dumps(edge) for edge in edges[1:-1]]
    )
    all_bins_df = create_small_df(
        spark,
        [(index, edges[index], edges[index + 1], 0) for index in range(bins)],
        schema,
    )
    return (
        union_all([all_bins_df, binned_df.selectExpr("bin", "1L AS n")])
        .groupBy("bin")
        .agg(
            expr("max(bin_low) AS bin_low"),
            expr("max(bin_high) AS bin_high"),
            expr("sum(n) AS n"),
        )
    )
