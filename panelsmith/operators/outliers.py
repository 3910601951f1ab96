"""IQR fences, z-scores and box plot statistics. Outliers are reported, never removed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from panelsmith.functions.sql import identifier, literal
from panelsmith.operators.joins import lookup_join
from panelsmith.operators.quantiles import describe, compute_value_counts
from panelsmith.operators.relational import (
    aggregate_columns,
    cells,
    drop_null_rows,
    union_all,
)
from panelsmith.operators.skew import coalesce_for_sketching
from panelsmith.session import create_small_df

_OUTSIDE_FENCES_SQL = "(value < low OR value > high)"


@dataclass(frozen=True)
class OutlierThresholds:
    """Outlier cutoffs: more than ``fence`` IQRs outside the quartiles, or ``z`` standard deviations from the mean.

    To allow for floating-point error, a z-score within ``z_tolerance`` of the threshold is treated as equal to it.
    """

    fence: float = 1.5
    z: float = 3.0
    z_tolerance: float = 0.0


def fences(
    df: DataFrame,
    columns: Sequence[str],
    thresholds: OutlierThresholds,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the exact IQR fences ``low`` and ``high`` per group and ``column_name``."""
    return _compute_group_statistics(
        compute_value_counts(df, columns, by), thresholds, by
    ).select(*by, "column_name", "low", "high")


def find_iqr_outliers(
    values_df: DataFrame, fences_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the (``column_name``, ``value``) rows that fall outside their group's precomputed :func:`fences`."""
    return _join_group_statistics(values_df, fences_df, by).filter(_OUTSIDE_FENCES_SQL)


def find_outlier_cells(
    df: DataFrame,
    columns: Sequence[str],
    thresholds: OutlierThresholds,
    keep: Sequence[str],
) -> DataFrame:
    """Return IQR or z-score outliers with the ``keep`` columns, ``column_name``, ``value``, ``z`` and both flags."""
    stats_df = _compute_group_statistics(
        compute_value_counts(df, columns), thresholds, ()
    )
    flagged_df = _flag_outliers(
        _join_group_statistics(cells(df, columns, keep), stats_df, ()), thresholds
    )
    return flagged_df.filter("by_iqr OR by_zscore").select(
        *keep, "column_name", "value", "z", "by_iqr", "by_zscore"
    )


def outlier_counts(
    df: DataFrame,
    columns: Sequence[str],
    thresholds: OutlierThresholds,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n``, the fences, ``iqr_outliers`` and ``z_outliers`` per non-null group and column with values."""
    counts_df = compute_value_counts(drop_null_rows(df, by), columns, by)
    return (
        _flag_outliers(
            _join_group_statistics(
                counts_df, _compute_group_statistics(counts_df, thresholds, by), by
            ),
            thresholds,
        )
        .groupBy(*by, "column_name", "n", "low", "high")
        .agg(
            expr("sum(IF(by_iqr, copies, 0)) AS iqr_outliers"),
            expr("sum(IF(by_zscore, copies, 0)) AS z_outliers"),
        )
    )


def box_plot_statistics(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return exact quartiles, whiskers (the most extreme values within the fences) and outlier counts per column."""
    counts_df = compute_value_counts(df, columns)
    return (
        _join_group_statistics(
            counts_df,
            _compute_group_statistics(
                counts_df, OutlierThresholds(fence=iqr_multiplier), ()
            ),
            (),
        )
        .groupBy("column_name", "n", "q1", "median", "q3")
        .agg(
            expr("least(q1, min(IF(value >= low, value, NULL))) AS whisker_low"),
            expr("greatest(q3, max(IF(value <= high, value, NULL))) AS whisker_high"),
            expr("sum(IF(value < low, copies, 0)) AS n_below"),
            expr("sum(IF(value > high, copies, 0)) AS n_above"),
        )
    )


def approximate_fences(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float, rank_error: float
) -> DataFrame:
    """Return each column's approximate quartiles (within ``rank_error``), fences and exact count outside them.

    Requires two scans and does not shuffle the values.
    """
    percentile_sql = f"percentile_approx(double({{0}}), array(0.25, 0.75), {_sketch_accuracy(rank_error)})"
    agg_templates = {
        "n": "count({0})",
        "q1": f"{percentile_sql}[0]",
        "q3": f"{percentile_sql}[1]",
    }
    estimates_df = _with_fences(
        aggregate_columns(coalesce_for_sketching(df), columns, agg_templates),
        iqr_multiplier,
    )
    # Sketch merge order is nondeterministic, so collect the result (one row per column) before using it twice.
    fences_df = create_small_df(
        df.sparkSession, estimates_df.collect(), estimates_df.schema
    )
    outliers_df = find_iqr_outliers(cells(df, columns), fences_df, ()).selectExpr(
        "column_name", "true AS outside"
    )
    stat_exprs = [F.max(name).alias(name) for name in fences_df.columns[1:]]
    return (
        union_all([fences_df, outliers_df])
        .groupBy("column_name")
        .agg(*stat_exprs, expr("count(outside) AS n_outliers"))
    )


def approximate_quartiles(
    df: DataFrame, column: str, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles (within ``rank_error``) per non-null group."""
    column_sql = identifier(column)
    percentile_sql = f"percentile_approx({column_sql}, array(0.25, 0.5, 0.75), {_sketch_accuracy(rank_error)})"
    return (
        drop_null_rows(coalesce_for_sketching(df), [*by, column])
        .groupBy(*by)
        .agg(
            expr("count(*) AS n"),
            expr(f"min({column_sql}) AS min_value"),
            *[
                expr(f"{percentile_sql}[{index}] AS {name}")
                for index, name in enumerate(("q1", "median", "q3"))
            ],
            expr(f"max({column_sql}) AS max_value"),
        )
    )


@dataclass(frozen=True)
class Scaling:
    """The mean and the population standard deviation of a column over ``n`` rows."""

    column: str
    n: int
    mean: float
    deviation: float

    def apply(self) -> Column:
        """Standardize the column to z-scores; a constant column maps to 0."""
        value = col(self.column)
        return (
            (value - self.mean) / self.deviation
            if self.deviation
            else when(value.isNotNull(), 0.0)
        )


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> list[Scaling]:
    """Compute each column's mean and standard deviation over the rows with no nulls in ``columns``."""
    agg_templates = {
        "n": "count(*)",
        "mean": "avg({0})",
        "deviation": "IF(min({0}) = max({0}), 0D, stddev_pop({0}))",
    }
    return [
        Scaling(*row)
        for row in aggregate_columns(
            drop_null_rows(df, columns), columns, agg_templates
        ).collect()
    ]


def _sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy whose relative error (1 / accuracy) is a fifth of ``rank_error``."""
    return math.ceil(5 / rank_error)


def _compute_group_statistics(
    counts_df: DataFrame, thresholds: OutlierThresholds, by: Sequence[str]
) -> DataFrame:
    return _with_fences(describe(counts_df, [*by, "column_name"]), thresholds.fence)


def _with_fences(quartiles_df: DataFrame, iqr_multiplier: float) -> DataFrame:
    margin = f"{literal(float(iqr_multiplier))} * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"nanvl(q1 - {margin}, NULL) AS low", f"nanvl(q3 + {margin}, NULL) AS high"
    )


def _join_group_statistics(
    values_df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each value to its group's statistics. Ungrouped statistics have one row per column and are broadcast."""
    if by:
        return lookup_join(values_df, stats_df, [*by, "column_name"], "inner")
    return values_df.join(broadcast(stats_df), "column_name")


def _flag_outliers(df: DataFrame, thresholds: OutlierThresholds) -> DataFrame:
    return df.selectExpr(
        "*", "nanvl(try_divide(value - mean, deviation), NULL) AS z"
    ).selectExpr(
        "*",
        f"coalesce({_OUTSIDE_FENCES_SQL}, false) AS by_iqr",
        f"coalesce(abs(z) > {literal(thresholds.z + thresholds.z_tolerance)}, false) AS by_zscore",
    )
