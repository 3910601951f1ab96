"""Compare outlier counts across detection methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelsmith.functions.numbers import round_half_even
from panelsmith.functions.sql import literal
from panelsmith.operators.forest import IsolationForestSettings, fit_isolation_forest
from panelsmith.operators.outliers import OutlierThresholds, outlier_counts
from panelsmith.operators.relational import drop_null_rows, union_all
from panelsmith.session import run_concurrently, create_small_df


def compare_methods(
    df: DataFrame,
    columns: Sequence[str],
    row_id_col: str,
    thresholds: OutlierThresholds,
    settings: IsolationForestSettings,
) -> DataFrame:
    """Count IQR and z-score outliers per column, and isolation forest outliers across all columns.

    Rows with a null in any of ``columns`` are excluded. Percentages and fences are rounded to 2 decimals
    after outliers are detected. Fields that do not apply to a method are null.
    """
    spark = df.sparkSession
    complete_df = drop_null_rows(df, columns)
    combined_name = ",".join(columns)
    counts_df, (forest, scored_df) = run_concurrently(
        spark,
        lambda: outlier_counts(complete_df, columns, thresholds),
        lambda: fit_isolation_forest(complete_df, columns, row_id_col, settings),
    )
    univariate_df = counts_df.selectExpr(
        "column_name",
        "n",
        "stack(2, 'IQR', iqr_outliers, low, high, 'Z-score', z_outliers, NULL, NULL) AS (method, found, low, high)",
    )
    multivariate_df = forest.label(scored_df).selectExpr(
        "'Isolation Forest' AS method",
        f"{literal(combined_name)} AS column_name",
        "copies AS n",
        "IF(is_outlier, copies, 0) AS found",
    )
    placeholder_rows = [
        *[("IQR", column, None) for column in columns],
        *[("Z-score", column, thresholds.z) for column in columns],
        ("Isolation Forest", combined_name, None),
    ]
    placeholders_df = create_small_df(
        spark, placeholder_rows, "method string, column_name string, threshold double"
    )
    return (
        union_all([placeholders_df, univariate_df, multivariate_df])
        .groupBy("method", "column_name")
        .agg(
            expr("coalesce(sum(n), 0) AS n_rows"),
            expr("coalesce(sum(found), 0) AS n_outliers"),
            round_half_even(expr("sum(found) / sum(n) * 100"), 2).alias("pct"),
            round_half_even(F.max("low"), 2).alias("low"),
            round_half_even(F.max("high"), 2).alias("high"),
            F.max("threshold").alias("threshold"),
        )
    )
